"""Listings over time: versions, alerts, refreshed answers, linked homes and resumed sessions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from homesift.operators import sessions as X
from homesift.operators.curation import CURATED_COLUMNS
from homesift.plans import advisor, curation, sessions
from homesift.sources.tables import replace_table
from tests import bruteforce as B
from tests.support import data_dir, diff, duck, spark_rows

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_past_day_can_be_read_from_the_history(spark, folder):
    src = data_dir(folder)
    history = curation.curated_history(spark, src).cache()
    first, last = duck(src).execute(
        "SELECT min(CAST(ingested_at AS DATE)), max(CAST(ingested_at AS DATE)) FROM listings_daily").fetchone()
    for day in [first, first + 40 * DAY, first + (last - first) // 2, last - DAY, last]:
        valid = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
        got, want = spark_rows(valid.select(*CURATED_COLUMNS)), spark_rows(curation.curate_listings_as_of(spark, src, day))
        assert got == want, (day, diff(got, want))
    now = spark_rows(history.where("valid_to is null").select(*CURATED_COLUMNS))
    assert now == spark_rows(curation.curated_rows(spark, src))
    versions = defaultdict(list)
    for r in history.collect():
        versions[r.pid].append((r.valid_from, r.valid_to or last, tuple(r)[:-2]))
    for runs in versions.values():
        runs.sort(key=lambda v: v[0])
        for (_, end, old), (start, _, new) in zip(runs, runs[1:]):
            assert end < start and (end + DAY < start or old != new)


def test_alerts_equal_a_search_on_every_day(spark):
    src = data_dir("sf0.001")
    last = duck(src).execute("SELECT max(CAST(ingested_at AS DATE)) FROM listings_daily").fetchone()[0]
    versions = [r.asDict() for r in curation.curated_history(spark, src).collect()]
    want = set()
    for q in advisor.requests(spark, src).select("*", F.to_date("submitted_at").alias("day")).collect():
        crit, matched = q.asDict(), defaultdict(dict)
        for v in versions:
            if B.matches(v, crit):
                day = max(v["valid_from"], q.day)
                while day <= (v["valid_to"] or last):
                    matched[v["pid"]][day] = v
                    day += DAY
        for pid, days in matched.items():
            if q.day not in days:
                first = min(days)
                want.add((q.request_id, pid, first, days[first]["address"], days[first]["price"]))
    got = advisor.saved_search_alerts(spark, src).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_refreshed_answers(spark):
    src = data_dir("sf0.01")
    con = duck(src)
    known = [r.asDict() for r in curation.curate_listings_as_of(spark, src, "2026-03-31").collect()]
    now = B.curated_rows(con)
    latest = {r.pid: r.price for r in curation.latest_snapshot(spark, src).collect()}
    want = {}
    for q in advisor.requests(spark, src).where("submitted_at < '2026-04-01'").collect():
        sent = B.shortlist(known, q.asDict())
        stale = sum(r["price"] != latest[r["pid"]] for r in sent)
        want[q.request_id] = (len(sent), stale, B.respond(B.shortlist(now, q.asDict())) if stale else None)
    got = {r.request_id: (r.sent, r.stale, r.response) for r in advisor.shortlist_refresh(spark, src).collect()}
    assert any(w[1] for w in want.values()) and got == want
    assert advisor.shortlist_refresh(spark, src, "2030-01-01").where("stale > 0").isEmpty()


def test_search_of_a_table_that_exists(spark):
    src = data_dir("sf0.001")
    table = replace_table(curation.curated_rows(spark, src), "spark_catalog", "listings", "made_before")
    assert spark_rows(advisor.search_published(spark, src, table)) == spark_rows(advisor.search_curated(spark, src))
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        advisor.search_published(spark, src, "listings.never_made")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumed_sessions_go_on_from_their_stored_shortlist(spark, folder):
    src = data_dir(folder)
    con = duck(src)
    curated = B.curated_rows(con)
    by_pid = {r["pid"]: r for r in curated}
    states = defaultdict(list)
    stored = replace_table(sessions.session_final_state(spark, src), "spark_catalog", "advisor", "state_before")
    for r in spark.table(stored).orderBy("session_id", "position").collect():
        states[r.session_id].append(by_pid[r.pid])
    want = {}
    for sid, tno, typed, reply in con.execute(
            "SELECT DISTINCT session_id, turn_no, utterance, reply FROM returning_turns ORDER BY 1, 2").fetchall():
        hit = next((r for r in states[sid] if r["address"] is not None and r["address"].lower().startswith(typed.lower())), None)
        if hit:
            want[sid, tno] = ("detail", hit["address"], len(states[sid]), B.details(hit))
        else:
            status, crit, _ = B.parse(reply)
            states[sid] = [] if status == "invalid_value" else B.shortlist(curated, crit)
            want[sid, tno] = ("search", None, len(states[sid]), B.respond(states[sid]))
    got = {(r.session_id, r.turn_no): tuple(r)[2:] for r in sessions.resume_sessions(spark, src, stored, "state_after").collect()}
    assert got == want and {w[0] for w in want.values()} == {"detail", "search"}
    after = Counter((r.session_id, r.position, r.pid) for r in spark.table("advisor.state_after").collect())
    assert after == Counter((sid, i + 1, r["pid"]) for sid, rows in states.items() for i, r in enumerate(rows))


def test_a_home_that_left_the_listings_is_still_found_by_its_address(spark):
    src = data_dir("sf0.01")
    stored = replace_table(sessions.session_final_state(spark, src), "spark_catalog", "advisor", "state_of_old")
    typed = {(r.session_id, r.turn_no): r for r in sessions.resume_sessions(spark, src, stored, "state_of_new").collect()}
    begun = {k: r for k, r in typed.items() if r.action == "detail" and k[1] == min(n for s, n in typed if s == k[0])}
    assert begun
    gone = spark.table(stored).where(F.col("address").isin([r.address for r in begun.values()])).select("pid").distinct()
    left = curation.curated_rows(spark, src).join(gone, "pid", "left_anti")
    again = {(r.session_id, r.turn_no): r for r in sessions.resume_sessions(spark, src, stored, "state_of_new", left).collect()}
    assert all(again[k].action == "detail" and again[k].address == r.address for k, r in begun.items())


def test_a_turn_without_words_is_a_search(spark):
    turns = spark.createDataFrame([(1, 1, "all"), (1, 2, None), (1, 3, "1 a")], "session_id long, turn_no int, utterance string")
    lists = spark.createDataFrame([(1, 1, 1, "1 A St"), (1, 2, 1, "1 A St")], "session_id long, turn_no int, position int, address string")
    assert [r.action for r in X.route(turns, lists).orderBy("turn_no").collect()] == ["search", "search", "detail"]
