"""Steps whose rows outgrow the files that they come from: what they may send to every task or shuffle."""

import datetime as dt

from pyspark.sql import functions as F

from homesift.operators import matching, offline, typed, wording
from homesift.sources.tables import materialize

REQUESTS = "request_id long, budget long, state string, city string, beds int, baths double, sqft int"
HOMES = "pid string, address string, price long, sqft int, state string, city string, beds int, baths double"


def joins(df, capsys):
    """The kinds of joins in the plan of ``df``."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return [kind for kind in ("BroadcastHashJoin", "BroadcastNestedLoopJoin", "SortMergeJoin") for _ in range(plan.count(kind))]


def test_keys_of_typed_addresses_are_not_sent_to_every_task(spark, capsys):
    said = materialize(spark.createDataFrame([(1, 1, "12 Elm Stret"), (1, 2, "9 Oak Ave")], "session_id long, turn_no int, utterance string"))
    listed = materialize(spark.createDataFrame([("12 Elm Street",), ("77 Quarry Court",)], "address string"))
    found = typed.correct_typed_addresses(said, listed, ["session_id", "turn_no"])
    assert joins(found, capsys) == ["SortMergeJoin"] * 3
    assert [tuple(r) for r in found.collect()] == [(1, 1, "12 Elm Street", 1)]


def _messages_and_towns(spark):
    messages = materialize(spark.createDataFrame(
        [(1, "a home in New Tamsin or Fairhaven under 200k"), (2, "2 beds, Fairhavens")], "request_id long, utterance string"))
    return messages, materialize(spark.createDataFrame([("Fairhaven",), ("New Tamsin",)], "city string"))


def test_only_the_towns_are_sent_to_every_task(spark, capsys, monkeypatch):
    messages, towns = _messages_and_towns(spark)
    found = offline.detect_cities(messages, towns)
    assert joins(found, capsys) == ["BroadcastHashJoin", "SortMergeJoin"]
    expected = [(1, "Fairhaven"), (1, "New Tamsin")]
    assert sorted(tuple(r) for r in found.collect()) == expected
    monkeypatch.setattr(offline, "MOST_SENT", 1)
    found = offline.detect_cities(messages, towns)
    assert joins(found, capsys) == ["SortMergeJoin"] * 2
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_offline_criteria_send_no_messages_to_every_task(spark, capsys):
    read = offline.extract_offline(*_messages_and_towns(spark))
    assert joins(read, capsys) == ["BroadcastHashJoin"] + ["SortMergeJoin"] * 3
    assert {r.request_id: (r.budget, r.city, r.beds) for r in read.collect()} == {1: (200000, "New Tamsin", None), 2: (None, None, 2)}


def test_pairs_stay_where_they_are_found(spark, capsys):
    asked = spark.createDataFrame([(1, None, "KY", None, None, None, None), (2, 200_000, None, None, 2, None, 800)],
                                  "request_id long, budget long, state string, city string, beds int, baths double, sqft int")
    homes = spark.createDataFrame([("p1", "1 Elm Street", 150_000, 900, "KY", "Fairhaven", 2, 1.0)],
                                  "pid string, address string, price long, sqft int, state string, city string, beds int, baths double")
    pairs = matching.match_pairs(asked, homes)
    assert len(joins(pairs, capsys)) == 1
    assert sorted((r.request_id, r.pid) for r in pairs.collect()) == [(1, "p1"), (2, "p1")]

    day = dt.date
    versions = homes.withColumn("valid_from", F.lit(day(2025, 1, 1))).withColumn("valid_to", F.lit(day(2025, 2, 9))).union(
        homes.withColumn("price", F.lit(140_000)).withColumn("valid_from", F.lit(day(2025, 2, 10))).withColumn("valid_to", F.lit(None).cast("date")))
    asked = asked.withColumn("budget", F.when(F.col("request_id") == 2, 145_000)).withColumn("asked_day", F.lit(day(2025, 1, 20)))
    news = matching.first_matches_after(asked, versions)
    # One shuffle gathers a home's versions, others may bring requests to homes; none comes after the join.
    news.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[:plan.index("Join")]
    assert [tuple(r) for r in news.collect()] == [(2, "p1", day(2025, 2, 10), "1 Elm Street", 140_000)]


def test_only_homes_that_can_be_shortlisted_meet_requests(spark):
    # Invented homes: dearer ones are larger, some have no area, every third shares its address with another.
    rows = [(f"p{i:03}", f"{i - i % 3 // 2} Elm Street", 100_000 + 500 * (i * 7 % 200), None if i % 11 == 0 else 600 + 5 * (i * 7 % 200), "KY", "Fairhaven", 2, 1.0)
            for i in range(200)]
    homes = matching.materialize(spark.createDataFrame(
        rows, "pid string, address string, price long, sqft int, state string, city string, beds int, baths double"))
    areas = [None, 700, 700, 1100, 5000]
    asked = spark.createDataFrame([(i, None, "KY", None, None, None, a) for i, a in enumerate(areas)],
                                  "request_id long, budget long, state string, city string, beds int, baths double, sqft int")
    _, sets = matching.criteria_sets(asked, with_budget=False)
    assert matching.match_sets(sets, homes, keep_places=True, best=([F.col("price"), F.col("pid")], 3)).count() <= 3 * (3 + 2 + 1)

    expected = set()
    for i, area in enumerate(areas):
        seen = {}
        for r in sorted(rows, key=lambda r: (r[2], r[0])):
            if area is None or (r[3] is not None and r[3] >= area):
                seen.setdefault(r[1], r[0])
        expected |= {(i, place, pid) for place, pid in enumerate(list(seen.values())[:3], 1)}
    got = matching.ranked_shortlists(asked, homes, ["price", "pid"], ["pid", "price"], k=3)
    assert {(r.request_id, r.position, r.pid) for r in got.collect()} == expected


def test_only_versions_that_can_be_shortlisted_meet_requests_of_a_day(spark):
    # Invented versions: every fourth home changes its price in the middle of the month, every third shares an address.
    first, middle, last = dt.date(2025, 1, 1), dt.date(2025, 1, 15), dt.date(2025, 1, 31)
    rows = []
    for i in range(200):
        home = (f"p{i:03}", f"{i - i % 3 // 2} Elm Street", 100_000 + 500 * (i * 7 % 200), None if i % 11 == 0 else 600 + 5 * (i * 7 % 200), "KY", "Fairhaven", 2, 1.0)
        rows += [(*home, first, last)] if i % 4 else [(*home, first, middle), (*home[:2], home[2] - 20_000, *home[3:], middle + dt.timedelta(1), last)]
    versions = matching.materialize(spark.createDataFrame(
        rows, "pid string, address string, price long, sqft int, state string, city string, beds int, baths double, valid_from date, valid_to date"))
    wishes = [(area, day) for area in (None, 700, 1100) for day in (dt.date(2025, 1, 3), middle, dt.date(2025, 1, 20))]
    asked = spark.createDataFrame([(i, None, "KY", None, None, None, *wish) for i, wish in enumerate(wishes)],
                                  "request_id long, budget long, state string, city string, beds int, baths double, sqft int, day date")
    _, sets = matching.criteria_sets(asked, with_budget=False)
    assert matching.match_sets(sets, versions, keep_places=True, best=([F.col("price"), F.col("pid")], 3)).count() < 400  # of 1,100

    expected = set()
    for i, (area, day) in enumerate(wishes):
        seen = {}
        for r in sorted(rows, key=lambda r: (r[2], r[0])):
            if r[8] <= day <= r[9] and (area is None or (r[3] is not None and r[3] >= area)):
                seen.setdefault(r[1], r[0])
        expected |= {(i, place, pid) for place, pid in enumerate(list(seen.values())[:3], 1)}
    got = matching.ranked_shortlists(asked, versions, ["price", "pid"], ["pid", "price"], k=3)
    assert {(r.request_id, r.position, r.pid) for r in got.collect()} == expected


def test_snapshots_are_matched_once(spark, capsys):
    asked = spark.createDataFrame([(1, None, "KY", None, None, None, None)], REQUESTS)
    snapshots = materialize(spark.createDataFrame(
        [(n, "p1", "1 Elm Street", 150_000 - n, 900, "KY", "Fairhaven", 2, 1.0, "A home") for n in (1, 2, 2)], f"snapshot_id long, {HOMES}, description string"))
    found = matching.snapshot_shortlists(asked, snapshots)
    found.explain()
    assert "Window" not in capsys.readouterr().out
    assert [(r.position, r.snapshot_id, r.description) for r in found.collect()] == [(1, 2, "A home")]


def test_addresses_are_gathered_before_they_meet_requests(spark, capsys):
    asked = spark.createDataFrame([(1, None, "KY", None, None, None, None), (2, None, None, None, 2, None, 900), (3, 100_000, None, None, None, None, 900)], REQUESTS)
    homes = materialize(spark.createDataFrame(
        [("p1", "1 Elm Street", 90_000, None, "KY", "Fairhaven", 2, 1.0), ("p2", "1 Elm Street", 110_000, 950, "KY", "Fairhaven", 2, 1.0),
         ("p3", "1 Elm Street", 120_000, 940, "KY", "Fairhaven", 2, 1.0), ("p4", None, 100_000, 900, "AL", "Fairhaven", 3, 1.0)], HOMES))
    found = matching.distinct_address_matches(asked, homes)
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[:plan.index("Join")]
    assert {tuple(r) for r in found.collect()} == {(1, "1 Elm Street", "p1", 90_000), (2, "1 Elm Street", "p2", 110_000), (3, None, "p4", 100_000)}


def test_matches_are_counted_without_pairs(spark):
    # Invented homes: two in five share an address, some have no area or no address.
    rows = [(f"p{i:03}", None if i % 13 == 0 else f"{i - i % 5 // 4} Elm Street", 100_000 + 500 * (i * 7 % 200), None if i % 11 == 0 else 600 + 5 * (i * 3 % 200),
             "KY", "Fairhaven", 2, 1.0) for i in range(200)]
    homes = materialize(spark.createDataFrame(rows, HOMES))
    wishes = [(budget, area) for budget in (None, 50_000, 120_000, 150_000) for area in (None, 700, 1100, 5000)]
    asked = spark.createDataFrame([(i, budget, "KY", None, None, None, area) for i, (budget, area) in enumerate(wishes)], REQUESTS)
    _, sets = matching.criteria_sets(asked, with_budget=True)
    assert matching._counted_cells(sets, homes).count() <= len(wishes)

    fits = [[r[1] for r in rows if (budget is None or r[2] <= budget) and (area is None or (r[3] is not None and r[3] >= area))] for budget, area in wishes]
    assert {tuple(r) for r in matching.match_counts(asked, homes).collect()} == {
        (i, len(found), len(set(found)), min(len(set(found)), 20)) for i, found in enumerate(fits)}


def test_sketches_are_made_where_listings_lie_by_their_facts(spark, capsys):
    asked = spark.createDataFrame([(1, None, "KY", None, None, None, None), (2, 80_000, None, None, None, None, None)], REQUESTS)
    homes = materialize(spark.createDataFrame([("p1", "1 Elm Street", 90_000, 900, "KY", "Fairhaven", 2, 1.0)], HOMES))
    counts = matching.approx_match_counts(asked, homes)
    counts.explain()
    assert "Exchange hashpartitioning(part" in capsys.readouterr().out
    assert {tuple(r) for r in counts.collect()} == {(1, 1), (2, 0)}


def test_blocks_of_searches_meet_blocks_of_descriptions(spark, capsys, monkeypatch):
    # Invented homes: each has the word that all share, every second address has two homes.
    homes = spark.createDataFrame([(f"p{i:02}", None if i % 9 == 0 else f"{i - i % 3 // 2} Elm Street", f"home {'porch ' * (i % 4)}w{i % 5}") for i in range(60)],
                                  "pid string, address string, description string")
    asked = spark.createDataFrame([("a", ["home", "porch"]), ("b", ["home", "porch", "unheard"]), ("c", ["w1"]), ("d", ["unheard"])], "search string, words array<string>")
    index = wording.build_index(homes)
    find = lambda: wording.search_words(asked, index, homes.select("pid", "address"), k=4)
    whole = {tuple(r) for r in find().collect()}
    monkeypatch.setattr(wording, "LISTINGS_AT_ONCE", 7)
    monkeypatch.setattr(wording, "SEARCHES_AT_ONCE", 1)
    split = find()
    split.explain()
    plan = capsys.readouterr().out
    assert {tuple(r) for r in split.collect()} == whole and len(whole) == 12
    assert {r[1:] for r in whole if r[0] == "a"} == {r[1:] for r in whole if r[0] == "b"}
    # No search is joined with the listings of its words: only the best of each block leave it.
    assert "FlatMapCoGroupsInArrow" in plan
