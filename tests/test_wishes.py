"""What buyers mistype, ask too much of, or asked on an earlier day."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from homesift.operators import matching as M
from homesift.operators import typed as W
from homesift.plans import advisor, curation, sessions
from tests import bruteforce as B
from tests.support import data_dir, diff, spark_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_address_within_two_edits_is_found(spark):
    draw = random.Random(2)
    listed = {"".join(draw.choices("ab 1é", k=draw.randint(0, 9))) for _ in range(150)} | {"12 oak street", "undisclosed address"}

    def mistyped(text):
        letters = list(text)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choices("ab1x", k=draw.randint(0, 1))
        return "".join(letters)

    said = {mistyped(t) for t in listed for _ in range(4)}
    got = W.near_addresses(spark.createDataFrame([(t,) for t in said], "typed string"), spark.createDataFrame([(t,) for t in listed], "address string"))
    want = {(t, a, edits(t, a)) for t in said for a in listed}
    assert {tuple(r) for r in got.collect()} == {w for w in want if w[2] <= 2}


def test_case_and_spaces_are_no_typing_errors(spark):
    turns = spark.createDataFrame([(1, " 12  OAK st "), (2, "12 oka st"), (3, ""), (4, None)], "turn_no int, utterance string")
    homes = spark.createDataFrame([("12 Oak St",), ("12 oak  st",), ("12 Oak St",), (None,), ("ab",)], "address string")
    got = {tuple(r) for r in W.correct_typed_addresses(turns, homes, ["turn_no"]).collect()}
    assert got == {(1, "12 Oak St", 0), (1, "12 oak  st", 0), (2, "12 Oak St", 2), (2, "12 oak  st", 2), (3, "ab", 2)}


def test_turns_meet_all_listed_addresses(spark):
    src = data_dir("sf0.001")
    listed = {r.address for r in curation.curated_rows(spark, src, ["address"]).collect()} - {None}
    want = set()
    for t in sessions.turns(spark, src).collect():
        for a in listed:
            one, other = (" ".join(x.lower().split()) for x in (t.utterance, a))
            if abs(len(one) - len(other)) <= 2 and (n := edits(one, other)) <= 2:
                want.add((t.session_id, t.turn_no, a, n))
    rows = sessions.correct_typed_addresses(spark, src).collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_answers_as_asked_equal_a_search_on_that_day(spark):
    src = data_dir("sf0.001")
    got = {r.request_id: tuple(r)[1:] for r in advisor.answer_messages_as_asked(spark, src).collect()}
    prefs = {r.request_id: r.asDict() for r in advisor.parse_preferences(spark, src).collect()}
    by_day = defaultdict(list)
    for request_id, (day, *_) in got.items():
        by_day[day].append(request_id)
    days = sorted(by_day)
    assert len(got) == advisor.free_standing(spark, src).count()
    for day in days[:3] + days[len(days) // 2:][:4] + days[-3:]:
        known = [r.asDict() for r in curation.curate_listings_as_of(spark, src, day).collect()]
        for request_id in by_day[day]:
            asked = prefs[request_id]
            rows = [] if asked["parse_status"] == "invalid_value" else B.shortlist(known, asked)
            assert got[request_id] == (day, asked["parse_status"], len(rows), B.respond(rows))


def test_requests_before_and_after_all_listings(spark):
    # Made-up versions of one home: it gets cheaper on 11 January.
    day = dt.date
    facts = "pid string, address string, price long, sqft int, state string, city string, beds int, baths double"
    history = spark.createDataFrame(
        [("p", "1 A St", 90000, 900, "AL", "X", 2, 1.0, day(2025, 1, 5), day(2025, 1, 10)), ("p", "1 A St", 80000, 900, "AL", "X", 2, 1.0, day(2025, 1, 11), None)],
        facts + ", valid_from date, valid_to date")
    days = [day(2025, 1, 4), day(2025, 1, 10), day(2025, 1, 11), day(2026, 5, 1)]
    asked = spark.createDataFrame([(k, None, "AL", None, None, None, None, d) for k, d in enumerate(days)],
                                  "request_id long, budget long, state string, city string, beds int, baths double, sqft int, day date")
    rows = M.shortlists_as_asked(asked, history, F.lit(day(2025, 2, 1))).collect()
    assert {(r.request_id, r.price) for r in rows} == {(1, 90000), (2, 80000), (3, 80000)}


def test_large_keys_are_ranked_in_parts(spark, monkeypatch):
    src = data_dir("sf0.001")
    whole = spark_rows(advisor.request_shortlists(spark, src))
    monkeypatch.setattr(M, "PART_ROWS", 10)
    split = spark_rows(advisor.request_shortlists(spark, src))
    assert whole == split, diff(whole, split)
