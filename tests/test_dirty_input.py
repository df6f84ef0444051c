"""Dirty but legal input never stops a job, loses rows or gets two answers. All texts are made up."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift.functions import schools as S
from homesift.functions.criteria import criteria_from_json, read_criteria
from homesift.operators import curation as C
from homesift.operators import offline as O
from homesift.plans.advisor import describe_address
from homesift.plans.curation import curate_incrementally, listings
from homesift.sources import tables as T
from tests.support import data_dir, spark_rows

SCHOOLS = {
    '[{"rating": 5, "distance": "1.5"}]': (True, 5, 1.5), "[]": (False, None, None), "[{}]": (True, None, None),
    "[null]": (True, None, None), "[1]": (True, None, None), '["a"]': (True, None, None),
    '[{"rating": 5}, 7]': (True, 5, None), '[{"rating": 5}] x': (False, None, None), "[{'rating': 5}]": (False, None, None),
    '{"rating": 5}': (False, None, None), '[{"rating": 5': (False, None, None), None: (False, None, None),
    '[{"rating": "NR", "distance": 2.5}]': (True, None, None), '[{"rating": 7.5, "distance": "NaN"}]': (True, None, None),
    '[{"distance": "1.5d"}, {"distance": "0x1p3"}, {"distance": "10.1"}]': (True, None, 10.1),
}


def test_one_rule_reads_schools(spark):
    rows = spark.createDataFrame([(t,) for t in SCHOOLS], "text string")
    parsed = S.parse_schools(F.col("text"), "rating", "distance")
    got = rows.select("text", S.has_elements(F.col("text")).alias("any"), S.max_rating(parsed).alias("rating"),
                      S.min_distance_num(parsed).alias("miles"), S.schools_status(F.col("text"), parsed).alias("status")).collect()
    assert {r.text: (r.any, r.rating, r.miles) for r in got} == SCHOOLS
    assert all((r.status == "schools") == r.any for r in got)


def test_rejects_and_curated_listings_are_disjoint(spark):
    raw = listings(spark, data_dir("sf0.001"))
    odd = F.element_at(F.array(*[F.lit(t) for t in SCHOOLS]), (F.pmod(F.xxhash64("pid"), F.lit(len(SCHOOLS))) + 1).cast("int"))
    rows = T.materialize(raw.withColumn("great_schools_rating", odd))
    curated = {r.pid for r in C.curate(rows).select("pid").collect()}
    rejected = {r.pid for r in C.curation_rejects(rows).select("pid").collect()}
    assert curated and rejected and not curated & rejected
    assert curated | rejected == {r.pid for r in rows.select("pid").distinct().collect()}


REPLIES = {
    '{"city": "\\ud83d"}': "ok", '{"baths": %s}' % ("9" * 400): "invalid_value", '{"budget": "%s"}' % ("9" * 5000): "invalid_value",
    '{"other": %s, "beds": 2}' % ("9" * 5000): "ok", '{"beds": -%s}' % ("9" * 350): "invalid_value",
}


def test_legal_replies_each_get_a_status(spark):
    rows = spark.createDataFrame([(t,) for t in REPLIES], "text string")
    got = {r.text: r.c.status for r in rows.select("text", criteria_from_json(F.col("text")).alias("c")).collect()}
    assert got == REPLIES


JSON = st.recursive(st.none() | st.booleans() | st.integers() | st.floats() | st.text(st.characters()), lambda x: st.lists(x, max_size=3), max_leaves=5)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from(["budget", "state", "city", "beds", "baths", "sqft", "other"]), JSON))
def test_any_object_is_read(reply):
    assert read_criteria(json.dumps(reply))["status"] in ("ok", "invalid_value", "invalid_json")


@pytest.mark.parametrize(("said", "state", "budget"), [
    ("homes IN Austin", None, None), ("3 beds OR more", None, None), ("a house in Gary, IN under 90k", "IN", 90_000),
    ("under 1500 sqft", None, None), ("up to 3 bedrooms", None, None), ("up to 300,000 in TX", "TX", 300_000),
])
def test_words_and_counts_are_no_states_or_budgets(spark, said, state, budget):
    row = spark.createDataFrame([(said,)], "said string").select(
        O._state(F.col("said")).alias("state"), O._budget(F.col("said")).alias("budget")).first()
    assert (row.state, row.budget) == (state, budget)


def test_towns_of_any_length_are_found(spark):
    towns = spark.createDataFrame([("Saint Mary of the Lake by Sea",), ("Gary",)], "city string")
    said = spark.createDataFrame([(1, "near saint mary of the lake by sea, or Gary"), (2, "Garys"), (3, "")], "request_id int, utterance string")
    found = O.detect_cities(said, towns)
    assert {tuple(r) for r in found.collect()} == {(1, "Saint Mary of the Lake by Sea"), (1, "Gary")}
    assert O.detect_cities(said, towns.limit(0)).count() == 0


def test_tables_at_similar_paths_are_told_apart(spark, tmp_path):
    inner, outer = tmp_path / "t", tmp_path / "x" / str(tmp_path)[1:] / "t"
    spark.range(3).write.parquet(str(inner))
    spark.range(5).write.parquet(str(outer))
    sizes = [spark.table(T.register_external_table(spark, "spark_catalog", "similar", "t", str(p))).count() for p in (outer, inner, outer)]
    assert sizes == [5, 3, 5]


def test_days_that_grow_are_merged_again(spark, tmp_path):
    rows = T.materialize(listings(spark, data_dir("sf0.001")).where(F.col("ingested_at") < F.lit(dt.datetime(2025, 1, 25))))
    part = rows.where("snapshot_id % 2 = 0")
    curate_incrementally(spark, part, str(tmp_path / "store"), buckets=2, days_per_merge=40)
    both = curate_incrementally(spark, rows, str(tmp_path / "store"), buckets=2, days_per_merge=40)
    assert spark_rows(both) == spark_rows(C.curate(rows))


def test_unknown_address_is_answered(spark):
    columns = "position int, pid string, address string, city string, state string, price long, beds int, baths double, sqft int, description string"
    shown = spark.createDataFrame([(1, "Z1", "12 Oak St", "Gary", "IN", 90_000, 2, 1.0, 900, "Made up")], columns)
    assert describe_address(shown, "12 oak").first().position == 1
    miss = describe_address(shown, "99 Elm").collect()
    assert [(r.position, r.address) for r in miss] == [(None, "99 Elm")] and "address" in miss[0].details
