"""Matching internals against brute force on small made-up inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift.operators.matching import match_pairs, snapshot_shortlists, top_distinct_addresses


def brute_top(rows, k):
    out = {}
    for key in {r[0] for r in rows}:
        seen, kept = set(), []
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3])):
            if r[1] in seen:
                continue
            seen.add(r[1])
            kept.append(r)
        out.update({(key, i + 1): (r[3], r[2]) for i, r in enumerate(kept[:k])})
    return out


pair_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", "z", "w", None]),
              st.integers(30000, 30010), st.text("pq", min_size=1, max_size=3)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[3]))


@settings(max_examples=12, deadline=None)
@given(rows=pair_rows, k=st.integers(1, 4), parts=st.integers(1, 3))
def test_top_distinct_addresses(spark, rows, k, parts):
    df = spark.createDataFrame(rows, "set_key string, address string, price long, pid string")
    df = df.withColumn("part", F.pmod(F.hash("pid"), F.lit(parts)))
    got = {(r.set_key, r.position): (r.pid, r.price) for r in top_distinct_addresses(
        df, [F.col("price"), F.col("pid")], ["pid", "price"], k, ["part"]).collect()}
    assert got == brute_top(rows, k)


def test_one_address_fills_the_top(spark):
    # Made-up ranking: the 3,000 cheapest rows all carry one address.
    rows = [("s", "same", 30000 + i, f"p{i:04d}") for i in range(3000)]
    rows += [("s", f"other{i}", 40000 + i, f"q{i:03d}") for i in range(5)]
    df = spark.createDataFrame(rows, "set_key string, address string, price long, pid string")
    df = df.withColumn("part", F.pmod(F.hash("pid"), F.lit(7)))
    got = [(r.position, r.pid) for r in top_distinct_addresses(
        df, [F.col("price"), F.col("pid")], ["pid", "price"], 4, ["part"]).orderBy("position").collect()]
    assert got == [(1, "p0000"), (2, "q000"), (3, "q001"), (4, "q002")]


def test_history_of_one_address_fills_the_top_of_a_snapshot_search(spark):
    # Made-up history: 3,000 cheap snapshots of one address, in two sizes, then two other homes.
    rows = [(i, "p1", "1 A St", 30000 + i % 1500, 900 + i % 2, "AL", "Xville", 2, 1.0, "old") for i in range(3000)]
    rows += [(4000, None, "2 B St", 90000, 900, "AL", "Xville", 2, 1.0, "x"), (4001, "p3", None, 95000, None, "AL", "Xville", 2, 1.0, "y")]
    snaps = spark.createDataFrame(rows + rows[:5], "snapshot_id long, pid string, address string, price long, sqft int, "
                                  "state string, city string, beds int, baths double, description string")
    asked = spark.createDataFrame([(1, None, "AL", None, None, None, None), (2, None, None, None, None, None, 901)],
                                  "request_id long, budget long, state string, city string, beds int, baths double, sqft int")
    got = sorted((r.request_id, r.position, r.snapshot_id) for r in snapshot_shortlists(asked, snaps).collect())
    assert got == [(1, 1, 1500), (1, 2, 4000), (1, 3, 4001), (2, 1, 1501)]


def test_criteria_that_are_unset_or_null_text(spark):
    # Made-up listings and requests.
    listings = spark.createDataFrame([
        ("p1", "1 A St", 50000, 900, "AL", "Xville", 2, 1.0),
        ("p2", "2 B St", 29999, 900, "AL", "Xville", 2, 1.0),
        ("p3", "3 C St", 80000, None, "al", "Xville", 2, 1.5),
        ("p4", None, 60000, 1200, None, "Yton", None, 2.0),
    ], "pid string, address string, price long, sqft int, state string, city string, beds int, baths double")
    requests = spark.createDataFrame([
        (1, None, None, None, None, None, None), (2, 60000, "AL", "null", None, None, None),
        (3, None, None, None, 2, None, 800), (4, 0, None, None, None, None, None),
        (5, None, "al", None, None, 1.5, None),
    ], "request_id long, budget long, state string, city string, beds int, baths double, sqft int")
    got = sorted((r.request_id, r.pid) for r in match_pairs(requests, listings).collect())
    assert got == [(1, "p1"), (1, "p3"), (1, "p4"), (2, "p1"), (3, "p1"), (5, "p3")]


def test_shortlists_ignore_input_order_and_partitioning(spark):
    from homesift.operators.curation import curate
    from homesift.operators.matching import curated_shortlists
    from tests.support import data_dir, spark_rows
    src = data_dir("odd")
    listings = spark.read.parquet(f"{src}/listings_daily.parquet")
    requests = spark.read.parquet(f"{src}/buyer_requests.parquet")
    base = spark_rows(curated_shortlists(requests, curate(listings)))
    for seed, parts in ((1, 3), (2, 11)):
        shuffled = listings.orderBy(F.rand(seed)).repartition(parts)
        reqs = requests.orderBy(F.rand(seed + 10)).repartition(parts + 1)
        assert spark_rows(curated_shortlists(reqs, curate(shuffled))) == base
