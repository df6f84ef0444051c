"""Typical prices from stored summaries, and mistyped prices."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from homesift.functions.dates import snapshot_day
from homesift.operators import prices as P
from homesift.plans import curation
from homesift.plans import reference_sql as Q
from tests.support import data_dir, diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_any_range_lie_within_the_stated_error(spark, folder):
    src = data_dir(folder)
    rows = curation.priced_snapshots(spark, src).where("day is not null and city is not null and state is not null").collect()
    got = curation.town_price_ranges(spark, src).collect()
    want = {}
    for r in rows:
        for a, b in curation.PRICE_RANGES:
            if dt.date.fromisoformat(a) <= r.day <= dt.date.fromisoformat(b):
                want.setdefault((r.state.lower().strip(), r.city.lower().strip(), dt.date.fromisoformat(a), dt.date.fromisoformat(b)), []).append(r.price)
    assert {tuple(r)[:5] for r in got} == {(*k, len(v)) for k, v in want.items()} and len(got) == len(want)
    for r in got:
        own = want[tuple(r)[:4]]
        assert r.p25 <= r.p50 <= r.p75
        for value, share in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            assert value in own and sum(x < value for x in own) <= (share + 0.01) * len(own)
            assert sum(x <= value for x in own) >= (share - 0.01) * len(own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mistyped_prices_equal_reference_sql(spark, folder):
    src = data_dir(folder)
    got = spark_rows(curation.quarantine_mistyped_prices(curation.listings(spark, src)))
    want = duck_rows(duck(src), Q.MISTYPED_PRICES.replace("SOURCE", "listings_daily"))
    assert got == want, diff(got, want)


def test_a_lasting_rise_is_no_typing_error(spark):
    # Made-up price histories: one home's price rises tenfold for good, another's has a zero too many once.
    lasting = [100_000] * 3 + [1_000_000] * 3
    once = [100_000, 110_000, 1_050_000, 105_000, 10_400]
    rows = [(k, "lasting", p) for k, p in enumerate(lasting)] + [(10 + k, "once", p) for k, p in enumerate(once)] + [(20, "two", 1), (21, "two", 100)]
    df = spark.createDataFrame([(i, pid, None, None, None, p, f"2025-01-{i + 1:02d}") for i, pid, p in rows],
                               "snapshot_id long, pid string, address string, city string, state string, price long, date string")
    assert {(r.snapshot_id, r.usual_price) for r in P.mistyped_prices(df.union(df)).collect()} == {(12, 105_000.0), (14, 107_500.0)}


def plain_index(rows: list[tuple]) -> dict:
    """The same regression on single pairs, by numpy's least squares."""
    homes, pairs = {}, {}
    for snapshot_id, pid, state, day, price in sorted(rows, key=lambda r: (r[3], r[0])):
        homes.setdefault(pid, {})[day.replace(day=1)] = (state.strip().upper(), price)
    for months in homes.values():
        known = sorted(months.items())
        for (m1, (s1, p1)), (m2, (s2, p2)) in zip(known, known[1:]):
            if s1 == s2:
                pairs.setdefault(s1, []).append((m1, m2, np.log(p2 / p1)))
    out = {}
    for state, own in pairs.items():
        months = sorted({m for a, b, _ in own for m in (a, b)})
        linked = {months[0]}
        for _ in months:
            linked |= {m for a, b, _ in own if {a, b} & linked for m in (a, b)}
        system = np.array([[(m == b) - (m == a) for m in months] for a, b, _ in own] + [[m == months[0] for m in months]], float)
        b = np.linalg.lstsq(system, np.array([r for *_, r in own] + [0.0]), rcond=None)[0]
        for m, value in zip(months, b - b[0]):
            out[state, m] = (sum(m in (x, y) for x, y, _ in own), 100 * np.exp(value) if m in linked else None)
    return out


def test_price_index_equals_a_least_squares_fit(spark):
    src = data_dir("sf0.01")
    rows = curation.listings(spark, src).where("price > 0 and pid is not null and state is not null").select(
        "snapshot_id", "pid", "state", snapshot_day(F.col("date")).alias("day"), "price").where("day is not null").distinct()
    made_up = spark.createDataFrame([(1, "a", "ZZ", dt.date(2025, 1, 3), 100), (2, "a", " zz", dt.date(2025, 3, 3), 200), (3, "b", "ZZ", dt.date(2025, 2, 3), 100),
                                     (4, "b", "ZZ", dt.date(2025, 5, 3), 300), (5, "c", "ZZ", dt.date(2025, 5, 3), 300), (6, "c", "YY", dt.date(2025, 6, 3), 300)],
                                    rows.schema)
    rows = rows.union(made_up)
    want = plain_index([tuple(r) for r in rows.collect()])
    got = {(r.state, r.month): (r.pairs, r.price_index) for r in P.price_index(rows).collect()}
    assert got.keys() == want.keys() and got["ZZ", dt.date(2025, 5, 1)] == (1, None)
    for key, (n, value) in want.items():
        assert got[key][0] == n and (value is None) == (got[key][1] is None) and (value is None or abs(got[key][1] / value - 1) < 1e-6)
