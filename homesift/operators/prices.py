"""Asking prices over time: stored daily summaries of towns, an index from repeated prices, and mistyped prices."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.text import strip_space
from homesift.operators.curation import priced_snapshots

SKETCH_SIZE = 1000  # of a quantile sketch, whose ranks are then off by 0.3 % at most, nearly always
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
AROUND = 3  # snapshots before and after, among which a price is judged
TIMES = 8  # how far off the usual price a mistyped one is


def daily_price_summaries(listings_daily: DataFrame) -> DataFrame:
    """(state, city, day, snapshots, prices): each town's priced snapshots of a day as a mergeable sketch.

    Case and outer white space of a town don't matter. Snapshots without a day or town are left out.
    """
    town = [strip_space(F.lower(c)).alias(c) for c in ("state", "city")]
    return priced_snapshots(listings_daily).where("day is not null and city is not null and state is not null").select(
        *town, "day", "price").groupBy("state", "city", "day").agg(
        F.count("*").alias("snapshots"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("prices"))


def town_price_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Number of snapshots and quartiles of their prices, for each town and range of days, ends included.

    Only the stored summaries are read, at most one a day for each town. Towns without a snapshot
    in a range have no row for it.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day")) for a, b in ranges])
    merged = summaries.select("*", F.inline(spans)).where("day between from_day and to_day").groupBy(
        "state", "city", "from_day", "to_day").agg(
        F.sum("snapshots").alias("snapshots"), F.kll_merge_agg_bigint("prices", SKETCH_SIZE).alias("prices"))
    return merged.select("state", "city", "from_day", "to_day", "snapshots", *[
        F.kll_sketch_get_quantile_bigint("prices", F.lit(share)).alias(name) for name, share in SHARES.items()])


def _solved(pairs: pd.DataFrame) -> pd.DataFrame:
    """The index of one state from its pairs of months (start, end), their number and summed log ratios."""
    months = sorted({*pairs["start"], *pairs["end"]})
    place = {m: i for i, m in enumerate(months)}
    one, other = pairs["start"].map(place).to_numpy(), pairs["end"].map(place).to_numpy()
    n, change = pairs["n"].to_numpy(float), pairs["change"].to_numpy(float)
    matrix, target = np.zeros((len(months), len(months))), np.zeros(len(months))
    for rows, columns, values in ((one, one, n), (other, other, n), (one, other, -n), (other, one, -n)):
        np.add.at(matrix, (rows, columns), values)
    np.add.at(target, other, change)
    np.add.at(target, one, -change)
    counts = np.diag(matrix).astype(int)
    # Only months that pairs link to the first one, which is held at 0, have a place on its scale.
    linked = np.zeros(len(months), bool)
    linked[0] = True
    while not (grown := linked | (matrix[:, linked] != 0).any(axis=1)).tolist() == linked.tolist():
        linked = grown
    free = np.flatnonzero(linked)[1:]
    level = np.full(len(months), np.nan)
    level[0] = 0.0
    level[free] = np.linalg.solve(matrix[np.ix_(free, free)], target[free])
    index = pd.Series(100 * np.exp(level)).astype(object).where(linked, None)
    return pd.DataFrame({"state": pairs["state"].iloc[0], "month": months, "pairs": counts, "price_index": index})


def price_index(snapshots: DataFrame) -> DataFrame:
    """(state, month, pairs, price_index): how prices moved, from homes that were priced in several months.

    ``snapshots`` holds snapshot_id, pid, state, day and price. A home's latest price of a month and
    that of its next month with one form a pair. The index is the least-squares fit to the log ratios
    of all pairs of a state, 100 in its first month, and NULL in months that no chain of pairs links
    to that. Spark sums the pairs, so only one row for each two months of a state is left to solve.
    """
    state = F.upper(strip_space(F.col("state")))
    monthly = snapshots.where("pid is not null and state is not null and day is not null and price > 0").groupBy(
        "pid", F.trunc("day", "month").alias("end")).agg(
        F.max_by(F.struct(state.alias("state"), "price"), F.struct("day", "snapshot_id")).alias("last"))
    by_pid = Window.partitionBy("pid").orderBy("end")
    pairs = monthly.select("end", "last", F.lag("end").over(by_pid).alias("start"), F.lag("last").over(by_pid).alias("first")).where(
        "start is not null and first.state = last.state")
    sums = pairs.groupBy("last.state", "start", "end").agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("last.price") / F.col("first.price"))).alias("change"))
    return sums.groupBy("state").applyInPandas(lambda rows: _solved(rows), "state string, month date, pairs long, price_index double")


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def mistyped_prices(listings_daily: DataFrame) -> DataFrame:
    """(snapshot_id, pid, day, price, usual_price): prices with a digit too many or too few.

    A price is held against the median of the property's snapshots around it. So a lasting change
    of price is none, however large. It takes three snapshots to judge one.
    """
    around = Window.partitionBy("pid").orderBy("day", "snapshot_id").rowsBetween(-AROUND, AROUND)
    near = priced_snapshots(listings_daily).where("pid is not null and day is not null and price > 0").select(
        "snapshot_id", "pid", "day", "price", F.collect_list("price").over(around).alias("near"))
    usual = near.where(F.size("near") >= 3).withColumn("usual_price", _median(F.col("near")))
    far = (F.col("price") >= TIMES * F.col("usual_price")) | (TIMES * F.col("price") <= F.col("usual_price"))
    return usual.where(far).select("snapshot_id", "pid", "day", "price", "usual_price")
