"""Homes that no other match of a request beats in price, size and school distance at once.

Whatever beats a home is not dearer and not smaller, so it also meets every budget and least size
that the home meets. It is therefore enough to find the unbeaten homes once for all requests with
the same state, city, beds and baths, and to apply budget and size afterwards.

Each partition first finds the unbeaten among its own homes; only those are shuffled and compared again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift import PRICE_FLOOR
from homesift.operators.matching import EQUALITY_KEYS, criteria_sets, match_sets
from homesift.sources.tables import materialize, ship_package

VALUES = ["price", "sqft", "min_distance_num"]
SCHEMA = "set_key string, pid string, address string, price long, sqft int, min_distance_num double"


class Staircase:
    """The best of the homes seen so far: the larger one is, the farther its school."""

    def __init__(self) -> None:
        self.sizes: list[float] = []
        self.distances: list[float] = []

    def beats(self, sqft: float, distance: float) -> bool:
        """Whether a home seen is as large or larger and as near or nearer to its school."""
        k = bisect_left(self.sizes, sqft)
        return k < len(self.sizes) and self.distances[k] <= distance

    def add(self, sqft: float, distance: float) -> None:
        """Put in a home that none beats; steps that it makes useless go."""
        start, end = bisect_left(self.distances, distance), bisect_right(self.sizes, sqft)
        self.sizes[start:end], self.distances[start:end] = [sqft], [distance]


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by set, the cheapest first, then the largest, then the nearest to a school."""
    key, last, seen = None, None, Staircase()
    for rows in batches:
        kept = []
        for set_key, *values in zip(rows["set_key"], *[rows[c] for c in VALUES]):
            if set_key != key:
                key, last, seen = set_key, None, Staircase()
            stays = values == last or not seen.beats(*values[1:])
            if stays and values != last:
                last = values
                seen.add(*values[1:])
            kept.append(stays)
        yield rows[kept]


def _best_of_partitions(pairs: DataFrame) -> DataFrame:
    return pairs.sortWithinPartitions("set_key", "price", F.desc("sqft"), "min_distance_num").mapInPandas(_unbeaten, SCHEMA)


def request_tradeoffs(requests: DataFrame, curated: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                      price_floor: int = PRICE_FLOOR) -> DataFrame:
    """(ids, pid, address, price, sqft, min_distance_num) of each request's unbeaten matches.

    A match beats another if it is at least as good in all three figures and better in one, so
    equal ones all stay. Homes without a size or school distance take no part.
    """
    ship_package(requests.sparkSession)
    homes = materialize(curated.where("sqft is not null and min_distance_num is not null").select(
        "pid", "address", *VALUES, *EQUALITY_KEYS))
    asked, sets = criteria_sets(requests.withColumnRenamed("sqft", "least_sqft").withColumn("sqft", F.lit(None).cast("int")), with_budget=False)
    pairs = match_sets(sets, homes, price_floor, keep_places=True).select("set_key", "pid", "address", *VALUES)
    best = _best_of_partitions(_best_of_partitions(pairs).repartition("set_key"))
    return asked.select(*ids, "set_key", "budget", "least_sqft").join(best, "set_key").where(
        "(budget is null or price <= budget) and (least_sqft is null or sqft >= least_sqft)").select(*ids, "pid", "address", *VALUES)
