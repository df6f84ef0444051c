"""Which criteria a buyer must give up before anything matches.

Sets of criteria to drop form a lattice: whatever a set helps, every larger set helps too. So the
sets are tried by size, one size for all requests at once, and a request leaves the search with
the first size that brings it listings.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import PRICE_FLOOR
from homesift.operators.matching import CRITERIA, normalize_criteria, pair_counts, requests_without_match
from homesift.sources.tables import materialize


def _without(size: int) -> Column:
    """The criteria without any ``size`` of those that are set, each with the names left out."""
    def option(names: tuple[str, ...]) -> Column:
        kept = [(F.lit(None) if c in names else F.col(c)).alias(c) for c in CRITERIA]
        are_set = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])
        return F.when(are_set, F.struct(F.lit(",".join(names)).alias("dropped"), *kept))

    return F.filter(F.array(*[option(names) for names in combinations(sorted(CRITERIA), size)]), lambda o: o.isNotNull())


def relax_requests(requests: DataFrame, candidates: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                   price_floor: int = PRICE_FLOOR) -> DataFrame:
    """(ids, dropped, pairs): for requests without a match, the smallest sets of criteria to drop.

    ``dropped`` names a set in alphabetical order, ``pairs`` counts what the request then matches.
    All smallest sets are given. Without any listing at the price floor or above there are none.
    """
    waiting = materialize(normalize_criteria(requests_without_match(requests, candidates, ids, price_floor)))
    found = []
    for size in range(1, len(CRITERIA) + 1):
        options = waiting.select(*ids, F.explode(_without(size)).alias("option")).select(*ids, "option.*")
        found.append(materialize(pair_counts(options, candidates, [*ids, "dropped"], price_floor)))
        waiting = materialize(waiting.join(found[-1].select(*ids).distinct(), list(ids), "left_anti"))
        if waiting.isEmpty():
            break
    return reduce(DataFrame.union, found)
