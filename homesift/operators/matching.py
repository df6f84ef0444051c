"""Match many buyers' criteria against listings at once.

A request sets any of six criteria: ``budget`` (price at most), ``state``, ``city``,
``beds``, ``baths`` (equal) and ``sqft`` (area at least); every listing must also cost at
least the price floor. Unset criteria must not turn the match into a nested-loop join, so:

1. Requests are reduced to their distinct criteria sets; each set is matched once.
2. Each set has a *mask* saying which equality criteria it uses. Each listing is projected
   once per mask in use (at most 16), with the keys outside the mask set to NULL.
3. Sets and projected listings meet in a hash join on their ``facts`` (the mask and the
   keys under it); budget and area are residual conditions of that join.
4. Where shortlists are ranked, listings that meet under one key are dealt into parts of about
   ``PART_ROWS``, and every set with that key visits each part. So a request without equality
   criteria doesn't send all listings to one task, and small tables are not split at all.

Requests may also carry a ``day``. Candidates are then versions of listings, valid from
``valid_from`` to ``valid_to``, and a request meets those valid on its day. Versions are put into
spans of ``SPAN_DAYS``, so a request meets only the versions of its own span.

Shortlists rank by price first, so a budget only cuts a prefix off a ranking: shortlists are
computed per criteria set *without* the budget, and each request then keeps the prefix
within its budget. Each part ranks its own pairs where the join left them, and only its best
few are shuffled (see ``top_distinct_addresses``). Before sets meet listings, only those listings are
kept that can be on a shortlist at all (see ``_contenders``), so the pairs grow with the sets, not with
the listings. A listing's long text columns never travel
through the match; they are joined back to the kept rows at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import PRICE_FLOOR, SHORTLIST_SIZE
from homesift.sources.tables import materialize

PART_ROWS = 1_000_000  # listings under one key that one task ranks
SPAN_DAYS = 32
ANY_PRICE = 2 ** 63 - 1  # the budget of a request without one
ANY_AREA = -(2 ** 31)  # the least area of a request without one
EQUALITY_KEYS = ("state", "city", "beds", "baths")
CRITERIA = ("budget", "state", "city", "beds", "baths", "sqft")
MATCH_COLUMNS = ["pid", "address", "price", "sqft", *EQUALITY_KEYS]
SHOWN_COLUMNS = [*MATCH_COLUMNS, "description"]


def normalize_criteria(df: DataFrame) -> DataFrame:
    """The city text 'null' means the city is not given."""
    return df.withColumn("city", F.when(F.col("city") != F.lit("null"), F.col("city")))


def _mask() -> Column:
    bits = [F.when(F.col(k).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
            for i, k in enumerate(EQUALITY_KEYS)]
    return reduce(lambda a, b: a + b, bits)


def _keys() -> list[Column | str]:
    """The mask and a listing's or request's equality keys under it.

    Spark rewrites floating-point join keys, which would hide how the rows are partitioned: baths are
    compared as text, in which adding 0.0 leaves no negative zero.
    """
    values = {k: F.col(k) for k in EQUALITY_KEYS} | {"baths": (F.col("baths") + F.lit(0.0)).cast("string")}
    return ["mask", *[F.when((F.col("mask").bitwiseAND(1 << i)) != 0, values[k]).alias(k) for i, k in enumerate(EQUALITY_KEYS)]]


def _each_mask(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidates once per mask that the sets use."""
    masks = sorted(r[0] for r in sets.select("mask").distinct().collect())  # at most 16
    return candidates.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in masks]).cast("array<int>")))


def _first_addresses(rows: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows with distinct addresses within ``by``, with their ``position``."""
    best = rows.withColumn("_a", F.row_number().over(Window.partitionBy(*by, "address").orderBy(*order))).where("_a = 1").drop("_a")
    return best.withColumn("position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("position") <= k)


def _span(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS).cast("int")


def criteria_sets(requests: DataFrame, with_budget: bool) -> tuple[DataFrame, DataFrame]:
    """(requests with ``set_key``, one row per distinct criteria set with its ``mask``).

    ``requests`` carries the six criteria and may carry a boolean
    ``blocked``: blocked requests match nothing and take no part.
    """
    req = normalize_criteria(requests)
    if "blocked" in requests.columns:
        req = req.where(~F.coalesce(F.col("blocked"), F.lit(False)))
    fields = [c for c in CRITERIA if with_budget or c != "budget"] + (["day"] if "day" in requests.columns else [])
    # to_json leaves NULL fields out, so equal criteria always give equal text.
    req = req.withColumn("set_key", F.to_json(F.struct(*fields)))
    sets = (
        req.select("set_key", *fields)
        .dropDuplicates(["set_key"])
        .withColumn("mask", _mask())
    )
    return req, sets


def _parts(dealt: DataFrame, candidates: DataFrame) -> DataFrame | None:
    """(facts, parts) of the keys that more than ``PART_ROWS`` listings share; None if there can't be any."""
    if candidates.count() <= PART_ROWS:
        return None
    return materialize(dealt.groupBy("facts").count().where(F.col("count") > PART_ROWS).select(
        "facts", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))


def _contenders(dealt: DataFrame, asked: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The listings that can be among the first ``k`` addresses of a set, partitioned by part and facts.

    Under one key, sets differ only in the least area and the day. Listings between two neighbouring
    areas asked for are thus open to the same sets. Of those, the ones that hold on all days asked for shut out
    whatever ranks behind their first ``k`` addresses. Without days, all listings do.
    """
    by_day = "_day" in asked.columns
    areas = asked.select(F.col("_part").alias("part"), F.col("_facts").alias("facts"), F.col("_sqft").alias("sqft"), F.lit(0).alias("_home"),
                         *(["_day"] if by_day else []))
    rows = dealt.withColumn("_home", F.lit(1)).unionByName(areas, allowMissingColumns=True).repartition("part", "facts")
    place = ["part", "facts"]
    upward = Window.partitionBy(*place).orderBy(F.col("sqft").asc_nulls_first(), "_home").rowsBetween(Window.unboundedPreceding, 0)
    # Equal areas count as one step.
    step = F.max(F.when(F.col("_home") == 0, F.struct(F.lit(1), "sqft"))).over(upward)
    if not by_day:
        open_to = rows.withColumn("_step", step).where("_home = 1 and _step is not null")
        return _first_addresses(open_to, [*place, "_step"], order, k).drop("_home", "_step", "position")
    all_days = Window.partitionBy(*place)
    holds = (F.col("valid_from") <= F.min("_day").over(all_days)) & (F.col("valid_to") >= F.max("_day").over(all_days))
    open_to = rows.withColumn("_step", step).withColumn("_holds", holds).where("_home = 1 and _step is not null")
    nth = F.row_number().over(Window.partitionBy(*place, "_step", "address", "_holds").orderBy(*order))
    ahead = Window.partitionBy(*place, "_step").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    lasting = open_to.withColumn("_nth", nth).where("not _holds or _nth = 1")
    return lasting.withColumn("_ahead", F.count(F.when(F.col("_holds"), 1)).over(ahead)).where(F.col("_ahead") < k).drop(
        "_home", "_step", "_day", "_holds", "_nth", "_ahead")


def match_sets(sets: DataFrame, candidates: DataFrame, price_floor: int = PRICE_FLOOR,
               keep_places: bool = False, best: tuple[list[Column], int] | None = None) -> DataFrame:
    """All (set, candidate) pairs: ``set_key`` plus the candidate's columns.

    ``candidates`` must carry pid, address, price, sqft and the four equality keys. A NULL
    listing value never meets a set criterion; bounds are inclusive. With ``keep_places`` the
    pairs also carry ``part`` and ``facts``, by which they are partitioned; the candidates are
    counted first, so they should be a stored table. With ``best`` too, a sort order and a number of
    addresses, pairs that cannot be among a set's first ones may be missing.
    """
    cand = candidates.where(F.col("price") >= F.lit(price_floor))
    keys = _keys()
    within = (F.col("_budget").isNull() | (F.col("price") <= F.col("_budget"))) & (
        F.col("_sqft").isNull() | (F.col("sqft") >= F.col("_sqft")))
    asked = sets
    if "day" in sets.columns:
        asked = sets.withColumn("_span", _span(F.col("day")))
        cand = cand.withColumn("_span", F.explode(F.sequence(_span(F.col("valid_from")), _span(F.col("valid_to")))))
        keys.append("_span")
        within = within & F.col("_day").between(F.col("valid_from"), F.col("valid_to"))
    # Fields of a struct compare with NULL equal to NULL, so this stays a plain equality join.
    facts = F.struct(*keys)
    dealt = _each_mask(cand, sets).withColumn("facts", facts)
    asked = asked.select(
        "set_key", facts.alias("facts"), F.col("sqft").alias("_sqft"),
        (F.col("budget") if "budget" in sets.columns else F.lit(None).cast("bigint")).alias("_budget"),
        *([F.col("day").alias("_day")] if "day" in sets.columns else []))
    if not keep_places:
        return dealt.join(asked, "facts").where(within).select("set_key", *candidates.columns)
    large = _parts(dealt, candidates)
    parts = F.lit(1)
    if large is not None:
        dealt, asked = dealt.join(large, "facts", "left"), asked.join(large, "facts", "left")
        parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("pid", "address", "price"), parts).cast("int")).drop("parts")
    asked = asked.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumnRenamed("facts", "_facts").drop("parts")
    dealt = dealt.repartition("part", "facts") if best is None else _contenders(dealt, asked, *best)
    return dealt.join(asked, (F.col("part") == F.col("_part")) & (F.col("facts") == F.col("_facts")) & within).select(
        "set_key", "part", "facts", *candidates.columns)


def match_pairs(requests: DataFrame, candidates: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Every (request, candidate) pair that matches: ``ids`` plus candidate columns.

    Pairs can outnumber both tables by far, so they stay where they are found: each request meets
    the candidates itself, and nothing is joined to the pairs.
    """
    req, _ = criteria_sets(requests, with_budget=True)
    asked = req.withColumn("set_key", F.struct(*ids)).withColumn("mask", _mask())
    return match_sets(asked, candidates, price_floor).select("set_key.*", *candidates.columns)


def first_matches_after(requests: DataFrame, versions: DataFrame, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """(request_id, pid, valid_from, address, price): homes that begin to match after a request's ``asked_day``.

    The versions of a home that share the facts a request asks for are gathered before they meet
    requests. So each pair of request and home is judged where it is found, and no pair is shuffled.
    Versions may say by ``is_new`` which of them are new; matches that began with another are then left out.
    """
    marked = ["is_new"] if "is_new" in versions.columns else []
    req, _ = criteria_sets(requests, with_budget=True)
    asked = req.withColumn("mask", _mask()).select(
        "request_id", "asked_day", "mask", F.struct(*_keys()).alias("facts"), "budget", "sqft").distinct()
    homes = _each_mask(versions.where(F.col("price") >= F.lit(price_floor)), asked).groupBy(
        F.struct(*_keys()).alias("facts"), "pid").agg(
        F.collect_list(F.struct("valid_from", "address", "price", "sqft", "valid_to", *marked)).alias("versions"))

    def matches(v: Column) -> Column:
        return ((F.col("budget").isNull() | (v["price"] <= F.col("budget"))) & (F.col("sqft").isNull() | (v["sqft"] >= F.col("sqft")))
                & (v["valid_to"].isNull() | (v["valid_to"] >= F.col("asked_day"))))

    first = F.array_min(F.filter("versions", matches))
    news = F.col("first.valid_from") > F.col("asked_day")
    if marked:
        news = news & F.col("first.is_new")
    return homes.join(asked, "facts").select("request_id", "asked_day", "pid", first.alias("first")).where(news).select(
        "request_id", "pid", "first.valid_from", "first.address", "first.price")


def top_distinct_addresses(pairs: DataFrame, order: list[Column], carry: list[str], k: int,
                           places: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per ``set_key`` the first ``k`` rows with distinct addresses by the sort ``order``.

    ``places`` names columns by which the pairs are partitioned already. An address among the
    first k of the whole ranking is also among the first k where its best row lies, so each
    place picks its own first k without a shuffle, and only those are gathered per set.
    """
    local = _first_addresses(pairs, [*places, "set_key"], order, k) if places else pairs
    return _first_addresses(local, ["set_key"], order, k).select("set_key", F.col("position").cast("int").alias("position"), *carry)


def ranked_shortlists(requests: DataFrame, candidates: DataFrame, order: list[str],
                      carry: list[str], ids: list[str] | tuple[str, ...] = ("request_id",),
                      k: int = SHORTLIST_SIZE, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Per request, up to ``k`` matching candidates with distinct addresses, ranked by ``order``.

    ``order`` names candidate columns, must start with price (ascending) and end with a
    unique candidate key; a column written ``-name`` sorts descending, ``name?`` puts NULLs
    first. Within an address the first candidate by ``order`` is kept (NULL addresses are
    one address). Output: ``ids``, ``position`` (1-based, no gaps) and the ``carry`` columns.
    """
    req, sets = criteria_sets(requests, with_budget=False)
    names = []
    for spec in order:
        key = F.col(spec.lstrip("-").rstrip("?"))
        key = key.desc_nulls_last() if spec.startswith("-") else (
            key.asc_nulls_first() if spec.endswith("?") else key.asc_nulls_last())
        names.append(key)
    pairs = match_sets(sets, candidates, price_floor, keep_places=True, best=(names, k))
    top = top_distinct_addresses(pairs, names, carry, k, ["part", "facts"])
    budget = F.col("budget")
    return (
        req.select(*ids, "set_key", "budget")
        .join(top, "set_key")
        .where(budget.isNull() | (F.col("price") <= budget))
        .select(*ids, "position", *carry)
    )


def curated_candidates(curated: DataFrame) -> DataFrame:
    return curated.select(*MATCH_COLUMNS)


def curated_shortlists(requests: DataFrame, curated: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                       k: int = SHORTLIST_SIZE, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Shortlists over curated listings, ranked by price then pid, with display columns."""
    top = ranked_shortlists(
        requests, curated_candidates(curated), ["price", "pid"],
        ["pid", "price"], ids=ids, k=k, price_floor=price_floor,
    )
    details = curated.select("pid", "address", "city", "state", "beds", "baths", "sqft", "description")
    return top.join(details, "pid").select(
        *ids, "position", "pid", "address", "city", "state", "price", "beds", "baths", "sqft",
        "description",
    )


def shortlists_as_asked(requests: DataFrame, history: DataFrame, last_day: Column, ids: list[str] | tuple[str, ...] = ("request_id",),
                        k: int = SHORTLIST_SIZE, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Each request's shortlist among the listings known on its ``day``, ranked by price then pid.

    ``history`` holds ``MATCH_COLUMNS`` of every version of the listings with ``valid_from`` and
    ``valid_to``, which is NULL for those that still hold on ``last_day`` and ever after.
    """
    versions = materialize(history.where(F.col("price") >= F.lit(price_floor)).withColumn("valid_to", F.coalesce("valid_to", last_day)))
    asked = requests.withColumn("day", F.least("day", last_day))
    return ranked_shortlists(asked, versions, ["price", "pid"], MATCH_COLUMNS, ids=ids, k=k, price_floor=price_floor)


def snapshot_candidates(snapshots: DataFrame) -> DataFrame:
    """Match columns of raw snapshots, one row per snapshot_id (copies are identical).

    Only these narrow columns are de-duplicated, so long text never crosses that shuffle.
    """
    return (snapshots.select("snapshot_id", *MATCH_COLUMNS)
            .dropDuplicates(["snapshot_id"]))


def best_snapshots(snapshots: DataFrame) -> DataFrame:
    """Of the snapshots that agree in address and criteria columns, the one that ranks first.

    The others match the same requests and can't win the address, so years of daily copies of a
    listing leave one row for each set of facts it ever had. Combined map-side.
    """
    facts = ["address", "sqft", *EQUALITY_KEYS]
    # The least struct: lowest price, then pid with NULL first, then the newest snapshot.
    rank = F.struct("price", "pid", F.bitwise_not("snapshot_id").alias("age"))
    return snapshots.groupBy(*facts).agg(F.min(rank).alias("b")).select(
        F.bitwise_not("b.age").alias("snapshot_id"), "b.pid", "b.price", *facts)


def snapshot_shortlists(requests: DataFrame, snapshots: DataFrame,
                        ids: list[str] | tuple[str, ...] = ("request_id",),
                        k: int = SHORTLIST_SIZE, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Shortlists over raw snapshots (repeated rows count once), ranked by price, pid with
    NULL first, then newer snapshot_id first. Detail columns are read back only for the
    snapshots kept."""
    order = ["price", "pid?", "-snapshot_id"]
    top = materialize(ranked_shortlists(
        requests, materialize(best_snapshots(snapshots.where(F.col("price") >= F.lit(price_floor)))),
        order, ["snapshot_id", "price"], ids=ids, k=k, price_floor=price_floor,
    ))
    kept = top.select("snapshot_id").distinct()
    details = (
        snapshots.select("snapshot_id", "pid", "address", "city", "state", "beds", "baths", "sqft",
                         "description")
        .join(kept, "snapshot_id", "left_semi")
        .dropDuplicates(["snapshot_id"])
    )
    return top.join(details, "snapshot_id").select(
        *ids, "position", "snapshot_id", "pid", "address", "city", "state", "price", "beds",
        "baths", "sqft", "description",
    )


def distinct_addresses(pairs: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Per request one pair per address: the first by price, then pid."""
    best = pairs.groupBy(*ids, "address").agg(F.min(F.struct("price", "pid")).alias("_b"))
    return best.select(*ids, "address", F.col("_b.pid").alias("pid"), F.col("_b.price").alias("price"))


def _counted_cells(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """(facts, price, area, pairs, addresses): what a set adds up to get its figures.

    A set gets the sums of the cells of its facts with a price up to its budget and at least its area. A
    listing's price is raised to the next budget asked for and its area lowered to the next one, so there
    are no more cells than budgets times areas. An address with several homes would count once in each of
    their cells; where two of them are open to the same sets, a cell takes one off again.
    """
    dealt = _each_mask(candidates, sets).withColumn("facts", F.struct(*_keys())).select("facts", "address", "price", "sqft")
    asked = sets.select(F.struct(*_keys()).alias("facts"), F.coalesce("budget", F.lit(ANY_PRICE)).alias("price"),
                        F.coalesce("sqft", F.lit(ANY_AREA)).alias("sqft"))
    large = _parts(dealt, candidates)
    parts = F.lit(1)
    if large is not None:
        dealt, asked = dealt.join(large, "facts", "left"), asked.join(large, "facts", "left")
        parts = F.coalesce("parts", F.lit(1))
    # All homes of an address are in one part.
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("address"), parts).cast("int")).withColumn("_home", F.lit(1))
    asked = asked.distinct().withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("_home", F.lit(0))
    rows = dealt.drop("parts").unionByName(asked.drop("parts"), allowMissingColumns=True).repartition("part", "facts")
    place = Window.partitionBy("part", "facts")
    upto = lambda *order: place.orderBy(*order, "_home").rowsBetween(Window.unboundedPreceding, 0)
    wish = F.col("_home") == 0
    cells = rows.withColumn("_price", F.min(F.when(wish, F.col("price"))).over(upto(F.desc("price")))).withColumn(
        "_area", F.max(F.when(wish, F.col("sqft"))).over(upto(F.coalesce("sqft", F.lit(ANY_AREA))))).where(
        "_home = 1 and _price is not null and _area is not null")
    before = Window.partitionBy("part", "facts", "address").orderBy("_price", F.desc("_area")).rowsBetween(Window.unboundedPreceding, -1)
    most = cells.withColumn("_most", F.max("_area").over(before))
    new = F.col("_most").isNull() | (F.col("_area") > F.col("_most"))
    cell = lambda area, pairs, addresses: F.struct(area.alias("area"), pairs.alias("pairs"), addresses.alias("addresses"))
    return most.select("facts", F.col("_price").alias("price"), F.explode(F.array(
        cell(F.col("_area"), F.lit(1), F.when(new, 1).otherwise(0)),
        cell(F.col("_most"), F.lit(0), F.when(new, -1).otherwise(0)))).alias("c")).where("c.area is not null").groupBy(
        "facts", "price", "c.area").agg(F.sum("c.pairs").alias("pairs"), F.sum("c.addresses").alias("addresses"))


def match_counts(requests: DataFrame, candidates: DataFrame, k: int = SHORTLIST_SIZE,
                 ids: list[str] | tuple[str, ...] = ("request_id",), price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Per request: matching pairs, distinct addresses among them, and the shortlist size.

    Counting happens per distinct criteria set; requests only look their set's figures up. Sets add
    up counts of listings, so no pair is ever made. The candidates are read more than once.
    """
    req, sets = criteria_sets(requests, with_budget=True)
    cells = materialize(_counted_cells(sets, candidates.where(F.col("price") >= F.lit(price_floor))))
    asked = sets.select("set_key", F.struct(*_keys()).alias("facts"), F.coalesce("budget", F.lit(ANY_PRICE)).alias("_budget"),
                        F.coalesce("sqft", F.lit(ANY_AREA)).alias("_sqft"))
    per_set = cells.join(asked, "facts").where("price <= _budget and area >= _sqft").groupBy("set_key").agg(
        F.sum("pairs").alias("pairs"), F.sum("addresses").alias("addresses"))
    everyone = requests.select(*ids).join(req.select(*ids, "set_key"), list(ids), "left")
    return everyone.join(per_set, "set_key", "left").select(
        *ids,
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        F.least(F.coalesce("addresses", F.lit(0)), F.lit(k)).cast("int").alias("shortlist_size"),
    )


def pair_counts(requests: DataFrame, candidates: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                price_floor: int = PRICE_FLOOR) -> DataFrame:
    """(ids, pairs) of the requests that match something: how many candidates they match."""
    req, sets = criteria_sets(requests, with_budget=True)
    per_set = match_sets(sets, candidates, price_floor).groupBy("set_key").agg(F.count("*").alias("pairs"))
    return req.select(*ids, "set_key").join(per_set, "set_key").select(*ids, "pairs")


def approx_match_counts(requests: DataFrame, candidates: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                        log_size: int = 14, price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Estimated distinct matching addresses per request, from one pass over the listings.

    Each criteria set keeps a theta sketch of its addresses, combined map-side, so the addresses
    themselves are never shuffled. A sketch is exact up to 2 ** ``log_size`` addresses; beyond
    that its standard error is 1 / sqrt(2 ** ``log_size``), 0.8 % by default. Missing addresses count as one.
    """
    req, sets = criteria_sets(requests, with_budget=True)
    # Sketches skip empty text, so every address gets a mark in front.
    address = F.coalesce(F.concat(F.lit("="), "address"), F.lit("none"))
    # Where listings lie by their facts, few tasks hold a sketch of the same set.
    per_set = match_sets(sets, candidates, price_floor, keep_places=True).groupBy("set_key").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(address, log_size)).alias("estimate"))
    everyone = requests.select(*ids).join(req.select(*ids, "set_key"), list(ids), "left")
    return everyone.join(per_set, "set_key", "left").select(
        *ids, F.coalesce("estimate", F.lit(0)).cast("bigint").alias("addresses_approx"))


def requests_without_match(requests: DataFrame, candidates: DataFrame, ids: list[str] | tuple[str, ...] = ("request_id",),
                           price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Requests with no matching pair, their criteria unchanged."""
    req, sets = criteria_sets(requests, with_budget=True)
    matched_sets = match_sets(sets, candidates, price_floor).select("set_key").distinct()
    matched = req.join(matched_sets, "set_key", "left_semi").select(*ids)
    return requests.join(matched, list(ids), "left_anti").select(*ids, *CRITERIA)


def distinct_address_matches(requests: DataFrame, candidates: DataFrame,
                             ids: list[str] | tuple[str, ...] = ("request_id",),
                             price_floor: int = PRICE_FLOOR) -> DataFrame:
    """Per request one matching candidate per address, the first by price then pid.

    The homes of an address that share the facts a request asks for are gathered before they meet
    requests, so no pair is shuffled. Of those, a home that is no larger than one before it is never the first.
    """
    req, _ = criteria_sets(requests, with_budget=True)
    asked = req.withColumn("mask", _mask()).select(F.struct(*ids).alias("ids"), "mask", F.struct(*_keys()).alias("facts"), "budget", "sqft")
    dealt = _each_mask(candidates.where(F.col("price") >= F.lit(price_floor)), asked).select(
        F.struct(*_keys()).alias("facts"), "address", "price", "pid", F.col("sqft").alias("area"))
    before = Window.partitionBy("facts", "address").orderBy("price", "pid").rowsBetween(Window.unboundedPreceding, -1)
    larger = dealt.withColumn("_nth", F.count(F.lit(1)).over(before)).withColumn("_most", F.max("area").over(before)).where(
        "_nth = 0 or area > _most or _most is null and area is not null")
    homes = larger.groupBy("facts", "address").agg(F.collect_list(F.struct("price", "pid", "area")).alias("homes"))
    fits = lambda h: ((F.col("budget").isNull() | (h["price"] <= F.col("budget"))) & (F.col("sqft").isNull() | (h["area"] >= F.col("sqft"))))
    return homes.join(asked, "facts").select("ids.*", "address", F.array_min(F.filter("homes", fits)).alias("first")).where(
        "first is not null").select(*ids, "address", "first.pid", "first.price")
