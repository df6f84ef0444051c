"""Reduce daily listing snapshots to one current, priced row per property.

Plan shape: the only shuffle is the per-``pid`` pick of the latest priced snapshot, an
aggregate that combines map-side first (so a property with a third of all rows still
reaches the reducer as one row per map task). The schools JSON is parsed afterwards, on
the single kept row, and its aggregates are array functions on that row, so curation needs
no explode, no second aggregation and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions import schools as S
from homesift.functions.dates import snapshot_day, utc_day
from homesift.sources.tables import LISTING_COLUMNS

CURATED_COLUMNS = LISTING_COLUMNS + ["max_rating", "min_distance", "min_distance_num"]


def project_listings(df: DataFrame) -> DataFrame:
    """The 15 listing columns in their published order; other columns are dropped."""
    return df.select(*LISTING_COLUMNS)


def dedupe_snapshots(df: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``: redelivered copies are identical, so any one survives."""
    return df.dropDuplicates(["snapshot_id"])


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", snapshot_day(F.col("date")))


def priced(df: DataFrame) -> DataFrame:
    """Snapshots that carry a price, with their calendar ``day``."""
    return with_day(df.where(F.col("price").isNotNull()))


def priced_snapshots(df: DataFrame) -> DataFrame:
    """Each distinct priced snapshot once, with its day; rows without pid are kept."""
    return dedupe_snapshots(
        priced(df).select("snapshot_id", "pid", "address", "city", "state", "price", "date")
    ).select("snapshot_id", "pid", "address", "city", "state", "price",
             snapshot_day(F.col("date")).alias("day"))


def recency(day: Column, snapshot_id: Column) -> Column:
    """Sort key of a property's snapshots: latest day first, NULL day last, then higher id.

    In a struct comparison NULL sorts lowest, so the greatest key is the snapshot to keep.
    """
    return F.struct(day.alias("day"), snapshot_id.alias("snapshot_id"))


def latest_per_pid(df: DataFrame, columns: list[str], group_with: list[str] = ()) -> DataFrame:
    """For each non-null ``pid`` the row with the greatest ``recency``, as ``pid`` + columns.

    ``df`` must carry ``pid``, ``day``, ``snapshot_id`` and ``columns``. Repeated rows share a
    snapshot_id and are identical, so they cannot change the pick. ``group_with`` names
    columns that are functions of pid (such as its hash bucket) to group by as well.
    """
    carried = [c for c in columns if c != "pid" and c not in group_with]
    return (
        df.where(F.col("pid").isNotNull())
        .groupBy(*group_with, "pid")
        .agg(F.max_by(F.struct(*carried), recency(F.col("day"), F.col("snapshot_id"))).alias("kept"))
        .select(*group_with, "pid", *[F.col("kept")[c].alias(c) for c in carried])
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Each property's latest priced snapshot: pid, snapshot_id, day, price, schools text."""
    return latest_per_pid(
        priced(df).select("pid", "snapshot_id", "price", "great_schools_rating", "date", "day"),
        ["pid", "snapshot_id", "day", "price", "great_schools_rating"],
    )


def latest_listing_rows(df: DataFrame, columns: list[str] = LISTING_COLUMNS) -> DataFrame:
    """Latest priced snapshot per pid with the listing ``columns``, ``snapshot_id`` and ``day``."""
    carried = ["pid", *[c for c in columns if c != "pid"]]
    return latest_per_pid(priced(df).select("snapshot_id", *carried, "day"), [*carried, "snapshot_id", "day"])


def curate_latest(latest: DataFrame, columns: list[str] = CURATED_COLUMNS) -> DataFrame:
    """Curated rows from per-pid latest snapshots: keep those with at least one school.

    ``date`` becomes the day; ``max_rating`` counts JSON-integer ratings only;
    ``min_distance`` compares the distance text in code-point order and
    ``min_distance_num`` compares distances read as numbers.
    """
    schools = S.parse_schools(F.col("great_schools_rating"), "rating", "distance")
    figures = {"date": F.col("day"), "max_rating": S.max_rating(F.col("_schools")),
               "min_distance": S.min_distance(F.col("_schools")),
               "min_distance_num": S.min_distance_num(F.col("_schools"))}
    # The element count comes from a light scan of the text; filtering on the parsed array
    # instead would make Catalyst parse each text twice (in the filter and the projection).
    return (
        latest.where(S.has_elements(F.col("great_schools_rating")))
        .withColumn("_schools", schools)
        .select(*[figures[c].alias(c) if c in figures else F.col(c) for c in columns])
    )


def curate(listings_daily: DataFrame, columns: list[str] = CURATED_COLUMNS) -> DataFrame:
    """Curated listings: one row per pid whose latest priced snapshot lists a school.

    The latest snapshot travels as one value, of which Spark can't leave out parts by itself:
    name the ``columns`` that are needed, and only those are read and shuffled.
    """
    needed = [c for c in LISTING_COLUMNS if c in columns or c == "great_schools_rating"]
    return curate_latest(latest_listing_rows(listings_daily, needed), columns)


def explode_schools(listings_daily: DataFrame) -> DataFrame:
    """One row per school element of each property's latest priced snapshot."""
    schools = S.parse_schools(F.col("great_schools_rating"), "name", "level", "rating", "distance")
    return (
        latest_snapshot(listings_daily)
        .select("pid", F.posexplode(schools).alias("position", "school"))
        .select(
            "pid",
            F.col("position").cast("int").alias("position"),
            F.col("school.name").alias("name"),
            F.col("school.level").alias("level"),
            F.col("school.rating").alias("rating"),
            F.col("school.distance").alias("distance"),
            S.distance_number(F.col("school.distance")).alias("distance_num"),
        )
    )


def max_school_rating(curated: DataFrame) -> DataFrame:
    return curated.select("pid", "max_rating")


def min_school_distance(curated: DataFrame) -> DataFrame:
    """Text and numeric least distance, and whether they name different values."""
    both = F.col("min_distance").isNotNull() & F.col("min_distance_num").isNotNull()
    same = S.distance_number(F.col("min_distance")).eqNullSafe(F.col("min_distance_num"))
    return curated.select(
        "pid", "min_distance", "min_distance_num",
        F.when(both, ~same).alias("differs"),
    )


def curation_rejects(listings_daily: DataFrame) -> DataFrame:
    """Every property curation leaves out, with the reason, plus one row for missing pids.

    reason: 'no_pid' (the row standing for all snapshots without pid), 'no_price' (no
    snapshot has a price), 'no_schools' (latest priced snapshot has NULL or '[]' schools) or
    'bad_schools' (its schools text is not a JSON array).
    """
    counts = listings_daily.groupBy("pid").agg(
        F.count_distinct("snapshot_id").alias("snapshots")
    )
    latest = latest_snapshot(listings_daily).select(
        "pid",
        S.schools_status(
            F.col("great_schools_rating"), S.parse_schools(F.col("great_schools_rating"), "rating")
        ).alias("status"),
    )
    return (
        counts.join(latest, "pid", "left")
        .select(
            "pid",
            F.when(F.col("pid").isNull(), F.lit("no_pid"))
            .when(F.col("status").isNull(), F.lit("no_price"))
            .otherwise(F.col("status"))
            .alias("reason"),
            "snapshots",
        )
        .where(F.col("reason") != "schools")
    )


def latest_day_ties(listings_daily: DataFrame) -> DataFrame:
    """Properties whose latest priced day holds two or more distinct snapshots."""
    per_day = (
        priced(listings_daily)
        .where(F.col("pid").isNotNull() & F.col("day").isNotNull())
        .groupBy("pid", "day")
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count_distinct("price").alias("prices"),
            F.max("snapshot_id").alias("chosen_snapshot_id"),
        )
    )
    return (
        per_day.groupBy("pid")
        .agg(F.max_by(F.struct("snapshots", "prices", "chosen_snapshot_id"), F.col("day")).alias("t"),
             F.max("day").alias("day"))
        .where(F.col("t.snapshots") >= 2)
        .select("pid", "day", "t.snapshots", "t.prices", "t.chosen_snapshot_id")
    )


def town_vocabulary(curated: DataFrame) -> DataFrame:
    """Distinct (state, city) pairs of the curated listings with their listing counts."""
    return curated.groupBy("state", "city").agg(F.count(F.lit(1)).alias("listings"))


def price_changes(listings_daily: DataFrame) -> DataFrame:
    """Each priced day on which a property's price differs from its previous priced day's.

    A day's price is that of its greatest snapshot_id (the snapshot curation would keep that
    day). One aggregate per (pid, day) combined map-side, then a ``lag`` over each
    property's days: the window holds at most one row per calendar day of a property.
    """
    daily = (
        priced(listings_daily)
        .where(F.col("pid").isNotNull() & F.col("day").isNotNull())
        .groupBy("pid", "day")
        .agg(F.max_by("price", "snapshot_id").alias("price"))
    )
    w = Window.partitionBy("pid").orderBy("day")
    return (
        daily.withColumn("previous_day", F.lag("day").over(w))
        .withColumn("previous_price", F.lag("price").over(w))
        .where(F.col("previous_day").isNotNull() & (F.col("price") != F.col("previous_price")))
        .select("pid", "day", "previous_day", "previous_price", "price",
                (F.col("price") - F.col("previous_price")).alias("change"))
    )


def active_listings(curated: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Curated listings that no notice withdrew on or after the UTC day of their snapshot.

    A home listed again on a later day stays. Where a listing has no day, any notice counts.
    """
    last = withdrawals.where(F.col("pid").isNotNull()).groupBy("pid").agg(
        F.max(utc_day(F.col("withdrawn_at"))).alias("_withdrawn"))
    on_market = F.col("_withdrawn").isNull() | F.coalesce(F.col("_withdrawn") < F.col("date"), F.lit(False))
    return curated.join(last, "pid", "left").where(on_market).select(*curated.columns)
