"""Curation jobs: read the raw snapshots, stage them, curate, publish, report.

Each job takes a Spark session and the folder holding the ``<table>.parquet`` files and
returns a DataFrame. Jobs that write tables put them under the session's shared workspace
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.functions.dates import utc_day
from homesift.operators import curation as C
from homesift.operators import history as H
from homesift.operators import periods as D
from homesift.operators import prices as P
from homesift.sources import tables as T


@dataclass(frozen=True)
class CatalogNames:
    """Where the raw snapshots are read from and where staged and curated tables go."""

    source_catalog: str = "spark_catalog"
    source_schema: str = "listing_feed"
    source_table: str = "listings_daily"
    target_catalog: str = "spark_catalog"
    target_schema: str = "listings"
    staging_table: str = "listings_daily_staged"
    curated_table: str = "listings_curated"
    rejects_table: str = "listings_curation_rejects"


DEFAULT_NAMES = CatalogNames()
# A whole year, a spring and a month.
PRICE_RANGES = (("2025-01-01", "2025-12-31"), ("2025-03-15", "2025-06-14"), ("2026-06-01", "2026-06-30"))


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.read_table(spark, source_dir, "listings_daily")


def curated_rows(spark: SparkSession, source_dir: str, columns: list[str] = C.CURATED_COLUMNS) -> DataFrame:
    """The curated listings as a lazy DataFrame, without writing any table."""
    return C.curate(listings(spark, source_dir), columns)


def register_source(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES) -> str:
    return T.register_external_table(
        spark, names.source_catalog, names.source_schema, names.source_table,
        T.table_path(source_dir, "listings_daily"))


def read_source(spark: SparkSession, names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    """The raw table by its three-part name; an unknown name fails instead of giving rows."""
    raw = spark.table(T.qualified(names.source_catalog, names.source_schema, names.source_table))
    return T.conform(raw, T.LISTINGS_DAILY)


def project_listings(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    register_source(spark, source_dir, names)
    return C.project_listings(read_source(spark, names))


def stage_listings(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    """Copy the whole raw table, copies included, to the staging table, replacing it."""
    register_source(spark, source_dir, names)
    staged = T.replace_table(read_source(spark, names), names.target_catalog, names.target_schema,
                             names.staging_table)
    return spark.table(staged)


def curate_and_publish(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    """Stage the raw table, curate the staged copy and publish it, replacing the target."""
    staged = stage_listings(spark, source_dir, names)
    published = T.replace_table(C.curate(staged), names.target_catalog, names.target_schema,
                                names.curated_table)
    return spark.table(published)


def curate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate_and_publish(spark, source_dir)


def publish_curated(spark: SparkSession, source_dir: str, target_table: str = "listings_published",
                    names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    """Publish the curated rows to ``target_table``; run twice, it still holds them once."""
    for _ in range(2):
        name = T.replace_table(curated_rows(spark, source_dir), names.target_catalog,
                               names.target_schema, target_table)
    return spark.table(name)


def curation_rejects(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES) -> DataFrame:
    """Write the quarantine table of left-out properties beside the curated table."""
    name = T.replace_table(C.curation_rejects(listings(spark, source_dir)), names.target_catalog,
                           names.target_schema, names.rejects_table)
    return spark.table(name)


def priced_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.priced_snapshots(listings(spark, source_dir))


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.latest_snapshot(listings(spark, source_dir))


def latest_day_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.latest_day_ties(listings(spark, source_dir))


def dedupe_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.dedupe_snapshots(listings(spark, source_dir))


def explode_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.explode_schools(listings(spark, source_dir))


def max_school_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.max_school_rating(curated_rows(spark, source_dir, ["pid", "max_rating"]))


def min_school_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.min_school_distance(curated_rows(spark, source_dir, ["pid", "min_distance", "min_distance_num"]))


def town_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.town_vocabulary(curated_rows(spark, source_dir, ["state", "city"]))


def _midnight(day: dt.date):
    return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def ingested_before(day: dt.date):
    """Rows ingested before ``day`` + 1 at 00:00 UTC, independent of the session time zone."""
    return F.col("ingested_at") < _midnight(day + dt.timedelta(days=1))


def ingested_between(first: dt.date, last: dt.date):
    """Rows ingested on the days from ``first`` to ``last`` in UTC; the scan skips files and row groups of others."""
    return (F.col("ingested_at") >= _midnight(first)) & ingested_before(last)


def curate_listings_as_of(spark: SparkSession, source_dir: str, day: str | dt.date = "2026-03-31") -> DataFrame:
    """Curated listings as known at the end of ``day`` (UTC): later-ingested rows are ignored."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return C.curate(listings(spark, source_dir).where(ingested_before(day)))


def ingest_day():
    """UTC calendar day on which a snapshot was ingested."""
    return utc_day(F.col("ingested_at"))


def curate_incrementally(spark: SparkSession, raw: DataFrame, root: str, buckets: int = 32,
                         days_per_merge: int = 1) -> DataFrame:
    """Merge ``raw`` into the store at ``root`` one UTC ingestion day at a time, in order.

    Each day is a batch recorded in the store's ledger, so a rerun after a failure resumes
    where it stopped and a day merged twice changes nothing. A catch-up run over a long
    history may merge up to ``days_per_merge`` consecutive pending days in one pass, which
    leaves the same table as merging them one by one. Returns the curated table.
    """
    from homesift.operators.curated_store import CuratedStore

    store = CuratedStore(spark, root, buckets)
    dated = raw.withColumn("_batch", F.concat(F.lit("day="), ingest_day().cast("string")))
    # A day is done with the rows it had; when more of it arrives, it is merged again.
    found = raw.groupBy(ingest_day().alias("day")).count().orderBy("day").collect()
    batches = {r["day"]: f"day={r['day']}" for r in found}
    counts = {batches[r["day"]]: f"{batches[r['day']]},rows={r['count']}" for r in found}
    days = list(batches)
    for start in range(0, len(days), days_per_merge):
        part = days[start:start + days_per_merge]
        store.merge_many(dated.where(ingested_between(part[0], part[-1])), "_batch", [batches[d] for d in part], counts)
    return store.curated()


def curate_listings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated listings built by upserting daily batches instead of one pass over all history.

    Replaying the whole history here merges pending days a month at a time.
    """
    root = T.fresh_dir(spark, "curated-store")
    return curate_incrementally(spark, listings(spark, source_dir), root, days_per_merge=31)


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price moves between consecutive priced days of every property (price-drop alerts)."""
    return C.price_changes(listings(spark, source_dir))


def curated_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each curated listing with the days on which it was valid."""
    return H.curated_history(listings(spark, source_dir))


def active_listings(spark: SparkSession, source_dir: str, names: CatalogNames = DEFAULT_NAMES,
                    target_table: str = "listings_active") -> DataFrame:
    """Publish the curated listings without the homes that were withdrawn from the market."""
    active = C.active_listings(curated_rows(spark, source_dir), T.read_table(spark, source_dir, "withdrawals"))
    return spark.table(T.replace_table(active, names.target_catalog, names.target_schema, target_table))


def link_relisted_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The home behind each property id: ids that were listed at the same place are one home."""
    return H.link_homes(listings(spark, source_dir))


def town_price_ranges(spark: SparkSession, source_dir: str, ranges: tuple[tuple[str, str], ...] = PRICE_RANGES,
                      names: CatalogNames = DEFAULT_NAMES, table: str = "daily_price_summaries") -> DataFrame:
    """Typical asking prices of each town in ranges of days, from daily summaries stored as a table."""
    stored = T.replace_table(P.daily_price_summaries(listings(spark, source_dir)), names.target_catalog, names.target_schema, table)
    return P.town_price_ranges(spark.table(stored), [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in ranges])


def price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """House price index per state and month from homes priced repeatedly."""
    T.ship_package(spark)
    return P.price_index(priced_snapshots(spark, source_dir))


def days_on_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast homes leave the market in each state."""
    return D.days_on_market(D.listing_periods(listings(spark, source_dir), T.read_table(spark, source_dir, "withdrawals")))


def quarantine_mistyped_prices(listings_daily: DataFrame, names: CatalogNames = DEFAULT_NAMES,
                               table: str = "mistyped_prices") -> DataFrame:
    """Snapshots whose price was typed with a digit too many or too few, written as a table."""
    found = T.replace_table(P.mistyped_prices(listings_daily), names.target_catalog, names.target_schema, table)
    return listings_daily.sparkSession.table(found)
