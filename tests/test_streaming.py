"""Streaming jobs equal their batch versions whatever the micro-batch split, across a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from homesift.plans import curation
from tests.support import TABLES, data_dir, diff, spark_rows


def split_tables(spark, src, streamed, parts=6, change=lambda df: df):
    """Copy the tables to a new folder; ``streamed`` is cut into shuffled part-file folders.

    Returns (folder, list of (final part folder, staged files)) so a test can add the second
    half of the files later, as if they arrived after a restart.
    """
    out = tempfile.mkdtemp(prefix="stream-src-")
    for t in TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == streamed:
            change(df).orderBy(F.rand(7)).repartition(parts).write.parquet(f"{out}/_all_{t}")
        else:
            df.coalesce(1).write.parquet(f"{out}/{t}.parquet")
    import glob
    import os
    import shutil
    files = sorted(glob.glob(f"{out}/_all_{streamed}/part-*.parquet"))
    target = f"{out}/{streamed}.parquet"
    os.makedirs(target)

    def deliver(some):
        for f in some:
            shutil.copy(f, target)
    return out, files, deliver


def test_incremental_store_skips_merged_batches_and_equals_curation(spark):
    from homesift.operators.curated_store import CuratedStore
    src = data_dir("odd")
    raw = curation.listings(spark, src)
    root = tempfile.mkdtemp(prefix="store-")
    half = curation.curate_incrementally(spark, raw.where("ingested_at < '2025-09-01'"), root,
                                         days_per_merge=45)
    assert spark_rows(half) == spark_rows(curation.curate_listings_as_of(spark, src, "2025-08-31"))
    # A restart over the whole input resumes after the days already recorded.
    full = curation.curate_incrementally(spark, raw, root, days_per_merge=60)
    assert spark_rows(full) == spark_rows(curation.curated_rows(spark, src))
    store = CuratedStore(spark, root)
    before = spark_rows(store.curated())
    # A day is recorded with the number of rows that it had.
    rows = raw.where(curation.ingest_day() == "2025-03-01").count()
    assert store.merge(raw.limit(50), f"day=2025-03-01,rows={rows}") is False
    assert spark_rows(store.curated()) == before


def test_stopped_merge_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    from homesift.operators.curated_store import CuratedStore
    raw = curation.listings(spark, data_dir("odd"))
    store = CuratedStore(spark, str(tmp_path / "store"), buckets=3)
    assert store.curated().count() == 0
    early = raw.where("ingested_at < '2025-09-01'")
    assert store.merge(early, "early")
    before = spark_rows(store.curated())

    def stop(live):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(store, "_publish", stop)
        store.merge(raw, "all")
    # A store opened anew keeps its number of buckets, whatever is asked for.
    again = CuratedStore(spark, str(tmp_path / "store"), buckets=5)
    assert again.buckets == 3 and not again.is_merged("all") and spark_rows(again.curated()) == before
    assert again.merge(raw, "all") and again.merge(early, "late copy") and again.merge(early, "later copy")
    assert spark_rows(again.curated()) == spark_rows(curation.curated_rows(spark, data_dir("odd")))
