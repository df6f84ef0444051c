"""Maintain the curated listings while raw snapshots arrive as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from homesift.operators.curated_store import CuratedStore
from homesift.sources import tables as T
from homesift.streaming.common import StreamPaths, run_until_caught_up


def start_curation_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True):
    """Upsert every micro-batch of ``listings_daily`` into the curated store by pid.

    The merge keeps the greatest (day, snapshot_id) per pid, so redelivered rows count once
    and a late, older snapshot never displaces a newer one, whatever the micro-batch split.
    A micro-batch replayed after a restart is merged again, which changes nothing, so the store
    never has to tell the batches of one checkpoint from those of another.
    """
    store = CuratedStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"micro-batch={batch_id},merge={uuid.uuid4().hex}")

    stream = T.read_stream(spark, source_dir, "listings_daily", max_files)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store


def curate_listings_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the snapshots as a stream until caught up; return the curated table."""
    paths = StreamPaths.fresh(spark, "curation-stream")
    query, store = start_curation_stream(spark, source_dir, paths.output, paths.checkpoint)
    run_until_caught_up(query)
    return store.curated()
