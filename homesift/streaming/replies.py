"""Assemble chunked model replies while the chunks arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.sources import tables as T
from homesift.streaming.common import StreamPaths, batch_sink, read_batches, run_until_caught_up

PIECES_SCHEMA = "request_id bigint, pieces array<struct<chunk_no:int,content:string>>"


def start_chunk_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                       max_files: int | None = None):
    """Keep each waiting message's distinct pieces in streaming state, emitting updates.

    Only chunks of messages whose reply is missing are kept (a stream-static semi-join);
    the state per message is the set of its (chunk_no, content) pieces, so a redelivered
    chunk counts once. Every micro-batch writes the updated sets to its own output folder.
    """
    waiting = T.read_table(spark, source_dir, "chat_messages").where(
        F.col("reply").isNull()).select("request_id")
    chunks = T.read_stream(spark, source_dir, "reply_chunks", max_files)
    pieces = (
        chunks.join(waiting, "request_id", "left_semi")
        .groupBy("request_id")
        .agg(F.collect_set(F.struct("chunk_no", "content")).alias("pieces"))
    )
    return (
        pieces.writeStream.outputMode("update")
        .foreachBatch(batch_sink(paths, lambda batch, _id: batch))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def assembled_from_stream(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """The replies as assembled so far: each message's newest piece set, joined in order."""
    latest = (
        read_batches(spark, paths, PIECES_SCHEMA)
        .withColumn("_n", F.row_number().over(
            Window.partitionBy("request_id").orderBy(F.col("batch_id").desc())))
        .where("_n = 1")
        .select("request_id", F.array_join(F.transform(F.array_sort("pieces"), lambda p: p["content"]),
                                           "").alias("chunk_text"))
    )
    messages = T.read_table(spark, source_dir, "chat_messages")
    return messages.select("request_id", "reply").join(latest, "request_id", "left").select(
        "request_id",
        F.coalesce("reply", "chunk_text").alias("reply_text"),
        F.when(F.col("reply").isNotNull(), F.lit("whole"))
        .when(F.col("chunk_text").isNotNull(), F.lit("chunks"))
        .otherwise(F.lit("missing")).alias("source"),
    )


def assemble_replies_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "reply-stream")
    run_until_caught_up(start_chunk_stream(spark, source_dir, paths))
    return assembled_from_stream(spark, source_dir, paths)
