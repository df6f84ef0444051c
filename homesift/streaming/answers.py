"""Answer free-standing buyer messages as they arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.operators import replies as R
from homesift.plans.advisor import answers, message_shortlists_of, shown_listings
from homesift.sources import tables as T
from homesift.streaming.common import StreamPaths, batch_sink, read_batches, run_until_caught_up

ANSWER_SCHEMA = "request_id bigint, parse_status string, shortlist_size int, response string"


def start_answer_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                        curated: DataFrame, max_files: int | None = None):
    """Each micro-batch of new messages is parsed, matched and answered as a batch job.

    Chunks and curated listings are static inputs; the curated table should be
    materialised once before the stream starts. Output goes to the micro-batch's own folder,
    so a replayed batch replaces, never duplicates, its answers.
    """
    chunks = T.read_table(spark, source_dir, "reply_chunks")

    def answer(batch: DataFrame, _batch_id: int) -> DataFrame:
        fresh = batch.where(F.col("session_id").isNull())
        read = R.read_replies(R.assemble_replies(fresh, chunks))
        prefs = R.preferences(read, "lenient")
        return answers(prefs, message_shortlists_of(prefs, curated), strict=False)

    stream = T.read_stream(spark, source_dir, "chat_messages", max_files)
    return (
        stream.writeStream.foreachBatch(batch_sink(paths, answer))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def answers_from_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths, ANSWER_SCHEMA).drop("batch_id")


def answer_messages_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "answer-stream")
    run_until_caught_up(start_answer_stream(spark, source_dir, paths, shown_listings(spark, source_dir)))
    return answers_from_stream(spark, paths)
