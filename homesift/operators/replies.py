"""Model replies: reassemble chunked replies, strip them, cut out the JSON, read criteria.

Every step is a per-message column expression except reassembly, a single aggregation per
message, and the strict JSON reading, an Arrow-batched pandas UDF (see
``homesift.functions.criteria``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.criteria import criteria_from_json
from homesift.functions.prompts import SYSTEM_MESSAGE, extraction_prompt
from homesift.functions.text import json_lenient, json_strict, strip_space
from homesift.sources.tables import ship_package

STATUS_REJECTED = ("no_object", "invalid_json", "invalid_value")


def build_prompts(messages: DataFrame) -> DataFrame:
    """The system message and the extraction prompt of every message."""
    return messages.select(
        "request_id",
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        extraction_prompt(F.col("utterance")).alias("prompt"),
    )


def chunk_texts(chunks: DataFrame) -> DataFrame:
    """Chunked replies joined in ``chunk_no`` order; a redelivered chunk counts once.

    One aggregation per message: the pieces are gathered, duplicates removed (copies are
    identical), sorted by chunk number and concatenated without separator.
    """
    return chunks.groupBy("request_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.array_distinct(F.collect_list(F.struct("chunk_no", "content")))),
                lambda c: c["content"],
            ),
            "",
        ).alias("chunk_text")
    )


def assemble_replies(messages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each message's whole reply: the stored reply, else its chunks, else NULL ('missing')."""
    waiting = messages.where(F.col("reply").isNull()).select("request_id")
    pieces = chunk_texts(chunks.join(waiting, "request_id", "left_semi"))
    return messages.select("request_id", "reply").join(pieces, "request_id", "left").select(
        "request_id",
        F.coalesce("reply", "chunk_text").alias("reply_text"),
        F.when(F.col("reply").isNotNull(), F.lit("whole"))
        .when(F.col("chunk_text").isNotNull(), F.lit("chunks"))
        .otherwise(F.lit("missing"))
        .alias("source"),
    )


def chunk_integrity(chunks: DataFrame) -> DataFrame:
    """Per message with chunks: distinct pieces, repeats, highest number, gaps and order.

    ``out_of_order`` is true when a piece arrived later than some piece with a higher number:
    a running maximum of arrival over lower-numbered pieces, then one aggregate.
    """
    lower = (Window.partitionBy("request_id").orderBy("chunk_no")
             .rangeBetween(Window.unboundedPreceding, -1))
    flagged = chunks.withColumn(
        "_late", F.col("received_at") < F.max("received_at").over(lower)
    )
    agg = flagged.groupBy("request_id").agg(
        F.count_distinct("chunk_no").alias("chunks"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("chunk_no").alias("max_chunk_no"),
        F.min("chunk_no").alias("_min"),
        F.max(F.coalesce("_late", F.lit(False))).alias("out_of_order"),
    )
    return agg.select(
        "request_id",
        F.col("chunks").cast("int").alias("chunks"),
        (F.col("_rows") - F.col("chunks")).cast("int").alias("repeats"),
        "max_chunk_no",
        ((F.col("_min") == 0) & (F.col("chunks") == F.col("max_chunk_no") + 1)).alias("gap_free"),
        "out_of_order",
    )


def strip_replies(assembled: DataFrame) -> DataFrame:
    return assembled.select("request_id", strip_space(F.col("reply_text")).alias("stripped"))


def extract_json(stripped: DataFrame, mode: str = "lenient") -> DataFrame:
    """``json_text`` and ``found`` by the strict or the lenient reply rule."""
    cut = json_strict if mode == "strict" else json_lenient
    return stripped.select("request_id", cut(F.col("stripped")).alias("json_text")).withColumn(
        "found", F.col("json_text").isNotNull()
    )


def read_replies(assembled: DataFrame) -> DataFrame:
    """Both reading rules at once, with the JSON read a single time per message.

    When the strict rule finds JSON text, the reply starts with '{' and ends with '}', so the
    lenient cut is the same text; the strict result is therefore the lenient one wherever
    the strict rule found text.
    """
    ship_package(assembled.sparkSession)
    stripped = strip_space(F.col("reply_text"))
    return (
        assembled.select(
            "request_id", "reply_text",
            json_lenient(stripped).alias("json_lenient"),
            json_strict(stripped).isNotNull().alias("strict_found"),
        )
        .withColumn("criteria", criteria_from_json(F.col("json_lenient")))
    )


_CRITERIA_COLUMNS = ("budget", "state", "city", "beds", "baths", "sqft")


def _status(mode: str):
    found = F.col("json_lenient").isNotNull()
    if mode == "strict":
        found = found & F.col("strict_found")
    return (
        F.when(F.col("reply_text").isNull(), F.lit("no_reply"))
        .when(~found, F.lit("no_object"))
        .otherwise(F.col("criteria.status"))
    )


def preferences(read: DataFrame, mode: str = "lenient") -> DataFrame:
    """Typed criteria, ``present_keys`` and ``parse_status`` under one reading rule."""
    status = _status(mode)
    ok = status == F.lit("ok")
    return read.select(
        "request_id",
        *[F.when(ok, F.col(f"criteria.{c}")).alias(c) for c in _CRITERIA_COLUMNS],
        F.when(ok, F.col("criteria.present_keys")).otherwise(F.array().cast("array<string>"))
        .alias("present_keys"),
        status.alias("parse_status"),
    )


def parse_preferences(messages: DataFrame, chunks: DataFrame, mode: str = "lenient") -> DataFrame:
    return preferences(read_replies(assemble_replies(messages, chunks)), mode)


def rejected_replies(read: DataFrame) -> DataFrame:
    """Replies that cannot be read as criteria under the lenient rule, with reason and text."""
    return (
        read.select("request_id", _status("lenient").alias("reason"), "reply_text")
        .where(F.col("reason").isin(*STATUS_REJECTED))
    )


def parse_status_summary(read: DataFrame) -> DataFrame:
    """Messages per (mode, parse_status) under both reading rules, from one pass."""
    return (
        read.select(F.explode(F.array(
            F.struct(F.lit("strict").alias("mode"), _status("strict").alias("parse_status")),
            F.struct(F.lit("lenient").alias("mode"), _status("lenient").alias("parse_status")),
        )).alias("m"))
        .groupBy("m.mode", "m.parse_status")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def criteria_for_matching(prefs: DataFrame, apply_present_nulls: bool = False) -> DataFrame:
    """Criteria rows ready for matching: ``blocked`` rows match nothing.

    'invalid_value' matches nothing. Under ``apply_present_nulls`` (the strict advisor) a key
    present with a NULL value is applied, and a comparison with NULL is never true, so the
    request matches nothing; a city of 'null' text is still skipped. Unreadable replies carry
    no criteria and match every listing above the price floor.
    """
    blocked = F.col("parse_status") == F.lit("invalid_value")
    if apply_present_nulls:
        for c in _CRITERIA_COLUMNS:
            blocked = blocked | (F.array_contains(F.col("present_keys"), c) & F.col(c).isNull())
    return prefs.withColumn("blocked", blocked)
