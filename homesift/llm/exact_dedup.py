"""Exact duplicates: texts equal but for white space, found by a 128-bit content hash.

Rows are grouped by the MD5 of their text without white space. The texts inside every group
are compared byte by byte (their least and greatest must coincide, which Spark combines before
the shuffle), so that a hash collision splits a group instead of losing a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents
from homesift.sources.tables import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _content(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(field(text_col), F.lit("")), WHITE_SPACE, "")


def _digests(docs: DataFrame, id_col: str, text_col: str, hash_of: Callable[[Column], Column]) -> DataFrame:
    """One narrow row per document; ``variant`` holds the text itself only where hashes collide."""
    rows = docs.select(field(id_col).alias("id"), F.char_length(field(text_col)).alias("n_chars"),
                       _content(text_col).alias("content")).withColumn("hash", hash_of(F.col("content")))
    colliding = materialize(
        rows.groupBy("hash").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
        .where("least <> greatest").select("hash", F.lit(True).alias("collides")))
    if colliding.isEmpty():
        rows = rows.withColumn("variant", F.lit(""))
    else:
        rows = rows.join(colliding, "hash", "left").withColumn(
            "variant", F.when(F.col("collides"), F.col("content")).otherwise(""))
    return materialize(rows.select("id", F.coalesce("n_chars", F.lit(0)).alias("n_chars"), "hash", "variant",
                                   F.sha2("content", 256).alias("text_sha256")))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hash_of: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the longest original stays, then the smallest id. A null text counts as
    empty; all empty texts are equal. Rows repeated in full share one answer, so both say
    ``kept``. A row without an id stays only if no row with an id has its text.
    """
    rows = _digests(docs, id_col, text_col, hash_of)
    first = F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("id").isNull().alias("nameless"), "id"))
    groups = materialize(
        rows.groupBy("hash", "variant").agg(F.count("*").alias("group_size"), first.alias("first"))
        .where("group_size > 1").select("hash", "variant", "group_size", F.col("first.id").alias("keep_id"),
                                        F.lit(True).alias("grouped")))
    return rows.join(groups, ["hash", "variant"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("grouped"), F.col("id").eqNullSafe(F.col("keep_id"))).otherwise(True).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one for each distinct text, with their own columns."""
    gone = mark_duplicates(docs, id_col, text_col).where("not kept").select(
        F.col(id_col).alias("gone_id"), F.col("text_sha256").alias("gone_digest"))
    rows = docs.select(F.struct("*").alias("row"), field(id_col).alias("id"),
                       F.sha2(_content(text_col), 256).alias("digest"))
    same = (F.col("digest") == F.col("gone_digest")) & F.col("id").eqNullSafe(F.col("gone_id"))
    return rows.join(gone, same, "left_anti").dropDuplicates(["digest"]).select("row.*")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of the documents repeat another's text, and which row of each group stays."""
    return mark_duplicates(read_documents(spark, source_dir))
