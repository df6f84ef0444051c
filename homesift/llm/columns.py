"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.sources.tables import table_path


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) of ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, "documents"))


def field(name: str) -> Column:
    """The column of exactly this name, also where the name holds dots or other signs."""
    return F.col("`" + name.replace("`", "``") + "`")


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` bears the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def without(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """All columns of ``df`` but those that a result replaces."""
    gone = {n.lower() for n in names}
    return [field(c) for c in df.columns if c.lower() not in gone]


def with_results(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the named fields of a struct column; input columns of the same name are replaced."""
    held = spare_name(df, "result")
    kept = without(df, names)
    return df.withColumn(held, result).select(*kept, *[field(held)[n].alias(n) for n in names])
