"""Made-up documents for the tests, odd ones among them."""

from pyspark.sql import DataFrame, SparkSession

# Names that the operators give to results or might use on the way.
CLASHING = ["kept", "row", "id", "result", "shard", "score", "copies", "hash", "token_ids", "keep_id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text), (doc_id, text, lang) or (doc_id, text, lang, source)."""
    full = [(*r, *[None] * (4 - len(r)), None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and very long texts, repeated rows, clashing names."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (5, "$$$ 123"), (None, "no id here"),
            (6, "word " * 60_000, "en", "a"), (7, "x" * 200_000, "en", None), (8, "Ünï 🙂 code", None, "b"),
            (9, "one", "fr", "b"), (9, "another text", None, "b")]
    docs = documents(spark, rows)
    return docs.selectExpr("*", *[f"'own' as `{name}`" for name in CLASHING])
