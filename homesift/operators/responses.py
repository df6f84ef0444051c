"""Turn shortlists into the advisor's text: summary lines, text blocks, detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.functions.formatting import listing_details, listing_line, search_response

DETAIL_FIELDS = ("address", "city", "state", "price", "beds", "baths", "sqft", "description")


def line_of(df: DataFrame):
    return listing_line(F.col("address"), F.col("city"), F.col("state"), F.col("price"),
                        F.col("beds"), F.col("baths"), F.col("sqft"))


def details_of(df: DataFrame):
    return listing_details(F.col("address"), F.col("city"), F.col("state"), F.col("price"),
                           F.col("beds"), F.col("baths"), F.col("sqft"), F.col("description"))


def format_listing_lines(shortlists: DataFrame, ids=("request_id",)) -> DataFrame:
    return shortlists.select(*ids, "position", line_of(shortlists).alias("line"))


def format_listing_details(curated: DataFrame) -> DataFrame:
    return curated.select("pid", details_of(curated).alias("details"))


def shortlist_text(shortlists: DataFrame, ids=("request_id",)) -> DataFrame:
    """Per key with a shortlist: number of lines and the lines joined by newlines in order.

    Each group holds at most k rows, so gathering it into one row is bounded.
    """
    return (
        shortlists.select(*ids, F.struct("position", line_of(shortlists).alias("line")).alias("l"))
        .groupBy(*ids)
        .agg(F.array_sort(F.collect_list("l")).alias("ls"))
        .select(*ids, F.size("ls").cast("int").alias("lines"),
                F.array_join(F.transform("ls", lambda x: x["line"]), "\n").alias("text"))
    )


def shortlist_text_for_all(keys: DataFrame, shortlists: DataFrame, ids=("request_id",),
                           keep=()) -> DataFrame:
    """``shortlist_text`` for every key of ``keys``: no lines and '' when it has no shortlist.

    ``keep`` names further columns of ``keys`` to carry along.
    """
    return keys.select(*ids, *keep).join(shortlist_text(shortlists, ids), list(ids), "left").select(
        *ids, *keep,
        F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def shortlist_details(shortlists: DataFrame, ids=("request_id",)) -> DataFrame:
    """Each shortlist as an ordered array of detail records, one per address."""
    return (
        shortlists.select(*ids, F.struct("position", *DETAIL_FIELDS).alias("d"))
        .groupBy(*ids)
        .agg(F.array_sort(F.collect_list("d")).alias("ds"))
        .select(*ids, F.transform("ds", lambda d: F.struct(*[d[c].alias(c) for c in DETAIL_FIELDS]))
                .alias("details"))
    )


def compose_responses(texts: DataFrame, ids=("request_id",), invite: bool = True,
                      keep=()) -> DataFrame:
    """The answer to each search from its shortlist text (see ``shortlist_text_for_all``)."""
    return texts.select(
        *ids, *keep,
        (F.col("lines") > 0).alias("found"),
        search_response(F.col("lines"), F.col("text"), invite=invite).alias("response"),
    )
