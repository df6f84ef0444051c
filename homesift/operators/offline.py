"""Read search criteria straight from buyers' words, without a chat model.

For offline runs and cost control. Numbers and states are regular-expression extractions
on the JVM. Towns come from a dictionary, the distinct towns of the curated listings: each
utterance is cut into word n-grams, which meet the towns in a hash join, and every candidate is
then confirmed as a whole-word phrase on the case-folded text. The dictionary is counted: up to
``MOST_SENT`` towns are sent to every task. Whatever grows with the messages meets in merge joins.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from homesift.functions.states import STATE_CODES
from homesift.sources.tables import materialize, ship_package

MOST_SENT = 100_000  # towns
_WORD_CHAR = r"[\p{L}\p{N}]"
_NON_WORD_RUN = r"[^\p{L}\p{N}]+"


@F.pandas_udf(StringType())
def casefold(texts: pd.Series) -> pd.Series:
    """Full Unicode case folding, with every run of white space made one space."""
    return texts.map(lambda t: None if t is None else re.sub(r"\s+", " ", t.casefold()))


def towns(curated: DataFrame) -> DataFrame:
    """Distinct non-null towns of the curated listings, trimmed of outer spaces."""
    town = F.trim(F.col("city"))
    return curated.where(F.col("city").isNotNull()).select(town.alias("city")).distinct()


def _words(folded: Column) -> Column:
    return F.filter(F.split(folded, _NON_WORD_RUN), lambda w: w != "")


def detect_cities(messages: DataFrame, town_table: DataFrame) -> DataFrame:
    """(request_id, city) for every known town the utterance names as a whole-word phrase.

    Word sequences are looked up in the lengths that the known towns have. The text itself
    stays out of the lookup and is joined to its few hits, to confirm their exact spelling.
    """
    ship_package(messages.sparkSession)
    dictionary = materialize(
        town_table.withColumn("folded", casefold(F.col("city")))
        .withColumn("gram", F.array_join(_words(F.col("folded")), " "))
        .withColumn("n", F.size(_words(F.col("folded"))))
        .where(F.col("n") > 0)
    )
    counts = dict(dictionary.groupBy("n").count().collect())  # a handful of small numbers
    lengths = sorted(counts)
    words = messages.select("request_id", casefold(F.col("utterance")).alias("text")).withColumn(
        "w", _words(F.col("text")))
    def starts(n):
        return F.when(F.size("w") >= n, F.sequence(F.lit(1), F.size("w") - n + 1)).otherwise(
            F.array().cast("array<int>"))
    def gram_at(n):
        return lambda i: F.array_join(F.slice("w", i, n), " ")
    grams = [F.transform(starts(n), gram_at(n)) for n in lengths] or [F.array().cast("array<string>")]
    candidates = words.select("request_id", F.explode(F.array_distinct(F.flatten(F.array(*grams)))).alias("gram"))
    # Whole-word phrase: no letter or digit directly before or after the folded town.
    pattern = F.concat(F.lit(f"(?<!{_WORD_CHAR})\\Q"), F.col("folded"), F.lit(f"\\E(?!{_WORD_CHAR})"))
    known = dictionary.select("gram", "city", "folded").hint("broadcast" if sum(counts.values()) <= MOST_SENT else "merge")
    return (
        candidates.join(known, "gram").drop("gram")
        .join(words.select("request_id", "text").hint("merge"), "request_id")
        .where(F.rlike(F.col("text"), pattern))
        .select("request_id", "city")
        .distinct()
    )


_AMOUNT = r"([0-9][0-9,]*(?:\.[0-9]+)?)"
# An amount is no budget when it counts rooms or area.
_NO_UNIT = r"(?![0-9,.]*\s*-?\s*(?:sq|bed|bath|bd\b|br\b|ba\b))"
BUDGET_PATTERN = (
    r"(?i)\b(?:under|below|at\s+most|max(?:imum)?\s+budget(?:\s+of)?|budget(?:\s+of|\s+is)?|"
    r"up\s+to|no\s+more\s+than|less\s+than)\s*\$?\s*" + _AMOUNT + _NO_UNIT + r"\s*(k\b)?"
)
BEDS_PATTERN = r"(?i)\b([0-9]+)\s*-?\s*(?:bedrooms?|beds?|bd|br)\b"
BATHS_PATTERN = r"(?i)\b([0-9]+(?:\.[0-9]+)?)\s*-?\s*(?:bathrooms?|baths?|ba)\b"
SQFT_PATTERN = r"(?i)\b([0-9][0-9,]*)\s*(?:sq\.?\s*ft\.?|sqft|square\s+feet)(?![\p{L}\p{N}])"
_WORDS = r"(?:IN|HI|ME|OR|OK)"
_PLAIN_CODES = "|".join(sorted(set(STATE_CODES.values()) - {"IN", "HI", "ME", "OR", "OK"}))
# A code that is also a word counts after a comma, or before a postal code, a stop or the end.
CODE_PATTERN = rf"\b({_PLAIN_CODES}|(?<=,\s{{0,3}}){_WORDS}|{_WORDS}(?=\s*(?:[.,;!?]|[0-9]{{5}}|$)))\b"
# In text written all in capitals, only the other codes are read.
SHOUTED_CODE_PATTERN = rf"\b({_PLAIN_CODES})\b"
NAME_PATTERN = r"(?i)\b(" + "|".join(
    n.lower().replace(" ", r"\s+") for n in sorted(STATE_CODES, key=len, reverse=True)) + r")\b"


def _number(text: Column, pattern: str) -> Column:
    raw = F.regexp_extract(text, pattern, 1)
    return F.when(raw != "", F.regexp_replace(raw, ",", "").try_cast("double"))


def _budget(text: Column) -> Column:
    amount = _number(text, BUDGET_PATTERN)
    thousands = F.regexp_extract(text, BUDGET_PATTERN, 2) != ""
    # Amounts are not negative, so truncation is the floor; out-of-range text gives NULL.
    return F.when(thousands, amount * 1000).otherwise(amount).try_cast("bigint")


def _state(text: Column) -> Column:
    names = F.create_map(*[x for n, c in STATE_CODES.items() for x in (F.lit(n.lower()), F.lit(c))])
    name = F.try_element_at(names, F.regexp_replace(F.lower(F.regexp_extract(text, NAME_PATTERN, 1)), r"\s+", " "))
    # In text written all in capitals, codes that are also common words are not read.
    shouting = F.upper(text) == text
    code = F.regexp_extract(text, CODE_PATTERN, 1)
    shouted_code = F.regexp_extract(text, SHOUTED_CODE_PATTERN, 1)
    code = F.when(shouting, shouted_code).otherwise(code)
    return F.coalesce(name, F.when(code != "", code))


def extract_offline(messages: DataFrame, town_table: DataFrame) -> DataFrame:
    """Six typed criteria per message from its words alone; NULL when not stated.

    Where several known towns are named, a town written with the same case wins, then the
    longer name, then a capitalised spelling.
    """
    utt = F.col("utterance")
    numbers = messages.select(
        "request_id", "utterance",
        _budget(utt).alias("budget"),
        _state(utt).alias("state"),
        _number(utt, BEDS_PATTERN).try_cast("int").alias("beds"),
        _number(utt, BATHS_PATTERN).alias("baths"),
        _number(utt, SQFT_PATTERN).try_cast("int").alias("sqft"),
    )
    named = detect_cities(messages, town_table).join(
        messages.select("request_id", "utterance").hint("merge"), "request_id")
    best_town = named.groupBy("request_id").agg(F.max_by(
        "city",
        F.struct((F.instr(F.col("utterance"), F.col("city")) > 0).alias("same_case"),
                 F.length("city").alias("length"),
                 (F.col("city") != F.lower("city")).alias("capitalised"), F.col("city")),
    ).alias("city"))
    return numbers.join(best_town.hint("merge"), "request_id", "left").select(
        "request_id", "budget", "state", "city", "beds", "baths", "sqft")
