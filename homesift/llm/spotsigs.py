"""Document fingerprints by SpotSigs: the content words that follow common words.

Common words ("the", "of", ...) occur all over running prose but seldom in menus, tables or
lists. Each one, and the start of the text, anchors a chain of the next content words; the set
of hashed chains is the fingerprint. Where no common word is near, as in lists and in languages
with others, content words picked by their hash are anchors too, so every word of any text is in
some chain. Small edits leave most chains alone, so the likeness of two fingerprints (their
Jaccard coefficient) tells near copies from unrelated texts.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import field
from homesift.operators.components import connected
from homesift.sources.tables import materialize, ship_package

# Common words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im in ist mit und von zu
au aux dans de des du en est et la le les par pour que qui sur un une
con de del el en es la las los no para por que se un una y
""".split())
CHAIN = 2  # content words that follow the anchor in a signature
_WORD = re.compile(r"\w+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _picked(content: np.ndarray) -> np.ndarray:
    """Which content words can be anchors: the least of any ``CHAIN`` + 1 in a row.

    So no more than ``CHAIN`` words lie between two of them, and those are in the first one's chain.
    """
    width = min(CHAIN + 1, len(content))
    picked = np.zeros(len(content), bool)
    if width:
        rows = [slice(k, len(content) - width + 1 + k) for k in range(width)]
        least = np.minimum.reduce([content[r] for r in rows])
        for r in rows:
            picked[r] |= content[r] == least
    return picked


def signatures(text: str) -> np.ndarray:
    """The hashed chains of a text, distinct and ascending; 64 bits each.

    A text without any word counts as a single one; an empty text has no chain.
    """
    words = _WORD.findall(text.lower()) or [text] * bool(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    anchors = np.fromiter(map(ANCHORS.__contains__, words), bool, len(words))
    content = hashes[~anchors]
    passed = np.cumsum(~anchors)
    # Content words in no chain so far; the first in a row is an anchor in any case.
    missed = np.ones(len(content) + CHAIN, bool)
    for k in range(CHAIN):
        missed[np.append(passed[anchors], 0) + k] = False
    missed = missed[:len(content)]
    anchors[~anchors] = missed & (_picked(content) | ~np.append(False, missed)[:-1])
    content = np.append(content, np.zeros(CHAIN, np.uint64))
    chains, follows = np.append(hashes[anchors], np.uint64(0)), np.append(passed[anchors], 0)
    for k in range(CHAIN):
        chains = chains * _FACTOR + content[follows + k]
    return np.unique(chains)


def written(own: np.ndarray) -> str:
    """Signatures as hexadecimal digits, 16 each, in ascending order."""
    return own.astype(">u8").tobytes().hex()


def jaccard(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Common share of two ascending sets of distinct values; 0 if it cannot reach ``least``.

    The sizes alone bound the likeness, so sets of very different length are not compared.
    Two empty sets are alike.
    """
    small, large = sorted((len(one), len(other)))
    if large == 0:
        return 1.0
    if small == 0 or small < least * large:
        return 0.0
    both = small + large - len(np.union1d(one, other))
    share = both / (small + large - both)
    return share if share >= least else 0.0


def compare_texts(text: Column, *others: Column) -> Column:
    """``fingerprint`` of a text, and under ``others`` each other text's ``fingerprint`` and ``likeness``.

    Null counts as empty. The likeness runs from 0 to 1; equal texts have equal fingerprints and
    likeness 1. Fingerprints never leave the task that compares them unless they are selected.
    """
    other = "struct<fingerprint: string, likeness: double>"

    @F.pandas_udf(f"fingerprint string, others array<{other}>")
    def compared(*texts: pd.Series) -> pd.DataFrame:
        rows, read = [], {}
        for row in zip(*texts):
            # One row's other text is often the next row's own.
            read = {t: read[t] if t in read else (own := signatures(t), written(own)) for t in row}
            (own, fingerprint), *rest = [read[t] for t in row]
            rows.append((fingerprint, [{"fingerprint": f, "likeness": jaccard(own, r)} for r, f in rest]))
        return pd.DataFrame(rows, columns=["fingerprint", "others"])

    return compared(*[F.coalesce(c, F.lit("")) for c in (text, *others)])


def _near_pairs(sets: DataFrame, least: float) -> DataFrame:
    """(one, other): all pairs of sets (set_id, own) whose likeness is ``least`` or more.

    Two such sets share one of their rarest signatures, and their sizes lie in the same or in
    neighbouring partitions, so only those meet.
    """
    size = F.size("own")
    # A little wider than the greatest ratio of two sizes, so rounding never puts a partition between.
    part = F.floor(F.log(size) / (math.log(1 / least) + 1e-6))
    spread = sets.select("set_id", size.alias("n"), part.alias("part"), F.explode("own").alias("signature"))
    counts = spread.groupBy("signature").agg(F.count("*").alias("busy"))
    ranked = spread.join(counts, "signature").groupBy("set_id", "n", "part").agg(
        F.array_sort(F.collect_list(F.struct("busy", "signature"))).alias("ranked"))
    rarest = F.slice("ranked", F.lit(1), F.col("n") - F.ceil(F.col("n") * least - 1e-6).cast("int") + 1)
    keys = materialize(ranked.select("set_id", "n", "part", F.inline(rarest)).where("busy > 1").drop("busy"))
    larger = keys.select(F.col("set_id").alias("one"), F.col("n").alias("n_one"), "signature",
                         F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    smaller = keys.select(F.col("set_id").alias("other"), F.col("n").alias("n_other"), "signature", "part")
    pairs = larger.join(smaller, ["signature", "part"]).where(
        (F.struct("n_other", "other") < F.struct("n_one", "one")) & (F.col("n_other") >= F.col("n_one") * least - 1e-6))

    @F.pandas_udf("boolean")
    def near(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([jaccard(a, b, least) > 0 for a, b in zip(one, other)], dtype=bool)

    return pairs.select("one", "other").distinct().join(
        sets.select(F.col("set_id").alias("one"), F.col("own").alias("own_one")), "one").join(
        sets.select(F.col("set_id").alias("other"), F.col("own").alias("own_other")), "other").where(
        near("own_one", "own_other")).select("one", "other")


def group_near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its id and ``class_id``, the least id reached over texts near each other.

    Texts are near if their fingerprints' likeness is ``least`` (above 0, below 1) or more. Null
    and empty texts stay by themselves. The pairs compared grow with the square of a group of
    differing near copies.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([signatures(t).view(np.int64) for t in texts], dtype=object)

    rows = materialize(docs.select(field(id_col).alias("id"), read(F.coalesce(field(text_col), F.lit(""))).alias("own")).select(
        "id", "own", F.when(F.size("own") > 0, F.sha2(F.array_join("own", ","), 256)).alias("set_id")))
    sets = materialize(rows.where("set_id is not null").groupBy("set_id").agg(
        F.first("own").alias("own"), F.min("id").alias("least_id")))
    parts = connected(_near_pairs(sets, least)).withColumnRenamed("node", "set_id")
    classes = sets.select("set_id", "least_id").join(parts, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    named = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    found = classes.join(named, "component").select("set_id", "class_id")
    return rows.select("id", "set_id").join(found, "set_id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
