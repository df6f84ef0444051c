"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target size. The ratio of target to size is how often its documents enter the
mix on average: the whole part for certain, the fraction as an inclusion probability. The cube
method turns these probabilities into 0 or 1 so that the source's total of words and of
documents stay what they were: of three undecided documents, the probabilities can always move
along one direction that changes neither total, until one of them is decided.

Blocks of documents are settled in parallel. Each leaves two undecided at most, which meet again
in fewer blocks, until one block per source leaves the last two, rounded to the nearest total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents
from homesift.sources.tables import materialize, ship_package

BLOCK = 4096  # documents settled together
NEAR = 1e-9  # a probability this close to 0 or 1 is decided


def settle(chances: list[float], sizes: list[int], rng: np.random.Generator) -> list[float]:
    """Decide all but two of the chances, keeping their sum and their sum weighted by size."""
    chances, undecided = list(chances), []
    for i, chance in enumerate(chances):
        if not NEAR < chance < 1 - NEAR:
            chances[i] = float(round(chance))
            continue
        undecided.append(i)
        if len(undecided) < 3:
            continue
        a, b, c = undecided
        way = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(way):
            way = (1, -1, 0)
        forth = min((1 - chances[k]) / w if w > 0 else -chances[k] / w for k, w in zip(undecided, way) if w)
        back = min(chances[k] / w if w > 0 else (chances[k] - 1) / w for k, w in zip(undecided, way) if w)
        step = forth if rng.random() * (forth + back) < back else -back
        for k, w in zip(undecided, way):
            moved = chances[k] + step * w
            chances[k] = moved if NEAR < moved < 1 - NEAR else float(round(moved))
        undecided = [k for k in undecided if 0 < chances[k] < 1]
    return chances


def land(chances: list[float], sizes: list[int], wanted: float) -> list[float]:
    """Round the last undecided chances, two at most, so that the chosen sizes come near ``wanted``.

    While it helps, the document whose change brings the total nearest is then changed as well.
    """
    sizes, chosen = np.array(sizes, float), np.array(chances, float)
    rest = np.flatnonzero((chosen > 0) & (chosen < 1))
    options = [[k >> j & 1 for j in range(len(rest))] for k in range(1 << len(rest))]
    fixed = chosen @ sizes - chosen[rest] @ sizes[rest]
    chosen[rest] = min(options, key=lambda o: abs(fixed + np.dot(o, sizes[rest]) - wanted))
    while True:
        off = chosen @ sizes - wanted
        after = np.abs(off + (1 - 2 * chosen) * sizes)
        best = int(np.argmin(after))
        if after[best] >= abs(off) - NEAR:
            return chosen.tolist()
        chosen[best] = 1 - chosen[best]


def _settle_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["spread", "size", "chance"], kind="stable")
    seed = [int(rows["spread"].iloc[0]) & (2**63 - 1), len(rows)]
    sizes, wanted = rows["size"].tolist(), float(rows["chance"] @ rows["size"])
    chances = settle(rows["chance"].tolist(), sizes, np.random.default_rng(seed))
    return rows.assign(chance=land(chances, sizes, wanted) if rows["n_blocks"].iloc[0] == 1 else chances)


def balanced_sample(rows: DataFrame) -> DataFrame:
    """Decide ``chance`` (0 to 1) for every row of (source, id, size, chance); the result holds 0.0 or 1.0.

    Within a source the chosen sizes add up to the expected total, but for a part of one or two
    documents, and so does their number. Reruns agree; rows repeated in full may be decided
    differently from each other.
    """
    ship_package(rows.sparkSession)
    decided = None
    open_rows = rows.withColumn("spread", F.xxhash64("id"))
    schema = "source string, id {0}, size long, chance double, spread long, n_blocks long".format(
        rows.schema["id"].dataType.simpleString())
    while True:
        counts = open_rows.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
        counts = materialize(counts.withColumnRenamed("source", "of"))
        blocks = open_rows.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
            "block", F.pmod(F.xxhash64("spread", F.lit(7)), F.col("n_blocks")))
        settled = materialize(blocks.groupBy("source", "block").applyInPandas(
            lambda rows: _settle_block(rows.drop(columns="block")), schema))
        done = settled.where("chance in (0, 1)").select("source", "id", "size", "chance")
        decided = done if decided is None else decided.unionByName(done)
        if counts.where("n_blocks > 1").isEmpty():
            return decided
        open_rows = settled.where("chance not in (0, 1)").drop("n_blocks")


def share_out(sources: DataFrame, total: Column | float, most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, weight, source_size): shares of ``total`` by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    Sources are taken in the order in which a rising common share meets their limits: the right
    share per unit of weight is the largest that any of these steps leaves to the rest.
    """
    limit = most * F.col("source_size")
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.lit(total) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    stepped = sources.withColumn("unit", left / weight_left)
    return stepped.withColumn("unit", F.max("unit").over(everywhere)).withColumn(
        "target", F.least(limit, F.col("weight") * F.col("unit"))).drop("unit")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: list[int], growth: float, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document enters a mix of ``growth`` times all words.

    Sources in ascending order, null last, take the weights in turn. One row per document:
    id, source, size, source_size, target (of its source) and copies, 0 to ``most``. A source
    without words has target 0. An empty table gives an empty mix.
    """
    rows = materialize(docs.select(field(id_col).alias("id"), field(source_col).cast("string").alias("source"),
                                   word_count(field(text_col)).alias("size")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(w) for w in weights])
    weighed = totals.withColumn("weight", F.get(cycle, place % len(weights)))
    whole = rows.agg(F.sum("size")).first()[0] or 0
    targets = materialize(share_out(weighed, float(growth * whole), float(most)).withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    own = F.col("source").eqNullSafe(F.col("of"))
    rated = rows.join(targets.select("of", rate.alias("rate")), own).select(
        "source", "id", "size", (F.col("rate") - F.floor("rate")).alias("chance"))
    chosen = balanced_sample(rated)
    return chosen.join(targets.withColumn("sure", F.floor(rate)), own).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("sure") + F.col("chance")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as often as the mix takes them. Rows that share an id are taken equally often."""
    copies = mix.groupBy(field(id_col).alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), field(id_col).alias("id"))
    taken = rows.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mix of one and a half times all words, with sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_documents(spark, source_dir), [3, 1, 2], 1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
