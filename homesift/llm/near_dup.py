"""Near duplicates by MinHash with tensored banding.

A document is the set of its five-word shingles. Two small collections of MinHash bands are
computed for it; every pair of one band from each collection is a table key. ``BANDS`` ** 2
tables thus cost 2 * ``BANDS`` bands. Two texts that share three shingles in four meet in some
table with a probability of 99.97 %.

Documents with equal sets are one class, and only classes that share a band with another one
form table keys. In every table the members are held against one of them, the hub. Those that
are not near the hub are compared with all others of the hub's tables, block against block, so
no link is lost and no task holds more than two blocks. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents
from homesift.operators.components import connected
from homesift.sources.tables import materialize, ship_package

WORDS = 5  # in a shingle
BANDS = 16  # in each of the two collections
ROWS = 3  # MinHash values in a band
BLOCK = 512  # documents in a block of the full comparison
SLICE = 1 << 14  # shingles hashed at a time

_DRAW = np.random.default_rng(20)
_FACTORS = _DRAW.integers(0, 2**63, 2 * BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 2**63, 2 * BANDS * ROWS, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashed shingles, ascending. Fewer words than a shingle make up a single one.

    Words are runs of anything but ASCII white space; A to Z count as lower case. A text
    without words has no shingles.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    whole = np.full(n, width, np.uint64)
    for k in range(width):
        whole = _mixed(whole ^ hashes[k:k + n])
    return np.unique(whole)


def bands(own: np.ndarray) -> np.ndarray:
    """The 2 * ``BANDS`` hashed bands of a set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(own), SLICE):
        least = np.minimum(least, (own[start:start + SLICE, None] * _FACTORS + _SHIFTS).min(axis=0))
    least = least.reshape(2 * BANDS, ROWS)
    out = np.arange(2 * BANDS, dtype=np.uint64) % np.uint64(BANDS)
    for k in range(ROWS):
        out = _mixed(out ^ least[:, k])
    return out


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column("text")]
        names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        both = [bands(s) if len(s) else s for s in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(names, pa.binary()),
            "left": _lists([b[:BANDS] for b in both]), "right": _lists([b[BANDS:] for b in both])})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_pydict({
            "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), "shingles": _lists(sets)})


def _shared_bands(classes: DataFrame, side: str) -> DataFrame:
    """(set_id, band, busy) of the bands that two or more classes have in common."""
    rows = classes.select("set_id", F.explode(side).alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("busy")).where("busy > 1")
    return rows.join(shared, "band")


def _candidates(classes: DataFrame) -> DataFrame:
    """(hub, set_id): each class with the hubs of its tables.

    The hub of a table is the member that shares bands with most others, which in a group of
    edited copies is the text nearest to all of them.
    """
    left = materialize(_shared_bands(classes, "left"))
    right = _shared_bands(classes, "right").select("set_id", F.col("band").alias("other"))
    rank = left.groupBy("set_id").agg(F.sum("busy").alias("rank"))
    tables = materialize(left.select("set_id", "band").join(right, "set_id").join(rank, "set_id").select(
        F.xxhash64("band", "other").alias("table"), "set_id", "rank"))
    hubs = tables.groupBy("table").agg(F.max(F.struct("rank", "set_id")).alias("hub"), F.count("*").alias("n")).where(
        "n > 1").select("table", F.col("hub.set_id").alias("hub"))
    return tables.join(hubs, "table").where("set_id <> hub").select("hub", "set_id").distinct()


def _near(common: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (one + other - common)


def _block_links(percent: int):
    """Compare the open sets of a block with all sets of another; links that join nothing new are left out."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        asked, held = rows[rows["asked"]], rows[~rows["asked"]]
        found: list[tuple[bytes, bytes]] = []
        if len(asked) and len(held):
            sizes = asked["shingles"].map(len).to_numpy()
            flat = np.concatenate(asked["shingles"].to_list())
            order = np.argsort(flat, kind="stable")
            values, owners = flat[order], np.repeat(np.arange(len(asked)), sizes)[order]
            names, group = asked["set_id"].to_list(), np.arange(len(asked))
            for name, own in zip(held["set_id"], held["shingles"]):
                low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                many = high - low
                places = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                common = np.bincount(owners[places], minlength=len(asked))
                near = np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))
                near = [i for i in near if names[i] != name]
                _, first = np.unique(group[near], return_index=True)
                found += [(names[near[i]], name) for i in first]
                if near:
                    group[np.isin(group, group[near])] = group[near].min()
        return pd.DataFrame(found, columns=["set_id", "other"])
    return links


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (set_id, other) that connect all classes near each other among the candidates."""
    hubs = sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    held = materialize(pairs.join(sets, "set_id").join(hubs, "hub").select(
        "hub", "set_id", _near(common, F.size("shingles"), F.size("hub_shingles"), percent).alias("linked")))
    # Whatever is not near its hub may still be near another member of the hub's tables.
    sizes = held.groupBy("hub").agg(F.count("*").alias("n"), F.sum(F.when(F.col("linked"), 0).otherwise(1)).alias("n_open")
                                    ).where("n_open > 0 and n > 1")
    sizes = materialize(sizes.select("hub", F.ceil(F.col("n") / BLOCK).alias("all_blocks"),
                                     F.ceil(F.col("n_open") / BLOCK).alias("open_blocks")))
    members = held.join(sizes, "hub").join(sets, "set_id")
    spread = F.xxhash64("set_id")
    every = members.select("hub", "set_id", "shingles", F.lit(False).alias("asked"),
                           F.pmod(spread, F.col("all_blocks")).alias("all_block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("open_blocks") - 1)).alias("open_block"))
    asked = members.where("not linked").select(
        "hub", "set_id", "shingles", F.lit(True).alias("asked"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("all_blocks") - 1)).alias("all_block"),
        F.pmod(spread, F.col("open_blocks")).alias("open_block"))
    rest = every.unionByName(asked).groupBy("hub", "all_block", "open_block").applyInPandas(
        lambda rows: _block_links(percent)(rows), "set_id binary, other binary")
    return held.where("linked").select("set_id", F.col("hub").alias("other")).unionByName(rest).distinct()


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents whose shingle sets have ``percent`` of their union in common are linked;
    ``component_id`` is the least id that can be reached over links, and that document is kept.
    Texts without words, null ones included, have no shingles and stay by themselves. Rows that
    share an id are judged each by its own text; a row without an id can't name a component
    unless all of it has none. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(field(id_col).alias("id"), field(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = materialize(texts.mapInArrow(
        _sketches, f"id {id_type}, n long, set_id binary, left array<long>, right array<long>"))
    classes = sketched.where("n > 0").groupBy("set_id").agg(
        F.min(F.struct("left", "right")).alias("bands"), F.min("id").alias("least_id"), F.count("*").alias("copies"))
    classes = materialize(classes.select("set_id", "least_id", "copies", "bands.left", "bands.right"))
    pairs = materialize(_candidates(classes))
    wanted = pairs.select("set_id").union(pairs.select("hub")).distinct().join(
        classes, "set_id").select(F.col("least_id").alias("id")).distinct()
    sets = materialize(texts.join(wanted, "id", "left_semi").select("text").mapInArrow(
        _full_sets, "set_id binary, shingles array<long>").dropDuplicates(["set_id"]))
    links = _links(pairs, sets, percent)
    parts = connected(links.select(F.col("set_id").alias("one"), "other"))
    joined = classes.select("set_id", "least_id", "copies").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = joined.where("component is not null").groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = materialize(joined.where("component is not null or copies > 1").join(named, "component", "left").select(
        "set_id", F.coalesce("component_id", "least_id").alias("component_id"), F.lit(True).alias("grouped")))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return sketched.select("id", "n", "set_id").join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are kept, with their own columns."""
    gone = mark_near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("gone_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), field(id_col).alias("id"))
    return rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return mark_near_duplicates(read_documents(spark, source_dir))
