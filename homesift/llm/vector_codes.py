"""Short codes for vectors: product quantisation with bounds that spare most distances.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the
codebook for its position. Entries move to the mean of their parts in every round. Each part keeps
its nearest entries with a lower bound for the distance of each, and one outer bound for all
others. When entries move, the bounds shrink by as much. Only where a bound no longer exceeds the
distance to the part's own entry are distances computed anew. How many entries are kept follows
from how many the last round had to look at.

Bounds are rounded down, and every comparison they leave open is settled in whole numbers, so the
codes are those that all distances would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from homesift.llm.columns import field
from homesift.sources.tables import materialize, ship_package, table_path

PARTS = 16  # of a vector
ENTRIES = 64  # of a codebook; a code holds one byte a part
ROUNDS = 2  # of moving the entries
STEPS = 256  # whole numbers between 0 and 1
LIMIT = 1 << 24  # whole numbers from here on are too large to be squared and summed
KEPT = 8  # entries with a bound of their own at first
ENOUGH = 0.98  # share of parts whose search must end among the entries kept
RESULTS = ["code", "error"]
SLACK = 1e-6  # relative error of bounds in single precision, and more


def _distances(own: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts (n, w) to entries (k, w), or to k of their own (n, k, w)."""
    if entries.ndim == 2:
        return (own ** 2).sum(axis=1)[:, None] - 2 * (own @ entries.T) + (entries ** 2).sum(axis=1)
    return ((own[:, None, :] - entries) ** 2).sum(axis=2)


class Bounds:
    """The entry of each part of one position, its nearest others with lower bounds, and the outer bound."""

    def __init__(self, best: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray):
        self.best, self.near, self.lower, self.outer = best, near, lower, outer

    @staticmethod
    def ranked(squares: np.ndarray, names: np.ndarray, kept: int) -> Bounds:
        """From exact distances to the entries ``names``, which ascend: of equal ones the first is nearest."""
        order = np.argsort(squares, axis=1, kind="stable")
        lower = np.sqrt(np.take_along_axis(squares, order, 1)) * (1 - SLACK)
        names = np.take_along_axis(names, order, 1)
        outer = lower[:, kept + 1] if squares.shape[1] > kept + 1 else np.full(len(squares), np.inf)
        return Bounds(names[:, 0], names[:, 1:kept + 1], lower[:, 1:kept + 1], outer)

    def put(self, rows: np.ndarray, other: Bounds) -> None:
        self.best[rows], self.near[rows], self.lower[rows] = other.best, other.near, other.lower
        self.outer[rows] = np.minimum(self.outer[rows], other.outer)

    def narrowed(self, kept: int) -> Bounds:
        """With fewer entries of their own; the outer bound takes in the rest."""
        order = np.argsort(self.lower, axis=1, kind="stable")
        lower, near = np.take_along_axis(self.lower, order, 1), np.take_along_axis(self.near, order, 1)
        outer = np.minimum(self.outer, lower[:, kept:].min(axis=1, initial=np.inf))
        return Bounds(self.best.copy(), near[:, :kept].copy(), lower[:, :kept].copy(), outer)


def nearest(own: np.ndarray, entries: np.ndarray, kept: int) -> Bounds:
    """The nearest entry of each part from all distances."""
    return Bounds.ranked(_distances(own, entries), np.tile(np.arange(len(entries)), (len(own), 1)), kept)


def nearest_again(own: np.ndarray, entries: np.ndarray, moved: np.ndarray, last: Bounds, kept: int) -> tuple[Bounds, np.ndarray]:
    """The nearest entries after each has moved by up to ``moved``; how many of the entries kept came into question."""
    now = last.narrowed(kept)
    now.lower = now.lower - moved[now.near]
    now.outer = now.outer - moved.max(initial=0)
    reach = np.sqrt(((own - entries[now.best]) ** 2).sum(axis=1)) * (1 + SLACK)
    asked = (now.lower <= reach[:, None]).sum(axis=1)
    far = now.outer <= reach
    asked[far] = kept + 1
    close = np.flatnonzero((asked > 0) & ~far)
    names = np.sort(np.column_stack([now.best[close], now.near[close]]), axis=1)
    now.put(close, Bounds.ranked(_distances(own[close], entries[names]), names, kept))
    far = np.flatnonzero(far)
    now.outer[far] = np.inf
    now.put(far, nearest(own[far], entries, kept))
    return now, asked


def _state_columns(found: list[Bounds], squares: np.ndarray, asked: np.ndarray) -> dict[str, pa.Array]:
    """Bounds of all positions, as bytes for each vector."""
    def packed(values: list[np.ndarray], kind: type) -> pa.Array:
        return pa.array([row.tobytes() for row in np.stack(values, axis=1).astype(kind)], pa.binary())

    # Rounding to single precision is within the slack that the bounds leave when they are read.
    return {"best": packed([b.best for b in found], np.uint8), "near": packed([b.near for b in found], np.uint8),
            "lower": packed([b.lower for b in found], np.float32), "outer": packed([b.outer for b in found], np.float32),
            "asked": packed(list(asked.T), np.uint8), "error": pa.array(squares, pa.int64())}


def _state_schema(rows: StructField) -> StructType:
    kinds = {"vector": ArrayType(LongType()), **dict.fromkeys(("best", "near", "lower", "outer", "asked"), BinaryType()), "error": LongType()}
    return StructType([rows, *[StructField(name, kind) for name, kind in kinds.items()]])


def _unpacked(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), kind)
    return values.reshape(len(column), parts, len(values) // (len(column) * parts))


def _assigned(codebooks: np.ndarray, moved: np.ndarray | None, kept: int):
    """Assign all parts; without ``moved`` from all distances, else from the bounds that the rows carry."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            own = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, parts, width)
            asked, found = np.zeros((n, parts), np.int64), []
            if moved is not None:
                best, near, lower, outer = (
                    _unpacked(batch.column(c), kind, parts)
                    for c, kind in (("best", np.uint8), ("near", np.uint8), ("lower", np.float32), ("outer", np.float32)))
            for p in range(parts):
                if moved is None:
                    found.append(nearest(own[:, p], codebooks[p], kept))
                else:
                    last = Bounds(best[:, p, 0].astype(int), near[:, p].astype(int), lower[:, p] * (1 - SLACK), outer[:, p, 0] * (1 - SLACK))
                    again, asked[:, p] = nearest_again(own[:, p], codebooks[p], moved[p], last, kept)
                    found.append(again)
            entries = np.stack([codebooks[p][found[p].best] for p in range(parts)], axis=1)
            squares = ((own - entries) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "vector": batch.column("vector"), **_state_columns(found, squares, asked)})
    return assign


def _totals(shape: tuple[int, int, int]):
    """Sums and counts of the parts by entry, then how often a search came to ask so many entries."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, asked = np.zeros((parts, entries, width + 1), np.int64), np.zeros(256, np.int64)
        for batch in batches:
            n = batch.num_rows
            if n:
                own = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, parts, width)
                best = _unpacked(batch.column("best"), np.uint8, parts)[:, :, 0]
                for p in range(parts):
                    np.add.at(sums[p], best[:, p], np.column_stack([own[:, p], np.ones(n, np.int64)]))
                asked += np.bincount(_unpacked(batch.column("asked"), np.uint8, parts).ravel(), minlength=256)
        flat = np.append(sums.ravel(), asked)
        spots = np.flatnonzero(flat)
        yield pa.RecordBatch.from_pydict({"spot": pa.array(spots, pa.int64()), "total": pa.array(flat[spots], pa.int64())})
    return add


def _moved_codebooks(state: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries at the floored mean of their parts (unused ones stay), and the counts of entries asked."""
    parts, entries, width = codebooks.shape
    totals = state.select("vector", "best", "asked").mapInArrow(_totals(codebooks.shape), "spot long, total long")
    flat = np.zeros(parts * entries * (width + 1) + 256, np.int64)
    for row in totals.groupBy("spot").agg(F.sum("total").alias("total")).collect():
        flat[row["spot"]] = row["total"]
    sums = flat[:-256].reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks), flat[-256:]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, steps: int = STEPS) -> DataFrame:
    """(row, vector): vectors in whole numbers, ``steps`` to one, beside the other columns.

    Left out are null vectors, those with a null, infinite or NaN component or one of ``LIMIT``
    or more steps, and those whose length can't be cut into ``parts`` or differs from that of the
    least id's vector.
    """
    given = field(vector_col)
    bad = F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * steps) >= LIMIT))
    others = [field(c) for c in vectors.columns if c != vector_col]
    kept = vectors.where(given.isNotNull() & (F.size(given) > 0) & (F.size(given) % parts == 0) & ~bad).select(
        F.struct(*others).alias("row"), F.transform(given, lambda x: F.floor(x.cast("double") * steps)).alias("vector"))
    first = kept.orderBy(F.col("row")[id_col], "vector").select(F.size("vector")).first()
    return kept.where(F.size("vector") == (first[0] if first else 0))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, kept: int = KEPT) -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes, and the codebooks (part, entry, component) that they refer to.

    Codebooks start as the parts of the ``entries`` vectors of least id, fewer if there are fewer.
    The rows are those of ``whole_vectors`` without the vector, with ``code`` (a byte for each
    part) and ``error``, the squared distance of the vector to what its code stands for; columns
    of these names are replaced. A codebook has 256 entries at most.
    An empty table gives no rows and codebooks without entries.
    """
    ship_package(vectors.sparkSession)
    state = materialize(whole_vectors(vectors, id_col, vector_col, parts))
    first = state.orderBy(F.col("row")[id_col], "vector").limit(entries).select("vector").collect()
    others = [F.col("row")[c].alias(c) for c in state.schema["row"].dataType.names if c.lower() not in RESULTS]
    if not first:
        return state.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    kept = min(kept, len(first) - 1)
    schema = _state_schema(state.schema["row"])
    state = materialize(state.mapInArrow(_assigned(codebooks, None, kept), schema))
    for _ in range(rounds):
        last = codebooks
        codebooks, asked = _moved_codebooks(state, last)
        # Keep as many entries as nearly all searches of the last round had to ask; searches that no
        # number of entries helped don't count, nor does the first round, which had no bounds.
        helped = np.cumsum(asked[:kept + 1])
        if asked[1:].any():
            kept = min(kept, max(1, int(np.searchsorted(helped, ENOUGH * helped[-1]))))
        moved = np.sqrt(((codebooks - last) ** 2).sum(axis=2)) * (1 + SLACK)
        state = materialize(state.mapInArrow(_assigned(codebooks, moved, kept), schema))
    return state.select(*others, F.col("best").alias("code"), "error"), codebooks


def codebooks_text(codebooks: np.ndarray) -> str:
    """All components by part, entry and place, as decimal numbers with commas between."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings")).select("vec_id", "embedding", "label")
    codes, codebooks = compress_vectors(vectors)
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    name = hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(name).alias("codebooks_sha256"))
