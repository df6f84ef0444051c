"""Lines that repeat across documents, found with two Bloom filters.

One filter marks the lines seen at least once, the other those seen at least twice. Partial
filters are built where the texts are read and merged by stretches of bits, so only set bits are
shuffled. A line that the second filter knows is a suspect. Only suspects are shuffled, to confirm
by a 128-bit digest that two documents hold them and to find the first of these.

The filters get ``BITS_A_LINE`` bits for every line, up to ``MOST_BITS`` in all, since each task
holds the second one. In a larger table they know more lines that don't repeat. These cost a
shuffled digest each, but never change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents
from homesift.sources.tables import materialize, ship_package

LEAST_CHARS = 10  # code points of a line that counts
BITS_A_LINE = 16
MOST_BITS = 1 << 29  # 64 MB
STRETCH = 1 << 16  # bits that are merged together
WHITE_SPACE = b" \t\n\v\f\r"
RESULTS = ["n_lines", "n_dropped"]


def line_keys(text: str | None) -> list[bytes]:
    """What makes lines equal: each one without outer white space, A to Z in lower case."""
    return [line.strip(WHITE_SPACE) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]


def counts(key: bytes) -> bool:
    """Whether the line is long enough to be dropped where it repeats."""
    return len(key) >= LEAST_CHARS and (len(key) >= 4 * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS)


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def bit_places(keys: list[bytes], n_bits: int) -> np.ndarray:
    """The two bits of each key, a row for each."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes, hashes >> np.uint64(32)]) & np.uint64(n_bits - 1)


def _partial_filters(n_bits: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A document counts once for each of its lines.
            keys = [key for text in batch.column("text") for key in set(line_keys(text.as_py())) if counts(key)]
            seen, often = np.unique(bit_places(keys, n_bits), return_counts=True)
            stretches, starts = np.unique(seen // np.uint64(STRETCH), return_index=True)
            own = (seen % np.uint64(STRETCH)).astype(np.uint16)
            parts = zip(np.split(own, starts[1:]), np.split(often > 1, starts[1:])) if len(seen) else ()
            once, twice = zip(*[(o.tobytes(), o[t].tobytes()) for o, t in parts]) if len(seen) else ((), ())
            yield pa.RecordBatch.from_pydict({
                "stretch": pa.array(stretches.astype(np.int32)), "once": pa.array(once, pa.binary()),
                "twice": pa.array(twice, pa.binary())})
    return read


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of lines seen twice: a bit that two parts have set once is set twice."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for stretch, once, twice in zip(*[batch.column(c).to_pylist() for c in ("stretch", "once", "twice")]):
            if stretch not in filters:
                filters[stretch] = np.zeros(STRETCH, bool), np.zeros(STRETCH, bool)
            seen, again = filters[stretch]
            bits = np.frombuffer(once, np.uint16)
            again[bits[seen[bits]]] = True
            again[np.frombuffer(twice, np.uint16)] = True
            seen[bits] = True
    found = [(k, np.packbits(again, bitorder="little").tobytes()) for k, (_, again) in filters.items() if again.any()]
    yield pa.RecordBatch.from_pydict({"stretch": pa.array([k for k, _ in found], pa.int32()),
                                      "bits": pa.array([b for _, b in found], pa.binary())})


def repeated_lines_filter(texts: DataFrame, most_bits: int = MOST_BITS) -> Broadcast:
    """The Bloom filter of lines seen twice or more in the column ``text``, a power of two in bits."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = texts.agg(F.sum(breaks + 1).alias("n")).first()["n"] or 0
    n_bits = min(most_bits, max(STRETCH, 1 << (BITS_A_LINE * n_lines).bit_length()))
    parts = texts.select("text").mapInArrow(_partial_filters(n_bits), "stretch int, once binary, twice binary")
    merged = parts.repartition("stretch").mapInArrow(_merged_filters, "stretch int, bits binary")
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in merged.collect():
        start = row["stretch"] * STRETCH // 8
        bits[start:start + STRETCH // 8] = np.frombuffer(row["bits"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits)


def _suspects(known: Broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            rows = [(i, key) for i, text in enumerate(batch.column("text"))
                    for key in set(line_keys(text.as_py())) if counts(key)]
            places = bit_places([key for _, key in rows], len(bits) * 8)
            hit = (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
            found = [rows[i] for i in np.flatnonzero(hit)]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array([i for i, _ in found], pa.int64())),
                "line": pa.array([digest(key) for _, key in found], pa.binary())})
    return read


def _lines_to_drop(texts: DataFrame, most_bits: int) -> DataFrame:
    """(id, gone): for each document the digests of lines that an earlier one has."""
    id_type = texts.schema["id"].dataType.simpleString()
    known = repeated_lines_filter(texts, most_bits)
    suspects = materialize(texts.mapInArrow(_suspects(known), f"id {id_type}, line binary"))
    # Documents without an id come last, as one.
    first, last = F.min("id"), F.max("id")
    nameless = F.max(F.col("id").isNull())
    # Written, so that the join below deals the suspects out anew and can split a very common line.
    repeated = materialize(suspects.groupBy("line").agg(first.alias("first"), last.alias("last"), nameless.alias("nameless")).where(
        "first < last or nameless and first is not null").select("line", "first"))
    return suspects.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("first"))).groupBy("id").agg(
        F.collect_set("line").alias("gone"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with their text shortened, and how many lines it had (``n_lines``) and lost (``n_dropped``).

    Lines are equal if they differ only in outer white space and in the case of A to Z. Of equal
    lines with ``LEAST_CHARS`` code points or more, those in the document of smallest id stay, all
    of them; other documents lose theirs. A null text counts as empty, which is one empty line.
    Rows that share an id count as one document, as do all rows without one, which come last.
    Columns named like a result are replaced. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    gone = _lines_to_drop(docs.select(field(id_col).alias("id"), F.coalesce(field(text_col), F.lit("")).alias("text")), most_bits)
    rows = docs.select(F.struct("*").alias("row"), field(id_col).alias("id")).join(
        gone.withColumnRenamed("id", "gone_id"), F.col("id").eqNullSafe(F.col("gone_id")), "left")

    @F.pandas_udf(f"`{text_col}` string, n_lines long, n_dropped long")
    def shortened(texts: pd.Series, known_lines: pd.Series) -> pd.DataFrame:
        out = []
        for text, digests in zip(texts, known_lines):
            lines = text.split("\n")
            kept = lines
            if digests is not None:
                known = set(digests)
                kept = [line for line, key in zip(lines, line_keys(text)) if not counts(key) or digest(key) not in known]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=[text_col, *RESULTS])

    found = rows.withColumn("found", shortened(F.coalesce(F.col("row")[text_col], F.lit("")), F.col("gone")))
    replaced = {c.lower() for c in RESULTS}
    return found.select(
        *[(F.col("found")[c] if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c.lower() not in replaced],
        *[F.col("found")[c].alias(c) for c in RESULTS])


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and the digest of what stays."""
    short = drop_repeated_lines(read_documents(spark, source_dir).select("doc_id", "text"))
    return short.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
