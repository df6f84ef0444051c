"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Texts are encoded whole. Long ones are cut first at places where the split pattern always ends
a match (a white-space character that follows another character), so that the ids are those of
the uncut text while memory stays bounded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from homesift.llm.columns import field, read_documents, spare_name, without
from homesift.sources.tables import ship_package

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BREAK = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")
PIECE = 1 << 17  # characters after which a long text is cut at the next safe place
ROWS = 256  # texts whose ids are held at a time


class ByteBpe:
    """An encoder that stays within the library's limits on long texts."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._by_pattern = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        # The same ranks with the whole string as one match.
        self._as_one = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PIECE:
            at = _BREAK.search(text, start + PIECE)
            if at is None:
                break
            yield text[start:at.start()]
            start = at.start()
        yield text[start:]

    def _encode_piece(self, text: str) -> Iterator[list[int]]:
        # A run of white space is one match up to its last character, or to its end if nothing
        # follows. The pattern's look-ahead cannot step back over very long runs, so they are
        # encoded as the match that they are.
        start = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield self._by_pattern.encode_ordinary(text[start:run.start()])
            yield self._as_one.encode_ordinary(text[run.start():end])
            start = end
        yield self._by_pattern.encode_ordinary(text[start:])

    def encode(self, text: str) -> np.ndarray:
        """The ids that the pattern and ranks give for the whole text, without special tokens."""
        if len(text) < 10_000:
            return np.array(self._by_pattern.encode_ordinary(text), np.int32)
        parts = [np.array(ids, np.int32) for piece in self._pieces(text) for ids in self._encode_piece(piece)]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The raw bytes of the ids, which need not be whole characters."""
        return self._by_pattern.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def load_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """Read a rank file on the driver and hand it to the executors, which need not have it."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks: Broadcast, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row. A null text counts as empty: no ids.

    A column of that name is replaced. Ids leave a task in blocks of ``ROWS`` rows.
    """
    ship_package(docs.sparkSession)
    out = "token_ids"
    kept = docs.select(*without(docs, [out]))
    schema = StructType([*kept.schema.fields, StructField(out, ArrayType(IntegerType()))])
    source = spare_name(kept, "encoded_text")
    given = docs.select(*without(docs, [out]), F.coalesce(field(text_col), F.lit("")).alias(source))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [encoder.encode(text.as_py()) for text in part.column(part.num_columns - 1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], names=schema.names)

    return given.mapInArrow(encoded, schema)


def decode_tokens(ids: Column, ranks: Broadcast) -> Column:
    """The raw bytes of an array of ids; null stays null."""

    @F.pandas_udf("binary")
    def decoded(tokens: pd.Series) -> pd.Series:
        encoder = _encoder(ranks.value)
        return tokens.map(lambda t: None if t is None else encoder.decode(np.asarray(t)))

    return decoded(ids)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to.

    The rank file ``byte_bpe_50k.tiktoken`` is taken from the folder ``TOKENIZER_DIR``.
    """
    ranks = load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = F.col("token_ids")
    return encode_texts(read_documents(spark, source_dir).select("doc_id", "text"), ranks).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(ids, ranks), 256).alias("decoded_sha256"))
