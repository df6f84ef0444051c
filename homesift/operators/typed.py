"""Addresses that buyers mistype: all listed addresses within two edits of a typed text.

An address is cut into ``PIECES`` pieces. Two edits leave at least two of them as they are, so the
index keeps every pair of pieces. A typed text looks up the pairs that it would share with
addresses of similar length, each piece at most as far from its place as two edits can push it.
Two pieces are half of an address, so a common street name or a town alone finds nothing. What is
found is confirmed by the edit distance.

The keys outnumber the texts that they come from many times. Spark judges them by the size of the
texts' files, so the joins ask for a merge: no side is sent whole to every task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.functions.text import plain_text

EDITS = 2
PIECES = EDITS + 2


def _piece(text: Column, size: Column, k: Column, shift: Column) -> Column:
    """Piece ``k`` of a text cut as one of ``size`` characters, read ``shift`` characters further on."""
    start, end = F.floor(size * k / PIECES), F.floor(size * (k + 1) / PIECES)
    # A place before the text's begin is no place: no text can share it.
    return F.when(start + shift >= 0, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _keys(texts: DataFrame, name: str, pushes: list[tuple[int, int, int]]) -> DataFrame:
    """Every text with the hashes of two of its pieces, for all pairs of pieces and all ``pushes``.

    A push tells how far edits move the first piece, the second piece and the text's end.
    """
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for i, j in combinations(range(PIECES), 2) for a, b, c in pushes])
    size = (F.char_length(name) - F.col("c")).cast("int")
    one, other = (_piece(F.col(name), size, F.col(k), F.col(shift)) for k, shift in (("i", "a"), ("j", "b")))
    return texts.select(name, F.inline(choices)).where((size >= 0) & one.isNotNull() & other.isNotNull()).select(
        name, F.xxhash64(size, "i", "j", one, other).alias("key")).distinct()


def _pushes() -> list[tuple[int, int, int]]:
    """All that ``EDITS`` edits can do before the first piece, between the two and after them."""
    steps = range(-EDITS, EDITS + 1)
    return [(a, a + b, a + b + c) for a in steps for b in steps for c in steps if abs(a) + abs(b) + abs(c) <= EDITS]


def near_addresses(typed: DataFrame, addresses: DataFrame) -> DataFrame:
    """(typed, address, edits): all pairs of distinct texts with at most ``EDITS`` edits between them.

    An edit inserts, deletes or replaces one character. Both tables have one column of their name.
    """
    index, asked = _keys(addresses, "address", [(0, 0, 0)]), _keys(typed, "typed", _pushes())
    return asked.join(index.hint("merge"), "key").select("typed", "address", F.levenshtein("typed", "address", EDITS).alias("edits")).where(
        "edits >= 0").distinct()


def correct_typed_addresses(turns: DataFrame, addresses: DataFrame, ids: list[str] | tuple[str, ...]) -> DataFrame:
    """(ids, address, edits): the listed addresses that each turn's whole utterance may mean.

    Case and repeated or outer white space are no edits. ``address`` is the listing's own text.
    """
    listed = addresses.where("address is not null").select("address", plain_text(F.col("address")).alias("plain")).distinct()
    said = turns.where("utterance is not null").select(*ids, plain_text(F.col("utterance")).alias("typed"))
    near = near_addresses(said.select("typed").distinct(), listed.select(F.col("plain").alias("address")).distinct())
    return said.join(near.withColumnRenamed("address", "plain").hint("merge"), "typed").join(listed.hint("merge"), "plain").select(
        *ids, "address", F.col("edits").cast("int").alias("edits"))
