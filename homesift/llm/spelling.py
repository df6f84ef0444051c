"""Spelling variants: rare words one edit away from a much more frequent one.

Two words are near if inserting, deleting or replacing one code point turns one into the other.
One of the halves of the shorter word is then untouched, so near words meet in a group of those
that begin alike or of those that end alike. Words are sorted within the groups, and the edit
matrix of all words asked is filled along the sorted list, one code point at a time:

* only the three cells around the diagonal of a row can hold one edit or less;
* a row belongs to a prefix, so neighbours in the list share the rows of their common prefix;
* once a prefix is more than one edit away from a word, all the words that begin with it are skipped.

Groups of more than ``BLOCK`` words are compared in blocks, which keeps tasks even.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import field
from homesift.sources.tables import materialize, ship_package

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_CHARS = 7  # code points of a word
LEAST_COUNT = 2  # occurrences of a word
TIMES = 10  # how much more frequent the usual spelling must be
BLOCK = 20_000  # words of a group that one task compares with as many others
AT_ONCE = 1_024  # words whose matrices are filled together
FAR = 9  # stands for any distance above one edit


def words_of(text: str) -> list[str]:
    """The runs of letters, A to Z in lower case."""
    return LETTERS.findall(text.encode("utf-8", "replace").lower().decode())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[str] = Counter()
        for text in batch.column("text"):
            found.update(words_of(text.as_py() or ""))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the words of ``LEAST_CHARS`` code points or more and their occurrences, if ``LEAST_COUNT`` or more."""
    ship_package(docs.sparkSession)
    counted = docs.select(field(text_col).alias("text")).mapInArrow(_counted, "word string, n long")
    return counted.where(F.char_length("word") >= LEAST_CHARS).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= LEAST_COUNT)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, a row for each and zeros after its end, and their lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = max(int(sizes.max(initial=0)), 1)
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width), sizes


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start up to its end, one after the other, and whose they are."""
    many = ends - starts
    owners = np.repeat(np.arange(len(starts)), many)
    return np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts, many), owners


def one_edit_pairs(listed: list[str], groups: np.ndarray, asked: list[str], asked_groups: np.ndarray,
                   shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``asked``, in ``listed``) of words of one group that are exactly one edit apart.

    Group numbers ascend in ``listed``, which is sorted within each group and has no word twice
    there. All words of a group begin with the same ``shared`` code points.
    """
    known = np.isin(asked_groups, groups)
    if not known.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters, sizes = _letters(listed)
    own, own_sizes = _letters(asked)
    own = np.pad(own, ((0, 0), (0, max(letters.shape[1] - own.shape[1], 0) + 2)))
    # How many code points each word has in common with the one before; -1 opens a group.
    differs = letters[1:] != letters[:-1]
    common = np.append(-1, np.where(groups[1:] == groups[:-1], differs.argmax(axis=1), -1))
    # An edit matrix in progress: the word asked, a prefix (as the first listed word that has it), and
    # the three cells around the diagonal in the prefix's last row.
    query = np.flatnonzero(known)
    node = np.searchsorted(groups, asked_groups[query])
    cells = np.tile(np.array([1 if shared else FAR, 0, 1], np.int8), (len(query), 1))
    found = [(query[:0], node[:0])]
    depth = shared
    while len(query):
        # A listed word that ends here has its distance in the cell at the asked word's length.
        place = own_sizes[query] - depth + 1
        ended = np.flatnonzero((sizes[node] == depth) & (place >= 0) & (place <= 2))
        near = ended[cells[ended, place[ended]] == 1]
        found.append((query[near], node[near]))
        # Prefixes one longer open at the first word and wherever no more than this one is shared.
        opens, closes = np.flatnonzero(common <= depth), np.append(np.flatnonzero(common < depth), len(listed))
        ends = closes[np.searchsorted(closes, node, "right")]
        places, owners = _spans(np.searchsorted(opens, node), np.searchsorted(opens, ends))
        longer = sizes[opens[places]] > depth
        node, owners = opens[places[longer]], owners[longer]
        query, cells = query[owners], cells[owners]
        letter = letters[node, min(depth, letters.shape[1] - 1)]
        left = cells[:, 1] + 1
        if depth:
            left = np.minimum(left, cells[:, 0] + (letter != own[query, depth - 1]))
        middle = np.minimum(np.minimum(cells[:, 1] + (letter != own[query, depth]), cells[:, 2] + 1), left + 1)
        right = np.minimum(cells[:, 2] + (letter != own[query, depth + 1]), middle + 1)
        depth += 1
        cells = np.stack([left, middle, right], axis=1).astype(np.int8)
        cells[np.arange(depth - 1, depth + 2) > own_sizes[query, None]] = FAR
        alive = (cells <= 1).any(axis=1)
        query, node, cells = query[alive], node[alive], cells[alive]
    return tuple(np.concatenate(x) for x in zip(*found))


def _near_in(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Near words among whole groups, each pair once from either side."""
    for (size, ends), part in rows.groupby(["size", "ends"], sort=False):
        shared = size // 2
        spelt = part["spelt"].to_numpy()
        heads = np.array([s[:shared] for s in spelt], object)
        cell = part[["listed_block", "asked_block"]].to_numpy()
        groups = np.append(0, np.cumsum((heads[1:] != heads[:-1]) | (cell[1:] != cell[:-1]).any(axis=1)))
        held, asked = np.flatnonzero(part["held"]), np.flatnonzero(part["asked"])
        for start in range(0, len(asked), AT_ONCE):
            own = asked[start:start + AT_ONCE]
            listed = held[np.searchsorted(groups[held], groups[own[0]]):np.searchsorted(groups[held], groups[own[-1]], "right")]
            one, other = one_edit_pairs(list(spelt[listed]), groups[listed], list(spelt[own]), groups[own], shared)
            one, other = own[one], listed[other]
            if ends:
                # Words that also begin alike meet in their other group.
                apart = [a[len(a) - shared:] != b[len(b) - shared:] for a, b in zip(spelt[one], spelt[other])]
                one, other = one[apart], other[apart]
            # The longer of two words does not ask, so its side is told here.
            longer = np.fromiter(map(len, spelt[other]), np.int64, len(other)) > size
            one, other = np.append(one, other[longer]), np.append(other, one[longer])
            words = np.array([s[::-1] for s in spelt], object) if ends else spelt
            yield pd.DataFrame({"word": words[one], "near": words[other], "near_n": part["n"].to_numpy()[other]})


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by group; one that goes on in the next batch waits for it."""
    waiting: list[pd.DataFrame] = []
    names = ["size", "ends", "head", "listed_block", "asked_block"]
    for rows in batches:
        if not len(rows):
            continue
        last = (rows[names] == rows[names].iloc[-1]).all(axis=1).to_numpy()
        if last.all() and (not waiting or (waiting[-1][names].iloc[-1] == rows[names].iloc[0]).all()):
            waiting.append(rows)
            continue
        yield from _near_in(pd.concat([*waiting, rows[~last]]))
        waiting = [rows[last]]
    if waiting:
        yield from _near_in(pd.concat(waiting))


def _dealt(vocabulary: DataFrame, block: int) -> DataFrame:
    """A row for each group that a word is in, and for each pair of blocks where the group is large."""
    size = F.char_length("word")
    sides = F.array(F.struct(F.lit(False).alias("ends"), F.col("word").alias("spelt")),
                    F.struct(F.lit(True).alias("ends"), F.reverse("word").alias("spelt")))
    # A word looks for words of its own length and for those that are one longer.
    roles = F.array(F.struct(size.alias("size"), F.lit(True).alias("asked")),
                    F.struct((size - 1).alias("size"), F.lit(False).alias("asked")))
    rows = vocabulary.select("n", F.explode(sides).alias("side"), roles.alias("roles")).select(
        "n", "side.*", F.explode("roles").alias("role")).select("n", "ends", "spelt", "role.*").where("size > 0").withColumn(
        "head", F.substring("spelt", F.lit(1), F.floor(F.col("size") / 2).cast("int")))
    group = ["size", "ends", "head"]
    large = rows.groupBy(*group).count().where(F.col("count") > block).select(
        *group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("spelt"), F.col("blocks")).cast("int")

    def cell(asked: Column, held: bool, listed_block: Column, asked_block: Column) -> Column:
        return F.struct(asked.alias("asked"), F.lit(held).alias("held"), listed_block.alias("listed_block"), asked_block.alias("asked_block"))

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    listed = F.transform(every, lambda k: cell(F.lit(False), True, own, k))
    asks = F.when(F.col("asked"), F.transform(every, lambda k: cell(F.lit(True), False, k, own))).otherwise(F.array())
    cells = F.when(F.col("blocks").isNull(), F.array(cell(F.col("asked"), True, F.lit(0), F.lit(0)))).otherwise(F.concat(listed, asks))
    return rows.join(large, group, "left").select("n", *group, "spelt", F.explode(cells).alias("cell")).select(
        "n", *group, "spelt", "cell.*")


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n): all pairs of words (word, n) that are exactly one edit apart, from either side."""
    ship_package(vocabulary.sparkSession)
    group = ["size", "ends", "head", "listed_block", "asked_block"]
    return _dealt(vocabulary, block).repartition(*group).sortWithinPartitions(*group, "spelt").mapInPandas(
        _near_words, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) ends. Each round doubles the way covered."""
    steps = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not steps.where("moved").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return steps.select("word", "root")


def group_spelling_variants(vocabulary: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words exactly one edit away. The most frequent of them (of equals the
    first in code-point order) is the word's ``form``, if at least ``times`` as frequent. ``root``
    follows the forms to the last, and is the word itself if it has none. Null words are left out;
    words given more than once count as one with all their occurrences.
    """
    words = materialize(vocabulary.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rank") >= times * F.col("n")
    found = materialize(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
