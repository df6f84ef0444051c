"""Homes found by words of their descriptions, ranked by BM25.

The index keeps for each listing its words and what each adds to the listing's score. Every search
meets every listing, but never as a pair of rows: blocks of searches meet blocks of listings, and a task adds
up the scores of one block of listings for each of its searches. Only the best addresses leave it.
Searches that differ merely in words that no description has are one search.

The result is the same as if every listing had been scored by itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import SHORTLIST_SIZE
from homesift.sources.tables import materialize, ship_package

SATURATION = 1.2  # how soon more finds of a word stop to count
LENGTH_SHARE = 0.75  # how much long descriptions are held back
DECIMALS = 6
SLACK = 10.0 ** -DECIMALS  # scores this close may come out equal
LISTINGS_AT_ONCE = 16_384  # listings that a task scores, about
SEARCHES_AT_ONCE = 16_384  # searches that it scores them for, about
USUAL = 1 / 4  # share of a task's listings from which on a word has a full column


def words_of(text: Column) -> Column:
    """Longest runs of letters and decimal digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


@dataclass(frozen=True)
class WordIndex:
    listings: DataFrame  # pid, numbers (of its words), adds (what each of them adds)
    words: DataFrame  # word, number


def build_index(listings: DataFrame) -> WordIndex:
    """Index listings (pid, address, description); those without a description are left out."""
    read = materialize(listings.where("description is not null").select("pid", words_of(F.col("description")).alias("words")))
    size = read.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    found = materialize(read.select("pid", F.size("words").alias("size"), F.explode("words").alias("word")).groupBy(
        "pid", "size", "word").agg(F.count("*").alias("times")))
    words = materialize(found.groupBy("word").agg(F.count("*").alias("n")).withColumn("number", F.monotonically_increasing_id()))
    rarity = F.log(1 + (size["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.lit(size["mean"] or 1.0))
    adds = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    gathered = found.join(words, "word").groupBy("pid").agg(F.collect_list(F.struct("number", adds.alias("adds"))).alias("w"))
    return WordIndex(materialize(gathered.select("pid", F.col("w.number").alias("numbers"), F.col("w.adds").alias("adds"))),
                     words.select("word", "number"))


class _Block:
    """Some listings by word, to score all of them for one search after the other."""

    def __init__(self, listings: pa.Table):
        places = listings["address"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        rank = pc.rank(listings["pid"], tiebreaker="first").to_numpy()
        order = np.argsort(places, kind="stable")  # the listings of an address lie together
        self.listings, self.places, self.rank = listings.take(order), places[order], rank[order]
        self.opens = np.flatnonzero(np.diff(self.places, prepend=-1))
        numbers, adds = (self.listings[c].combine_chunks() for c in ("numbers", "adds"))
        words = numbers.flatten().to_numpy()
        by_word = np.argsort(words, kind="stable")
        self.owners = np.repeat(np.arange(len(order)), pc.list_value_length(numbers).to_numpy())[by_word]
        self.adds = adds.flatten().to_numpy()[by_word]
        known, starts, sizes = np.unique(words[by_word], return_index=True, return_counts=True)
        self.spans = {word: slice(start, start + n) for word, start, n in zip(known.tolist(), starts.tolist(), sizes.tolist())}
        self.columns = {word: np.bincount(self.owners[self.spans[word]], self.adds[self.spans[word]], len(order))
                        for word in known[sizes > USUAL * len(order)].tolist()}

    def best(self, words: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best listing of each of the ``k`` best addresses, and their scores."""
        scores = np.zeros(len(self.rank))
        for word in words:
            if word in self.columns:
                scores += self.columns[word]
            elif word in self.spans:
                scores[self.owners[self.spans[word]]] += self.adds[self.spans[word]]
        bar = 0.0
        if len(self.opens) > k:
            bar = np.partition(np.maximum.reduceat(scores, self.opens), -k)[-k]
        found = np.flatnonzero((scores > 0) & (scores >= bar - SLACK))
        rounded = np.round(scores[found], DECIMALS)
        order = np.lexsort((self.rank[found], -rounded))
        firsts = np.sort(np.unique(self.places[found[order]], return_index=True)[1])[:k]
        return found[order[firsts]], rounded[order[firsts]]


def _score_blocks(k: int):
    def score(listings: pa.Table, searches: pa.Table) -> pa.Table:
        results = []
        if listings.num_rows:
            block = _Block(listings)
            listings = block.listings
            results = [block.best(words, k) for words in searches["numbers"].to_pylist()]
        rows = np.concatenate([np.zeros(0, np.int64), *[found for found, _ in results]])
        wishes = np.repeat(np.arange(len(results)), [len(found) for found, _ in results])
        return pa.table({"search": searches["search"].take(wishes), "pid": listings["pid"].take(rows), "address": listings["address"].take(rows),
                         "score": np.concatenate([np.zeros(0), *[scores for _, scores in results]])})
    return score


def search_words(searches: DataFrame, index: WordIndex, addresses: DataFrame, k: int = SHORTLIST_SIZE) -> DataFrame:
    """(search, position, pid, address, score): the best ``k`` addresses for each search (search, words).

    Words repeated in a search count once. ``addresses`` has the listings' pid and address. A
    listing without any of the words is never found; listings without an address share one.
    """
    spark = searches.sparkSession
    ship_package(spark)
    asked = materialize(searches.select("search", F.explode(F.array_distinct("words")).alias("word")).join(index.words, "word").groupBy(
        "search").agg(F.array_sort(F.collect_list("number")).alias("numbers")))
    wishes = materialize(asked.groupBy("numbers").agg(F.min("search").alias("wish")))
    rows = math.ceil(index.listings.count() / LISTINGS_AT_ONCE) or 1
    # Few listings are scored for fewer searches at once, so that all cores take part.
    columns = max(math.ceil(wishes.count() / SEARCHES_AT_ONCE), math.ceil(2 * spark.sparkContext.defaultParallelism / rows))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    listings = index.listings.join(addresses, "pid").select(
        "pid", "address", "numbers", "adds", block("pid", rows).alias("row"), every(columns).alias("column"))
    wanted = wishes.select(F.col("wish").alias("search"), "numbers", every(rows).alias("row"), block("wish", columns).alias("column"))
    cells = [side.repartition(rows * columns, "row", "column").groupBy("row", "column") for side in (listings, wanted)]
    kinds = {f.name: f.dataType.simpleString() for f in [*addresses.schema, *searches.schema]}
    found = cells[0].cogroup(cells[1]).applyInArrow(
        _score_blocks(k), f"search {kinds['search']}, pid {kinds['pid']}, address {kinds['address']}, score double")
    best = found.groupBy("search", "address").agg(F.min(F.struct((-F.col("score")).alias("rank"), "pid")).alias("best"))
    order = Window.partitionBy("search").orderBy("best")
    ranked = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        F.col("search").alias("wish"), "position", F.col("best.pid").alias("pid"), "address", (-F.col("best.rank")).alias("score"))
    return asked.join(wishes, "numbers").select("search", "wish").join(ranked, "wish").drop("wish")
