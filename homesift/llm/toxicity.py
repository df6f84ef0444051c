"""Toxicity of a text by its nearest labelled examples.

A text is described by all its words that some example holds, weighted by TF-IDF. Words and word
beginnings found in toxic examples more often than chance allows, given how many were tried, count
beside them with a weight of their own, so that one insult in a long text is not drowned. The
nearest examples by cosine vote with their likeness as weight. What a vote is worth is learned by
asking each example's own neighbours about it.

The examples are searched through an inverted index in blocks. Every term keeps its greatest
weight in each block, which bounds the cosine of all examples there, so blocks that cannot hold a
nearer example are passed over and the result stays exact. Short lists are read in full, as bounds
would cost more than they save. Terms that many examples hold have no
lists but full columns, which are multiplied for a batch of texts at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents, with_results
from homesift.llm.near_dup import bands, shingles
from homesift.sources.tables import ship_package, table_path

EXAMPLES = 4_000  # labelled texts to learn from, about; bounds the model that is broadcast
BEGINNINGS = range(4, 8)  # lengths of word beginnings that may be sure terms
CHANCE = 0.05  # that any sure term is one by chance
SURE = 0.2  # weight of sure terms beside all other words, which together have length 1
CAUTION = 3.0  # a text is marked where more than so many of those like it are toxic for each clean one
NEIGHBOURS = 25
BLOCK = 64  # examples in a block of the index
FIRST = 8  # blocks that set the bar for the others
SHORT = 8  # entries for each example, up to which the lists of a text are read in full
RESULTS = ["score", "predicted", "evidence"]
USUAL = 1 / 16  # share of the examples from which on a term has a full column
BATCH = 256  # texts multiplied at once
STEM = BEGINNINGS[0]  # letters that tell whether a word can have a sure term
_WORD = re.compile(r"\w+")


def text_words(text: str) -> Counter[str]:
    """Runs of letters and digits in lower case, and how often each occurs."""
    return Counter(_WORD.findall(text.lower().replace("_", " ")))


def _beginnings(word: str) -> list[str]:
    """What may be a sure term of a word: the whole word, marked by a space at its end, and its beginnings."""
    return [f"{word} ", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Vectors of the examples by term, and each term's greatest weight by block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.size, self.n_blocks = len(vectors), math.ceil(len(vectors) / BLOCK)
        terms = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        owners = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        usual = np.bincount(terms, minlength=n_terms) >= max(2, USUAL * len(vectors))
        self.columns = np.where(usual, np.cumsum(usual) - 1, -1)
        self.full = np.zeros((int(usual.sum()), len(vectors)))
        full = usual[terms]
        self.full[self.columns[terms[full]], owners[full]] = weights[full]
        terms, weights, owners = terms[~full], weights[~full], owners[~full]
        order = np.lexsort((owners, terms))
        self.owners = owners[order].astype(np.int32)
        self.weights = weights[order]
        # A run holds the examples of one term in one block.
        blocks = self.owners // BLOCK
        opens = np.flatnonzero(np.append(True, (np.diff(terms[order]) != 0) | (np.diff(blocks) != 0))) if len(order) else order
        self.run_starts, self.run_sizes = opens, np.diff(np.append(opens, len(order)))
        self.run_blocks = blocks[opens]
        self.run_most = np.maximum.reduceat(self.weights, opens) if len(opens) else self.weights
        self.term_runs = np.searchsorted(terms[order][opens], np.arange(n_terms + 1))
        self.term_starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the k examples of greatest cosine above 0 and their cosines, nearest first; equal ones by number."""
        for start in range(0, len(vectors), BATCH):
            part = vectors[start:start + BATCH]
            asked = np.zeros((len(part), len(self.full)))
            for i, (terms, weights) in enumerate(part):
                columns = self.columns[terms]
                asked[i, columns[columns >= 0]] = weights[columns >= 0]
            for (terms, weights), cosines in zip(part, asked @ self.full):
                rare = self.columns[terms] < 0
                yield self._nearest(terms[rare], weights[rare], cosines, k)

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``cosines`` come with what usual terms give."""
        if not self.size:
            return np.zeros(0, np.int64), cosines
        many = self.term_starts[terms + 1] - self.term_starts[terms]
        if many.sum() <= SHORT * self.size:
            cosines = cosines + self._adds(self.term_starts[terms], many, weights)
            return self._first(cosines, self._bar(cosines, k), k)
        sizes = self.term_runs[terms + 1] - self.term_runs[terms]
        runs, asked = _spans(self.term_runs[terms], sizes), np.repeat(weights, sizes)
        blocks = self.run_blocks[runs]
        so_far = np.maximum.reduceat(cosines, np.arange(0, self.size, BLOCK))
        bounds = (so_far + np.bincount(blocks, asked * self.run_most[runs], self.n_blocks)) * (1 + 1e-9)
        first = np.zeros(self.n_blocks, bool)
        first[np.argsort(-bounds)[:FIRST]] = True
        bar = 0.0
        for chosen in (first, ~first & (bounds > 0)):
            own = (chosen & (bounds >= bar))[blocks]
            cosines = cosines + self._adds(self.run_starts[runs[own]], self.run_sizes[runs[own]], asked[own])
            bar = self._bar(cosines, k)
        return self._first(cosines, bar, k)

    def _adds(self, starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What these parts of the lists, each with its weight in the text, add to the cosine of every example."""
        places = _spans(starts, sizes)
        return np.bincount(self.owners[places], np.repeat(weights, sizes) * self.weights[places], self.size)

    def _bar(self, cosines: np.ndarray, k: int) -> float:
        return np.partition(cosines, self.size - k)[self.size - k] if self.size > k else 0.0

    def _first(self, cosines: np.ndarray, bar: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        cosines = np.round(cosines, 9)
        found = np.flatnonzero((cosines > 0) & (cosines >= round(bar, 9)))
        found = found[np.argsort(-cosines[found], kind="stable")][:k]
        return found, cosines[found]


class ToxicityModel:
    """Labelled examples as vectors over their own words and the sure terms."""

    def __init__(self, numbers: dict[str, int], sure: dict[str, int], rarity: np.ndarray, rate: float, id_type: str):
        self.numbers, self.sure, self.rarity, self.rate, self.id_type = numbers, sure, rarity, rate, id_type
        self.stems = {term.rstrip(" ")[:STEM] for term in sure}
        self.index, self.labels, self.ids, self.curve = BlockMaxIndex([], len(rarity)), np.zeros(0), [], (0.0, 0.0)

    def found(self, text: str) -> tuple[dict[int, int], dict[int, int]]:
        """How often the known words and the sure terms occur, by number."""
        words, numbers, stems = text_words(text), self.numbers, self.stems
        sure: dict[int, int] = {}
        # Texts have ever new words, but few of them begin like a sure term.
        for word in [w for w in words if w[:STEM] in stems]:
            for term in _beginnings(word):
                if term in self.sure:
                    sure[self.sure[term]] = sure.get(self.sure[term], 0) + words[word]
        return {number: n for w, n in words.items() if (number := numbers.get(w)) is not None}, sure

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Terms by number and their weights, in a vector of length 1."""
        own, sure = self.found(text)
        terms, counts = (np.fromiter(chain(*x), np.int64, len(own) + len(sure)) for x in ((own, sure), (own.values(), sure.values())))
        weights = (1 + np.log(counts)) * self.rarity[terms]
        weights[:len(own)] /= math.sqrt((weights[:len(own)] ** 2).sum()) or 1.0
        weights[len(own):] *= SURE
        return terms, weights / (math.sqrt((weights ** 2).sum()) or 1.0)

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic ones among the examples nearby, weighted by cosine and drawn to the overall rate."""
        return float(cosines @ self.labels[near] + self.rate) / (float(cosines.sum()) + 1)

    def scores(self, texts: Iterable[str]) -> Iterator[tuple[float, list]]:
        """How likely each text is toxic, and the ids of the examples that say so."""
        for near, cosines in self.index.nearest([self.vector(text) for text in texts], NEIGHBOURS):
            known = len(near) and self.curve[1] > 0
            score = 1 / (1 + math.exp(-self.curve[0] - self.curve[1] * self.vote(near, cosines))) if known else self.rate
            yield score, [self.ids[i] for i in near]


def _distinct_examples(sample: pd.DataFrame) -> pd.DataFrame:
    """One example for each group of near copies, which would count as so many proofs of their words.

    It is toxic if half of the group is or more.
    """
    group, first = list(range(len(sample))), {}

    def head(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, text in enumerate(sample["text"]):
        own = shingles(text)
        for band in bands(own).tolist() if len(own) else [text]:
            one, other = sorted((head(i), head(first.setdefault(band, i))))
            group[other] = one
    heads = np.array([head(i) for i in range(len(sample))], np.int64)
    toxic = (sample["toxic"].groupby(heads).mean() >= 0.5).astype(int)
    return sample.loc[toxic.index].assign(toxic=toxic).reset_index(drop=True)


def _sure_terms(texts: pd.DataFrame, rate: float) -> list[str]:
    """Terms whose share of toxic texts is higher than chance allows.

    The chance of so many toxic texts among a term's n is at most exp(-n * d), d being the
    relative entropy of its share to the overall rate. It must stay below ``CHANCE`` in all terms.
    """
    n, k = Counter(), Counter()
    for text, toxic in zip(texts["text"], texts["toxic"]):
        terms = {t for word in text_words(text) for t in _beginnings(word)}
        n.update(terms)
        if toxic:
            k.update(terms)
    limit = math.log(max(sum(m > 1 for m in n.values()), 1) / CHANCE)

    def sureness(term: str) -> float:
        share = k[term] / n[term]
        less = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
        return n[term] * (share * math.log(share / rate) + less)

    sure = {t for t in k if n[t] > 1 and k[t] > rate * n[t] and sureness(t) > limit}
    # A beginning found in as many texts as a longer term says nothing more.
    return sorted(sure - {t[:m] for t in sure for m in range(1, len(t)) if n[t[:m]] == n[t]})


def _how_common(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """In how many texts each term occurs; the last figure counts the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for terms in model.found(text):
                    found.update(terms.keys())
                found[len(model.rarity)] += 1
        yield pd.DataFrame(found.items(), columns=["term", "n"])

    counts = np.zeros(len(model.rarity) + 1)
    for row in texts.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return counts


def _curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The logistic curve through the examples' votes, by Newton's method; clean ones count ``CAUTION`` times."""
    rows, weights = np.column_stack([np.ones(len(votes)), votes]), np.zeros(2)
    counts = np.where(labels > 0, 1.0, CAUTION)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (counts * (labels - p)) - 0.01 * weights
        weights += np.linalg.solve((rows * (counts * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Broadcast:
    """Learn from the texts that ``labels`` (id, toxic 0 or 1) marks; null labels are left out.

    About ``EXAMPLES`` texts are read at most, picked by a hash of the id. How common a term is
    gets counted over all of ``docs``. Near copies are one example, that of the least id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.where("toxic in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, EXAMPLES / max(marked.count(), 1))
    texts = docs.select(field(id_col).alias("id"), F.coalesce(field(text_col), F.lit("")).alias("text"))
    picked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = _distinct_examples(texts.join(picked, "id").orderBy("id", "text").toPandas())
    n, k = len(sample), int(sample["toxic"].sum())
    rate = (k + 1) / (n + 2)
    words = sorted({w for text in sample["text"] for w in text_words(text)})
    sure = _sure_terms(sample, rate) if 0 < k < n else []
    model = ToxicityModel({w: i for i, w in enumerate(words)}, {t: len(words) + i for i, t in enumerate(sure)},
                          np.ones(len(words) + len(sure)), rate, texts.schema["id"].dataType.simpleString())
    common = _how_common(texts, model)
    model.rarity = np.log1p(common[-1] / np.maximum(common[:-1], 1))
    vectors = [model.vector(text) for text in sample["text"]]
    # Examples with the same main sure term, or else the same most usual word, lie together, which makes bounds tight.
    mains = [(int(t[np.argmax(np.where(t >= len(words), w, 0))]) if (t >= len(words)).any() else -1,
              int(t[np.argmax(common[t])]) if len(t) else -1) for t, w in vectors]
    order = sorted(range(n), key=lambda i: (mains[i], i))
    model.index = BlockMaxIndex([vectors[i] for i in order], len(model.rarity))
    model.labels, model.ids = sample["toxic"].to_numpy(float)[order], [sample["id"][i] for i in order]
    if sure:
        # Each example is judged by its neighbours without itself.
        votes = np.zeros(n)
        for i, (near, cosines) in enumerate(model.index.nearest([vectors[at] for at in order], NEIGHBOURS + 1)):
            votes[i] = model.vote(near[near != i][:NEIGHBOURS], cosines[near != i][:NEIGHBOURS])
        model.curve = _curve(votes, model.labels)
    return spark.sparkContext.broadcast(model)


def score_toxicity(docs: DataFrame, model: Broadcast, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``, the ids of the examples nearby.

    A null text counts as empty. Texts without a word of any example get the rate of toxic
    examples and no evidence. Columns named like a result are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"score double, predicted int, evidence array<{model.value.id_type}>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = list(model.value.scores(texts))
        return pd.DataFrame({"score": [s for s, _ in rows], "predicted": [int(s >= 0.5) for s, _ in rows],
                             "evidence": [e for _, e in rows]})

    return with_results(docs, scored(F.coalesce(field(text_col), F.lit(""))), RESULTS)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
