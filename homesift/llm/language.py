"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters of the lower-cased text, with digits and signs read as
spaces, is hashed to one of 2 ** 16 features. Training counts the features of a bounded sample
of labelled texts per language in Spark. The resulting matrix of log probabilities (languages x
features) is small, is broadcast, and scores batches of texts in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents, with_results
from homesift.sources.tables import ship_package

FEATURES = 1 << 16
TRAINING_TEXTS = 4_000  # of each language, about; more do not change the matrix noticeably
MOST_LANGUAGES = 128  # bounds the broadcast matrix at 32 MB
SLICE = 1 << 18  # characters scored at a time
_NO_LETTERS = re.compile(r"[\W\d_]+")
RESULTS = ["lang_pred", "score"]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: Broadcast  # float32, features x languages


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of a text, a slice of it at a time."""
    codes = np.frombuffer((" " + _NO_LETTERS.sub(" ", text.lower()) + " ").encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), SLICE):
        part = codes[max(0, start - 2):start + SLICE].astype(np.uint32)
        new = min(start, 2)  # characters already read by the slice before
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (part[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (part[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
        yield np.concatenate([one[new:], two[max(0, new - 1):], three]) >> np.uint32(16)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of features by language over a whole partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
            for features in ngram_features(text.as_py()):
                own += np.bincount(features, minlength=FEATURES)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "feature": pa.array(seen, pa.int32()), "n": pa.array(own[seen], pa.int64())})


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> LanguageModel:
    """Learn from the rows that have a text and a language.

    At most about ``TRAINING_TEXTS`` texts of each language are read, picked by a hash of the
    id, so that a language that fills most of the table costs no more than any other.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(field(lang_col).alias("lang"), field(text_col).alias("text"),
                           field(id_col).alias("id")).where(
        "lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(totals) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in {lang_col}")
    languages = sorted(totals)
    matrix = np.zeros((FEATURES, len(languages)), np.float64)
    if languages:
        shares = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, TRAINING_TEXTS / n)])
        share = F.element_at(shares, F.col("lang"))
        picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
        counted = picked.mapInArrow(_feature_counts, "lang string, feature int, n long").groupBy("lang", "feature").agg(
            F.sum("n").alias("n")).toPandas()
        place = counted["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)
        matrix[counted["feature"].to_numpy(), place] = counted["n"].to_numpy()
    matrix += 0.5
    return LanguageModel(languages, spark.sparkContext.broadcast(np.log(matrix / matrix.sum(axis=0)).astype(np.float32)))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the text.

    A text that is null or has no letter is ``und`` with score 0. If the model has learned no
    language, ``lang_pred`` is null for texts with letters. Equal languages go to the first by
    name. Columns named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    languages, matrix = model.languages, model.log_probability

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        weights, best, scores = matrix.value, [], []
        for text in texts:
            total = sum(weights[f].sum(axis=0, dtype=np.float64) for f in ngram_features(text))
            k = int(np.argmax(total))
            best.append(languages[k])
            scores.append(1 / np.exp(total - total[k]).sum())
        return pd.DataFrame({"lang_pred": best, "score": scores})

    text = field(text_col)
    unread = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    unknown = F.struct(F.lit(None).cast("string").alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    read = scored(F.when(has_letter, text).otherwise("a")) if languages else unknown
    return with_results(docs, F.when(has_letter, read).otherwise(unread), RESULTS)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
