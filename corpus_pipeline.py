"""From raw documents to training tokens, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm import bpe, exact_dedup, language, mixing, near_dup
from homesift.llm.columns import read_documents, without
from homesift.sources.tables import materialize


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without any letter."""
    found = language.predict_language(docs.select(F.struct("*").alias("row"), "text"), language.fit_languages(docs))
    return found.where("lang_pred is null or lang_pred <> 'und'").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal text."""
    return exact_dedup.drop_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them twice."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, [3, 1, 2], 1.5))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to the ids a model is trained on."""
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(docs, ranks).select(*without(docs, ["text"]), "token_ids")


STAGES = [
    ("language", readable),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
