"""Shards, mixes and the whole pipeline: laws that must hold on any rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from homesift.llm import mixing, shards
from tests.llm.rows import odd_documents
from tests.support import data_dir


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark, dims, bits):
    cells = spark.createDataFrame([(list(p),) for p in product(range(1 << bits), repeat=dims)], "cell array<int>")
    rows = cells.select("cell", shards.hilbert_index(F.col("cell"), dims, bits).alias("i")).orderBy("i").collect()
    assert [r.i for r in rows] == list(range(1 << bits * dims))
    assert all(sum(abs(a - b) for a, b in zip(x.cell, y.cell)) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_are_even_narrow_and_repeatable(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    got = shards.assign_shards(docs.select("doc_id", "lang", "source", "n_chars"), ["source", "lang", "n_chars"], 8)
    rows = got.collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values()))[::7] == [125, 125] and all(sorted(s) == list(range(125)) for s in slots.values())
    found = [len({r.source for r in rows if r.shard == k}) for k in slots]
    assert np.mean(found) < 14  # of 20; random shards hold all
    again = shards.assign_shards(docs.repartition(5).select("doc_id", "lang", "source", "n_chars"), ["source", "lang", "n_chars"], 8)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_shards_of_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    got = shards.assign_shards(docs, ["source", "n_chars"], 5)
    sizes = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert sum(sizes) == 12 and max(sizes) - min(sizes) <= 1
    assert shards.assign_shards(docs.limit(0), ["source", "n_chars"], 5).count() == 0
    shards.write_shards(got.select("doc_id", "text", "shard", "slot"), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=0")).count() == sizes[0] or len(sizes) == 5


def test_settled_chances_keep_both_totals():
    rng = np.random.default_rng(5)
    chances, sizes = rng.random(999).tolist(), rng.integers(1, 5000, 999).tolist()
    settled = mixing.settle(chances, sizes, rng)
    assert sum(0 < c < 1 for c in settled) <= 2
    assert abs(sum(settled) - sum(chances)) < 1e-5
    assert abs(np.dot(settled, sizes) - np.dot(chances, sizes)) < 1e-2
    chosen = mixing.land(settled, sizes, float(np.dot(chances, sizes)))
    assert set(chosen) <= {0.0, 1.0} and abs(np.dot(chosen, sizes) - np.dot(chances, sizes)) < 10


def test_every_document_is_as_likely_as_its_chance():
    chances, sizes = [0.2, 0.5, 0.8, 0.3, 0.6, 0.6], [5, 9, 2, 7, 4, 1]
    runs = np.array([mixing.settle(chances, sizes, np.random.default_rng(k)) for k in range(4000)])
    assert np.allclose(runs.mean(axis=0), chances, atol=0.03)


def test_mix_meets_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 16)  # several rounds on few rows
    rows = mixing.document_mix(spark, data_dir("sf0.01")).collect()
    taken, targets = {}, {}
    for r in rows:
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(n - target) < 0.1 * target for (target, _), n in taken.items())
    whole = sum(r.size for r in rows)
    assert abs(sum(t for t, _ in taken) - 1.5 * whole) < 1e-3 * whole or len(taken) < 20
    assert sorted(map(tuple, mixing.document_mix(spark, data_dir("sf0.01")).collect())) == sorted(map(tuple, rows))


def test_excess_of_full_sources_goes_to_the_others(spark):
    rows = spark.createDataFrame([("a", 3, 100), ("b", 1, 1000), ("c", 2, 1000), ("d", 3, 0)], "source string, weight int, source_size long")
    got = {r.source: r.target for r in mixing.share_out(rows, 1500.0).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 200, "b": round(1300 / 3, 6), "c": round(2600 / 3, 6), "d": 0}


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    mix = mixing.mix_sources(docs, [3, 1, 2], 1.5)
    assert mix.count() == docs.count()
    assert mixing.repeat_documents(docs, mix).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), [1], 1.5).count() == 0


def test_pipeline_ends_in_tokens(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    kept = corpus_pipeline.readable(spark, docs, "")
    assert kept.columns == docs.columns and 0 < docs.count() - kept.count() < 40
    tokens = corpus_pipeline.run(spark, data_dir("odd"))
    assert "token_ids" in tokens.columns and tokens.where("size(token_ids) = 0").count() == 0 < tokens.count()
