"""Exact and near duplicates against brute force, with collisions, hot groups and odd rows."""

import random

from pyspark.sql import functions as F

from homesift.llm import exact_dedup, near_dup
from tests.llm.rows import documents, odd_documents
from tests.support import data_dir


def test_equal_texts_keep_the_longest_original_then_the_least_id(spark):
    docs = documents(spark, [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, "c"), (1, None), (2, " ")])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect()}
    assert got == {5: (4, 3, False), 3: (4, 3, False), 4: (4, 3, True), 9: (9, 1, True), 1: (2, 2, False), 2: (2, 2, True)}


def test_colliding_hashes_do_not_join_different_texts(spark):
    docs = documents(spark, [(1, "aa"), (2, "ab"), (3, "a a"), (4, "b")])
    same = exact_dedup.mark_duplicates(docs, hash_of=lambda text: F.substring(text, 1, 1))
    assert {r.doc_id: r.keep_id for r in same.collect()} == {1: 3, 2: 2, 3: 3, 4: 4}


def test_exact_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert exact_dedup.mark_duplicates(docs).count() == docs.count()
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").strip() for r in left.collect()]
    assert len(texts) == len(set(texts)) == 8
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def _components(texts, percent=75):
    """Brute force: every pair of shingle sets, then union of the linked ones."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def _edited(rng, words, share):
    return " ".join(rng.choice("xyzuvw") * 3 + str(rng.random()) if rng.random() < share else w for w in words)


def test_near_duplicates_equal_brute_force(spark):
    """Edited copies of a few texts, by a little or a lot, so that many pairs lie around the limit."""
    rng = random.Random(4)
    texts = {}
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 80, 150]))]
        for copy in range(40):
            texts[len(texts)] = _edited(rng, words, rng.choice([0, 0.01, 0.03, 0.05, 0.1]))
    texts |= {1000: "Four words, no more", 1001: "four words, no MORE", 1002: "", 1003: " ", 1004: "four words, no"}
    found = near_dup.mark_near_duplicates(documents(spark, list(texts.items()))).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert got == _components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_links_between_members_far_from_the_hub_are_found(spark):
    """Blocks of the full comparison: two sets are near each other but not the hub."""
    sets = {"hub": range(100), "a": range(50, 150), "b": range(52, 152), "c": range(300, 400)}
    rows = [(k.encode(), [int(x) for x in v]) for k, v in sets.items()]
    pairs = spark.createDataFrame([(b"hub", k.encode()) for k in "abc"], "hub binary, set_id binary")
    links = near_dup._links(pairs, spark.createDataFrame(rows, "set_id binary, shingles array<long>"), 75)
    assert {frozenset(map(bytes, r)) for r in links.collect()} == {frozenset([b"a", b"b"])}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "one long, other long")
    got = {r.node: r.component for r in near_dup.connected(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert near_dup.mark_near_duplicates(docs).count() == docs.count()
    assert near_dup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dup.mark_near_duplicates(docs.limit(0)).count() == 0
    assert exact_dedup.exact_duplicates(spark, data_dir("odd")).count() == 1000
