"""Repeated lines, spelling variants and vector codes against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from homesift.llm import line_dedup, spelling, vector_codes
from tests.llm.rows import CLASHING, documents, odd_documents
from tests.support import data_dir


def plain_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain_lines(rows: list[tuple]) -> dict:
    """(n_lines, n_dropped, text left) by id, from a dictionary of all lines."""
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[plain_key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(plain_key(x)) < 10 or min(held[plain_key(x)]) == doc_id]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


@pytest.mark.parametrize("most_bits", [line_dedup.MOST_BITS, 1 << 16])
def test_repeated_lines_equal_a_dictionary_of_all_lines(spark, most_bits):
    draw = random.Random(3)
    pool = [f"line number {k} of the pool" for k in range(60)] + ["short", "", "  ", "ÄÖÜäöü 7.5", "x" * 9, "é" * 10, " abcdefghij"]
    rows = [(k, "\n".join(draw.choice([" ", "", "\t"]) + draw.choice([x, x.upper()]) for x in draw.choices(pool, k=draw.randint(1, 12))))
            for k in range(200)] + [(1000, None), (1001, ""), (1002, "only once in all texts\nonly once in all texts")]
    got = line_dedup.drop_repeated_lines(documents(spark, rows), most_bits=most_bits).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got} == plain_lines(rows)


def test_odd_documents_keep_their_columns_and_repeated_ids_are_one_document(spark):
    docs = odd_documents(spark)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"] and out.count() == docs.count()
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    rows = documents(spark, [(None, "a line in several rows"), (5, "a line in several rows"), (5, "a line in several rows"), (None, "another line here"),
                             (None, "another line here")])
    assert Counter((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(rows).collect()) == Counter({
        (None, ""): 1, (5, "a line in several rows"): 2, (None, "another line here"): 2})


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_variants(counts: dict[str, int], times: int = 10) -> dict:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    draw = random.Random(5)
    found = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: found(words, block))
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 8))): 10 ** draw.randint(0, 6) for _ in range(500)}
    counts |= {"colour": 5000, "colours": 400, "colourz": 3, "x" * 3000: 4, "x" * 3001: 50}
    rows = spelling.group_spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == plain_variants(counts)
    assert len(rows) == len(counts)


def test_words_are_runs_of_letters_counted_over_all_texts(spark):
    docs = documents(spark, [(1, "Straßen STRASSEN straßen-bahnhof"), (2, None), (3, ""), (4, "bahnhof Überall überall x1bahnhof")])
    counts = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert counts == {"straßen": 2, "bahnhof": 3}
    assert spelling.count_words(odd_documents(spark)).count() == 0
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_spelling_variants(empty).count() == 0
    odd = spark.createDataFrame([(None, 3), ("twice", 2), ("twice", 3), ("a", 1)], "word string, n long")
    assert {(r["word"], r["n"]) for r in spelling.group_spelling_variants(odd).collect()} == {("twice", 5), ("a", 1)}


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Every part held against every entry, in whole numbers."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // parts
    cut = {i: [vectors[i][p * width:(p + 1) * width] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]
    for step in range(rounds + 1):
        away = {i: [min((sum((a - b) ** 2 for a, b in zip(cut[i][p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for i in ids}
        if step < rounds:
            for p in range(parts):
                for k in range(len(books[p])):
                    own = [cut[i][p] for i in ids if away[i][p][1] == k]
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)] if own else books[p][k]
    return {i: (bytes(k for _, k in away[i]), sum(d for d, _ in away[i])) for i in ids}, books


@pytest.mark.parametrize("entries, rounds, kept", [(16, 2, 8), (16, 6, 3), (1, 2, 8), (300 // 10, 4, 1)])
def test_vector_codes_equal_those_from_all_distances(spark, entries, rounds, kept):
    draw = np.random.default_rng(entries)
    middles = draw.normal(size=(9, 8))
    rows = [(int(k), [float(x) for x in middles[k % 9] + 0.2 * draw.normal(size=8)], "a") for k in range(400)]
    rows += [(400 + k, rows[7][1], "b") for k in range(50)]
    whole = {k: [int(np.floor(256 * x)) for x in v] for k, v, _ in rows}
    odd = [(900, None, None), (901, [None] * 8, None), (902, [float("nan")] * 8, ""), (903, [float("-inf")] * 8, ""), (904, [], ""),
           (905, [1.0] * 16, ""), (906, [1.0] * 7, ""), (907, [1e30] * 8, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, error string").repartition(5)
    codes, books = vector_codes.compress_vectors(vectors, parts=4, entries=entries, rounds=rounds, kept=kept)
    want, want_books = plain_codes(whole, 4, entries, rounds)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books and codes.columns == ["vec_id", "code", "error"]


def test_embeddings_with_nulls_and_no_rows(spark):
    folder = data_dir("odd")
    rows = vector_codes.embedding_codes(spark, folder).collect()
    given = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r["embedding"] is not None and None not in r["embedding"]]
    whole = {r["vec_id"]: [int(np.floor(256 * x)) for x in r["embedding"]] for r in given if np.isfinite(r["embedding"]).all()}
    want, books = plain_codes(whole, 16, 64, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == {k: (c.hex(), e) for k, (c, e) in want.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in rows} == {hashlib.sha256(text.encode()).hexdigest()}
    labels = {r["vec_id"]: r["label"] for r in given}
    sums = Counter()
    for k, (_, error) in want.items():
        sums[labels[k]] += error
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in rows)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(empty)[0].count() == 0


def test_clashing_names_survive_compression(spark):
    one = spark.createDataFrame([(1, [0.5] * 16)], "vec_id long, embedding array<double>").selectExpr("*", *[f"'own' as `{c}`" for c in CLASHING])
    assert vector_codes.compress_vectors(one)[0].first()["kept"] == "own"
