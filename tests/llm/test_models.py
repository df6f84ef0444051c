"""Language, toxicity and personal data: held-out accuracy, brute force and odd rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from homesift.llm import language, personal_data, toxicity
from tests.llm.rows import documents, odd_documents
from tests.support import data_dir


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, data_dir("sf0.01")).collect() if r.held_out]
    assert len(rows) > 100
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_long_texts_have_the_same_features_as_their_slices(monkeypatch):
    text = "Der schnelle braune Fuchs " * 20
    whole = np.sort(np.concatenate(list(language.ngram_features(text))))
    monkeypatch.setattr(language, "SLICE", 7)
    assert np.array_equal(whole, np.sort(np.concatenate(list(language.ngram_features(text)))))


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = language.predict_language(docs, language.fit_languages(docs))
    assert {r.doc_id for r in got.where("lang_pred = 'und'").collect()} == {1, 2, 3, 5}
    unlearned = language.predict_language(docs, language.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und", None}


@pytest.mark.parametrize("usual", [0.0, toxicity.USUAL, 2.0])
def test_block_index_finds_the_nearest_of_all(monkeypatch, usual):
    monkeypatch.setattr(toxicity, "USUAL", usual)
    rng = random.Random(1)
    vectors = []
    for _ in range(500):
        v = {t: rng.random() for t in rng.sample(range(30), rng.randrange(1, 6))}
        length = sum(w * w for w in v.values()) ** 0.5
        vectors.append({t: w / length for t, w in v.items()})
    arrays = [(np.array(list(v)), np.array(list(v.values()))) for v in vectors]
    index = toxicity.BlockMaxIndex(arrays, 30)
    for query, (terms, weights) in zip(vectors[:60], arrays):
        every = sorted((-round(sum(w * v.get(t, 0) for t, w in query.items()), 9), i) for i, v in enumerate(vectors))
        (found, cosines), = index.nearest([(terms, weights)], 10)
        assert list(zip((-cosines).tolist(), found.tolist())) == [x for x in every[:10] if x[0] < 0]


def test_short_lists_and_blocks_find_the_same(monkeypatch):
    rng = np.random.default_rng(5)
    arrays = [(np.sort(rng.choice(400, 9, replace=False)), rng.random(9)) for _ in range(700)]
    index = toxicity.BlockMaxIndex(arrays, 400)
    in_full = [(found.tolist(), cosines.tolist()) for found, cosines in index.nearest(arrays[:80], 10)]
    monkeypatch.setattr(toxicity, "SHORT", -1)
    assert [(found.tolist(), cosines.tolist()) for found, cosines in index.nearest(arrays[:80], 10)] == in_full


def test_only_words_that_begin_like_a_sure_term_are_cut(monkeypatch):
    """Made-up insults: one term is a beginning, the other a whole short word."""
    model = toxicity.ToxicityModel({"you": 0, "zorgly": 1}, {"zorgl": 2, "ug ": 3}, np.ones(4), 0.1, "bigint")
    cut, beginnings = [], toxicity._beginnings
    monkeypatch.setattr(toxicity, "_beginnings", lambda word: cut.append(word) or beginnings(word))
    assert model.found("You_ZORGLY zorgling, ug! ugly new words, you") == ({0: 2, 1: 1}, {2: 2, 3: 1})
    assert sorted(cut) == ["ug", "zorgling", "zorgly"]


def test_toxic_words_are_learned(spark):
    """Made-up texts: those labelled toxic hold one of two invented insults, with varied endings."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(20)]
        if i % 4 == 0:
            words[3] = rng.choice(["zorkel", "mubbat"]) + rng.choice("abcde")
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, rows)
    learned = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    got = toxicity.score_toxicity(docs, learned).where("doc_id >= 300").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)
    assert all(r.evidence[0] % 4 == 0 for r in got if r.predicted) and all(e < 300 for r in got for e in r.evidence)
    odd = odd_documents(spark)
    assert {r.predicted for r in toxicity.score_toxicity(odd, learned).collect()} == {0}
    # Whoever shares a word with an example has evidence, and no one else.
    known = {w for _, text in rows[:300] for w in text.split()}
    assert all(bool(r.evidence) == bool(known & set(r.text.split())) for r in got if not r.predicted)
    named = docs.withColumn("doc_id", F.concat(F.lit("text "), "doc_id"))
    by_name = spark.createDataFrame([(f"text {i}", toxic) for i, toxic in labels[:300]], "doc_id string, toxic int")
    again = toxicity.score_toxicity(named, toxicity.fit_toxicity(named, by_name)).where("predicted = 1").collect()
    assert again and all(r.evidence[0].startswith("text ") for r in again)
    none = toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(odd, none).count() == odd.count()


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain(text):
    """The rules read straight from their patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
    return sorted(found + [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15])


def test_rules_equal_their_patterns():
    rng = random.Random(3)
    for signs in ("a1@..-+% (2 4", "0123456789 -", "+12345 .()"):
        for _ in range(5000):
            text = "".join(rng.choices(signs, k=rng.randrange(3, 45)))
            assert personal_data.known_entities(text) == _plain(text), text
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_patterns_discover_what_no_rule_knows(spark):
    """Made-up contacts: after the same words as many known numbers stands one in another form."""
    rows = [(i, f"please call me at +1 555 010 {1000 + i} today") for i in range(40)]
    rows += [(100, "please call me at 555-010-7777 today"), (101, "the year was 2024-05-06 then")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[100].added] == [("phone", 18, 30)]
    assert got[100].known == [] and got[101].added == [] and len(got[0].known) == 1
    grouped = ["555 010 7777", "(555) 010 7777", "(555) 010-7777", "4111 1111 1111 1112"]
    more = rows + [(200 + k, f"please call me at {number} today") for k, number in enumerate(grouped)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, more)).collect()}
    assert [[(s.start, s.end) for s in got[200 + k].added] for k in range(4)] == [[(18, 18 + len(n))] for n in grouped]
    odd = odd_documents(spark)
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


@pytest.mark.parametrize("text, found", [
    ("id 555-010-7777 2024 x", ["555-010-7777"]), ("3782 822463 10006 12", ["3782 822463 10006"]),
    ("1.2.3.4 55512", ["55512"]), ("in 1999. 2000 more", []), ("a (12345) b", ["12345"]), ("01234 567890", ["01234 567890"])])
def test_groups_of_digits_are_one_identifier(text, found):
    """Made-up numbers, next to others that are not part of them."""
    assert [text[a:b] for a, b in personal_data.other_identifiers(text, personal_data.known_entities(text))] == found


@pytest.mark.parametrize("text", ["a" * 300_000, "@" * 100_000, "1" * 200_000, "+1" * 100_000, "a@" * 100_000, "1 " * 100_000])
def test_rules_read_long_runs_in_one_pass(text):
    assert personal_data.known_entities(text) == []
    list(personal_data.other_identifiers(text, []))


def test_address_parts_may_have_many_leading_zeros():
    zeros = "0" * 5000
    found = personal_data.known_entities(f"{zeros}1.2.3.{zeros} 1.2.3.256")
    assert [kind for _, kind, _ in found] == [1]
