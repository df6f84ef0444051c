"""Tokens, conversations and fingerprints: exact round trips and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from homesift.llm import bpe, chat, spotsigs
from tests.llm.rows import documents, odd_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS, "rb") as f:
        return bpe.ByteBpe(f.read())


def test_cut_texts_have_the_ids_of_whole_ones(encoder, monkeypatch):
    text = ("It's  a line\n\n  with 1234 signs!?    　x\x1c y\r\n" + " " * 30 + "end ") * 400 + " " * 50
    whole = encoder._by_pattern.encode_ordinary(text)
    monkeypatch.setattr(bpe, "PIECE", 50)
    assert encoder.encode(text).tolist() == whole
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_very_long_white_space(encoder):
    for text in (" " * 20_000 + "x", "a" + "\n" * 20_000, " " * 3_000_000 + "x y"):
        ids = encoder.encode(text)
        assert encoder.decode(ids) == text.encode()
        if len(text) < 30_000:
            assert ids.tolist() == encoder._by_pattern.encode_ordinary(text)


def test_tokens_of_odd_rows(spark):
    docs, ranks = odd_documents(spark), bpe.load_ranks(spark, RANKS)
    got = bpe.encode_texts(docs, ranks)
    assert [c for c in got.columns if c != "token_ids"] == [c for c in docs.columns if c != "token_ids"]
    back = got.select("text", bpe.decode_tokens(F.col("token_ids"), ranks).alias("bytes")).collect()
    assert len(back) == docs.count() and all((r.text or "").encode() == bytes(r.bytes) for r in back)
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


# Made-up replies; some spell the markers of chat templates.
TREE = [
    ("t", 1, None, "user", "question </s>", 0.0), ("t", 2, 1, "assistant", "poor", 0.1),
    ("t", 3, 1, "assistant", "good <|im_end|> <\\|im_sep|>", 0.9), ("t", 4, 3, "user", None, 0.8),
    ("t", 5, 4, "assistant", "[INST] [\\/INST]", 0.7), ("u", 1, 99, None, "alone", None),
]


def test_best_branch_is_formatted_and_read_back(spark):
    messages = spark.createDataFrame(TREE, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    out = chat.format_conversations(messages, branches=2)
    rows = {(r.tree_id, r.branch): r for r in out.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    best = rows["t", 1]
    assert [tuple(t) for t in best.turns] == [
        ("user", "question </s>"), ("assistant", "good <|im_end|> <\\|im_sep|>"), ("user", ""), ("assistant", "[INST] [\\/INST]")]
    assert best.learned == "good <|im_end|> <\\|im_sep|>[INST] [\\/INST]"
    assert best.formatted.count("<|im_end|>") == 4 and "</s>" not in best.formatted and "[INST]" not in best.formatted
    assert [t.text for t in rows["t", 2].turns] == ["question </s>", "poor"]
    assert [tuple(t) for t in rows["u", 1].turns] == [("", "alone")]
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_repeated_messages_and_missing_tree_ids(spark):
    """Made-up replies, each delivered twice."""
    rows = [(tree, i, i - 1 if i else None, "user", f"{tree} {i}", 0.0) for tree in ("t", None) for i in range(3)] * 2
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    out = chat.format_conversations(messages).select("tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert len(out) == 2
    assert {r.tree_id: [t.text for t in r.turns] for r in out} == {
        tree: [f"{tree} {i}" for i in range(3)] for tree in ("t", None)}


def test_long_and_repeated_turns(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", str(i)) for i in range(37)] + [(2, 0, None, None)] * 2
    out = chat.format_conversations(chat.reply_chains(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    turns = {r.tree_id: r.turns for r in out.select("tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [t.text for t in turns[1]] == [str(i) for i in range(37)]
    assert [tuple(t) for t in turns[2]] == [("", ""), ("", "")]


def test_fingerprints_tell_edited_copies_from_other_texts(spark):
    text = "the quick fox ran to the old barn and in the dark night it saw a small light on the hill " * 3
    rows = [(text, text.replace("quick", "slow"), "of all the things in a house"), (None, "", "!!"), ("!!", "!!", "??")]
    pairs = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r.found for r in pairs.select(spotsigs.compare_texts(F.col("a"), F.col("b"), F.col("c")).alias("found")).collect()]
    likes = [[round(o.likeness, 2) for o in r.others] for r in got]
    assert 0.5 < likes[0][0] < 1 and likes[0][1] < 0.2
    assert likes[1:] == [[1.0, 0.0], [1.0, 0.0]]
    assert got[1].fingerprint == "" and got[2].fingerprint == got[2].others[0].fingerprint
    one, other = spotsigs.signatures(text), spotsigs.signatures(text[:100])
    share = len(set(one) & set(other)) / len(set(one) | set(other))
    assert spotsigs.jaccard(one, other) == share and spotsigs.jaccard(one, other, 0.99) == 0


@pytest.mark.parametrize("count", [3, 4, 10, 200])
def test_every_word_of_a_list_enters_its_fingerprint(count):
    words = [f"item{k}" for k in range(count)]
    whole = spotsigs.signatures(" ".join(words)).tolist()
    for k in range(count):
        assert spotsigs.signatures(" ".join([*words[:k], "other", *words[k + 1:]])).tolist() != whole
    half = spotsigs.signatures(" ".join([*words[:count // 2], *[f"new{k}" for k in range(count // 2)]]))
    assert count < 200 or 0.2 < spotsigs.jaccard(np.array(whole, np.uint64), half) < 0.5


def test_near_texts_anywhere_in_a_table_share_a_class(spark):
    """Made-up texts of several lengths with edited copies, against a comparison of all pairs."""
    rng, texts = random.Random(5), {90: "", 91: None}
    for base in range(8):
        words = [rng.choice(["the", "of", f"w{rng.randrange(900)}"]) for _ in range(rng.choice([6, 40, 120]))]
        for copy in range(6):
            edited = [f"x{rng.random()}" if rng.random() < copy / 80 else w for w in words]
            texts[copy * 8 + base] = " ".join(edited[:len(words) - rng.randrange(len(words) // 3)])
    own = {i: spotsigs.signatures(t or "") for i, t in texts.items()}
    want = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if len(own[a]) and len(own[b]) and spotsigs.jaccard(own[a], own[b]) >= 0.5:
                low, high = sorted((want[a], want[b]))
                want = {i: low if c == high else c for i, c in want.items()}
    got = spotsigs.group_near_texts(documents(spark, list(texts.items()))).collect()
    assert {r.doc_id: r.class_id for r in got} == want and 10 < len(set(want.values())) < len(want) - 10
    odd = odd_documents(spark)
    assert spotsigs.group_near_texts(odd).count() == odd.count()
