"""Alternatives for buyers on small made-up tables: similar homes, trade-offs and searches by words."""

import math
import random

import pytest
from homesift.operators import tradeoffs as S
from homesift.operators import wording as D


def test_unbeaten_homes_equal_all_pairs(spark):
    draw = random.Random(6)
    rows = [(f"p{k:03d}", None, draw.randint(30, 60) * 1000, draw.choice([None, *range(900, 930)]), draw.choice(["AL", "NY"]), "X", 2, 1.0,
             draw.choice([None, *[x / 10 for x in range(20)]])) for k in range(600)]
    homes = spark.createDataFrame(rows, "pid string, address string, price long, sqft int, state string, city string, beds int, baths double, "
                                        "min_distance_num double").repartition(6)
    asked = [(1, None, None, None), (2, 45_000, "AL", None), (3, None, "AL", 915), (4, 10, None, None), (5, 50_000, "NY", 920)]
    requests = spark.createDataFrame([(k, b, s, None, None, None, q) for k, b, s, q in asked],
                                     "request_id long, budget long, state string, city string, beds int, baths double, sqft int")
    want = set()
    for k, budget, state, sqft in asked:
        own = [(r[0], r[2], r[3], r[8]) for r in rows if r[3] and r[8] is not None and (not budget or r[2] <= budget) and (not state or r[4] == state)
               and (not sqft or r[3] >= sqft)]
        want |= {(k, p, None, c, s, d) for p, c, s, d in own if not any(
            a <= c and b >= s and e <= d and (a, b, e) != (c, s, d) for _, a, b, e in own)}
    got = [tuple(r) for r in S.request_tradeoffs(requests, homes).collect()]
    assert len(got) == len(want) and set(got) == want


def test_searches_by_words_equal_scores_of_all_listings(spark):
    draw = random.Random(9)
    vocabulary = [f"w{k}" for k in range(60)]
    chances = [1 / (k + 1) for k in range(60)]
    homes = [(f"p{k:03d}", draw.choice([None, *[f"{n} A St" for n in range(150)]]), " ".join(draw.choices(vocabulary, chances, k=draw.randint(0, 40))))
             for k in range(400)] + [("none", "x", None), ("blank", "y", " ,. ")]
    searches = [(str(k), draw.choices(vocabulary, k=draw.randint(1, 12))) for k in range(40)] + [("common", ["w0", "w1"]), ("unknown", ["zzz"])]
    listings = spark.createDataFrame(homes, "pid string, address string, description string")
    found = D.search_words(spark.createDataFrame(searches, "search string, words array<string>"), D.build_index(listings), listings.select("pid", "address"), k=7)
    texts = {pid: text.replace(",.", "").split() for pid, _, text in homes if text is not None}
    address = {pid: a for pid, a, _ in homes}
    mean = sum(map(len, texts.values())) / len(texts)
    n = {w: sum(w in t for t in texts.values()) for w in vocabulary}
    want = {}
    for name, words in searches:
        scores = []
        for pid, text in texts.items():
            adds = [math.log(1 + (len(texts) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
                    for w in set(words) if (f := text.count(w))]
            if adds:
                scores.append((-round(sum(adds), 6), pid))
        seen, kept = set(), []
        for score, pid in sorted(scores):
            if address[pid] not in seen:
                seen.add(address[pid])
                kept.append((pid, -score))
        want |= {(name, k + 1): x for k, x in enumerate(kept[:7])}
    got = {(r.search, r.position): (r.pid, r.score) for r in found.collect()}
    assert got == want
