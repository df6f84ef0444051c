"""Schools read from JSON text, against Python's own reader."""

import json
import random

from pyspark.sql import functions as F

from homesift.functions import schools as S


def value(draw: random.Random, depth: int = 0) -> str:
    """Made-up JSON, in which objects may repeat a key."""
    kind = draw.choice("nnsstoa" if depth < 3 else "nst")
    if kind == "n":
        return draw.choice(["1", "7", "7.0", "-3", "2.5", "1e2", "12345678901234567890"])
    if kind == "s":
        return draw.choice(['"0.4"', '"12.3"', '"x y"', '"\\u00e9"', '"]"', '"}\\""', '""'])
    if kind == "t":
        return draw.choice(["null", "true", "false"])
    space = draw.choice(["", " ", "\n"])
    if kind == "o":
        keys = draw.choices(["rating", "distance", "name", "a"], k=draw.randint(0, 4))
        return "{" + f",{space}".join(f'"{k}":{space}{value(draw, depth + 1)}' for k in keys) + space + "}"
    return "[" + f"{space},".join(value(draw, depth + 1) for _ in range(draw.randint(0, 3))) + "]"


def test_any_json_list_counts_whatever_its_objects_repeat(spark):
    draw = random.Random(8)
    texts = [f"[{value(draw)},{value(draw)}]" for _ in range(200)] + [value(draw) for _ in range(100)]
    texts += [t[:-1] for t in texts[:40]] + [t + x for t in texts[:60] for x in draw.sample(["]", "}", ",1", " 2", ' ,"x":[2', '],"x":[[2]'], 1)]
    texts += ['[{"rating":1,"rating":2}]', '[1]],"x":[[2]', "", " ", "[]", "[null]", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select(
        "k", S.has_elements(F.col("t")).alias("has"), S.parse_schools(F.col("t"), "rating", "distance").alias("schools")).collect()
    for r in rows:
        try:
            read = json.loads(texts[r.k] or "")
        except ValueError:
            read = None
        assert r.has == (isinstance(read, list) and len(read) > 0), texts[r.k]
        if not isinstance(read, list):
            assert r.schools is None, texts[r.k]
            continue
        fields = [e if isinstance(e, dict) else {} for e in read]
        want = [(x if type(x := e.get("rating")) is int and abs(x) < 2 ** 31 else None, y if isinstance(y := e.get("distance"), str) else None) for e in fields]
        assert [tuple(s) for s in r.schools] == want, texts[r.k]
