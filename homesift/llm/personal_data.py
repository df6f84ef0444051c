"""Personal data in texts: rules first, then what stands where such data usually stands.

E-mail addresses, IP addresses, card numbers and phone numbers that follow the rules are seeds.
The words around them induce patterns ("call me at _"). Patterns and the strings found in them
form a graph that Spark scores in turns: a pattern is as sure as the strings it holds, a string
is as sure as its best pattern. Strings that no rule knows but a sure pattern holds are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.columns import field, read_documents
from homesift.sources.tables import materialize, ship_package

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3  # of scoring patterns and strings
SURE = 0.8  # confidence from which a string is added
SUPPORT = 3.0  # seeds, or strings as good, that a pattern needs
FEWEST_DIGITS = 5  # of an identifier that no rule knows and that has no @
LONG_NUMBER = 10  # digits after which only a card number goes on behind a blank
CARD_GROUPS = [(4, 4, 4, 4, 3), (4, 6, 5)]  # digits in the groups of a card number
WINDOW = 200  # characters on either side in which the neighbouring words are looked for

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_GROUP = re.compile(r"[0-9().-]+")
_JOINT = re.compile(r"\)?[ \xa0]\(?| [.-] ")
_EDGES = "\"'`.,;:!?()[]{}<>*#$%&="


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def known_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of everything that the rules find, in this order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _unclaimed(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings without blanks, with an @ or a digit, that no rule has claimed any part of."""
    claimed = iter(sorted((a, b) for a, _, b in known))
    start, end = next(claimed, (len(text), len(text)))
    for m in _OTHER.finditer(text):
        a = m.end() - len(m[0].lstrip(_EDGES))
        b = m.start() + len(m[0].rstrip(_EDGES))
        while end <= a:
            start, end = next(claimed, (len(text) + 1, len(text) + 1))
        if b <= start and a < b:
            yield a, b


def _joined(text: str, strings: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The strings, with groups of digits that make up one number put together."""
    start, end, groups = 0, 0, ()
    for a, b in strings:
        own = len(_digits(text[a:b])) if _GROUP.fullmatch(text, a, b) else 0
        more = (*groups, own)
        if own and groups and _JOINT.fullmatch(text, end, a) and (
                sum(groups) < LONG_NUMBER or any(more == card[:len(more)] for card in CARD_GROUPS)):
            end, groups = b, more
            continue
        if end:
            yield start, end
        start, end, groups = a, b, (own,) if own else ()
    if end:
        yield start, end


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings with an @ or several digits, also in groups, that no rule has claimed any part of."""
    for a, b in _joined(text, _unclaimed(text, known)):
        if "@" in text[a:b] or len(_digits(text[a:b])) >= FEWEST_DIGITS:
            # An opening bracket belongs to the string that closes it.
            opened = text[a - 1:a] == "(" and text[a:b].count(")") > text[a:b].count("(")
            yield a - opened, b


def patterns(text: str, start: int, end: int) -> list[str]:
    """The contexts of a string: two words before it, or one before and one after."""
    before = text[max(0, start - WINDOW):start].lower().split()[-2:]
    after = text[end:end + WINDOW].lower().split()[:1]
    return [" ".join([*before, "_"]), " ".join([*before[-1:], "_", *after])] if before else []


_SPAN = "array<struct<start: int, rank: int, end: int>>"
_MENTION = "array<struct<start: int, rank: int, end: int, form: string, patterns: array<string>>>"


def _extracted(texts: pd.Series) -> pd.DataFrame:
    spans, mentions = [], []
    for text in texts:
        known = known_entities(text)
        places = known + [(a, -1, b) for a, b in other_identifiers(text, known)]
        spans.append([{"start": a, "rank": k, "end": b} for a, k, b in known])
        mentions.append([{"start": a, "rank": k, "end": b, "form": text[a:b].lower(), "patterns": patterns(text, a, b)}
                         for a, k, b in places])
    return pd.DataFrame({"known": spans, "mentions": mentions})


def discover(mentions: DataFrame) -> DataFrame:
    """(form, rank): strings without a rule (rank -1) that sure patterns assign to a kind.

    Takes (form, rank, patterns). Each pattern's confidence in a kind is the sum of its distinct
    strings' confidence over their number plus one, so a few strings never make it sure.
    """
    edges = materialize(mentions.select("form", "rank", F.explode("patterns").alias("pattern")).distinct())
    weights = edges.groupBy("pattern").agg(F.countDistinct("form").alias("strings"))
    seeds = edges.where("rank >= 0").select("pattern", "form", "rank", F.lit(1.0).alias("sure"))
    unknown = edges.where("rank < 0").select("pattern", "form")
    believed, found = seeds, None
    for _ in range(ROUNDS):
        scores = believed.groupBy("pattern", "rank").agg(F.sum("sure").alias("held")).where(F.col("held") >= SUPPORT).join(
            weights, "pattern").select("pattern", "rank", (F.col("held") / (F.col("strings") + 1)).alias("sure"))
        best = unknown.join(scores, "pattern").groupBy("form").agg(F.max(F.struct("sure", -F.col("rank"), "rank")).alias("best"))
        found = materialize(best.select("form", "best.rank", "best.sure"))
        believed = seeds.unionByName(unknown.join(found, "form").select("pattern", "form", "rank", "sure"))
    return found.where(F.col("sure") >= SURE).select("form", "rank")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``known`` and ``added`` entities as arrays of (start, kind, end).

    Places count characters, the end exclusive; entities stand in the order of start, then kind.
    ``known`` follow the rules, ``added`` come from patterns and overlap none of them. A null
    text counts as empty and has neither.
    """
    ship_package(docs.sparkSession)
    extracted = F.pandas_udf(_extracted, f"known {_SPAN}, mentions {_MENTION}")
    read = docs.select(field(id_col).alias("id"), extracted(F.coalesce(field(text_col), F.lit(""))).alias("read"))
    # Written once, so the row numbers hold for all that follows.
    rows = materialize(read.select(F.monotonically_increasing_id().alias("row"), "id", "read.known", "read.mentions"))
    mentions = rows.select("row", F.inline("mentions"))
    added = mentions.where("rank < 0").drop("rank").join(discover(mentions), "form").groupBy("row").agg(
        F.collect_list(F.struct("start", "rank", "end")).alias("added"))
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def named(spans: Column) -> Column:
        return F.transform(F.array_sort(spans), lambda s: F.struct(
            s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end")))

    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col), named(F.col("known")).alias("known"),
        named(F.coalesce("added", F.expr(f"cast(array() as {_SPAN})"))).alias("added"))


def written(spans: Column) -> Column:
    """Entities as kind:start:end, joined by commas in the order of start, then kind."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in all documents, by rule and by pattern."""
    known = F.col("known")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, source_dir)).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(written(known), 256).alias("base_sha256"),
        written(F.concat("known", "added")).alias("spans"))
