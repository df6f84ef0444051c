"""Advisor sessions: route each turn to an address lookup or a new search.

A turn is a lookup when the shortlist in force (the last search's) holds an address that,
lower-cased, starts with the lower-cased utterance; otherwise it is a search whose shortlist
replaces the state, even when empty. Whether a turn searches depends on earlier routing, so
the routing is a fold over each session's turns in order.

The fold runs where the data already is: turns are hash-partitioned by session and sorted
within partitions, and a small generator walks each partition keeping only the current
session's shortlist (at most k addresses) in memory, however long a session is. Everything
else (candidate shortlists, texts, details, prefix matches) is plain Spark work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.formatting import UNKNOWN_ADDRESS

TURN_KEY = ("session_id", "turn_no")
BEFORE_ALL = -(2 ** 31)  # number of no real turn, lower than all

ROUTED_SCHEMA = (
    "session_id bigint, turn_no int, action string, state_turn_before int, "
    "detail_position int, detail_address string, state_turn_after int, shortlist_size int"
)


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (session_id, turn_no): redelivered turns are identical copies."""
    return turns.dropDuplicates(list(TURN_KEY))


def _route_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    session = None
    state_lc: list = []
    state_addr: list = []
    state_turn = None
    for pdf in batches:
        out = {k: [] for k in ("session_id", "turn_no", "action", "state_turn_before",
                               "detail_position", "detail_address", "state_turn_after",
                               "shortlist_size")}
        for sid, tno, typed, cand_lc, cand_addr in zip(
            pdf["session_id"], pdf["turn_no"], pdf["typed_lc"], pdf["cand_lc"], pdf["cand_addr"]
        ):
            if sid != session:
                session, state_lc, state_addr, state_turn = sid, [], [], None
            if tno == BEFORE_ALL:  # the shortlist that the session begins with
                state_lc, state_addr, state_turn = list(cand_lc), list(cand_addr), int(tno)
                continue
            hit = -1
            for i, address in enumerate(state_lc):
                if typed is not None and address is not None and address.startswith(typed):
                    hit = i
                    break
            before = state_turn
            if hit >= 0:
                action, position, address = "detail", hit + 1, state_addr[hit]
            else:
                action, position, address = "search", None, None
                state_lc = list(cand_lc) if cand_lc is not None else []
                state_addr = list(cand_addr) if cand_addr is not None else []
                state_turn = int(tno)
            out["session_id"].append(sid)
            out["turn_no"].append(tno)
            out["action"].append(action)
            out["state_turn_before"].append(before)
            out["detail_position"].append(position)
            out["detail_address"].append(address)
            out["state_turn_after"].append(state_turn)
            out["shortlist_size"].append(len(state_lc))
        frame = pd.DataFrame(out)
        for c in ("state_turn_before", "detail_position", "state_turn_after"):
            frame[c] = frame[c].astype("Int32")
        yield frame


def candidate_arrays(turns: DataFrame, turn_lists: DataFrame) -> DataFrame:
    """Per turn: lower-cased utterance and the addresses its search would list, in order."""
    lists = (
        turn_lists.groupBy(*TURN_KEY)
        .agg(F.array_sort(F.collect_list(F.struct("position", "address"))).alias("_c"))
        .select(*TURN_KEY,
                F.transform("_c", lambda c: F.lower(c["address"])).alias("cand_lc"),
                F.transform("_c", lambda c: c["address"]).alias("cand_addr"))
    )
    return turns.select(*TURN_KEY, F.lower("utterance").alias("typed_lc")).join(
        lists, list(TURN_KEY), "left")


def route(turns: DataFrame, turn_lists: DataFrame) -> DataFrame:
    """Route every distinct turn (see module doc). ``turn_lists`` holds, per turn, the
    shortlist a search at that turn produces (session_id, turn_no, position, address, ...).
    Lists of the turn ``BEFORE_ALL`` are those that their sessions begin with. A turn without an
    utterance names no address, so it is a search."""
    from homesift.sources.tables import ship_package

    ship_package(turns.sparkSession)
    begun = turn_lists.where(F.col("turn_no") == BEFORE_ALL).select(
        *TURN_KEY, F.lit(None).cast("string").alias("utterance")).distinct()
    arrays = candidate_arrays(turns.select(*TURN_KEY, "utterance").union(begun), turn_lists)
    return (
        arrays.repartition("session_id")
        .sortWithinPartitions(*TURN_KEY)
        .mapInPandas(_route_partition, ROUTED_SCHEMA)
    )


def detail_texts(routed: DataFrame, turn_lists: DataFrame, descriptions: DataFrame) -> DataFrame:
    """(session_id, turn_no, detail_text) of the turns that looked up an address.

    ``descriptions`` (pid, description) is read only for the listings that lookups print, so
    shortlists need not carry long texts.
    """
    from homesift.operators.responses import details_of

    picked = (
        routed.where(F.col("action") == "detail")
        .select("session_id", "turn_no", "state_turn_before", "detail_position")
        .join(turn_lists.select("session_id", F.col("turn_no").alias("state_turn_before"),
                                F.col("position").alias("detail_position"), "pid", "address",
                                "city", "state", "price", "beds", "baths", "sqft"),
              ["session_id", "state_turn_before", "detail_position"])
        .join(descriptions, "pid", "left")
    )
    return picked.select(*TURN_KEY, details_of(picked).alias("detail_text"))


def route_responses(routed: DataFrame, turns: DataFrame, turn_lists: DataFrame,
                    search_texts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The reply of each routed turn: a search's composed answer or a lookup's detail text.

    ``search_texts`` holds (session_id, turn_no, response) for every turn as if it searched.
    """
    detail = detail_texts(routed, turn_lists, descriptions)
    return (
        routed.join(turns.select(*TURN_KEY, "request_id"), list(TURN_KEY))
        .join(search_texts, list(TURN_KEY), "left")
        .join(detail, list(TURN_KEY), "left")
        .select(
            *TURN_KEY, "action",
            F.when(F.col("action") == "search", F.col("request_id")).alias("request_id"),
            F.col("detail_address").alias("address"),
            "shortlist_size",
            F.when(F.col("action") == "search", F.col("response"))
            .otherwise(F.col("detail_text")).alias("response"),
        )
    )


def match_address_prefix(routed: DataFrame, turns: DataFrame, turn_lists: DataFrame) -> DataFrame:
    """Addresses of the shortlist in force before each turn that start with what was typed."""
    from homesift.functions.text import starts_with_ignoring_case

    state = turn_lists.select("session_id", F.col("turn_no").alias("state_turn_before"),
                              "position", "address")
    return (
        routed.select(*TURN_KEY, "state_turn_before")
        .join(turns.select(*TURN_KEY, "utterance"), list(TURN_KEY))
        .join(state, ["session_id", "state_turn_before"])
        .where(F.col("address").isNotNull()
               & starts_with_ignoring_case(F.col("address"), F.col("utterance")))
        .select(*TURN_KEY, "position", "address")
    )


def first_address_match(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("action") == "detail").select(
        *TURN_KEY, F.col("detail_position").alias("position"), F.col("detail_address").alias("address"))


def turn_shortlists(routed: DataFrame, turn_lists: DataFrame) -> DataFrame:
    return (
        routed.where(F.col("action") == "search").select(*TURN_KEY)
        .join(turn_lists, list(TURN_KEY))
        .select(*TURN_KEY, "position", "pid", "address", "price")
    )


def session_final_state(routed: DataFrame, turn_lists: DataFrame) -> DataFrame:
    last = routed.groupBy("session_id").agg(
        F.max_by("state_turn_after", "turn_no").alias("turn_no"))
    return last.join(turn_lists, list(TURN_KEY)).select(
        "session_id", "position", "pid", "address", "price")


def session_routing_counts(routed: DataFrame) -> DataFrame:
    search = F.col("action") == "search"
    return routed.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("int").alias("turns"),
        F.count(F.when(search, 1)).cast("int").alias("searches"),
        F.count(F.when(~search, 1)).cast("int").alias("details"),
        F.count(F.when(search & (F.col("shortlist_size") == 0), 1)).cast("int").alias("empty_searches"),
    )


def session_history(routed: DataFrame, turns: DataFrame, replies: DataFrame) -> DataFrame:
    """For each search turn, the session's earlier search turns with their replies, in order."""
    earlier = (Window.partitionBy("session_id").orderBy("turn_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    searches = (
        routed.where(F.col("action") == "search").select(*TURN_KEY)
        .join(turns.select(*TURN_KEY, "utterance", "request_id"), list(TURN_KEY))
        .join(replies.select("request_id", "reply_text"), "request_id", "left")
    )
    return searches.select(
        *TURN_KEY,
        F.collect_list(F.struct("turn_no", "utterance", "reply_text")).over(earlier).alias("history"),
    )


def turns_until_quit(turns: DataFrame) -> DataFrame:
    """Turns answered before a follow-up of 'quit' (lower-cased, not trimmed) ends the session."""
    earlier = (Window.partitionBy("session_id").orderBy("turn_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    quits = F.coalesce(F.lower(F.col("follow_up")) == F.lit("quit"), F.lit(False))
    return (
        distinct_turns(turns)
        .withColumn("quits", quits)
        .withColumn("_ended", F.max(F.col("quits").cast("int")).over(earlier))
        .where(F.coalesce(F.col("_ended"), F.lit(0)) == 0)
        .select(*TURN_KEY, "utterance", "quits")
    )


def describe_typed(routed: DataFrame, details: DataFrame) -> DataFrame:
    """Every turn as a typed address: the listing's details, or a message that it is unknown."""
    return routed.select(*TURN_KEY, (F.col("action") == "detail").alias("found")).join(
        details, list(TURN_KEY), "left").select(
        *TURN_KEY, "found", F.coalesce("detail_text", F.lit(UNKNOWN_ADDRESS)).alias("response"))
