"""Serve advisor sessions from a stream of turns, keeping each session's turns as state.

Per request the shortlist that a search with that message's criteria gives is computed once as a
static table. The turn stream joins it, then ``applyInPandasWithState`` routes each session:

* turn numbers may start anywhere and have gaps, so no turn waits: it is answered from the lower
  turns that have arrived;
* a late turn may change answers already given to higher ones; those are answered again, with a
  higher ``revision``, and ``read_answers`` keeps the last answer of each turn;
* a turn that the state holds already is a redelivery and is dropped.

State holds what later routing needs, at most k addresses and pids a turn. Answer texts are joined
after routing, by request and by pid. The sink is a Parquet file sink whose commits are tied to the
checkpoint, so a restart neither loses nor repeats an answer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from homesift.operators import replies as R
from homesift.operators import responses as P
from homesift.operators.matching import SHOWN_COLUMNS, curated_shortlists
from homesift.plans.advisor import read_replies
from homesift.plans.curation import curated_rows
from homesift.sources import tables as T
from homesift.streaming.common import StreamPaths, run_until_caught_up

ROUTED_SCHEMA = (
    "session_id bigint, turn_no int, action string, request_id bigint, address string, "
    "shortlist_size int, detail_pid string, revision int"
)
STATE_SCHEMA = "revision int, turns string"


def search_outcomes(prefs: DataFrame, curated: DataFrame) -> DataFrame:
    """Per request: the addresses and pids its search lists, and its answer text."""
    crit = R.criteria_for_matching(prefs)
    lists = T.materialize(curated_shortlists(crit, curated).drop("description"))
    texts = P.shortlist_text_for_all(crit, lists)
    answer = P.compose_responses(texts).select("request_id", "response")
    arrays = (
        lists.select("request_id", F.struct("position", "address", "pid").alias("e"))
        .groupBy("request_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
        .select("request_id",
                F.transform("es", lambda e: F.lower(e["address"])).alias("cand_lc"),
                F.transform("es", lambda e: e["address"]).alias("cand_addr"),
                F.transform("es", lambda e: e["pid"]).alias("cand_pids"))
    )
    return answer.join(arrays, "request_id", "left")


def outcome_tables(spark: SparkSession, source_dir: str, curated: DataFrame) -> tuple[DataFrame, Row]:
    """(outcomes by request_id, the single outcome of a turn without a readable message).

    The outcomes are written once, so that no micro-batch matches listings again.
    """
    prefs = R.preferences(read_replies(spark, source_dir), "lenient")
    by_request = T.materialize(search_outcomes(T.materialize(prefs), curated))
    nothing = spark.createDataFrame(
        [(0, None, None, None, None, None, None, [], "no_reply")],
        "request_id bigint, budget bigint, state string, city string, beds int, baths double, "
        "sqft int, present_keys array<string>, parse_status string")
    return by_request, search_outcomes(nothing, curated).first()


def _answers(turns: dict[int, dict]) -> dict[int, tuple]:
    """(action, request_id, address, shortlist_size, detail_pid) of each turn, taken in order."""
    shown, out = {"lower": [], "addresses": [], "pids": []}, {}
    for number in sorted(turns):
        turn = turns[number]
        hit = next((i for i, a in enumerate(shown["lower"]) if None not in (a, turn["typed"]) and a.startswith(turn["typed"])), None)
        if hit is None:
            shown = turn
            out[number] = ("search", turn["request_id"], None, len(shown["pids"]), None)
        else:
            out[number] = ("detail", None, shown["addresses"][hit], len(shown["pids"]), shown["pids"][hit])
    return out


def _held(row: dict) -> dict:
    """What later routing needs of a turn."""
    return {"typed": row["typed_lc"], "request_id": None if pd.isna(row["request_id"]) else int(row["request_id"]),
            **{name: [] if row[cand] is None else list(row[cand])
               for name, cand in (("lower", "cand_lc"), ("addresses", "cand_addr"), ("pids", "cand_pids"))}}


def _route_session(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    revision, held = state.get if state.exists else (0, "{}")
    turns = {int(number): turn for number, turn in json.loads(held).items()}
    before = _answers(turns)
    for pdf in frames:
        for row in pdf.to_dict("records"):
            turns.setdefault(int(row["turn_no"]), _held(row))
    out = [(key[0], number, *answer, revision + 1) for number, answer in _answers(turns).items() if before.get(number) != answer]
    state.update((revision + 1, json.dumps(turns)))
    frame = pd.DataFrame(out, columns=["session_id", "turn_no", "action", "request_id", "address",
                                       "shortlist_size", "detail_pid", "revision"])
    frame["request_id"] = frame["request_id"].astype("Int64")
    yield frame


def arriving_turns(spark: SparkSession, source_dir: str, by_request: DataFrame, default: Row,
                   max_files: int | None = None) -> DataFrame:
    """The stream of turns, each with the shortlist that it gives if it is a search."""
    turns = T.read_stream(spark, source_dir, "session_turns", max_files)
    known = by_request.select(
        "request_id", F.lit(True).alias("_known"), F.col("cand_lc").alias("_lc"), F.col("cand_addr").alias("_a"),
        F.col("cand_pids").alias("_p"))
    joined = turns.select("session_id", "turn_no", "ts", "utterance", "request_id").join(known, "request_id", "left")

    def listed(name: str) -> Column:
        """The default's shortlist, a single one for all turns, as a constant."""
        values = F.array(*[F.lit(v) for v in default[name]]) if default[name] is not None else F.lit(None)
        return values.cast("array<string>")

    pick = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        "session_id", "turn_no", "ts", F.lower("utterance").alias("typed_lc"), "request_id",
        F.when(pick, F.col("_lc")).otherwise(listed("cand_lc")).alias("cand_lc"),
        F.when(pick, F.col("_a")).otherwise(listed("cand_addr")).alias("cand_addr"),
        F.when(pick, F.col("_p")).otherwise(listed("cand_pids")).alias("cand_pids"),
    )


def start_turn_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, curated: DataFrame,
                      max_files: int | None = None):
    T.ship_package(spark)
    by_request, default = outcome_tables(spark, source_dir, curated)
    routed_in = arriving_turns(spark, source_dir, by_request, default, max_files).drop("ts")
    routed = routed_in.groupBy("session_id").applyInPandasWithState(
        _route_session, ROUTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    # Spark cannot shuffle the rows of a state function as they are, only once a column has been computed from them.
    routed = routed.withColumn("searched", F.col("action") == "search")
    details = curated.select(F.col("pid").alias("detail_pid"), P.details_of(curated).alias("_details"))
    texts = by_request.select("request_id", "response")
    answer = F.coalesce("response", F.lit(default["response"]))
    answered = routed.join(details, "detail_pid", "left").join(texts, "request_id", "left").select(
        "session_id", "turn_no", "action", "request_id", "address", "shortlist_size",
        F.when(F.col("searched"), answer).otherwise(F.col("_details")).alias("response"), "revision")
    return (
        answered.writeStream.format("parquet").outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_answers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The last answer of every turn."""
    answers = spark.read.parquet(paths.output)
    last = F.max_by(F.struct("action", "request_id", "address", "shortlist_size", "response"), "revision")
    return answers.groupBy("session_id", "turn_no").agg(last.alias("last")).select("session_id", "turn_no", "last.*")


def route_turns_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "turn-stream")
    curated = T.materialize(curated_rows(spark, source_dir, SHOWN_COLUMNS))
    run_until_caught_up(start_turn_stream(spark, source_dir, paths, curated))
    return read_answers(spark, paths)
