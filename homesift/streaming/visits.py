"""Cut advisor sessions into visits at long pauses while their turns arrive as a stream.

Turns are routed as in ``homesift.streaming.sessions``, so a late turn may change how later ones ended,
split nothing, extend a visit or join two. A session's changed visits are given again with a
higher ``revision``; a visit that is no more is given with 0 turns. ``read_visits`` keeps the last word on each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from homesift.operators.matching import SHOWN_COLUMNS
from homesift.plans.curation import curated_rows
from homesift.sources import tables as T
from homesift.streaming.common import StreamPaths, run_until_caught_up
from homesift.streaming.sessions import STATE_SCHEMA, _answers, _held, arriving_turns, outcome_tables

PAUSE_SECONDS = 180
VISIT_SCHEMA = (
    "session_id bigint, started_at bigint, ended_at bigint, turns int, last_action string, "
    "shortlist_size int, revision int"
)


def _visits(turns: dict[int, dict], pause: int) -> dict[int, tuple]:
    """By start: (end, turns, last action, last shortlist size) of the visits; times in microseconds."""
    answers, out, start, before = _answers(turns), {}, None, None
    for number in sorted(turns, key=lambda n: (turns[n]["at"], n)):
        at = turns[number]["at"]
        if before is None or at - before >= pause:
            start = at
        action, _, _, size, _ = answers[number]
        out[start] = (at, out[start][1] + 1 if start in out else 1, action, size)
        before = at
    return out


def _follow_visits(pause: int):
    def follow(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        revision, held = state.get if state.exists else (0, "{}")
        turns = {int(number): turn for number, turn in json.loads(held).items()}
        before = _visits(turns, pause)
        for pdf in frames:
            for row in pdf.to_dict("records"):
                turns.setdefault(int(row["turn_no"]), _held(row) | {"at": int(row["at"])})
        after = _visits(turns, pause)
        changed = [(start, *visit) for start, visit in after.items() if before.get(start) != visit]
        gone = [(start, start, 0, None, 0) for start in before if start not in after]
        state.update((revision + 1, json.dumps(turns)))
        yield pd.DataFrame([(key[0], *visit, revision + 1) for visit in changed + gone],
                           columns=["session_id", "started_at", "ended_at", "turns", "last_action", "shortlist_size", "revision"])
    return follow


def start_visit_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, curated: DataFrame,
                       pause_seconds: int = PAUSE_SECONDS, max_files: int | None = None):
    """A turn that comes ``pause_seconds`` or more after the one before it begins a new visit."""
    T.ship_package(spark)
    by_request, default = outcome_tables(spark, source_dir, curated)
    turns = arriving_turns(spark, source_dir, by_request, default, max_files).withColumn("at", F.unix_micros("ts")).drop("ts")
    visits = turns.groupBy("session_id").applyInPandasWithState(
        _follow_visits(pause_seconds * 1_000_000), VISIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (
        visits.writeStream.format("parquet").outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_visits(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The visits as they stand now."""
    last = F.max_by(F.struct("ended_at", "turns", "last_action", "shortlist_size"), "revision")
    return spark.read.schema(VISIT_SCHEMA).parquet(paths.output).groupBy("session_id", "started_at").agg(
        last.alias("last")).where("last.turns > 0").select(
        "session_id", F.timestamp_micros("started_at").alias("started_at"), F.timestamp_micros("last.ended_at").alias("ended_at"),
        "last.turns", "last.last_action", "last.shortlist_size")


def session_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where buyers give up: each visit with its last action and the size of the last shortlist."""
    paths = StreamPaths.fresh(spark, "visit-stream")
    curated = T.materialize(curated_rows(spark, source_dir, SHOWN_COLUMNS))
    run_until_caught_up(start_visit_stream(spark, source_dir, paths, curated))
    return read_visits(spark, paths)
