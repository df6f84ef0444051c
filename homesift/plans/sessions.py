"""Session jobs: replay many advisor sessions at once from their logged turns.

Every turn gets the shortlist it would produce as a search (criteria from the stored reply
of its message, matched once per distinct criteria set); that table is materialised once,
then the ordered per-session fold decides which turns really search. All session reports
derive from the routed turns and the materialised shortlists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.operators import matching as M
from homesift.operators import replies as R
from homesift.operators import responses as P
from homesift.operators import sessions as X
from homesift.operators import typed as W
from homesift.plans.advisor import answers, assembled, message_shortlists_of, read_replies, shown_listings
from homesift.plans.curation import curated_rows
from homesift.sources import tables as T
from homesift.sources.tables import materialize

TURN_KEY = list(X.TURN_KEY)


def turns(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.distinct_turns(T.read_table(spark, source_dir, "session_turns"))


def turn_preferences(turn_rows: DataFrame, prefs: DataFrame) -> DataFrame:
    """Criteria of each turn's message; a turn without a readable message has no reply."""
    return turn_rows.select(*TURN_KEY, "request_id").join(prefs, "request_id", "left").withColumn(
        "parse_status", F.coalesce("parse_status", F.lit("no_reply"))
    ).withColumn("present_keys", F.coalesce("present_keys", F.array().cast("array<string>")))


def turn_lists_of(turn_rows: DataFrame, prefs: DataFrame, curated: DataFrame) -> DataFrame:
    crit = R.criteria_for_matching(turn_preferences(turn_rows, prefs))
    return M.curated_shortlists(crit, curated, ids=TURN_KEY)


class Replay:
    """Routed turns and the shortlists behind them, computed once per job run."""

    def __init__(self, spark: SparkSession, source_dir: str, curated: DataFrame | None = None):
        self.turns = turns(spark, source_dir)
        prefs = R.preferences(read_replies(spark, source_dir), "lenient")
        crit = materialize(R.criteria_for_matching(turn_preferences(self.turns, prefs)))
        curated = shown_listings(spark, source_dir, curated)
        self.descriptions = curated.select("pid", "description")
        self.lists = materialize(M.curated_shortlists(crit, curated, ids=TURN_KEY).drop("description"))
        self.routed = materialize(X.route(self.turns, self.lists))

    def responses(self) -> DataFrame:
        texts = P.shortlist_text_for_all(self.turns, self.lists, ids=TURN_KEY)
        search_texts = P.compose_responses(texts, ids=TURN_KEY).select(*TURN_KEY, "response")
        return X.route_responses(self.routed, self.turns, self.lists, search_texts, self.descriptions)


def route_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every turn routed and answered; the responses table is written and read back."""
    out = Replay(spark, source_dir).responses()
    return spark.table(T.replace_table(out, "spark_catalog", "advisor", "session_responses"))


def match_address_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Replay(spark, source_dir)
    return X.match_address_prefix(r.routed, r.turns, r.lists)


def first_address_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.first_address_match(Replay(spark, source_dir).routed)


def turn_shortlists(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Replay(spark, source_dir)
    return X.turn_shortlists(r.routed, r.lists)


def session_final_state(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Replay(spark, source_dir)
    return X.session_final_state(r.routed, r.lists)


def session_routing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.session_routing_counts(Replay(spark, source_dir).routed)


def session_history(spark: SparkSession, source_dir: str) -> DataFrame:
    r = Replay(spark, source_dir)
    return X.session_history(r.routed, r.turns, assembled(spark, source_dir))


def turns_until_quit(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.turns_until_quit(T.read_table(spark, source_dir, "session_turns"))


def answer_sessions_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-generation sessions: every kept turn is a fresh strict search, until quit."""
    kept = turns_until_quit(spark, source_dir).select(*TURN_KEY).join(
        turns(spark, source_dir), TURN_KEY)
    prefs = R.preferences(read_replies(spark, source_dir), "strict")
    crit = materialize(turn_preferences(kept, prefs).withColumn(
        "request_id", F.concat_ws(":", "session_id", "turn_no")))
    prefs = crit.drop("session_id", "turn_no")
    out = answers(prefs, message_shortlists_of(prefs, shown_listings(spark, source_dir), strict=True), strict=True)
    return crit.select(*TURN_KEY, "request_id").join(out, "request_id").select(
        *TURN_KEY, "parse_status", "shortlist_size", "response")


def describe_typed_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each turn's words looked up as an address in the shortlist in force before it."""
    r = Replay(spark, source_dir)
    return X.describe_typed(r.routed, X.detail_texts(r.routed, r.lists, r.descriptions))


def correct_typed_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed addresses at most two edits away from what a buyer typed, whatever was on the shortlist."""
    return W.correct_typed_addresses(turns(spark, source_dir), curated_rows(spark, source_dir, ["address"]), TURN_KEY)


def resume_sessions(spark: SparkSession, source_dir: str, state_table: str, next_state_table: str,
                    curated: DataFrame | None = None) -> DataFrame:
    """Answer new turns of earlier sessions from their stored shortlists, without a replay.

    ``state_table`` holds the rows of ``session_final_state``: what a buyer was shown is still found
    by its address and at its price, even if the home has left the listings since. The state after the new turns, with
    that of the sessions that got none, is written to ``next_state_table`` of the advisor schema.
    """
    new = materialize(X.distinct_turns(T.read_table(spark, source_dir, "returning_turns")))
    state = spark.table(state_table)
    curated = shown_listings(spark, source_dir, curated)
    facts = curated.drop("address", "price", "description")
    texts = new.select(F.struct(*TURN_KEY).alias("request_id"), F.col("reply").alias("reply_text"))
    prefs = R.preferences(R.read_replies(texts)).select("request_id.*", "*").drop("request_id")
    searched = M.curated_shortlists(materialize(R.criteria_for_matching(prefs)), curated, ids=TURN_KEY).drop("description")
    begun = state.join(new.select("session_id").distinct(), "session_id", "left_semi").select(
        "session_id", F.lit(X.BEFORE_ALL).alias("turn_no"), "position", "pid", "address", "price").join(facts, "pid", "left")
    lists = materialize(searched.unionByName(begun))
    routed = materialize(X.route(new, lists))

    after = X.session_final_state(routed, lists)
    untouched = state.join(new.select("session_id").distinct(), "session_id", "left_anti")
    T.replace_table(after.unionByName(untouched), "spark_catalog", "advisor", next_state_table)

    searches = P.compose_responses(P.shortlist_text_for_all(new, lists, ids=TURN_KEY), ids=TURN_KEY)
    replies = X.route_responses(routed, new.withColumn("request_id", F.lit(None).cast("long")), lists,
                                searches.select(*TURN_KEY, "response"), curated.select("pid", "description"))
    return replies.select(*TURN_KEY, "action", "address", "shortlist_size", "response")
