"""Advisor jobs over whole tables of requests and messages: match, shortlist, answer.

Every job takes a Spark session and the folder of input tables. Buyer requests carry typed
criteria; chat messages carry a stored model reply (or chunks of one) from which criteria
are read. Curated listings are derived from the raw snapshots in the same plan, unless the
caller passes ``curated``, such as ``spark.table("listings.listings_curated")``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import PRICE_FLOOR, SHORTLIST_SIZE
from homesift.functions.dates import utc_day
from homesift.functions.formatting import UNKNOWN_ADDRESS
from homesift.operators import curation as C
from homesift.operators import history as H
from homesift.operators import matching as M
from homesift.operators import neighbours as N
from homesift.operators import relaxing as X
from homesift.operators import replies as R
from homesift.operators import responses as P
from homesift.operators import tradeoffs as S
from homesift.operators import wording as D
from homesift.plans.curation import curated_rows, ingested_before, listings
from homesift.sources import tables as T


def requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.read_table(spark, source_dir, "buyer_requests")


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.read_table(spark, source_dir, "chat_messages")


def chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.read_table(spark, source_dir, "reply_chunks")


def _workspace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the named table of the advisor schema, replacing it, and read it back."""
    return df.sparkSession.table(T.replace_table(df, "spark_catalog", "advisor", name))


def shown_listings(spark: SparkSession, source_dir: str, curated: DataFrame | None = None) -> DataFrame:
    """What searches need of the ``curated`` listings; without any, they are curated once."""
    if curated is not None:
        return curated.select(*M.SHOWN_COLUMNS)
    return T.materialize(curated_rows(spark, source_dir, M.SHOWN_COLUMNS))


# ---- requests against curated listings ---------------------------------------------------

def match_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    cand = curated_rows(spark, source_dir, M.MATCH_COLUMNS)
    return M.match_pairs(requests(spark, source_dir), cand).select(
        "request_id", "pid", "address", "price")


def distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    cand = curated_rows(spark, source_dir, M.MATCH_COLUMNS)
    return M.distinct_address_matches(requests(spark, source_dir), cand)


def request_shortlists(spark: SparkSession, source_dir: str, k: int = SHORTLIST_SIZE,
                       curated: DataFrame | None = None) -> DataFrame:
    return M.curated_shortlists(requests(spark, source_dir), shown_listings(spark, source_dir, curated), k=k)


def top_k_per_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request's shortlist, written as the shortlists table and read back."""
    return _workspace_table(request_shortlists(spark, source_dir), "request_shortlists")


def request_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cand = T.materialize(curated_rows(spark, source_dir, M.MATCH_COLUMNS))
    return M.match_counts(requests(spark, source_dir), cand)


def approx_request_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cand = T.materialize(curated_rows(spark, source_dir, M.MATCH_COLUMNS))
    return M.approx_match_counts(requests(spark, source_dir), cand)


def requests_without_match(spark: SparkSession, source_dir: str) -> DataFrame:
    cand = curated_rows(spark, source_dir, M.MATCH_COLUMNS)
    return M.requests_without_match(requests(spark, source_dir), cand)


def relax_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every request without a match, the fewest criteria to give up."""
    return X.relax_requests(requests(spark, source_dir), T.materialize(curated_rows(spark, source_dir, M.MATCH_COLUMNS)))


def request_tradeoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request's matches that no other beats in price, size and school distance at once."""
    return S.request_tradeoffs(requests(spark, source_dir), curated_rows(spark, source_dir, [*M.MATCH_COLUMNS, "min_distance_num"]))


def similar_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most similar homes of the same town, for every home."""
    homes = curated_rows(spark, source_dir, M.MATCH_COLUMNS)
    return N.similar_homes(homes.where(F.col("price") >= PRICE_FLOOR))


def search_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.snapshot_shortlists(requests(spark, source_dir), listings(spark, source_dir))


def stale_snapshot_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request matches on a snapshot that is not its property's latest priced one."""
    raw = listings(spark, source_dir)
    snaps = M.snapshot_candidates(raw.where(F.col("pid").isNotNull()))
    latest = C.latest_snapshot(raw).select(
        "pid", F.col("snapshot_id").alias("latest_id"), F.col("price").alias("latest_price"))
    # Snapshots are judged before they meet requests: there are far fewer of them than of matches.
    stale = snaps.join(latest, "pid").where(F.col("snapshot_id") != F.col("latest_id")).drop("latest_id")
    return M.match_pairs(requests(spark, source_dir), stale).select("request_id", "snapshot_id", "pid", "price", "latest_price")


def entry_two_bed_under_400k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 cheapest two-bedroom homes at 400,000 or less, one per address."""
    one = spark.createDataFrame(
        [(1, 400000, None, None, 2, None, None)],
        "request_id bigint, budget bigint, state string, city string, beds int, baths double, sqft int",
    )
    return M.curated_shortlists(one, T.materialize(curated_rows(spark, source_dir, M.SHOWN_COLUMNS))).select(
        "position", "pid", "address", "city", "state", "price", "beds", "baths", "sqft"
    ).orderBy("position")


def format_listing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.format_listing_lines(request_shortlists(spark, source_dir))


def shortlist_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.shortlist_text_for_all(requests(spark, source_dir), request_shortlists(spark, source_dir))


def shortlist_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.shortlist_details(request_shortlists(spark, source_dir))


def format_listing_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.format_listing_details(curated_rows(spark, source_dir, M.SHOWN_COLUMNS))


def compose_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    texts = P.shortlist_text_for_all(requests(spark, source_dir), request_shortlists(spark, source_dir))
    return P.compose_responses(texts)


def search_curated(spark: SparkSession, source_dir: str, curated: DataFrame | None = None) -> DataFrame:
    """First-generation answers: the listing text without the address invitation."""
    texts = P.shortlist_text_for_all(requests(spark, source_dir), request_shortlists(spark, source_dir, curated=curated))
    return P.compose_responses(texts, invite=False, keep=["lines"]).select(
        "request_id", F.col("lines").alias("matches"), "response")


def search_published(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """``search_curated`` over an existing curated table, found by its catalog, schema and name."""
    return search_curated(spark, source_dir, spark.table(table))


# ---- after the first answer ---------------------------------------------------------------

def saved_search_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homes that begin to match a request after the day it was submitted, each reported once.

    Requests meet the versions of the listings, not the listings of each day. A version that
    already held on the day of the request means that its home is no news.
    """
    versions = T.materialize(H.curated_history(listings(spark, source_dir), M.MATCH_COLUMNS))
    asked = requests(spark, source_dir).withColumn("asked_day", utc_day(F.col("submitted_at")))
    return M.first_matches_after(asked, versions).withColumnRenamed("valid_from", "alert_day")


def shortlist_refresh(spark: SparkSession, source_dir: str, day: str | dt.date = "2026-03-31") -> DataFrame:
    """Answers sent by the end of ``day`` whose prices have changed since, with a new answer.

    The shortlists as sent and their outdated listings are written as tables.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    answered = requests(spark, source_dir).where(utc_day(F.col("submitted_at")) <= F.lit(day))
    known = T.materialize(C.curate(listings(spark, source_dir).where(ingested_before(day)), M.SHOWN_COLUMNS))
    sent = _workspace_table(M.curated_shortlists(answered, known).select("request_id", "position", "pid", "price"),
                            "sent_shortlists")
    latest = C.latest_listing_rows(listings(spark, source_dir), ["pid", "price"]).select(
        "pid", F.col("price").alias("latest_price"))
    stale = _workspace_table(sent.join(latest, "pid").where("price <> latest_price").select(
        "request_id", "pid", F.col("price").alias("sent_price"), "latest_price"), "stale_shortlist_prices")
    again = answered.join(stale, "request_id", "left_semi")
    texts = P.shortlist_text_for_all(again, M.curated_shortlists(again, shown_listings(spark, source_dir)))
    return (
        answered.select("request_id")
        .join(sent.groupBy("request_id").agg(F.count("*").cast("int").alias("sent")), "request_id", "left")
        .join(stale.groupBy("request_id").agg(F.count("*").cast("int").alias("stale")), "request_id", "left")
        .join(P.compose_responses(texts), "request_id", "left")
        .select("request_id", F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("stale", F.lit(0)).alias("stale"), "response")
    )


# ---- chat messages and their replies -------------------------------------------------------

def build_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.build_prompts(messages(spark, source_dir))


def assembled(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.assemble_replies(messages(spark, source_dir), chunks(spark, source_dir))


def assemble_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return assembled(spark, source_dir)


def chunk_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.chunk_integrity(chunks(spark, source_dir))


def strip_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.strip_replies(assembled(spark, source_dir))


def extract_json_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.extract_json(R.strip_replies(assembled(spark, source_dir)), "strict")


def extract_json_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.extract_json(R.strip_replies(assembled(spark, source_dir)), "lenient")


def read_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_replies(assembled(spark, source_dir))


def parse_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.preferences(read_replies(spark, source_dir), "lenient")


def parse_preferences_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.preferences(read_replies(spark, source_dir), "strict")


def rejected_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of unreadable replies, written beside the parsed criteria."""
    return _workspace_table(R.rejected_replies(read_replies(spark, source_dir)), "rejected_replies")


def parse_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.parse_status_summary(read_replies(spark, source_dir))


def message_shortlists_of(prefs: DataFrame, curated: DataFrame, strict: bool = False) -> DataFrame:
    return M.curated_shortlists(R.criteria_for_matching(prefs, apply_present_nulls=strict), curated)


def message_shortlists(spark: SparkSession, source_dir: str) -> DataFrame:
    return message_shortlists_of(T.materialize(parse_preferences(spark, source_dir)),
                                 T.materialize(curated_rows(spark, source_dir, M.SHOWN_COLUMNS)))


def match_present_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict-mode pairs: a key present with a NULL value is applied and matches nothing."""
    prefs = R.criteria_for_matching(T.materialize(parse_preferences_strict(spark, source_dir)),
                                    apply_present_nulls=True)
    cand = curated_rows(spark, source_dir, M.MATCH_COLUMNS)
    return M.match_pairs(prefs, cand).select("request_id", "pid", "address", "price")


def answers(prefs: DataFrame, lists: DataFrame, strict: bool) -> DataFrame:
    """(request_id, parse_status, shortlist_size, response) for every row of ``prefs`` from their shortlists."""
    texts = P.shortlist_text_for_all(prefs, lists, keep=["parse_status"])
    return P.compose_responses(texts, invite=not strict, keep=["parse_status", "lines"]).select(
        "request_id", "parse_status", F.col("lines").alias("shortlist_size"), "response")


def free_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages(spark, source_dir).where(F.col("session_id").isNull()).select("request_id")


def answer_messages(spark: SparkSession, source_dir: str, curated: DataFrame | None = None) -> DataFrame:
    """Answers to free-standing messages; the responses and the rejected replies are written."""
    curated = shown_listings(spark, source_dir, curated)
    read = T.materialize(read_replies(spark, source_dir).join(
        free_standing(spark, source_dir), "request_id", "left_semi"))
    _workspace_table(R.rejected_replies(read), "message_rejects")
    prefs = R.preferences(read, "lenient")
    return _workspace_table(answers(prefs, message_shortlists_of(prefs, curated), strict=False),
                            "message_responses")


def answer_messages_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    read = T.materialize(read_replies(spark, source_dir).join(
        free_standing(spark, source_dir), "request_id", "left_semi"))
    prefs = R.preferences(read, "strict")
    return answers(prefs, message_shortlists_of(prefs, shown_listings(spark, source_dir), strict=True), strict=True)


def answer_messages_as_asked(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each free-standing message should have been answered on the day it was sent.

    Messages meet the versions of the listings, so no day is curated again. Replies count as they
    are stored, whenever they came.
    """
    raw = listings(spark, source_dir)
    sent = messages(spark, source_dir).where("session_id is null").select("request_id", utc_day(F.col("sent_at")).alias("day"))
    read = read_replies(spark, source_dir).join(sent.select("request_id"), "request_id", "left_semi")
    prefs = T.materialize(R.preferences(read, "lenient").join(sent, "request_id"))
    last = raw.agg(F.max("ingested_at").alias("t")).select(utc_day(F.col("t"))).first()[0]
    lists = M.shortlists_as_asked(R.criteria_for_matching(prefs), H.curated_history(raw, M.MATCH_COLUMNS), F.lit(last).cast("date"))
    return answers(prefs, lists, strict=False).join(sent, "request_id").select(
        "request_id", "day", "parse_status", "shortlist_size", "response")


def search_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homes whose descriptions hold the words of each free-standing message, the best first."""
    homes = T.materialize(curated_rows(spark, source_dir, ["pid", "address", "price", "description"]).where(F.col("price") >= PRICE_FLOOR))
    said = F.array_sort(F.array_distinct(D.words_of(F.col("utterance"))))
    # Messages with the same words are one search.
    asked = T.materialize(messages(spark, source_dir).where("session_id is null").select(
        "request_id", said.alias("words")).withColumn("search", F.md5(F.array_join("words", " "))))
    found = D.search_words(asked.dropDuplicates(["search"]).select("search", "words"), D.build_index(homes), homes.select("pid", "address"))
    return asked.select("request_id", "search").join(found, "search").drop("search")


# ---- reading criteria without a model ------------------------------------------------------

def detect_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    from homesift.operators import offline as O
    return O.detect_cities(messages(spark, source_dir), O.towns(curated_rows(spark, source_dir, ["city"])))


def extract_preferences_offline(spark: SparkSession, source_dir: str) -> DataFrame:
    from homesift.operators import offline as O
    return O.extract_offline(messages(spark, source_dir), O.towns(curated_rows(spark, source_dir, ["city"])))


# ---- asking a chat model -------------------------------------------------------------------

def prompts_with_recorded_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.build_prompts(messages(spark, source_dir)).join(
        assembled(spark, source_dir).select("request_id", F.col("reply_text").alias("recorded_reply")),
        "request_id")


def complete_prompts(spark: SparkSession, source_dir: str, client_factory=None) -> DataFrame:
    """Ask the model for every message's prompt; the replies are written and read back.

    Without a client factory, the recorded replies are replayed (offline mode). A prompt whose
    call failed has no reply but the error.
    """
    from homesift.operators.inference import RecordedReplies, complete_prompts as ask
    if client_factory:
        replies = ask(build_prompts(spark, source_dir), client_factory)
    else:
        replies = ask(prompts_with_recorded_replies(spark, source_dir), RecordedReplies)
    return _workspace_table(replies, "model_replies")


def extract_preferences(spark: SparkSession, source_dir: str, client_factory=None) -> DataFrame:
    """Free text to typed criteria: prompt, ask, assemble, strip, cut and parse the reply."""
    from homesift.operators.inference import replies_as_text
    texts = replies_as_text(complete_prompts(spark, source_dir, client_factory))
    return R.preferences(R.read_replies(texts), "lenient")


# ---- one buyer at a time -------------------------------------------------------------------

def search_listings(listings: DataFrame, budget: int | None = None, state: str | None = None,
                    city: str | None = None, beds: int | None = None, baths: float | None = None,
                    sqft: int | None = None, k: int = SHORTLIST_SIZE) -> DataFrame:
    """One buyer's shortlist over curated ``listings``, by the same rules as the table jobs.

    Unset criteria are skipped and the city text 'null' means no city. Returns position,
    pid, address, city, state, price, beds, baths, sqft and description, in position order.
    """
    one = listings.sparkSession.createDataFrame(
        [(1, budget, state, city, beds, None if baths is None else float(baths), sqft)],
        "request_id bigint, budget bigint, state string, city string, beds int, baths double, sqft int")
    return M.curated_shortlists(one, listings, k=k).drop("request_id").orderBy("position")


def describe_address(shortlist: DataFrame, typed: str) -> DataFrame:
    """The detail text of the first shortlisted listing whose address starts with ``typed``.

    Case is ignored and nothing is trimmed. When no address matches, the one row holds the typed
    text and a message that says so.
    """
    from homesift.functions.text import starts_with_ignoring_case
    hits = shortlist.where(F.col("address").isNotNull()
                           & starts_with_ignoring_case(F.col("address"), F.lit(typed)))
    found = hits.select("position", "address", P.details_of(hits).alias("details"))
    miss = shortlist.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("position"), F.lit(typed).alias("address"), F.lit(UNKNOWN_ADDRESS).alias("details"))
    return found.unionByName(miss).orderBy(F.col("position").asc_nulls_last()).limit(1)
