"""Jobs whose result plain SQL can state, compared row for row with that SQL in DuckDB."""

import pytest

from homesift.plans import advisor, curation, reference_sql as Q, sessions
from tests.support import data_dir, diff, duck, duck_rows, spark_rows

CASES = [
    ("curate", curation.curate_listings, Q.CURATED_LISTINGS),
    ("priced", curation.priced_snapshots, Q.PRICED_SNAPSHOTS),
    ("latest", curation.latest_snapshot, Q.LATEST_SNAPSHOTS),
    ("schools", curation.explode_schools, Q.SCHOOL_ROWS),
    ("max_rating", curation.max_school_rating, Q.MAX_SCHOOL_RATINGS),
    ("min_distance", curation.min_school_distance, Q.MIN_SCHOOL_DISTANCES),
    ("rejects", curation.curation_rejects, Q.CURATION_REJECTS),
    ("ties", curation.latest_day_ties, Q.LATEST_DAY_TIES),
    ("towns", curation.town_vocabulary, Q.TOWN_VOCABULARY),
    ("price_changes", curation.price_changes, Q.PRICE_CHANGES),
    ("details", advisor.format_listing_details, Q.LISTING_DETAILS),
    ("pairs", advisor.match_requests, Q.REQUEST_PAIRS),
    ("addresses", advisor.distinct_addresses, Q.REQUEST_ADDRESSES),
    ("top_k", advisor.top_k_per_request, Q.REQUEST_SHORTLISTS),
    ("counts", advisor.request_match_counts, Q.REQUEST_MATCH_COUNTS),
    ("no_match", advisor.requests_without_match, Q.REQUESTS_WITHOUT_MATCH),
    ("relaxed", advisor.relax_requests, Q.RELAXED_REQUESTS),
    ("tradeoffs", advisor.request_tradeoffs, Q.REQUEST_TRADEOFFS),
    ("similar", advisor.similar_homes, Q.SIMILAR_HOMES),
    ("descriptions", advisor.search_descriptions, Q.DESCRIPTION_SEARCH),
    ("lines", advisor.format_listing_lines, Q.LISTING_LINES),
    ("texts", advisor.shortlist_text, Q.SHORTLIST_TEXTS),
    ("responses", advisor.compose_responses, Q.REQUEST_RESPONSES),
    ("search_curated", advisor.search_curated, Q.CURATED_SEARCH_ANSWERS),
    ("two_bed", advisor.entry_two_bed_under_400k, Q.TWO_BED_UNDER_400K),
    ("snapshots", advisor.search_snapshots, Q.SNAPSHOT_SHORTLISTS),
    ("stale", advisor.stale_snapshot_matches, Q.STALE_SNAPSHOT_MATCHES),
    ("assembled", advisor.assemble_replies, Q.ASSEMBLED_REPLIES),
    ("stripped", advisor.strip_replies, Q.STRIPPED_REPLIES),
    ("strict", advisor.extract_json_strict, Q.STRICT_JSON_TEXTS),
    ("lenient", advisor.extract_json_lenient, Q.LENIENT_JSON_TEXTS),
    ("chunks", advisor.chunk_integrity, Q.CHUNK_INTEGRITY),
    ("active", curation.active_listings, Q.ACTIVE_LISTINGS),
    ("days_on_market", curation.days_on_market, Q.DAYS_ON_MARKET),
    ("quit", sessions.turns_until_quit, Q.TURNS_UNTIL_QUIT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, folder, name, job, sql):
    src = data_dir(folder)
    got = spark_rows(job(spark, src))
    want = duck_rows(duck(src), sql)
    assert got == want, diff(got, want)
