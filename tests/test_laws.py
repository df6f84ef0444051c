"""Laws that tie the derived jobs to the jobs they summarise."""

from collections import Counter, defaultdict

import pytest

from homesift.plans import advisor, curation, sessions
from tests import bruteforce as B
from tests.support import data_dir, duck, spark_rows


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def routed(spark, src):
    return {(r.session_id, r.turn_no): r for r in sessions.route_turns(spark, src).collect()}


def test_first_match_is_the_detail_turn(spark, src, routed):
    first = {(r.session_id, r.turn_no): (r.position, r.address)
             for r in sessions.first_address_match(spark, src).collect()}
    details = {k: r.address for k, r in routed.items() if r.action == "detail"}
    assert {k: v[1] for k, v in first.items()} == details
    prefix = defaultdict(list)
    for r in sessions.match_address_prefix(spark, src).collect():
        prefix[(r.session_id, r.turn_no)].append(r.position)
    assert {k: v[0] for k, v in first.items()} == {k: min(v) for k, v in prefix.items()}


def test_routing_counts(spark, src, routed):
    counts = {r.session_id: r for r in sessions.session_routing_counts(spark, src).collect()}
    want = defaultdict(Counter)
    for (sid, _), r in routed.items():
        want[sid]["turns"] += 1
        want[sid][r.action] += 1
        want[sid]["empty"] += r.action == "search" and r.shortlist_size == 0
    for sid, c in want.items():
        got = counts[sid]
        assert (got.turns, got.searches, got.details, got.empty_searches) == (
            c["turns"], c["search"], c["detail"], c["empty"])
        assert got.turns == got.searches + got.details


def test_turn_shortlists_and_final_state(spark, src, routed):
    per_turn = Counter((r.session_id, r.turn_no) for r in sessions.turn_shortlists(spark, src).collect())
    assert per_turn == Counter({k: r.shortlist_size for k, r in routed.items()
                                if r.action == "search" and r.shortlist_size > 0})
    final = Counter(r.session_id for r in sessions.session_final_state(spark, src).collect())
    last = {}
    for (sid, tno), r in sorted(routed.items()):
        last[sid] = r.shortlist_size
    assert final == Counter({sid: n for sid, n in last.items() if n > 0})


def test_session_history(spark, src, routed):
    hist = {(r.session_id, r.turn_no): [h.turn_no for h in r.history]
            for r in sessions.session_history(spark, src).collect()}
    searches = sorted(k for k, r in routed.items() if r.action == "search")
    assert set(hist) == set(searches)
    for sid, tno in searches:
        assert hist[(sid, tno)] == [t for s, t in searches if s == sid and t < tno]


def test_parse_summary_and_rejects(spark, src):
    lenient = Counter(r.parse_status for r in advisor.parse_preferences(spark, src).collect())
    strict = Counter(r.parse_status for r in advisor.parse_preferences_strict(spark, src).collect())
    summary = {(r.mode, r.parse_status): r.messages for r in advisor.parse_status_summary(spark, src).collect()}
    assert summary == {**{("lenient", k): v for k, v in lenient.items()},
                       **{("strict", k): v for k, v in strict.items()}}
    rejects = Counter(r.reason for r in advisor.rejected_replies(spark, src).collect())
    assert rejects == Counter({k: v for k, v in lenient.items()
                               if k in ("no_object", "invalid_json", "invalid_value")})


def test_strict_ok_implies_lenient_ok(spark, src):
    lenient = {r.request_id: r for r in advisor.parse_preferences(spark, src).collect()}
    for r in advisor.parse_preferences_strict(spark, src).collect():
        if r.parse_status == "ok":
            assert lenient[r.request_id] == r


def test_approx_counts_within_bounds(spark, src):
    exact = {r.request_id: r.addresses for r in advisor.request_match_counts(spark, src).collect()}
    approx = {r.request_id: r.addresses_approx for r in advisor.approx_request_match_counts(spark, src).collect()}
    assert exact.keys() == approx.keys()
    for rid, n in exact.items():
        if n < 100:
            assert approx[rid] == n
        assert abs(approx[rid] - n) <= 0.05 * n


def test_match_present_keys_and_message_shortlists(spark, src):
    con = duck(src)
    replies = B.assembled_replies(con)
    rows = B.curated_rows(con)
    pairs = Counter((r.request_id, r.pid) for r in advisor.match_present_keys(spark, src).collect())
    want = Counter()
    for rid, reply in replies.items():
        status, crit, present = B.parse(reply, strict=True)
        if status != "invalid_value":
            want.update((rid, r["pid"]) for r in rows if B.matches(r, crit, present))
    assert pairs == want
    lists = defaultdict(list)
    for r in advisor.message_shortlists(spark, src).collect():
        lists[r.request_id].append((r.position, r.pid))
    want_lists = {}
    for rid, reply in replies.items():
        status, crit, _ = B.parse(reply)
        chosen = [] if status == "invalid_value" else B.shortlist(rows, crit)
        if chosen:
            want_lists[rid] = [(i + 1, r["pid"]) for i, r in enumerate(chosen)]
    assert {k: sorted(v) for k, v in lists.items()} == want_lists


def test_shortlist_details_follow_positions(spark, src):
    top = defaultdict(list)
    for r in advisor.top_k_per_request(spark, src).collect():
        top[r.request_id].append((r.position, r.address, r.price))
    details = {r.request_id: [(d.address, d.price) for d in r.details]
               for r in advisor.shortlist_details(spark, src).collect()}
    assert details == {k: [(a, p) for _, a, p in sorted(v)] for k, v in top.items()}
    assert all(len({a for a, _ in v}) == len(v) for v in details.values())


def test_rejects_and_curated_partition_the_properties(spark, src):
    rejected = {r.pid for r in curation.curation_rejects(spark, src).collect() if r.pid is not None}
    curated = {r.pid for r in curation.curated_rows(spark, src).select("pid").collect()}
    everyone = {r.pid for r in curation.listings(spark, src).select("pid").distinct().collect()} - {None}
    assert not rejected & curated and rejected | curated == everyone


def test_as_of_after_last_ingest_is_full_curation(spark, src):
    assert spark_rows(curation.curate_listings_as_of(spark, src, "2030-01-01")) == spark_rows(
        curation.curated_rows(spark, src))


def test_answer_sessions_v1(spark, src):
    con = duck(src)
    replies = B.assembled_replies(con)
    rows = B.curated_rows(con)
    kept = {(r.session_id, r.turn_no) for r in sessions.turns_until_quit(spark, src).collect()}
    turns = dict(((s, t), rid) for s, t, rid in con.execute(
        "SELECT DISTINCT session_id, turn_no, request_id FROM session_turns").fetchall())
    got = {(r.session_id, r.turn_no): (r.parse_status, r.shortlist_size, r.response)
           for r in sessions.answer_sessions_v1(spark, src).collect()}
    assert set(got) == kept
    for key in kept:
        rid = turns[key]
        status, crit, present = B.parse(replies.get(rid) if rid is not None else None, strict=True)
        chosen = [] if status == "invalid_value" else B.shortlist(rows, crit, present)
        assert got[key] == (status, len(chosen), B.respond(chosen, invite=False)), key


def test_prompts_hold_the_utterance_verbatim(spark, src):
    utt = {r.request_id: r.utterance for r in advisor.messages(spark, src).collect()}
    for r in advisor.build_prompts(spark, src).collect():
        before, after = r.prompt.split("Message:\n", 1)
        assert after.startswith(utt[r.request_id])
        rest = after[len(utt[r.request_id]):]
        keys = [rest.index(f'"{k}"') for k in B.KEYS]
        assert keys == sorted(keys)
        assert "JSON" in before and r.system_message


def test_typed_addresses_are_described_as_in_the_session(spark, src, routed):
    got = {(r.session_id, r.turn_no): (r.found, r.response) for r in sessions.describe_typed_addresses(spark, src).collect()}
    unknown = "Sorry, I don't have information on that address. Please check the address and try again."
    assert got == {k: (True, r.response) if r.action == "detail" else (False, unknown) for k, r in routed.items()}


def test_staging_twice_keeps_one_copy(spark, src):
    curation.stage_listings(spark, src)
    staged = curation.stage_listings(spark, src)
    assert staged.count() == curation.listings(spark, src).count()
