"""Physical plan shapes the jobs rely on to scale."""

import datetime as dt
import re

from homesift.operators import curation as C
from homesift.operators import matching as M
from homesift.operators import replies as R
from homesift.plans import advisor, curation
from homesift.streaming import sessions as session_stream
from tests.support import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_is_one_shuffle_and_no_join(spark):
    plan = plan_of(C.curate(curation.listings(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Join" not in plan and "Generate" not in plan
    assert "partial_max_by" in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(pid)]" in plan
    assert "ingested_at" not in plan


def test_matching_uses_hash_joins_only(spark):
    src = data_dir("sf0.001")
    curated = C.curate(curation.listings(spark, src))
    for df in (M.match_pairs(advisor.requests(spark, src), M.curated_candidates(curated)),
               M.match_counts(advisor.requests(spark, src), M.curated_candidates(curated))):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_only_the_first_few_pairs_are_shuffled(spark):
    """Pairs are ranked where the join leaves them, whether it broadcasts the criteria or not."""
    src = data_dir("sf0.001")
    curated = curation.curated_rows(spark, src, M.MATCH_COLUMNS)
    for threshold in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            plan = plan_of(M.ranked_shortlists(advisor.requests(spark, src), curated, ["price", "pid"], ["pid", "price"]))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        top_down = re.findall(r"(Window \[row_number|Exchange hashpartitioning\((?:set_key|part|facts)\S*|(?:SortMerge|BroadcastHash)Join \[part)", plan)
        join = next(i for i, step in enumerate(top_down) if "Join" in step)
        ranked = [i for i, step in enumerate(top_down[:join]) if "Window" in step]
        assert len(ranked) == 4 and not any("Exchange" in step for step in top_down[ranked[2]:join])


def test_counting_reads_no_long_texts(spark):
    src = data_dir("sf0.001")
    for job in (advisor.request_match_counts, advisor.approx_request_match_counts, curation.town_vocabulary):
        plan = plan_of(job(spark, src))
        assert "description" not in plan and plan.count("FileScan") <= 4


def test_python_runs_only_for_strict_json(spark):
    src = data_dir("sf0.001")
    read = advisor.read_replies(spark, src)
    plan = plan_of(R.preferences(read))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "EvalPython" not in plan_of(advisor.assembled(spark, src))
    assert "EvalPython" not in plan_of(C.curate(curation.listings(spark, src)))


def test_a_day_is_merged_from_the_files_of_that_day(spark):
    day = dt.date(2025, 6, 1)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        pushed = plan_of(curation.listings(spark, data_dir("sf0.001")).where(curation.ingested_between(day, day)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(ingested_at,2025-06-01" in pushed and "LessThan(ingested_at,2025-06-02" in pushed


def test_no_micro_batch_of_sessions_matches_listings(spark):
    src = data_dir("sf0.001")
    outcomes, _ = session_stream.outcome_tables(spark, src, advisor.shown_listings(spark, src))
    plan = plan_of(outcomes)
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
