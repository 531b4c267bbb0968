"""Plan checks: no cross joins anywhere, and Python only where a job needs it."""

import pytest

from conftest import data_dir
from crawlkit.plans import planning, reports, responses, settlement

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JVM_ONLY = [
    planning.plan_requests, planning.token_capacity, planning.pending_backlog, planning.rebalance_orphans,
    responses.classify_responses, responses.response_summary, responses.next_page_requests,
    settlement.apply_retry_policy, settlement.remove_settled, settlement.shift_throttled,
    settlement.requeue_failed,
    reports.token_usage_hourly, reports.status_breakdown_daily, reports.latency_percentiles,
    reports.approx_latency_percentiles, reports.quota_last_known, reports.token_health,
    reports.rate_limit_violations, reports.token_activity_sessions, reports.error_signatures,
    reports.crawl_cost_by_repo, reports.dead_letter_report, reports.retry_distribution,
    reports.comments_per_repo_daily, reports.top_commenters, reports.approx_distinct_commenters,
    reports.latest_comment_per_issue, reports.comment_edits, reports.thread_page_coverage,
    reports.bot_comment_share, reports.first_maintainer_reply, reports.queue_depth_by_token,
    reports.orphan_queue_rows, reports.backlog_progress_by_repo, reports.duplicate_token_values,
    reports.normalize_backlog, reports.validate_queue,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_jobs_stay_in_the_jvm_without_cross_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in CROSS_NODES), plan


def test_credential_scan_is_an_equality_join_without_python(spark):
    found = reports.find_leaked_credentials(spark, data_dir("sf0.001"))
    found.write.format("noop").mode("overwrite").save()
    plan = _plan(found)
    assert not any(node in plan for node in PYTHON_NODES + CROSS_NODES), plan


def test_scans_prune_columns(spark):
    plan = _plan(planning.pending_backlog(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<base_object_url:string>" in plan
    assert "EqualTo(comment_state,TO_DO)" in plan
