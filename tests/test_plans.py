"""Physical plans have the shape the jobs rely on at scale."""

import pytest

from changeflow.plans import events as E
from changeflow.plans import serving as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    E.edit_stats, E.top_wikis, E.bot_ratio, E.spike_alerts, E.site_minute_activity, E.user_activity,
    E.decode_change_records, E.parse_change_lines, S.stats_snapshots, S.latest_values,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for pairwise in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert pairwise not in plan


def test_copy_removal_is_a_hash_aggregate_without_extra_shuffle(spark, sf001):
    plan = E.normalized_events(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "SortAggregate" not in text
    formatted = E.normalized_events(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    exchanges = [line for line in formatted.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) <= 1


def test_scans_prune_columns_and_push_filters(spark, sf001):
    formatted = S.snapshot_range(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(recorded_at), GreaterThanOrEqual(recorded_at" in formatted
    stats = E.edit_stats(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    read = [line for line in stats.splitlines() if line.startswith("ReadSchema")][0]
    assert "key" not in read and "timestampType" not in read


def test_global_windows_aggregate_before_the_shuffle(spark, sf001):
    formatted = E.edit_stats(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "partial_count" in formatted
