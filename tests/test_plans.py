"""Physical plans stay on the JVM and never fall back to a cartesian product."""

from __future__ import annotations

import re

import pytest

from encore.plans import audits, drift, listeners, listening, model_tables, restatements
from encore.plans.layers import Layers

QUERIES = [
    listening.listening_by_genre_and_plan, listening.listener_profiles, listening.listen_gap_stats,
    listening.rolling_active_listeners, listening.top_tracks_by_month, listening.listening_cube,
    model_tables.listen_wide_all_versions, model_tables.listen_wide_as_of, audits.late_change_audit,
    listeners.subscription_daily_counts, listeners.listener_latest_email,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(listening.track_skip_rates(spark, sf001))
    assert "PushedFilters: [IsNotNull(stream_id), IsNotNull(stream_timestamp)]" in plan
    assert "file_name" not in plan and "arrived_at" not in plan


@pytest.mark.parametrize("report", [listening.device_mix_by_country, listening.track_completion_rates])
def test_reports_join_only_the_dimension_they_use(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin (?:LeftOuter|Inner)", plan)) == 1


def test_drift_brings_events_together_once(spark, sf001):
    plan = _plan(drift.wide_table_drift(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(stream_id", plan)) == 1


def test_large_partitions_are_split_before_a_task_needs_gigabytes(spark, sf001):
    """Sorting a shuffled partition takes about 20 times its size in memory."""
    Layers(spark, sf001)
    for name in ("skewJoin.skewedPartitionThresholdInBytes", "advisoryPartitionSizeInBytes"):
        assert spark.conf.get(f"spark.sql.adaptive.{name}") == "32m"


@pytest.mark.parametrize("query", [model_tables.listen_wide_current, model_tables.listen_wide_as_of])
def test_the_carry_class_is_not_shuffled(spark, sf001, capsys, query):
    """It follows from the device type."""
    wide = query(spark, sf001)
    wide.explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert any("device_type" in columns for columns in shuffled) and not any("is_carryable" in columns for columns in shuffled)


def test_partition_size_is_bounded_however_few_partitions_a_session_has(spark, sf001):
    """Shuffles start with many partitions, which are merged where they are small."""
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 400
    plan = restatements.monthly_restatements(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(stream_id" in plan and ", 400)" in plan


def test_diversity_counts_without_a_row_for_each_count(spark, sf001):
    plan = listening.listener_genre_diversity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
