"""Physical plans: no Python evaluation, no cartesian products, no single-task row work."""

from __future__ import annotations

import pytest

from orderline.plans import access, dimensions, quality, reports, silver
from tests.conftest import data_dir

ROW_LEVEL = [
    silver.clean_customers,
    silver.clean_events,
    silver.clean_orders,
    silver.valid_events,
    silver.final_events,
    silver.orphan_events,
    reports.sla_status,
    reports.event_sequence,
    reports.order_fulfilment_status,
    reports.kpi_throughput_rate,
    quality.sequence_errors,
    access.throughput_for_role,
    dimensions.customer_table_changes,
]
AGGREGATES = [reports.kpi_sla_score, reports.kpi_anomaly_rate, reports.kpi_employee_productivity, silver.duplicate_raw_keys]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_LEVEL + AGGREGATES, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


@pytest.mark.parametrize("job", ROW_LEVEL, ids=lambda j: j.__name__)
def test_row_level_work_is_never_single_partition(spark, job):
    assert "SinglePartition" not in _plan(job(spark, data_dir("sf0.001")))


def test_views_over_silver_prune_columns_and_push_filters(spark):
    from orderline.operators import metrics
    from tests.arrivals import scratch

    path = scratch() + "/events_clean"
    silver.clean_events(spark, data_dir("sf0.001")).write.parquet(path)
    events = spark.read.parquet(path)
    counts = _plan(metrics.event_count(events))
    assert "ReadSchema: struct<order_id:bigint>" in counts
    ships = _plan(metrics.ship_facts(events))
    assert "EqualTo(event_type,ship)" in ships and "remarks" not in ships


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = _plan(silver.clean_events(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stream_state_lookup_reads_only_touched_id_ranges(spark):
    from pyspark.sql import functions as F

    from orderline.sources.schemas import RAW_EVENTS
    from orderline.sources.tables import read_table
    from orderline.streaming.state import KeyedLog
    from tests.arrivals import scratch

    raw = read_table(spark, data_dir("sf0.001"), "raw_events")
    log = KeyedLog(spark, scratch() + "/log", RAW_EVENTS, "event_id", 500)
    log.append(raw, 0)
    lookup = log.before(1, raw.filter(F.col("event_id").between(100, 120)))
    lookup.collect()
    assert "dynamicpruningexpression(_key_range" in _plan(lookup)
