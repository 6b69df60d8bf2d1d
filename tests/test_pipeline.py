"""Loads happen once, restarts add nothing, and declared schemas are enforced."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderline.plans import loads
from orderline.plans.warehouse import Warehouse
from orderline.sources.schemas import RAW_TABLES
from tests.arrivals import scratch
from tests.conftest import data_dir


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_bronze_load_once(spark, source):
    ws = scratch()
    first = _counts(loads.bronze_load(spark, source, workspace=ws))
    assert first == {n: pq.ParquetFile(os.path.join(source, f"{n}.parquet")).metadata.num_rows for n in RAW_TABLES}
    assert _counts(loads.bronze_load(spark, source, workspace=ws)) == first


def test_bronze_rejects_a_file_with_other_types(spark, source):
    staged = scratch()
    for n in RAW_TABLES:
        shutil.copyfile(os.path.join(source, f"{n}.parquet"), os.path.join(staged, f"{n}.parquet"))
    # a copy of the order file whose item_count is text instead of an integer
    orders = pq.read_table(os.path.join(source, "raw_orders.parquet"))
    idx = orders.schema.get_field_index("item_count")
    bad = orders.set_column(idx, "item_count", pa.array([None if v is None else str(v) for v in orders.column(idx).to_pylist()], pa.string()))
    pq.write_table(bad, os.path.join(staged, "raw_orders.parquet"))
    with pytest.raises(Exception, match="item_count"):
        loads.bronze_load(spark, staged, workspace=scratch())


def test_end_to_end_restart_adds_no_rows(spark, source):
    ws = scratch()
    first = _counts(loads.end_to_end_refresh(spark, source, workspace=ws))
    again = _counts(loads.end_to_end_refresh(spark, source, workspace=ws))
    assert first == again
    assert first["raw_events"] == pq.ParquetFile(os.path.join(source, "raw_events.parquet")).metadata.num_rows
    assert first["data_lineage"] == 1 and first["dim_customers"] == first["customers_clean"]


def test_silver_versions_replace_each_other(spark, source):
    ws = scratch()
    loads.silver_refresh(spark, source, workspace=ws)
    loads.silver_refresh(spark, source, workspace=ws)
    wh = Warehouse(spark, ws)
    from orderline.sources.sinks import committed_versions

    assert committed_versions(spark, wh.path("silver", "orders_clean")) == [1, 2]
    assert wh.current("silver", "orders_clean").count() == wh.spark.read.parquet(wh.path("silver", "orders_clean") + "/v=1").count()


def test_next_day_rerun_changes_nothing(spark, source):
    ws = scratch()
    first = _counts(loads.next_day_refresh(spark, source, workspace=ws))
    assert _counts(loads.next_day_refresh(spark, source, workspace=ws)) == first
    assert first["dim_customers"] > first["customers_clean"] - 1


def test_gold_views_are_published(spark, source):
    counts = _counts(loads.gold_refresh(spark, source, workspace=scratch()))
    assert set(counts) == set(loads.GOLD_VIEWS)
    assert counts["kpi_sla_score"] == 1
    assert spark.table("vw_sla_status").count() == counts["vw_sla_status"]
    assert loads.read_view(spark, "vw_sla_status", limit=5).count() == min(5, counts["vw_sla_status"])
    assert loads.read_view(spark, "kpi_sla_score").count() == 1


def test_only_new_anomalies_rerun_appends_nothing(spark, source):
    from orderline.plans import quality

    log = scratch()
    first = quality.anomaly_detection_only_new(spark, source, log_dir=log, run_id="a")
    assert first.count() == first.select("id", "anomaly_type").distinct().count() > 0
    assert quality.anomaly_detection_only_new(spark, source, log_dir=log, run_id="b").count() == 0
    again = quality.anomaly_detection(spark, source, log_dir=log, run_id="c")
    assert again.count() >= first.count()  # a plain run appends every row again


def test_bronze_reads_tables_written_as_folders_of_parts(spark, source):
    staged = scratch()
    for n in RAW_TABLES:
        spark.read.parquet(os.path.join(source, f"{n}.parquet")).repartition(3).write.parquet(os.path.join(staged, f"{n}.parquet"))
    counts = _counts(loads.bronze_load(spark, staged, workspace=scratch()))
    assert counts == {n: pq.ParquetFile(os.path.join(source, f"{n}.parquet")).metadata.num_rows for n in RAW_TABLES}
