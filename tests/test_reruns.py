"""What a second run does: logs append, views follow the tables, streams resume."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderline.functions.expressions import hour_start, parse_shift
from orderline.operators import cleaning, scd
from orderline.plans import dimensions, loads, quality, silver
from orderline.plans.calendar import FIRST_AS_OF
from orderline.plans.warehouse import Warehouse
from orderline.sources.schemas import ANOMALY_LOG, DATA_LINEAGE, EXCEPTION_LOG, RAW_TABLES
from orderline.sources.sinks import read_current, read_log
from orderline.sources.tables import read_table
from orderline.sources.workspace import new_run_dir
from orderline.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("job, schema", [(quality.anomaly_detection, ANOMALY_LOG), (quality.exception_logging, EXCEPTION_LOG), (quality.lineage_audit, DATA_LINEAGE)])
def test_logging_jobs_append_on_every_call(spark, folder, job, schema):
    log = new_run_dir(spark, "log")
    once = job(spark, folder, log_dir=log).count()
    assert once and job(spark, folder, log_dir=log).count() == once
    assert read_log(spark, log, schema).count() == 2 * once


def test_only_new_run_keeps_the_log(spark, folder):
    log = new_run_dir(spark, "log")
    once = quality.anomaly_detection_only_new(spark, folder, log_dir=log).count()
    assert once and quality.anomaly_detection_only_new(spark, folder, log_dir=log).count() == 0
    assert read_log(spark, log, ANOMALY_LOG).count() == once


def test_second_day_appends_and_views_follow(spark, folder):
    root = new_run_dir(spark, "warehouse")
    first = {r.table_name: r.records for r in loads.end_to_end_refresh(spark, folder, workspace=root).collect()}
    again = {r.table_name: r.records for r in loads.end_to_end_refresh(spark, folder, workspace=root).collect()}
    next_day = dt.datetime(2024, 7, 2)
    later = {r.table_name: r.records for r in loads.end_to_end_refresh(spark, folder, next_day.date(), next_day, root).collect()}
    assert again == first and later["data_lineage"] == 2 * first["data_lineage"]
    assert later["anomaly_log"] > first["anomaly_log"] and later["exception_log"] == 2 * first["exception_log"]
    wh = Warehouse(spark, root)
    loads.refresh_gold(wh)
    orders = wh.current("silver", "orders_clean")
    wh.replace("silver", "orders_clean", orders.limit(10))
    assert loads.read_view(spark, "vw_sla_status").count() == 10


def test_rejected_and_changed_rows_are_stored(spark, folder):
    root = new_run_dir(spark, "stored")
    for job in (silver.rejected_orders, silver.rejected_inventory, silver.rejected_events):
        rows = job(spark, folder, root)
        assert rows.count() and read_current(spark, f"{root}/{job.__name__}").exceptAll(rows).count() == 0
    rows = dimensions.customer_table_changes(spark, folder, root)
    dimensions.customer_table_changes(spark, folder, root)
    assert read_log(spark, f"{root}/customers_changes", rows.schema).count() == 2 * rows.count() > 0


def test_anomaly_stream_takes_all_new_files_once_and_resumes(spark, folder):
    root, landing = new_run_dir(spark, "anomalies"), new_run_dir(spark, "landing area").replace("file:", "")
    for name in ("raw_orders", "raw_inventory", "raw_events"):
        read_table(spark, folder, name).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    rows = jobs.anomaly_stream(spark, landing, workspace=root)
    expected = quality.anomaly_rows(spark, folder, FIRST_AS_OF, dt.datetime(2024, 7, 1))
    assert rows.count() == expected.count() and rows.exceptAll(expected).count() == 0
    assert jobs.anomaly_stream(spark, landing, workspace=root).count() == rows.count()
    assert read_log(spark, f"{root}/logs/anomaly_log", ANOMALY_LOG).count() == rows.count()
    listed = loads.raw_file_listing(spark, landing)
    assert listed.count() == 9


def test_bronze_load_from_a_path_with_a_space(spark, folder):
    landing = os.path.join(new_run_dir(spark, "landing").replace("file:", ""), "to load")
    os.makedirs(landing)
    for name in RAW_TABLES:
        shutil.copyfile(os.path.join(folder, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    counts = {r.table_name: r.records_loaded for r in loads.bronze_load(spark, landing).collect()}
    assert counts["raw_orders"] == read_table(spark, folder, "raw_orders").count()


def test_dimension_stream_seeds_again_after_a_stop_in_the_seed(spark, folder):
    state = new_run_dir(spark, "dimension")
    seed = scd.init_dim_customers(cleaning.customers_clean(read_table(spark, folder, "raw_customers")), FIRST_AS_OF)
    jobs._customer_logs(spark, state, jobs.CUSTOMER_ID_RANGE)[0].append(seed.limit(5), -1)  # a stop after part of the seed
    stopped = jobs.customer_dimension_stream(spark, folder, workspace=state)
    assert stopped.exceptAll(jobs.customer_dimension_stream(spark, folder)).count() == 0 and stopped.count() > 5


def test_hours_and_shifts_do_not_depend_on_the_session_zone(spark):
    rows = spark.sql("select timestamp_ntz'2024-03-10 02:30:05' t, '10-03-2024 02:30' s")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = rows.select(hour_start("t").cast("string"), parse_shift("s").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(found) == ("2024-03-10 02:00:00", "2024-03-10 02:30:00")
