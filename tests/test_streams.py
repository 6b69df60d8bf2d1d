"""Streams give the batch results whatever the batch boundaries, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderline.operators import cleaning, metrics, quality, scd
from orderline.plans import calendar
from orderline.sources.schemas import ANOMALY_LOG, DIM_CUSTOMERS, RAW_EMPLOYEES, RAW_TABLES
from orderline.sources.tables import read_table
from orderline.streaming import jobs
from orderline.streaming.state import VersionedTable
from tests.arrivals import scratch, split_into_files
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_clean_events_stream_matches_batch_across_restart(spark, folder):
    source = os.path.join(folder, "raw_events.parquet")
    landing = split_into_files(source, 5, stop=2)
    state = scratch()
    jobs.maintain_clean_events(spark, landing, state, id_range=1000)
    split_into_files(source, 5, folder=landing, start=2)
    jobs.maintain_clean_events(spark, landing, state, id_range=1000)  # restart: resumes with the new files
    got = jobs.newest_events(spark, state, id_range=1000).filter(F.col("event_type").isin(*cleaning.EVENT_TYPES))
    want = cleaning.events_clean(read_table(spark, folder, "raw_events"))
    assert _rows(got) == _rows(want)


def test_throughput_stream_matches_batch(spark, folder):
    landing = split_into_files(os.path.join(folder, "raw_events.parquet"), 4)
    state = scratch()
    employees = cleaning.employees_clean(read_table(spark, folder, "raw_employees"))
    jobs.maintain_clean_events(spark, landing, state, employees=employees, id_range=1000)
    got = VersionedTable(spark, f"{state}/throughput", jobs.THROUGHPUT).latest()
    want = metrics.throughput_rate(cleaning.events_clean(read_table(spark, folder, "raw_events")), employees)
    assert _rows(got) == _rows(want)


def test_late_resent_event_moves_to_its_newest_hour(spark):
    # made-up scan events for the test: event 1 is re-sent a day later
    landing = scratch()
    rows = [
        [(1, 10, 7, "pick", "2024-01-01 08:10:00", None), (2, 10, 7, "pack", "2024-01-01 08:20:00", None)],
        [(1, 10, 7, "pick", "2024-01-02 09:00:00", "re-sent"), (3, 11, 99, "pick", "2024-01-01 08:30:00", "unknown employee")],
        [(2, 10, 7, "hold", "2024-01-03 10:00:00", "type outside the steps")],
    ]
    for i, batch in enumerate(rows):
        df = spark.createDataFrame(batch, "event_id long, order_id long, employee_id long, event_type string, t string, remarks string")
        df = df.select("event_id", "order_id", "employee_id", "event_type", F.col("t").cast("timestamp_ntz").alias("event_time"), "remarks")
        path = os.path.join(landing, f"b{i}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i * 60,) * 2)
    employees = spark.createDataFrame([(7, "Ann", "picker", None, None, 3, "01-01-2020", "active")], RAW_EMPLOYEES)
    state = scratch()
    jobs.maintain_clean_events(spark, landing + "/b*", state, employees=employees)
    got = {(r.hub_id, str(r.event_hour)): r.events_per_hour for r in VersionedTable(spark, f"{state}/throughput", jobs.THROUGHPUT).latest().collect()}
    assert got == {(3, "2024-01-02 09:00:00"): 1}


def test_customer_dimension_stream_ignores_replays_and_batching(spark, folder):
    landing = split_into_files(os.path.join(folder, "customers_stream.parquet"), 4)
    state = scratch()
    seed = scd.init_dim_customers(cleaning.customers_clean(read_table(spark, folder, "raw_customers")), calendar.FIRST_AS_OF)
    jobs.maintain_customer_dimension(spark, landing, seed, state, calendar.RELOAD_AS_OF, id_range=50)
    streamed = jobs.customer_versions(spark, state, id_range=50)
    batch = scd.merge_customer_changes(seed, read_table(spark, folder, "customers_stream"), calendar.RELOAD_AS_OF, reopen=True)

    def current(dim):
        cols = [F.coalesce(F.col(c), F.lit("")) for c in ["customer_name", "email", "segment", "city", "state"]]
        return dim.filter((F.col("current_flag") == "Y") & F.col("customer_id").isNotNull()).select(
            "customer_id", *cols, F.coalesce("phone", F.lit(0))
        )

    assert _rows(current(streamed)) == _rows(current(batch))
    keys = streamed.groupBy("customer_sk").count().filter("count > 1").count()
    assert keys == 0
    assert streamed.filter("current_flag = 'Y' AND customer_id IS NOT NULL").groupBy("customer_id").count().filter("count > 1").count() == 0


def test_anomaly_stream_last_batch_equals_batch_detection(spark, folder):
    got = jobs.anomaly_stream(spark, folder, workspace=scratch())
    want = quality.detect_anomalies(
        cleaning.orders_clean(read_table(spark, folder, "raw_orders")),
        cleaning.inventory_clean(read_table(spark, folder, "raw_inventory")),
        cleaning.events_clean(read_table(spark, folder, "raw_events")),
        calendar.FIRST_AS_OF,
        calendar.FIRST_NOW,
    )
    assert got.columns == ANOMALY_LOG.fieldNames()
    assert _rows(got) == _rows(want)


def test_segment_merge_stream_equals_the_batch_merge(spark, folder):
    landing = split_into_files(os.path.join(folder, "raw_customers_reload.parquet"), 1)
    state = scratch()
    seed = scd.init_dim_customers(cleaning.customers_clean(read_table(spark, folder, "raw_customers")), calendar.FIRST_AS_OF)
    jobs.maintain_segment_merge(spark, landing, seed, state, calendar.RELOAD_AS_OF)
    got = VersionedTable(spark, f"{state}/dim_customers", DIM_CUSTOMERS).latest()
    want = scd.merge_customer_segments(seed, cleaning.customers_clean(read_table(spark, folder, "raw_customers_reload")), calendar.RELOAD_AS_OF)
    assert _rows(got) == _rows(want)


def test_late_older_customer_row_keeps_the_newer_segment(spark):
    """Two made-up files: the second one brings an older row of the same customer."""
    row = lambda segment, date: (1, "Ann", None, None, None, None, segment, date)
    table = lambda *rows: spark.createDataFrame(rows, RAW_TABLES["raw_customers"])
    landing, state = scratch(), scratch()
    seed = scd.init_dim_customers(table(row("retail", "01-01-2024")), calendar.FIRST_AS_OF)
    for rows in (table(row("corporate", "09-01-2024")), table(row("retail", "01-01-2024"))):
        rows.coalesce(1).write.mode("append").parquet(landing)
        jobs.maintain_segment_merge(spark, landing, seed, state, calendar.RELOAD_AS_OF)
    dim = VersionedTable(spark, f"{state}/dim_customers", DIM_CUSTOMERS).latest().collect()
    assert sorted((r.segment, r.current_flag) for r in dim) == [("corporate", "Y"), ("retail", "N")]


def _forget_last_commit(checkpoint: str) -> int:
    """Make the stream replay its last batch, as after a crash before the commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")  # the local file system's checksum of it
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_replayed_batches_change_nothing(spark, folder):
    landing = split_into_files(os.path.join(folder, "raw_events.parquet"), 3)
    state = scratch()
    employees = cleaning.employees_clean(read_table(spark, folder, "raw_employees"))
    jobs.maintain_clean_events(spark, landing, state, employees=employees)
    before = _rows(VersionedTable(spark, f"{state}/throughput", jobs.THROUGHPUT).latest())
    _forget_last_commit(f"{state}/_checkpoint")
    jobs.maintain_clean_events(spark, landing, state, employees=employees)
    assert _rows(VersionedTable(spark, f"{state}/throughput", jobs.THROUGHPUT).latest()) == before

    changes_landing = split_into_files(os.path.join(folder, "customers_stream.parquet"), 3)
    dim_state = scratch()
    seed = scd.init_dim_customers(cleaning.customers_clean(read_table(spark, folder, "raw_customers")), calendar.FIRST_AS_OF)
    jobs.maintain_customer_dimension(spark, changes_landing, seed, dim_state, calendar.RELOAD_AS_OF)
    dim_before = _rows(jobs.customer_versions(spark, dim_state))
    _forget_last_commit(f"{dim_state}/_checkpoint")
    jobs.maintain_customer_dimension(spark, changes_landing, seed, dim_state, calendar.RELOAD_AS_OF)
    assert _rows(jobs.customer_versions(spark, dim_state)) == dim_before
