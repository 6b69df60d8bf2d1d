"""Continuous jobs: incremental bronze, clean events, hourly throughput,
the change-fed customer dimension, the scheduled segment merge and anomaly
detection, each driven by a file stream.

Every job takes ``trigger``: ``{"availableNow": True}`` (the default)
consumes what has arrived and stops, which is how a scheduler runs it;
``{"processingTime": "10 minutes"}`` keeps it running.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.functions.expressions import hour_start
from orderline.operators import cleaning, quality, scd
from orderline.operators.cleaning import EVENT_TYPES
from orderline.plans.calendar import FIRST_AS_OF, FIRST_NOW, RELOAD_AS_OF
from orderline.plans.loads import load_bronze_tables
from orderline.plans.warehouse import Warehouse
from orderline.sources.bronze import single_file_glob
from orderline.sources.schemas import ANOMALY_LOG, CUSTOMERS_STREAM, DIM_CUSTOMERS, RAW_EVENTS, RAW_TABLES, schema_of
from orderline.sources.sinks import append_rows, committed_versions, last_run
from orderline.sources.tables import read_table, table_path
from orderline.sources.workspace import new_run_dir
from orderline.streaming.state import KeyedLog, VersionedTable, upsert_latest

AVAILABLE_NOW = {"availableNow": True}
THROUGHPUT = schema_of("hub_id bigint, event_hour timestamp_ntz, events_per_hour bigint")
APPLIED_CHANGES = schema_of("customer_id bigint, change_seq bigint")
MAX_KEY = schema_of("max_key bigint")


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(f"orderline_{os.path.basename(checkpoint)}_{os.path.basename(os.path.dirname(checkpoint))}")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()


def _source(source_dir: str, name: str) -> str:
    return single_file_glob(table_path(source_dir, name))


# -- bronze -----------------------------------------------------------------


def bronze_incremental_load(spark: SparkSession, source_dir: str, workspace: str | None = None, restarts: int = 1) -> DataFrame:
    """Consume the raw files into bronze, then restart ``restarts`` times.

    Restarts resume from the checkpoints and add no rows; the result is the
    row count per bronze table.
    """
    wh = Warehouse(spark, workspace or new_run_dir(spark, "warehouse"))
    counts = load_bronze_tables(wh, source_dir)
    for _ in range(restarts):
        counts = load_bronze_tables(wh, source_dir)
    return counts


# -- clean events and throughput ------------------------------------------


# Width of the event-id ranges the newest-event log is partitioned by.
EVENT_ID_RANGE = 1 << 20


def maintain_clean_events(
    spark: SparkSession,
    events_path: str,
    state_dir: str,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    employees: DataFrame | None = None,
    id_range: int = EVENT_ID_RANGE,
) -> None:
    """Upsert arriving raw events into the newest-row-per-event log.

    Each batch ranks its rows against the previous newest rows of the same
    event ids only, and appends the rows that became newest.  With
    ``employees`` (clean employees, fixed) the hourly events-per-hub counts
    are kept too: each batch adds the hours of new newest rows and takes
    back the hours of the rows they replaced, so late and re-sent events
    land in the hour of their newest row.  The counts table is small (hubs
    times hours) and is written as a new version per batch.
    """
    log = KeyedLog(spark, f"{state_dir}/events_latest", RAW_EVENTS, "event_id", id_range)
    counts = VersionedTable(spark, f"{state_dir}/throughput", THROUGHPUT)
    hubs = None if employees is None else employees.filter(F.col("employee_id").isNotNull()).select("employee_id", "hub_id")

    def per_hour(rows: DataFrame, sign: int) -> DataFrame:
        clean = rows.filter(F.col("event_type").isin(*EVENT_TYPES))
        counted = clean.groupBy("employee_id", hour_start("event_time").alias("event_hour")).agg((F.count(F.lit(1)) * sign).alias("delta"))
        return counted.join(hubs, "employee_id").groupBy("hub_id", "event_hour").agg(F.sum("delta").alias("delta"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = log.before(batch_id, batch)
        removed, added = upsert_latest(previous, batch, ["event_id"], "event_time")
        if hubs is not None:
            delta = per_hour(added, 1).unionByName(per_hour(removed, -1))
            delta = delta.groupBy("hub_id", "event_hour").agg(F.sum("delta").alias("delta"))
            old = counts.read(batch_id)
            cond = old["hub_id"].eqNullSafe(delta["hub_id"]) & old["event_hour"].eqNullSafe(delta["event_hour"])
            merged = old.join(delta, cond, "full_outer").select(
                F.coalesce(old["hub_id"], delta["hub_id"]).alias("hub_id"),
                F.coalesce(old["event_hour"], delta["event_hour"]).alias("event_hour"),
                (F.coalesce(old["events_per_hour"], F.lit(0)) + F.coalesce(delta["delta"], F.lit(0))).cast("long").alias("events_per_hour"),
            )
            counts.write(batch_id + 1, merged.filter(F.col("events_per_hour") != 0))
        log.append(added, batch_id)

    _run(_stream(spark, events_path, RAW_EVENTS, files_per_batch), handle, f"{state_dir}/_checkpoint", trigger)


def newest_events(spark: SparkSession, state_dir: str, id_range: int = EVENT_ID_RANGE) -> DataFrame:
    """The newest row of every event id consumed so far (before the type rule)."""
    return KeyedLog(spark, f"{state_dir}/events_latest", RAW_EVENTS, "event_id", id_range).current()


def clean_events_stream(spark: SparkSession, source_dir: str, workspace: str | None = None, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """The clean event table kept current from the raw event stream."""
    state_dir = workspace or new_run_dir(spark, "clean_events_stream")
    maintain_clean_events(spark, _source(source_dir, "raw_events"), state_dir, trigger)
    return newest_events(spark, state_dir).filter(F.col("event_type").isin(*EVENT_TYPES))


def throughput_stream(spark: SparkSession, source_dir: str, workspace: str | None = None, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Hourly events per hub kept current from the raw event stream."""
    state_dir = workspace or new_run_dir(spark, "throughput_stream")
    employees = cleaning.employees_clean(read_table(spark, source_dir, "raw_employees"))
    maintain_clean_events(spark, _source(source_dir, "raw_events"), state_dir, trigger, employees=employees)
    return VersionedTable(spark, f"{state_dir}/throughput", THROUGHPUT).latest()


# -- customer dimension -----------------------------------------------------


# Width of the customer-id ranges the dimension logs are partitioned by.
CUSTOMER_ID_RANGE = 1 << 16


def _customer_logs(spark: SparkSession, state_dir: str, id_range: int) -> tuple[KeyedLog, KeyedLog]:
    versions = KeyedLog(spark, f"{state_dir}/dim_versions", DIM_CUSTOMERS, "customer_sk", id_range, lookup="customer_id")
    applied = KeyedLog(spark, f"{state_dir}/applied_changes", APPLIED_CHANGES, "customer_id", id_range)
    return versions, applied


def maintain_customer_dimension(
    spark: SparkSession,
    changes_path: str,
    seed: DataFrame,
    state_dir: str,
    as_of: dt.date,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    id_range: int = CUSTOMER_ID_RANGE,
) -> None:
    """Apply each batch of captured customer changes to the dimension, once.

    The dimension is a log of version states (newest state per surrogate
    key) partitioned by customer-id range, so a batch reads only the
    versions of the customers it changes and appends only what it expires
    or adds.  A change row whose ``change_seq`` is not above the last one
    applied to its customer is a replay (or arrived after a newer change)
    and is skipped; so replays, batch boundaries and restarts do not change
    the current versions.  New surrogate keys continue after the largest
    key so far, kept as a one-row table per batch.
    """
    versions, applied = _customer_logs(spark, state_dir, id_range)
    top = VersionedTable(spark, f"{state_dir}/max_key", MAX_KEY)
    if not committed_versions(spark, top.path):  # the seed is the state before batch 0; its key is written last, so a stop in between seeds again
        versions.append(seed, -1)
        top.write(0, seed.agg(F.max("customer_sk").alias("max_key")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upserts = batch.filter(F.col("action").isin("INSERT", "UPDATE"))
        done = applied.before(batch_id, upserts)
        cond = upserts["customer_id"].eqNullSafe(done["customer_id"]) & (upserts["change_seq"] <= done["change_seq"])
        fresh = upserts.join(done, cond, "left_anti")
        current = versions.before(batch_id, fresh).filter(F.col("current_flag") == scd.CURRENT)
        start = scd.max_key(seed, "customer_sk") if batch_id == 0 else top.read(batch_id).first()[0]
        merged = scd.merge_customer_changes(current, fresh, as_of, reopen=True, start_key=start)
        versions.append(merged, batch_id)
        applied.append(fresh.groupBy("customer_id").agg(F.max("change_seq").alias("change_seq")), batch_id)
        new_top = merged.agg(F.greatest(F.coalesce(F.max("customer_sk"), F.lit(0)), F.lit(start)).alias("max_key"))
        top.write(batch_id + 1, new_top)

    _run(_stream(spark, changes_path, CUSTOMERS_STREAM, files_per_batch), handle, f"{state_dir}/_checkpoint", trigger)


def customer_versions(spark: SparkSession, state_dir: str, id_range: int = CUSTOMER_ID_RANGE) -> DataFrame:
    """Every version of the stream-maintained customer dimension."""
    return _customer_logs(spark, state_dir, id_range)[0].current()


def customer_dimension_stream(
    spark: SparkSession,
    source_dir: str,
    first_as_of: dt.date = FIRST_AS_OF,
    as_of: dt.date = RELOAD_AS_OF,
    workspace: str | None = None,
    trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Current customer versions after consuming the captured change stream."""
    state_dir = workspace or new_run_dir(spark, "customer_dimension_stream")
    seed = scd.init_dim_customers(cleaning.customers_clean(read_table(spark, source_dir, "raw_customers")), first_as_of)
    maintain_customer_dimension(spark, _source(source_dir, "customers_stream"), seed, state_dir, as_of, trigger)
    dim = customer_versions(spark, state_dir)
    current = dim.filter((F.col("current_flag") == "Y") & F.col("customer_id").isNotNull())
    return current.select("customer_id", "customer_name", "email", "phone", "segment", "city", "state", "current_flag")


def maintain_segment_merge(
    spark: SparkSession,
    snapshots_path: str,
    seed: DataFrame,
    state_dir: str,
    as_of: dt.date | Callable[[], dt.date],
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> None:
    """The scheduled customer merge: arriving customer rows update the clean
    customer table, which is then merged into the dimension, tracking only the
    segment.

    Run it with ``{"processingTime": "5 minutes"}`` to keep the dimension
    current as files land.  A batch adds its rows to the clean table of all
    earlier ones, so that a late file with an older row changes nothing.
    Version ``n + 1`` of both tables is derived from ``n``.  ``as_of`` may be
    a function that is asked per batch.
    """
    dims = VersionedTable(spark, f"{state_dir}/dim_customers", DIM_CUSTOMERS)
    clean = VersionedTable(spark, f"{state_dir}/customers_clean", RAW_TABLES["raw_customers"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batch if batch_id == 0 else clean.read(batch_id).unionByName(batch)
        clean.write(batch_id + 1, cleaning.customers_clean(known))
        dim = seed if batch_id == 0 else dims.read(batch_id)
        dims.write(batch_id + 1, scd.merge_customer_segments(dim, clean.read(batch_id + 1), as_of() if callable(as_of) else as_of))

    _run(_stream(spark, snapshots_path, RAW_TABLES["raw_customers"], files_per_batch), handle, f"{state_dir}/_checkpoint", trigger)


# -- anomalies ----------------------------------------------------------------


def anomaly_stream(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = FIRST_AS_OF,
    now: dt.datetime = FIRST_NOW,
    workspace: str | None = None,
    trigger: dict = AVAILABLE_NOW,
    clock: Callable[[], dt.datetime] | None = None,
) -> DataFrame:
    """Re-run anomaly detection over the whole clean tables whenever files have arrived.

    Orders, stock rows and events are three file sources of one stream.  Each
    trigger appends what is new to the bronze tables, then runs the three
    rules once over the clean tables as they then stand and appends to the
    anomaly log under the batch's own run id.  A long-running job passes a
    ``clock``, which dates each batch.  Returns the rows of the last logged
    run, also after a restart that finds nothing new.
    """
    wh = Warehouse(spark, workspace or new_run_dir(spark, "anomaly_stream"))
    log_dir = wh.path("logs", "anomaly_log")
    names = ("raw_orders", "raw_inventory", "raw_events")

    def tagged(name: str) -> DataFrame:
        rows = _stream(spark, _source(source_dir, name), RAW_TABLES[name])
        own = [F.struct(*rows.columns) if n == name else F.lit(None).cast(RAW_TABLES[n]) for n in names]
        return rows.select(F.lit(name).alias("table_name"), *[c.alias(n) for c, n in zip(own, names)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name in names:
            append_rows(batch.where(F.col("table_name") == name).select(f"{name}.*"), f"{wh.root}/bronze/{name}", f"batch-{batch_id:09d}")
        time = clock() if clock else now
        rows = quality.detect_anomalies(
            cleaning.orders_clean(wh.bronze("raw_orders")),
            cleaning.inventory_clean(wh.bronze("raw_inventory")),
            cleaning.events_clean(wh.bronze("raw_events")),
            time.date() if clock else as_of,
            time,
        )
        append_rows(rows, log_dir, f"batch-{batch_id:09d}")

    arrivals = tagged(names[0]).union(tagged(names[1])).union(tagged(names[2]))
    _run(arrivals, handle, f"{wh.root}/_streams/anomalies", trigger)
    return last_run(spark, log_dir, ANOMALY_LOG)
