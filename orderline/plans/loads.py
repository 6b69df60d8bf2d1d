"""Pipeline jobs: bronze load, silver refresh, gold publication, first and next-day runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import changes, cleaning, metrics, quality, scd, validation
from orderline.operators.trails import event_sequences
from orderline.plans.calendar import FIRST_AS_OF, FIRST_NOW, RELOAD_AS_OF
from orderline.plans.warehouse import Warehouse, column_profile, row_counts
from orderline.sources.schemas import ANOMALY_LOG, DATA_LINEAGE, EXCEPTION_LOG, MASTER_FILES, RAW_TABLES
from orderline.sources.sinks import committed_runs, read_version
from orderline.sources.tables import list_files
from orderline.sources.workspace import new_run_dir

SILVER_TABLES = [
    "customers_clean",
    "employees_clean",
    "orders_clean",
    "inventory_clean",
    "events_clean",
    "orders_valid",
    "events_valid",
    "events_final",
]
# Silver tables whose bronze table grows by deliveries: that table, the key, the recency column and the rules.
GROWING = {
    "orders_clean": ("raw_orders", "order_id", "order_date", cleaning.passes_order_rules),
    "events_clean": ("raw_events", "event_id", "event_time", cleaning.passes_event_rules),
}
GOLD_VIEWS = [
    "kpi_sla_score",
    "kpi_throughput_rate",
    "kpi_employee_productivity",
    "kpi_inventory_availability",
    "kpi_shipped_share",
    "kpi_anomaly_rate",
    "vw_ship_time_per_order",
    "vw_sla_status",
    "vw_event_sequence",
    "vw_event_count",
    "vw_missing_shipments",
    "vw_sla_breakdown",
]

# Session settings that remember whose views are published, and over which versions of its tables.
VIEWS_ROOT = "orderline.views.root"
VIEWS_STATE = "orderline.views.state"


def _warehouse(spark: SparkSession, workspace: str | None, label: str) -> Warehouse:
    return Warehouse(spark, workspace or new_run_dir(spark, label))


def raw_file_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five raw master files staged in ``source_dir``, with the parts of tables that are folders: path, name, size, modification time."""
    names = "|".join(n.removeprefix("raw_") for n in RAW_TABLES)
    return list_files(spark, source_dir).where(F.col("path").rlike(rf"/raw_({names})\.parquet(/[^/]*\.parquet)?$"))


# -- bronze -----------------------------------------------------------------


def load_bronze_tables(wh: Warehouse, source_dir: str, names=tuple(RAW_TABLES)) -> DataFrame:
    """Load the named raw files into bronze (each file once); row counts per table."""
    wh.load_bronze(source_dir, names)
    return row_counts({n: wh.bronze(n) for n in names}, count_col="records_loaded")


def bronze_load(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Load the five raw master files unchanged into bronze; a rerun adds nothing."""
    return load_bronze_tables(_warehouse(spark, workspace, "warehouse"), source_dir)


def master_file_load(spark: SparkSession, landing_dir: str, workspace: str | None = None) -> DataFrame:
    """Load the five CSV master files of ``landing_dir`` into bronze, each once; per column, how much was loaded."""
    wh = _warehouse(spark, workspace, "warehouse")
    wh.load_bronze(landing_dir, tuple(RAW_TABLES), fmt="csv", files=MASTER_FILES)
    return column_profile({n: wh.bronze(n) for n in RAW_TABLES})


# -- silver -----------------------------------------------------------------


def run_id_of(now: dt.datetime) -> str:
    """Run id of the pipeline run at ``now``: a restart rewrites its own log rows, another day's run appends."""
    return f"run-{now:%Y%m%dT%H%M%S%f}"


def _next_version(wh: Warehouse, table: str, version: int) -> DataFrame | None:
    """The rows and changes that follow a version of a growing silver table; None where it must be built anew."""
    raw, key, recency, passes = GROWING[table]
    added = wh.bronze_since(raw, table, version)
    if added is None:
        return None
    failing = wh.bronze(raw).where(~F.coalesce(passes(), F.lit(False)))
    return changes.newest_changes(read_version(wh.spark, wh.path("silver", table), version), added.unionByName(failing), key, recency, passes())


def refresh_silver(wh: Warehouse, now: dt.datetime = FIRST_NOW, run_id: str | None = None, before: Mapping[str, int] | None = None) -> DataFrame:
    """Rebuild the eight silver tables from bronze and log the clean order count.

    The clean tables are written first and the validated ones are computed
    from what was written, so each deduplication runs once per refresh.  With
    ``before``, the table versions that the refresh starts from, clean orders
    and events follow from these and the bronze rows loaded since, and their
    change rows are stored along with them.
    """
    run_id = run_id or run_id_of(now)
    loaded = {n: wh.bronze_loads(raw) for n, (raw, *_) in GROWING.items()}  # what arrives from now on counts as new next time
    clean = {
        "customers_clean": cleaning.customers_clean(wh.bronze("raw_customers")),
        "employees_clean": cleaning.employees_clean(wh.bronze("raw_employees")),
        "orders_clean": cleaning.orders_clean(wh.bronze("raw_orders")),
        "inventory_clean": cleaning.inventory_clean(wh.bronze("raw_inventory")),
        "events_clean": cleaning.events_clean(wh.bronze("raw_events")),
    }
    followed = {n: rows.persist() for n in GROWING if before and (rows := _next_version(wh, n, before[n])) is not None}
    clean |= {n: rows.where("kept").drop("kept", "action", "is_update") for n, rows in followed.items()}
    written = wh.replace_all("silver", clean)
    for name, loads in loaded.items():
        wh.note_sources(name, loads)
    for name, rows in followed.items():
        wh.append("changes", name.replace("_clean", "_changes"), rows.where("action IS NOT NULL").drop("kept"), run_id)
        rows.unpersist()
    orders_valid = wh.replace("silver", "orders_valid", validation.orders_valid(written["orders_clean"], written["customers_clean"]))
    # events meet their orders once: both tables are written from the joined rows
    dated = validation.events_valid(written["events_clean"], orders_valid, written["employees_clean"], carry=["order_date"]).persist()
    events_valid = wh.replace("silver", "events_valid", dated.drop("order_date"))
    events_final = wh.replace("silver", "events_final", validation.events_final(dated))
    dated.unpersist()
    written.update(orders_valid=orders_valid, events_valid=events_valid, events_final=events_final)
    wh.append("logs", "data_lineage", quality.lineage("orders_clean", written["orders_clean"], now), run_id)
    republish(wh)
    return row_counts({n: written[n] for n in SILVER_TABLES})


def silver_refresh(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW, workspace: str | None = None) -> DataFrame:
    """Load bronze (if not yet loaded) and rebuild the silver tables; counts per table."""
    wh = _warehouse(spark, workspace, "warehouse")
    wh.load_bronze(source_dir, tuple(RAW_TABLES))
    return refresh_silver(wh, now)


# -- logs -------------------------------------------------------------------


def log_anomalies(wh: Warehouse, as_of: dt.date, now: dt.datetime, run_id: str) -> DataFrame:
    rows = quality.detect_anomalies(wh.current("silver", "orders_clean"), wh.current("silver", "inventory_clean"), wh.current("silver", "events_clean"), as_of, now)
    return wh.append("logs", "anomaly_log", rows, run_id)


def log_exceptions(wh: Warehouse, now: dt.datetime, run_id: str) -> DataFrame:
    rows = quality.exceptions(
        wh.current("silver", "orders_clean"),
        cleaning.orders_failing(wh.bronze("raw_orders"), wh.current("silver", "orders_clean")),
        wh.current("silver", "customers_clean"),
        now,
    )
    return wh.append("logs", "exception_log", rows, run_id)


# -- gold -------------------------------------------------------------------


def gold_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The twelve KPI and analytical views over the current silver tables."""
    orders = wh.current("silver", "orders_clean")
    events = wh.current("silver", "events_clean")
    employees = wh.current("silver", "employees_clean")
    inventory = wh.current("silver", "inventory_clean")
    anomalies = wh.log("logs", "anomaly_log", ANOMALY_LOG)
    ship_times = metrics.ship_time_per_order(orders, events)
    return {
        "kpi_sla_score": metrics.sla_score(orders, events),
        "kpi_throughput_rate": metrics.throughput_rate(events, employees),
        "kpi_employee_productivity": metrics.employee_productivity(employees, events),
        "kpi_inventory_availability": metrics.inventory_availability(inventory),
        "kpi_shipped_share": metrics.shipped_share(orders, events),
        "kpi_anomaly_rate": metrics.anomaly_rate(orders, anomalies),
        "vw_ship_time_per_order": ship_times,
        "vw_sla_status": metrics.sla_status(ship_times),
        "vw_event_sequence": event_sequences(events),
        "vw_event_count": metrics.event_count(events),
        "vw_missing_shipments": metrics.missing_shipments(orders, events),
        "vw_sla_breakdown": metrics.sla_breakdown(ship_times),
    }


def publish_views(views: dict[str, DataFrame]) -> None:
    """Register each view under its name; a new definition replaces the old one."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _tables_behind_views(wh: Warehouse) -> str:
    """Names the versions of the tables that the views read."""
    versions = [f"{n}={wh.version('silver', n)}" for n in ("orders_clean", "events_clean", "employees_clean", "inventory_clean")]
    return ",".join([*versions, *committed_runs(wh.spark, wh.path("logs", "anomaly_log"))])


def open_views(spark: SparkSession, workspace: str) -> None:
    """Publish the views of the warehouse at ``workspace`` in this session, or bring them up to date; they take the place of another warehouse's."""
    wh = Warehouse(spark, workspace)
    behind = _tables_behind_views(wh)
    if (spark.conf.get(VIEWS_ROOT, None), spark.conf.get(VIEWS_STATE, None)) != (workspace, behind):
        publish_views(gold_views(wh))
        spark.conf.set(VIEWS_ROOT, workspace)
        spark.conf.set(VIEWS_STATE, behind)


def republish(wh: Warehouse) -> None:
    """Point the views at the tables as they are now, if this session's views are those of this warehouse."""
    if wh.spark.conf.get(VIEWS_ROOT, None) == wh.root:
        open_views(wh.spark, wh.root)


def read_view(spark: SparkSession, name: str, limit: int | None = None) -> DataFrame:
    """A published view, whole or its first ``limit`` rows (an unordered peek), over the tables as they are now, also where another session has refreshed them."""
    if root := spark.conf.get(VIEWS_ROOT, None):
        open_views(spark, root)
    view = spark.table(name)
    return view if limit is None else view.limit(limit)


def refresh_gold(wh: Warehouse) -> DataFrame:
    """Publish the views and keep them current as this warehouse object writes; their row counts."""
    open_views(wh.spark, wh.root)
    wh.after_write = lambda: republish(wh)
    return row_counts({n: wh.spark.table(n) for n in GOLD_VIEWS}, name_col="view_name", count_col="row_count")


def _first_load(wh: Warehouse, source_dir: str, as_of: dt.date, now: dt.datetime) -> None:
    wh.load_bronze(source_dir, tuple(RAW_TABLES))
    refresh_silver(wh, now)
    log_anomalies(wh, as_of, now, run_id_of(now))


def gold_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW, workspace: str | None = None) -> DataFrame:
    """Publish the twelve gold views (after loading bronze, silver and one anomaly run)."""
    wh = _warehouse(spark, workspace, "warehouse")
    _first_load(wh, source_dir, as_of, now)
    return refresh_gold(wh)


# -- full runs --------------------------------------------------------------


def all_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Bronze, silver, logs and dimensions as they are now."""
    tables = {n: wh.bronze(n) for n in RAW_TABLES} | {n: wh.current("silver", n) for n in SILVER_TABLES}
    tables |= {n: wh.log("logs", n, schema) for n, schema in (("anomaly_log", ANOMALY_LOG), ("exception_log", EXCEPTION_LOG), ("data_lineage", DATA_LINEAGE))}
    return tables | {n: wh.current("dims", n) for n in ("dim_customers", "dim_employees")}


def end_to_end_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW, workspace: str | None = None) -> DataFrame:
    """First-load run: bronze, silver, logs, dimensions and gold views.

    The run ids of the logs follow from ``now``, so a restart rewrites its own
    log rows and a later run appends; the bronze streams skip loaded files.
    """
    wh = _warehouse(spark, workspace, "warehouse")
    wh.load_bronze(source_dir, tuple(RAW_TABLES))
    refresh_silver(wh, now)
    # the logs and the dimension seeds read only silver: run them side by side
    steps = [
        lambda: log_anomalies(wh, as_of, now, run_id_of(now)),
        lambda: log_exceptions(wh, now, run_id_of(now)),
        lambda: wh.replace("dims", "dim_customers", scd.init_dim_customers(wh.current("silver", "customers_clean"), as_of)),
        lambda: wh.replace("dims", "dim_employees", scd.init_dim_employees(wh.current("silver", "employees_clean"), as_of)),
    ]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
    refresh_gold(wh)
    return row_counts(all_tables(wh))


def next_day_refresh(
    spark: SparkSession,
    source_dir: str,
    first_as_of: dt.date = FIRST_AS_OF,
    as_of: dt.date = RELOAD_AS_OF,
    workspace: str | None = None,
) -> DataFrame:
    """Second-day run: reload customers and employees, capture changes, move both dimensions.

    The day-two dimensions are always derived from the day-one versions, so
    rerunning on the same files writes the same result.
    """
    wh = _warehouse(spark, workspace, "warehouse")
    wh.load_bronze(source_dir, ("raw_customers", "raw_employees", "raw_customers_reload", "raw_employees_reload"))
    day1_customers = cleaning.customers_clean(wh.bronze("raw_customers"))
    day1_employees = cleaning.employees_clean(wh.bronze("raw_employees"))
    dim_c1 = wh.replace("dims", "dim_customers_day1", scd.init_dim_customers(day1_customers, first_as_of))
    dim_e1 = wh.replace("dims", "dim_employees_day1", scd.init_dim_employees(day1_employees, first_as_of))

    customers = wh.replace("silver", "customers_clean", cleaning.customers_clean(wh.bronze("raw_customers_reload")))
    employees = wh.replace("silver", "employees_clean", cleaning.employees_clean(wh.bronze("raw_employees_reload")))
    run_id = f"reload-{as_of.isoformat()}"
    customer_changes = wh.append("changes", "customers_changes", changes.table_changes(day1_customers, customers, ["customer_id"]), run_id)
    employee_changes = wh.append("changes", "employees_changes", changes.table_changes(day1_employees, employees, ["employee_id"]), run_id)
    dim_c = wh.replace("dims", "dim_customers", scd.merge_dim_customers(dim_c1, customers, as_of, reopen=True))
    dim_e = wh.replace("dims", "dim_employees", scd.merge_dim_employees(dim_e1, employees, as_of, reopen=True))
    return row_counts(
        {
            "customers_clean": customers,
            "employees_clean": employees,
            "customers_changes": wh.log("changes", "customers_changes", customer_changes.schema),
            "employees_changes": wh.log("changes", "employees_changes", employee_changes.schema),
            "dim_customers": dim_c,
            "dim_employees": dim_e,
        }
    )
