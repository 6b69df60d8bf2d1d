"""A later delivery goes through every layer of a warehouse, and resumes after a stop."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import changes, scd
from orderline.plans import loads
from orderline.plans.calendar import SECOND_AS_OF, SECOND_NOW
from orderline.plans.warehouse import Warehouse, row_counts
from orderline.sources.sinks import committed_runs, read_version
from orderline.sources.workspace import new_run_dir

ADDED = {"raw_orders_next": "raw_orders", "raw_events_next": "raw_events"}
REPLACING = {"raw_customers_reload": "raw_customers", "raw_employees_reload": "raw_employees"}
KEYS = {"customers": "customer_id", "employees": "employee_id", "orders": "order_id", "events": "event_id"}
DIMENSIONS = {"dim_customers": (scd.merge_dim_customers, "customers_clean"), "dim_employees": (scd.merge_dim_employees, "employees_clean")}


class Refresh:
    """One refresh of a warehouse, remembered under its run id.

    Before anything changes, the row counts and versions of all tables are
    written down.  Every step derives its tables from these versions and
    notes when it has finished.  A run with the same id after a stop skips
    finished steps; the step that was cut short starts again from the same
    versions, so it repeats no rows.
    """

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh, self.run_id, self.layer = wh, run_id, f"refreshes/{run_id}"
        self.step("before", self._write_down)
        self.before = wh.current(self.layer, "tables")
        self.versions = {r.table_name: r.version for r in self.before.where("version > 0").collect()}  # one row per table

    def _write_down(self) -> None:
        replaced = {n: self.wh.version("silver", n) for n in loads.SILVER_TABLES} | {n: self.wh.version("dims", n) for n in DIMENSIONS}
        versions = self.wh.spark.createDataFrame(list(replaced.items()), "table_name string, version int")
        counts = row_counts(loads.all_tables(self.wh))
        self.wh.replace(self.layer, "tables", counts.join(F.broadcast(versions), "table_name", "left").select("table_name", "records", F.coalesce("version", F.lit(0)).alias("version")))

    def step(self, name: str, work: Callable[[], object]) -> None:
        if not self.wh.version(self.layer, f"done-{name}"):
            work()
            self.wh.replace(self.layer, f"done-{name}", self.wh.spark.range(1))

    def old(self, layer: str, name: str) -> DataFrame:
        """A table as it was before this refresh."""
        return read_version(self.wh.spark, self.wh.path(layer, name), self.versions[name])


def _load(wh: Warehouse, source_dir: str) -> None:
    wh.load_bronze(source_dir, tuple(ADDED), into=ADDED, drop=("arrived_at",))
    wh.load_bronze(source_dir, tuple(REPLACING))
    for delivery, table in REPLACING.items():
        wh.replace("bronze", table, wh.bronze(delivery))


def _capture(refresh: Refresh) -> None:
    for name, key in KEYS.items():
        if refresh.run_id in committed_runs(refresh.wh.spark, refresh.wh.path("changes", f"{name}_changes")):
            continue  # stored by the silver refresh
        rows = changes.table_changes(refresh.old("silver", f"{name}_clean"), refresh.wh.current("silver", f"{name}_clean"), [key])
        refresh.wh.append("changes", f"{name}_changes", rows, refresh.run_id)


def _merge(refresh: Refresh, as_of: dt.date) -> None:
    for name, (merge, source) in DIMENSIONS.items():
        refresh.wh.replace("dims", name, merge(refresh.old("dims", name), refresh.wh.current("silver", source), as_of, reopen=True))


def refresh_steps(refresh: Refresh, source_dir: str, as_of: dt.date, now: dt.datetime) -> dict[str, Callable[[], object]]:
    """The steps of a refresh, in order."""
    wh, run_id = refresh.wh, refresh.run_id
    return {
        "bronze": lambda: _load(wh, source_dir),
        "silver": lambda: loads.refresh_silver(wh, now, run_id, refresh.versions),
        "changes": lambda: _capture(refresh),
        "anomalies": lambda: loads.log_anomalies(wh, as_of, now, run_id),
        "exceptions": lambda: loads.log_exceptions(wh, now, run_id),
        "dimensions": lambda: _merge(refresh, as_of),
    }


def catch_up(wh: Warehouse, source_dir: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Take everything delivered since the last refresh through bronze, silver, change capture, logs, dimensions and views.

    New order and event rows are added, the full customer and employee files
    replace their tables.  Returns ``(table_name, previous_records, records)``.
    """
    refresh = Refresh(wh, loads.run_id_of(now))
    for name, work in refresh_steps(refresh, source_dir, as_of, now).items():
        refresh.step(name, work)
    loads.open_views(wh.spark, wh.root)
    tables = loads.all_tables(wh)
    for name in KEYS:
        schema = wh.current("silver", f"{name}_clean").schema.add("action", "string").add("is_update", "boolean")
        tables[f"{name}_changes"] = wh.log("changes", f"{name}_changes", schema)
    before = refresh.before.select("table_name", F.col("records").alias("previous_records"))
    return row_counts(tables).join(before, "table_name", "left").select("table_name", F.coalesce("previous_records", F.lit(0)).cast("long").alias("previous_records"), "records")


def catch_up_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = SECOND_AS_OF, now: dt.datetime = SECOND_NOW, workspace: str | None = None) -> DataFrame:
    """The week's deliveries on top of the first load, which is made first in a warehouse that has none."""
    wh = Warehouse(spark, workspace or new_run_dir(spark, "warehouse"))
    if not all(wh.version("dims", name) for name in DIMENSIONS):
        loads.end_to_end_refresh(spark, source_dir, workspace=wh.root)
    return catch_up(wh, source_dir, as_of, now)
