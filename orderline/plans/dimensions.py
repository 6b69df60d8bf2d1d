"""Dimension jobs: seeds, snapshot merges, change merges and change capture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import changes, cleaning, scd
from orderline.plans import silver
from orderline.plans.calendar import EARLIER_REFRESH, FIRST_AS_OF, RELOAD_AS_OF
from orderline.sources.sinks import append_rows
from orderline.sources.tables import read_table
from orderline.sources.workspace import new_run_dir, new_run_id


def _reloaded_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.customers_clean(read_table(spark, source_dir, "raw_customers_reload"))


def _reloaded_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.employees_clean(read_table(spark, source_dir, "raw_employees_reload"))


def customer_dimension_seed(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF) -> DataFrame:
    """First version of the customer dimension from the clean customers."""
    return scd.init_dim_customers(silver.clean_customers(spark, source_dir), as_of)


def employee_dimension_seed(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF) -> DataFrame:
    """First version of the employee dimension, shift times parsed."""
    return scd.init_dim_employees(silver.clean_employees(spark, source_dir), as_of)


def customer_dimension_merge(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Snapshot merge of the reloaded customers; changed customers wait for the next merge."""
    return scd.merge_dim_customers(customer_dimension_seed(spark, source_dir), _reloaded_customers(spark, source_dir), as_of)


def customer_dimension_merge_reopen(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Snapshot merge of the reloaded customers that also opens each successor."""
    return scd.merge_dim_customers(
        customer_dimension_seed(spark, source_dir), _reloaded_customers(spark, source_dir), as_of, reopen=True
    )


def employee_dimension_merge(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Snapshot merge of the reloaded employees tracking role, shifts and hub."""
    return scd.merge_dim_employees(employee_dimension_seed(spark, source_dir), _reloaded_employees(spark, source_dir), as_of)


def employee_dimension_merge_reopen(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Snapshot merge of the reloaded employees that also opens each successor."""
    return scd.merge_dim_employees(
        employee_dimension_seed(spark, source_dir), _reloaded_employees(spark, source_dir), as_of, reopen=True
    )


def customer_change_merge(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Apply the captured customer changes (NULL read as '' or 0); no successors."""
    return scd.merge_customer_changes(
        customer_dimension_seed(spark, source_dir), read_table(spark, source_dir, "customers_stream"), as_of
    )


def customer_change_reopen(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """Apply the captured customer changes and open each expired customer's successor."""
    return scd.merge_customer_changes(
        customer_dimension_seed(spark, source_dir), read_table(spark, source_dir, "customers_stream"), as_of, reopen=True
    )


def customer_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer, also those between two merges, from the captured changes."""
    return scd.customer_history(silver.clean_customers(spark, source_dir), read_table(spark, source_dir, "customers_stream"))


def customer_segment_merge(spark: SparkSession, source_dir: str, as_of: dt.date = RELOAD_AS_OF) -> DataFrame:
    """The scheduled merge tracking only the segment."""
    return scd.merge_customer_segments(customer_dimension_seed(spark, source_dir), _reloaded_customers(spark, source_dir), as_of)


def _store_changes(rows: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Append change rows to their change table under ``folder``; this run's rows as stored."""
    table, run_id = f"{folder or new_run_dir(rows.sparkSession, 'changes')}/{name}", new_run_id("changes")
    append_rows(rows, table, run_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{table}/run={run_id}")


def customer_table_changes(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Change rows from the first to the reloaded clean customer table, stored in its change table."""
    rows = changes.table_changes(silver.clean_customers(spark, source_dir), _reloaded_customers(spark, source_dir), ["customer_id"])
    return _store_changes(rows, "customers_changes", folder)


def employee_table_changes(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Change rows from the first to the reloaded clean employee table, stored in its change table."""
    rows = changes.table_changes(silver.clean_employees(spark, source_dir), _reloaded_employees(spark, source_dir), ["employee_id"])
    return _store_changes(rows, "employees_changes", folder)


def order_table_changes(spark: SparkSession, source_dir: str, cutoff: dt.date = EARLIER_REFRESH) -> DataFrame:
    """Change rows of the clean orders since the refresh at ``cutoff``, which held the orders dated before it."""
    raw = read_table(spark, source_dir, "raw_orders")
    return changes.table_changes(cleaning.orders_clean(raw.where(F.col("order_date") < F.lit(cutoff))), cleaning.orders_clean(raw), ["order_id"])


def event_table_changes(spark: SparkSession, source_dir: str, cutoff: dt.date = EARLIER_REFRESH) -> DataFrame:
    """Change rows of the clean events since the refresh at ``cutoff``, which held the events stamped before it."""
    raw = read_table(spark, source_dir, "raw_events")
    return changes.table_changes(cleaning.events_clean(raw.where(F.col("event_time") < F.lit(cutoff).cast("timestamp_ntz"))), cleaning.events_clean(raw), ["event_id"])
