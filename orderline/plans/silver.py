"""Silver jobs: cleaned, validated and quarantined tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import cleaning, validation
from orderline.sources.schemas import RAW_KEYS
from orderline.sources.sinks import read_current, replace_table
from orderline.sources.tables import read_table
from orderline.sources.workspace import new_run_dir


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per customer, registration dates compared as text."""
    return cleaning.customers_clean(_raw(spark, source_dir, "raw_customers"))


def clean_customers_parsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per customer, registration dates read as day-first dates."""
    return cleaning.customers_clean(_raw(spark, source_dir, "raw_customers"), parse_dates=True)


def clean_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per employee, join dates compared as text."""
    return cleaning.employees_clean(_raw(spark, source_dir, "raw_employees"))


def clean_employees_parsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per employee, join dates read as day-first dates."""
    return cleaning.employees_clean(_raw(spark, source_dir, "raw_employees"), parse_dates=True)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per order that passes the item, value and promise rules."""
    return cleaning.orders_clean(_raw(spark, source_dir, "raw_orders"))


def latest_orders_unfiltered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per order before any business rule."""
    return cleaning.orders_latest(_raw(spark, source_dir, "raw_orders"))


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest stock row per (warehouse, SKU) with non-negative quantities."""
    return cleaning.inventory_clean(_raw(spark, source_dir, "raw_inventory"))


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per scan event whose type is one of the six steps."""
    return cleaning.events_clean(_raw(spark, source_dir, "raw_events"))


def _quarantine(rows: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Write rejected rows as the next version of their quarantine table under ``folder``; the rows as stored."""
    table = f"{folder or new_run_dir(rows.sparkSession, 'quarantine')}/{name}"
    replace_table(rows, table)
    return read_current(rows.sparkSession, table, rows.schema)


def rejected_orders(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Newest order rows failing a rule, flagged per rule."""
    return _quarantine(cleaning.orders_rejected(_raw(spark, source_dir, "raw_orders")), "rejected_orders", quarantine)


def rejected_inventory(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Newest stock rows with a NULL or negative quantity."""
    return _quarantine(cleaning.inventory_rejected(_raw(spark, source_dir, "raw_inventory")), "rejected_inventory", quarantine)


def rejected_events(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Events whose newest row carries a type outside the six steps."""
    return _quarantine(cleaning.events_rejected(_raw(spark, source_dir, "raw_events")), "rejected_events", quarantine)


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders of known customers."""
    return validation.orders_valid(clean_orders(spark, source_dir), clean_customers(spark, source_dir))


def valid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events of valid orders recorded by known employees."""
    return validation.events_valid(
        clean_events(spark, source_dir), valid_orders(spark, source_dir), clean_employees(spark, source_dir)
    )


def final_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events stamped no earlier than their order date."""
    return validation.events_final(valid_events(spark, source_dir), valid_orders(spark, source_dir))


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events dropped by validation, flagged by missing order or employee."""
    return validation.events_orphaned(
        clean_events(spark, source_dir), valid_orders(spark, source_dir), clean_employees(spark, source_dir)
    )


def premature_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events the time check removes."""
    return validation.events_premature(valid_events(spark, source_dir), valid_orders(spark, source_dir))


def duplicate_raw_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per master file: rows, distinct keys, repeated keys and exact repeated rows.

    One pass per file: rows are first counted per whole row (partial
    aggregation collapses repeats map-side), then per key.
    """
    parts = []
    for name, keys in RAW_KEYS.items():
        raw = _raw(spark, source_dir, name)
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(*keys).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
        parts.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
                (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0))).cast("long").alias("exact_repeats"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw row: ``(table_name, outcome, row_count)`` for each outcome that occurs.

    Each cleaning and validation step only removes rows, one per key is left
    by deduplication, and so the outcomes are the differences between the
    row counts after each step.
    """
    orders, events = valid_orders(spark, source_dir), valid_events(spark, source_dir)
    kept = {
        "raw_customers": [clean_customers(spark, source_dir)],
        "raw_employees": [clean_employees(spark, source_dir)],
        "raw_orders": [clean_orders(spark, source_dir), orders],
        "raw_inventory": [clean_inventory(spark, source_dir)],
        "raw_events": [clean_events(spark, source_dir), events, validation.events_final(events, orders)],
    }
    sizes = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), F.lit(f"step{i}").alias("step"), "n") for t, steps in kept.items() for i, df in enumerate(steps)]
    steps = reduce(DataFrame.union, sizes).groupBy("table_name").agg(*[F.max(F.when(F.col("step") == f"step{i}", F.col("n"))).alias(f"step{i}") for i in range(3)])
    counts = duplicate_raw_keys(spark, source_dir).join(steps, "table_name")
    valid = F.coalesce("step1", "step0")
    outcomes = {
        "repeat": F.col("exact_repeats"),
        "superseded": F.col("raw_rows") - F.col("exact_repeats") - F.col("distinct_keys"),
        "rejected": F.col("distinct_keys") - F.col("step0"),
        "orphan": F.col("step0") - valid,
        "premature": valid - F.coalesce(F.col("step2"), valid),
        "kept": F.coalesce(F.col("step2"), valid),
    }
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("outcome"), n.alias("row_count")) for name, n in outcomes.items()])).alias("o")
    return counts.select("table_name", rows).select("table_name", "o.outcome", "o.row_count").where("row_count > 0")
