"""Anomaly and exception rules.

Anomaly rows are ``(id, anomaly_type, description, created_at)`` and
exception rows ``(table_name, record_id, error_type, error_message,
created_at)``; ids are written as plain decimal text.  ``as_of`` and ``now``
are parameters, never the wall clock, so a rerun reproduces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.functions.expressions import id_text, wall_clock
from orderline.operators.metrics import ON_TIME
from orderline.operators.trails import STEPS, sequence_flags
from orderline.sources.schemas import ANOMALY_LOG

SLA_BREACH = ("SLA_BREACH", "Late shipment")
INVENTORY_MISMATCH = ("INVENTORY_MISMATCH", "Reserved > stock")
SEQUENCE_ERROR = ("SEQUENCE_ERROR", "Invalid process flow")
MISSING_CUSTOMER = ("MISSING_CUSTOMER", "Customer not found")
TIMELINE_ERROR = ("TIMELINE_ERROR", "Invalid date")
ORDER_ANOMALY_TYPES = (SLA_BREACH[0], SEQUENCE_ERROR[0])


def _anomaly_rows(df: DataFrame, id_col: str, kind: tuple[str, str], now: dt.datetime) -> DataFrame:
    return df.select(
        id_text(id_col).alias("id"),
        F.lit(kind[0]).alias("anomaly_type"),
        F.lit(kind[1]).alias("description"),
        wall_clock(now).alias("created_at"),
    )


def _exception_rows(df: DataFrame, id_col: str, kind: tuple[str, str], now: dt.datetime) -> DataFrame:
    return df.select(
        F.lit("ORDERS").alias("table_name"),
        id_text(id_col).alias("record_id"),
        F.lit(kind[0]).alias("error_type"),
        F.lit(kind[1]).alias("error_message"),
        wall_clock(now).alias("created_at"),
    )


def sla_breaches(
    orders: DataFrame,
    as_of: dt.date,
    now: dt.datetime,
    sla_statuses: DataFrame | None = None,
) -> DataFrame:
    """Every order promised before ``as_of``, shipped or not.

    Pass ``sla_statuses`` (order_id, sla_status) to spare orders that shipped
    on time, the evident intent of the rule.
    """
    due = orders.filter(F.col("promised_ship_date") < F.lit(as_of))
    if sla_statuses is not None:
        on_time_ids = sla_statuses.filter(F.col("sla_status") == ON_TIME).select("order_id")
        due = due.join(on_time_ids, "order_id", "left_anti")
    return _anomaly_rows(due, "order_id", SLA_BREACH, now)


def inventory_mismatches(inventory: DataFrame, now: dt.datetime) -> DataFrame:
    """Stock rows that reserve more than is on hand."""
    over = inventory.filter(F.col("reserved_qty") > F.col("on_hand_qty"))
    return _anomaly_rows(over, "inventory_id", INVENTORY_MISMATCH, now)


def sequence_errors(events: DataFrame, now: dt.datetime, exact_steps: bool = False) -> DataFrame:
    """Orders whose time-ordered trail lacks pick, pack, qc, ship in that order.

    By default the text rule of the joined trail applies, so 'qc_failed'
    stands for 'qc'; ``exact_steps`` demands the whole step names.  Orders in
    progress are flagged; orders without events are not.
    """
    flags = sequence_flags(events, exact_steps=exact_steps)
    failed = flags.filter(F.col("steps_reached") < len(STEPS))
    return _anomaly_rows(failed, "order_id", SEQUENCE_ERROR, now)


def detect_anomalies(
    orders: DataFrame,
    inventory: DataFrame,
    events: DataFrame,
    as_of: dt.date,
    now: dt.datetime,
) -> DataFrame:
    """The three anomaly rules together, duplicates kept."""
    return (
        sla_breaches(orders, as_of, now)
        .unionByName(inventory_mismatches(inventory, now))
        .unionByName(sequence_errors(events, now))
    )


def only_new_anomalies(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidates whose (id, anomaly_type) is not yet logged, each pair once.

    NULL ids count as equal.  A rerun on unchanged data yields nothing.
    """
    logged = log.select("id", "anomaly_type").distinct()
    cond = candidates["id"].eqNullSafe(logged["id"]) & (candidates["anomaly_type"] == logged["anomaly_type"])
    fresh = candidates.join(logged, cond, "left_anti")
    return fresh.dropDuplicates(["id", "anomaly_type"]).select(*ANOMALY_LOG.fieldNames())


def missing_customers(orders: DataFrame, customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders whose customer id is NULL or unknown."""
    missing = orders.join(customers.select("customer_id"), "customer_id", "left_anti")
    return _exception_rows(missing, "order_id", MISSING_CUSTOMER, now)


def timeline_errors(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders promised strictly before they were placed.

    Feed it the newest order rows before the business rules; on clean
    orders the rule can never fire.
    """
    bad = orders.filter(F.col("promised_ship_date") < F.col("order_date"))
    return _exception_rows(bad, "order_id", TIMELINE_ERROR, now)


def exceptions(orders_clean: DataFrame, orders_latest: DataFrame, customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Missing customers and timeline errors together, duplicates kept."""
    return missing_customers(orders_clean, customers, now).unionByName(timeline_errors(orders_latest, now))


def lineage(table_name: str, table: DataFrame, now: dt.datetime) -> DataFrame:
    """One audit row with the number of rows a load produced."""
    return table.agg(F.count(F.lit(1)).alias("records_loaded")).select(
        F.lit(table_name).alias("table_name"),
        wall_clock(now).alias("load_time"),
        F.col("records_loaded"),
    )


def type_counts(rows: DataFrame, type_col: str, id_col: str, count_name: str, distinct_name: str) -> DataFrame:
    """Rows and distinct non-NULL ids per type of a log."""
    return rows.groupBy(type_col).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_distinct(id_col).alias(distinct_name),
    )


def follow_up(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(id, anomaly_type, state)`` per anomaly of two detection runs: ``new``, ``open`` in both, or ``resolved`` since the earlier one; NULL ids are equal."""
    runs = earlier.select("id", "anomaly_type", F.lit(1).alias("run")).union(later.select("id", "anomaly_type", F.lit(2).alias("run")))
    state = F.when(F.min("run") == 2, "new").when(F.max("run") == 2, "open").otherwise("resolved")
    return runs.groupBy("id", "anomaly_type").agg(state.alias("state"))
