"""Gold jobs: KPIs and analytical views over the clean (or validated) tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import backlog, metrics, replenishment, waits
from orderline.operators.trails import STEPS, event_sequences, trail_summaries
from orderline.plans import silver
from orderline.plans.calendar import FIRST_AS_OF, FIRST_NOW


def ship_time_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest ship time of every clean order next to its promise."""
    return metrics.ship_time_per_order(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def sla_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """ON TIME, LATE or NOT SHIPPED per clean order (late after 00:00 of the promise)."""
    return metrics.sla_status(ship_time_per_order(spark, source_dir))


def sla_status_whole_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order status where a shipment anywhere on the promised day is on time."""
    return metrics.sla_status(ship_time_per_order(spark, source_dir), whole_day=True)


def event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's event types in time order, joined by ' -> '."""
    return event_sequences(silver.clean_events(spark, source_dir))


def event_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events per order."""
    return metrics.event_count(silver.clean_events(spark, source_dir))


def missing_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders without any ship event."""
    return metrics.missing_shipments(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def sla_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: all clean orders and those shipped on time."""
    return metrics.sla_breakdown(ship_time_per_order(spark, source_dir))


def kpi_sla_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of clean orders shipped no later than 00:00 of the promised date."""
    return metrics.sla_score(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def sla_score_whole_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of clean orders shipped before the end of the promised day."""
    return metrics.sla_score(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir), whole_day=True)


def kpi_throughput_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per hub and clock hour, for known employees."""
    return metrics.throughput_rate(silver.clean_events(spark, source_dir), silver.clean_employees(spark, source_dir))


def kpi_employee_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time events per employee divided by the shift's clock hours."""
    return metrics.employee_productivity(silver.clean_employees(spark, source_dir), silver.clean_events(spark, source_dir))


def kpi_inventory_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of clean stock rows whose on-hand covers the reserved quantity."""
    return metrics.inventory_availability(silver.clean_inventory(spark, source_dir))


def reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean stock rows whose free quantity fell below the reorder level."""
    return metrics.reorder_alerts(silver.clean_inventory(spark, source_dir))


def channel_sla_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, on-time orders and SLA score per order channel."""
    return metrics.sla_score_by_channel(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def kpi_shipped_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of clean orders with any ship event."""
    return metrics.shipped_share(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def _non_breach_anomalies(spark: SparkSession, source_dir: str, now: dt.datetime, with_stock: bool = True) -> DataFrame:
    """Stock-mismatch and sequence rows of a detection run; breaches are applied on the orders."""
    from orderline.operators import quality

    rows = quality.sequence_errors(silver.clean_events(spark, source_dir), now)
    if with_stock:
        rows = quality.inventory_mismatches(silver.clean_inventory(spark, source_dir), now).unionByName(rows)
    return rows


def kpi_anomaly_rate(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Percent of clean orders whose id appears among one run's anomaly ids (any type)."""
    return metrics.anomaly_rate(silver.clean_orders(spark, source_dir), _non_breach_anomalies(spark, source_dir, now), breach_before=as_of)


def anomaly_rate_orders_only(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Anomaly rate counting order anomalies only (breaches and sequence errors)."""
    return metrics.anomaly_rate(
        silver.clean_orders(spark, source_dir), _non_breach_anomalies(spark, source_dir, now, with_stock=False), breach_before=as_of
    )


def sla_score_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA score with sketch-estimated distinct counts."""
    return metrics.sla_score_approx(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def anomaly_rate_approx(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Anomaly rate with sketch-estimated distinct counts."""
    return metrics.anomaly_rate_approx(
        silver.clean_orders(spark, source_dir), _non_breach_anomalies(spark, source_dir, now), breach_before=as_of
    )


def validated_sla_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order status over valid orders and time-checked events only."""
    return metrics.sla_status(metrics.ship_time_per_order(silver.valid_orders(spark, source_dir), silver.final_events(spark, source_dir)))


def validated_sla_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """SLA score over valid orders and time-checked events only."""
    return metrics.sla_score(silver.valid_orders(spark, source_dir), silver.final_events(spark, source_dir))


def order_fulfilment_status(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF) -> DataFrame:
    """One row per clean order: ship status, event count, trail and order-anomaly flag.

    The order anomalies of a detection run are a breach (promise before
    ``as_of``) or a failed sequence check, so the flag is derived from the
    per-order facts instead of reading the log back.  Ship time, event
    count, trail and sequence state all come from one two-level aggregation
    of the events, which meets the orders in a single join.
    """
    orders = silver.clean_orders(spark, source_dir)
    events = silver.clean_events(spark, source_dir)
    facts = trail_summaries(events, facts=True).filter(F.col("order_id").isNotNull())
    joined = orders.select("order_id", "promised_ship_date").join(facts, "order_id", "left")
    anomaly = F.col("order_id").isNotNull() & (
        F.coalesce(F.col("promised_ship_date") < F.lit(as_of), F.lit(False))
        | F.coalesce(F.col("steps_reached") < len(STEPS), F.lit(False))
    )
    return joined.select(
        "order_id",
        "ship_time",
        "promised_ship_date",
        metrics.status_label().alias("sla_status"),
        F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
        "event_sequence",
        anomaly.alias("has_order_anomaly"),
    )


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers of free stock to warehouses that reserve more than is on hand."""
    return replenishment.stock_transfers(silver.clean_inventory(spark, source_dir))


def process_step_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each process step follows another in every hub, and how long orders wait in between."""
    return waits.step_waits(silver.clean_events(spark, source_dir), silver.clean_employees(spark, source_dir))


def packing_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each employee's packing and rework that failed the quality check behind it."""
    return waits.packing_quality(silver.clean_events(spark, source_dir), silver.clean_employees(spark, source_dir))


def late_order_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order that shipped late, its longest wait and the hub that ended it."""
    orders, events = silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir)
    late = metrics.sla_status(metrics.ship_time_per_order(orders, events)).where(F.col("sla_status") == metrics.LATE).select("order_id")
    dated = orders.select("order_id", "order_date", "promised_ship_date").join(late, "order_id", "left_semi")
    return waits.late_causes(dated, events, silver.clean_employees(spark, source_dir))


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders waited after each process step at the close of every order day."""
    return backlog.backlog_by_day(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir))


def late_order_forecast(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """When each unshipped order should ship, and whether that misses its promise."""
    return backlog.late_forecast(silver.clean_orders(spark, source_dir), silver.clean_events(spark, source_dir), now)
