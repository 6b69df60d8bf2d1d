"""Per-order shipping facts, analytical views and KPIs.

Events are reduced to one row per order before they meet the orders, so the
join moves one row per order instead of every scan event, and partial
aggregation absorbs hot keys on the map side.  Percentages are exact:
integer counts, rounded half up to two places, NULL on an empty denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.functions.expressions import (
    hour_start,
    midnight,
    next_midnight,
    parse_shift,
    percent,
    round_ratio,
    whole_hours_between,
)

ON_TIME, LATE, NOT_SHIPPED = "ON TIME", "LATE", "NOT SHIPPED"


def ship_facts(events: DataFrame) -> DataFrame:
    """``order_id, ship_time, any_ship``: earliest ship time and whether any ship event exists."""
    ships = events.filter(F.col("event_type") == "ship")
    return ships.groupBy("order_id").agg(
        F.min("event_time").alias("ship_time"),
        F.lit(True).alias("any_ship"),
    )


def ship_time_per_order(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every order with its earliest ship event time (NULL when none)."""
    facts = ship_facts(events).filter(F.col("order_id").isNotNull()).select("order_id", "ship_time")
    return orders.select("order_id", "promised_ship_date").join(facts, "order_id", "left").select(
        "order_id", "ship_time", "promised_ship_date"
    )


def on_time(ship_time: str = "ship_time", promise: str = "promised_ship_date", whole_day: bool = False) -> F.Column:
    """Shipped no later than 00:00 of the promised day (or before the next day)."""
    if whole_day:
        return F.col(ship_time) < next_midnight(promise)
    return F.col(ship_time) <= midnight(promise)


def status_label(whole_day: bool = False) -> F.Column:
    """``NOT SHIPPED`` without a ship time, else ``ON TIME`` or ``LATE`` (a NULL promise is late)."""
    return (
        F.when(F.col("ship_time").isNull(), F.lit(NOT_SHIPPED))
        .when(F.coalesce(on_time(whole_day=whole_day), F.lit(False)), F.lit(ON_TIME))
        .otherwise(F.lit(LATE))
    )


def sla_status(ship_times: DataFrame, whole_day: bool = False) -> DataFrame:
    """The status label of each order next to its ship time and promise."""
    return ship_times.select("order_id", "ship_time", "promised_ship_date", status_label(whole_day).alias("sla_status"))


def event_count(events: DataFrame) -> DataFrame:
    """Clean events per order id (NULL ids form one row)."""
    return events.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_events"))


def missing_shipments(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders without any ship event (a NULL order id never matches)."""
    shipped = ship_facts(events).select("order_id")
    return orders.select("order_id").join(shipped, "order_id", "left_anti").distinct()


def sla_breakdown(ship_times: DataFrame, whole_day: bool = False) -> DataFrame:
    """One row with all orders and those shipped on time."""
    return ship_times.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.coalesce(on_time(whole_day=whole_day), F.lit(False))).alias("on_time_orders"),
    )


def sla_score(orders: DataFrame, events: DataFrame, whole_day: bool = False) -> DataFrame:
    """Percent of distinct order ids shipped on time.

    Clean orders hold one row per id, so distinct counts are plain counts.
    """
    per_order = ship_time_per_order(orders, events).filter(F.col("order_id").isNotNull())
    hit = F.coalesce(on_time(whole_day=whole_day), F.lit(False))
    return per_order.agg(percent(F.count_if(hit), F.count(F.lit(1))).alias("sla_score_percentage"))


def throughput_rate(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Events per (hub, clock hour), counting events of known employees only.

    Events are first counted per (employee, hour) -- partial aggregation
    collapses a hot employee on the map side -- and only those counts are
    joined to the employees.
    """
    per_employee = (
        events.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id", hour_start("event_time").alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hubs = employees.filter(F.col("employee_id").isNotNull()).select("employee_id", "hub_id")
    return (
        per_employee.join(hubs, "employee_id")
        .groupBy("hub_id", "event_hour")
        .agg(F.sum("n").cast("long").alias("events_per_hour"))
    )


def employee_productivity(employees: DataFrame, events: DataFrame) -> DataFrame:
    """All-time events per employee divided by the hours of the shift.

    Shift hours count clock-hour boundaries (08:59 to 09:01 is one hour) and
    may be negative; zero or NULL hours give a NULL index.
    """
    counts = (
        events.filter(F.col("event_id").isNotNull() & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    staff = employees.select(
        "employee_id",
        whole_hours_between(parse_shift("shift_start", "shift_start"), parse_shift("shift_end", "shift_end")).alias("shift_hours"),
    )
    joined = staff.join(counts, "employee_id", "left")
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "employee_id",
        total.alias("total_events"),
        F.col("shift_hours").cast("long").alias("shift_hours"),
        round_ratio(total, F.col("shift_hours")).alias("productivity_index"),
    )


def inventory_availability(inventory: DataFrame) -> DataFrame:
    """Percent of stock rows whose on-hand covers the reserved quantity."""
    covered = F.count_if(F.col("on_hand_qty") >= F.col("reserved_qty"))
    return inventory.agg(percent(covered, F.count(F.lit(1))).alias("inventory_availability_score"))


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    """Stock rows whose free quantity (on hand minus reserved) is below the reorder level.

    ``shortfall`` is how many units bring the free quantity back to the
    level; rows with a NULL level or quantity raise no alert.
    """
    free = F.col("on_hand_qty") - F.col("reserved_qty")
    return inventory.filter(free < F.col("reorder_level")).select(
        "inventory_id",
        "sku_id",
        "warehouse_id",
        free.alias("available_qty"),
        "reorder_level",
        (F.col("reorder_level") - free).alias("shortfall"),
    )


def sla_score_by_channel(orders: DataFrame, events: DataFrame) -> DataFrame:
    """SLA score per order channel (channel text as stored; NULL is a channel of its own)."""
    per_order = orders.filter(F.col("order_id").isNotNull()).select("order_id", "order_channel", "promised_ship_date")
    ships = ship_facts(events).filter(F.col("order_id").isNotNull()).select("order_id", "ship_time")
    joined = per_order.join(ships, "order_id", "left")
    hit = F.coalesce(on_time(), F.lit(False))
    return joined.groupBy("order_channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(hit).alias("on_time_orders"),
        percent(F.count_if(hit), F.count(F.lit(1))).alias("sla_score_percentage"),
    )


def shipped_share(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Percent of distinct order ids with any ship event, whatever its time."""
    shipped = ship_facts(events).filter(F.col("order_id").isNotNull()).select("order_id", "any_ship")
    per_order = orders.filter(F.col("order_id").isNotNull()).select("order_id").join(shipped, "order_id", "left")
    return per_order.agg(
        percent(F.count_if(F.col("any_ship").isNotNull()), F.count(F.lit(1))).alias("shipped_percentage")
    )


def _flagged_orders(orders: DataFrame, anomalies: DataFrame, breach_before) -> DataFrame:
    """``order_id, _hit`` per order: its id is an anomaly id, or (with
    ``breach_before``) its promise lies before that date."""
    ids = anomalies.select(F.expr("try_cast(id AS BIGINT)").alias("order_id")).distinct().withColumn("_flag", F.lit(True))
    per_order = orders.select("order_id", "promised_ship_date").join(ids, "order_id", "left")
    hit = F.col("_flag").isNotNull()
    if breach_before is not None:
        hit = hit | F.coalesce(F.col("promised_ship_date") < F.lit(breach_before), F.lit(False))
    return per_order.select("order_id", (F.col("order_id").isNotNull() & hit).alias("_hit"))


def anomaly_rate(
    orders: DataFrame,
    anomalies: DataFrame,
    types: tuple[str, ...] | None = None,
    breach_before=None,
) -> DataFrame:
    """Percent of distinct order ids that appear as an anomaly id.

    Ids match on their integer value alone, so by default a stock id equal to
    an order id marks that order; ``types`` restricts the anomaly types.
    When the breach rows would come from these same orders, pass
    ``breach_before`` (the rule's as-of date) instead of the breach rows:
    an order promised before it is exactly a breach id, and the orders are
    then read once.
    """
    log = anomalies if types is None else anomalies.filter(F.col("anomaly_type").isin(*types))
    flagged = _flagged_orders(orders, log, breach_before)
    return flagged.agg(percent(F.count_if("_hit"), F.count("order_id")).alias("anomaly_rate_percentage"))


# Size of the distinct-count sketches in the approximate KPIs: 2^17 HLL
# buckets, a relative standard error of about 0.3 % per count, far inside a
# 2 % bound on the ratio.  Sketches are binary buffers, so a partial sketch
# per task is merged cheaply and could also be stored and unioned later.
SKETCH_LG_K = 17


def _estimate(c: F.Column, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def _approx_percent(n: F.Column, d: F.Column) -> F.Column:
    return F.when(d > 0, F.round(n.cast("double") * 100.0 / d.cast("double"), 2))


def sla_score_approx(orders: DataFrame, events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The SLA score with both distinct counts estimated by HLL sketches in one pass."""
    per_order = ship_time_per_order(orders, events)
    hit = F.when(F.coalesce(on_time(), F.lit(False)), F.col("order_id"))
    return per_order.agg(
        _approx_percent(_estimate(hit, lg_k), _estimate(F.col("order_id"), lg_k)).alias("sla_score_percentage")
    )


def anomaly_rate_approx(orders: DataFrame, anomalies: DataFrame, lg_k: int = SKETCH_LG_K, breach_before=None) -> DataFrame:
    """The anomaly rate with both distinct counts estimated by HLL sketches in one pass."""
    flagged = _flagged_orders(orders, anomalies, breach_before)
    hit = F.when(F.col("_hit"), F.col("order_id"))
    return flagged.agg(
        _approx_percent(_estimate(hit, lg_k), _estimate(F.col("order_id"), lg_k)).alias("anomaly_rate_percentage")
    )
