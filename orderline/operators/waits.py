"""Neighbouring events of an order: waits between process steps, and the checks that follow packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.expressions import clock_micros, midnight, percent

MICROS_PER_MINUTE = 60_000_000
WORK = ("pack", "rework")
CHECKS = ("qc", "qc_failed")


def with_previous(events: DataFrame, *fields: str) -> DataFrame:
    """``events`` with ``previous``, a struct of ``fields`` of the event before in the order's trail; null for a trail's first.

    A trail is ordered by time, then by event id, NULL last.  Events without
    an order or a time are left out.  Neighbours are found within each day of
    an order, and the last event of a day is handed to the order's next day,
    so that an order id with very many events is spread over tasks.
    """
    timed = events.where("order_id is not null and event_time is not null").withColumn("_day", F.to_date("event_time"))
    own, place = F.struct(*fields), F.struct("event_time", F.col("event_id").isNull(), "event_id")
    in_day = Window.partitionBy("order_id", "_day").orderBy("event_time", F.col("event_id").asc_nulls_last())
    days = timed.groupBy("order_id", "_day").agg(F.max_by(own, place).alias("_last"))
    before = days.select("order_id", "_day", F.lag("_last").over(Window.partitionBy("order_id").orderBy("_day")).alias("_before"))
    near = timed.withColumn("_near", F.lag(own).over(in_day)).join(before, ["order_id", "_day"])
    return near.select(*events.columns, F.coalesce("_near", "_before").alias("previous"))


def exact_percentiles(values: DataFrame, keys: list[str], value: str, times: str, percents: dict[str, int], bucket: int) -> DataFrame:
    """Per ``keys`` the smallest ``value`` that at least so many percent of the group's values do not exceed.

    ``times`` says how often a row's value occurs.  Values are counted in buckets ``bucket`` wide, the running totals of these
    counts show in which bucket each percentile lies, and only that bucket's
    distinct values are counted one by one.  So no group is sorted whole.
    """
    held = values.select(F.struct(*keys).alias("_group"), F.floor(F.col(value) / bucket).alias("_bucket"), F.col(value).alias("_value"), F.col(times).alias("_n"))
    counted = held.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.select("_group", "_bucket", (up_to - F.col("_n")).alias("_below"), up_to.alias("_reached"), F.sum("_n").over(Window.partitionBy("_group")).alias("_total"))
    reaches = lambda reached, share: F.col(reached) * 100 >= F.col("_total") * share
    inside = [F.when(reaches("_reached", p) & ~reaches("_below", p), F.lit(name)) for name, p in percents.items()]
    wanted = ranked.select("_group", "_bucket", "_below", "_total", F.array_compact(F.array(*inside)).alias("_wanted")).where(F.size("_wanted") > 0)
    exact = held.join(wanted, ["_group", "_bucket"]).groupBy("_group", "_bucket", "_below", "_total", "_wanted", "_value").agg(F.sum("_n").alias("_n"))
    within = Window.partitionBy("_group", "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = exact.withColumn("_reached", F.col("_below") + F.sum("_n").over(within))
    chosen = [F.min(F.when(F.array_contains("_wanted", name) & reaches("_reached", p), F.col("_value"))).alias(name) for name, p in percents.items()]
    return placed.groupBy("_group").agg(*chosen).select("_group.*", *percents)


def _minutes(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_MINUTE))


def step_waits(events: DataFrame, employees: DataFrame) -> DataFrame:
    """``(hub_id, from_step, to_step, waits, mean_minutes, median_minutes, p95_minutes)``: how often a step follows another in each hub, and after how long.

    The hub is that of the employee who recorded the later step, NULL if
    unknown.  Percentiles are exact.
    """
    hubs = employees.where("employee_id is not null").select("employee_id", "hub_id")
    waits = with_previous(events, "event_type", "event_time").where("previous is not null")
    length = clock_micros("event_time") - clock_micros("previous.event_time")
    waits = waits.select("employee_id", F.col("previous.event_type").alias("from_step"), F.col("event_type").alias("to_step"), length.alias("wait"))
    # one row per employee and length first, so that an employee with very many events meets the hubs as few rows
    known = waits.groupBy("employee_id", "from_step", "to_step", "wait").agg(F.count(F.lit(1)).alias("times")).join(hubs, "employee_id", "left")
    keys = ["hub_id", "from_step", "to_step"]
    totals = known.groupBy(*keys).agg(F.sum("times").alias("waits"), F.sum(F.col("wait").cast("decimal(38,0)") * F.col("times")).alias("length"))
    shares = exact_percentiles(known, keys, "wait", "times", {"median": 50, "p95": 95}, MICROS_PER_MINUTE)
    found = totals.withColumn("_group", F.struct(*keys)).join(shares.select(F.struct(*keys).alias("_group"), "median", "p95"), "_group")
    mean = F.col("length").cast("double") / F.col("waits")
    return found.select(*keys, "waits", _minutes(mean).alias("mean_minutes"), _minutes(F.col("median")).alias("median_minutes"), _minutes(F.col("p95")).alias("p95_minutes"))


def packing_quality(events: DataFrame, employees: DataFrame) -> DataFrame:
    """``(employee_id, hub_id, checked_work, failed_work, failed_percentage)`` per employee whose packing or rework was checked.

    Work is checked when a quality check follows it before the order's next
    piece of work.  In a trail of work and checks alone, that is a check right
    behind a piece of work.
    """
    steps = with_previous(events.where(F.col("event_type").isin(*WORK, *CHECKS)), "event_type", "employee_id")
    checked = steps.where(F.col("event_type").isin(*CHECKS) & F.col("previous.event_type").isin(*WORK))
    counts = checked.groupBy(F.col("previous.employee_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("checked_work"), F.count_if(F.col("event_type") == "qc_failed").alias("failed_work"))
    return employees.select("employee_id", "hub_id").join(counts, "employee_id").select("employee_id", "hub_id", "checked_work", "failed_work", percent("failed_work", "checked_work").alias("failed_percentage"))


def late_causes(late: DataFrame, events: DataFrame, employees: DataFrame) -> DataFrame:
    """``(order_id, minutes_late, from_step, to_step, wait_minutes, hub_id)``: the longest wait before each late order's first shipment.

    ``late`` holds ``(order_id, order_date, promised_ship_date)``.  The first
    event waited for is counted from the start of the order date, step
    ``order``.  Of equal waits the earliest is taken; its hub is that of the
    employee who ended it.
    """
    place = F.struct("event_time", F.col("event_id").isNull().alias("unnumbered"), "event_id")
    steps = with_previous(events, "event_type", "event_time").withColumn("place", place)
    shipped = steps.where("event_type = 'ship'").groupBy("order_id").agg(F.min("place").alias("shipped"))
    way = steps.join(late.join(shipped, "order_id"), "order_id").where("place <= shipped")
    begun = F.coalesce("previous.event_time", midnight("order_date"))
    wait = F.struct(
        (clock_micros(begun) - clock_micros("event_time")).alias("shorter"),  # so that the smallest struct is the longest, then earliest wait
        "place", F.coalesce("previous.event_type", F.lit("order")).alias("from_step"), F.col("event_type").alias("to_step"), "employee_id",
    )
    longest = way.groupBy("order_id", "promised_ship_date", "shipped").agg(F.min(wait).alias("w"))
    over = clock_micros("shipped.event_time") - clock_micros(midnight("promised_ship_date"))
    named = longest.select("order_id", _minutes(over).alias("minutes_late"), "w.from_step", "w.to_step", _minutes(-F.col("w.shorter")).alias("wait_minutes"), "w.employee_id")
    hubs = employees.where("employee_id is not null").select("employee_id", "hub_id")
    return named.join(hubs, "employee_id", "left").select("order_id", "minutes_late", "from_step", "to_step", "wait_minutes", "hub_id")
