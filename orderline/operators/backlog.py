"""Open orders: where they pile up day by day, and which of them will be late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.expressions import clock_micros, midnight, wall_clock
from orderline.operators.cleaning import EVENT_TYPES
from orderline.operators.waits import MICROS_PER_MINUTE, exact_percentiles

NO_STEP, PLACED = "none", "order"


def _place() -> Column:
    """An event's place in its order's trail: by time, then by id, NULL last."""
    return F.struct("event_time", F.col("event_id").isNull().alias("unnumbered"), "event_id", "event_type")


def backlog_by_day(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``(close_date, last_step, open_orders)``: orders not yet shipped at the close of each order day, by the step they last passed.

    Events without a time are left out; those from before the order date
    count.  An order's events become one row per day, each state adds one
    order on its first day and takes it away on the next state's, and running
    totals of these changes give every close.  So no order is copied to all
    the days it is open.
    """
    daily = events.where("event_time is not null").groupBy("order_id", F.to_date("event_time").alias("day")).agg(F.max(_place()).alias("last"), F.bool_or(F.col("event_type") == "ship").alias("shipped"))
    placed = orders.where("order_date is not null").select("order_id", "order_date")
    passed = placed.join(daily, "order_id").select("order_id", F.greatest("day", "order_date").alias("day"), "last", "shipped")
    begun = placed.select("order_id", F.col("order_date").alias("day"), F.lit(None).cast(passed.schema["last"].dataType).alias("last"), F.lit(False).alias("shipped"))
    states = passed.union(begun).groupBy("order_id", "day").agg(F.max("last").alias("last"), F.bool_or("shipped").alias("shipped"))
    trail = Window.partitionBy("order_id").orderBy("day")
    spans = states.select(F.coalesce("last.event_type", F.lit(NO_STEP)).alias("last_step"), "day", F.lead("day").over(trail).alias("until"), F.bool_or("shipped").over(trail).alias("gone")).where("not gone")
    changes = spans.select("last_step", F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))).alias("c")).select("last_step", "c.day", "c.n", F.lit(False).alias("close"))
    closes = placed.select("order_date").distinct().select(F.explode(F.array(*map(F.lit, (NO_STEP, *EVENT_TYPES)))).alias("last_step"), "order_date", F.lit(0), F.lit(True))
    totals = changes.where("day is not null").union(closes).groupBy("last_step", "day").agg(F.sum("n").alias("n"), F.bool_or("close").alias("close"))
    running = totals.withColumn("open_orders", F.sum("n").over(Window.partitionBy("last_step").orderBy("day")))
    return running.where("close and open_orders > 0").select(F.col("day").alias("close_date"), "last_step", "open_orders")


def late_forecast(orders: DataFrame, events: DataFrame, now: dt.datetime) -> DataFrame:
    """``(order_id, promised_ship_date, last_step, expected_ship_time, expected_late)`` per order that has not shipped.

    An order is expected to ship as long after its last step as half of the
    shipped orders took at most from such a step, but not before ``now``.
    Each order starts with step ``order`` at the start of its order date.  The
    forecast is NULL where no shipped order shows how long the step takes.
    """
    timed = events.where("order_id is not null and event_time is not null").select("order_id", _place().alias("place"))
    facts = timed.groupBy("order_id").agg(F.max("place").alias("last"), F.min(F.when(F.col("place.event_type") == "ship", F.col("place"))).alias("shipped"))
    known = orders.select("order_id", "order_date", "promised_ship_date").join(facts, "order_id", "left")

    shipped = known.where("shipped is not null").select("order_id", "order_date", "shipped")
    took = lambda since: (clock_micros("shipped.event_time") - clock_micros(since)).alias("wait")
    from_order = shipped.select(F.lit(PLACED).alias("last_step"), took(midnight("order_date")))
    from_events = timed.join(shipped, "order_id").where("place < shipped").select("place.event_type", took("place.event_time"))
    waits = from_order.union(from_events).where("wait is not null").groupBy("last_step", "wait").agg(F.count(F.lit(1)).alias("times"))
    typical = exact_percentiles(waits, ["last_step"], "wait", "times", {"typical": 50}, MICROS_PER_MINUTE)

    waiting = known.where("shipped is null").select("order_id", "promised_ship_date", F.coalesce("last.event_type", F.lit(PLACED)).alias("last_step"), F.coalesce("last.event_time", midnight("order_date")).alias("since"))
    length = F.make_dt_interval(secs=(F.col("typical").cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
    due = F.col("since") + length
    expected = F.when(due.isNotNull(), F.greatest(due, wall_clock(now)))
    named = waiting.join(F.broadcast(typical), "last_step", "left").withColumn("expected_ship_time", expected)  # one row per kind of step
    return named.select("order_id", "promised_ship_date", "last_step", "expected_ship_time", (F.col("expected_ship_time") > midnight("promised_ship_date")).alias("expected_late"))
