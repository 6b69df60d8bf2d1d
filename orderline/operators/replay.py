"""Replay KPIs as they stood at earlier closes, from the arrival times of rows, in one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.expressions import midnight, percent
from orderline.functions.ordering import newest_first, tie_break

FROM_THE_START = dt.date(1900, 1, 1)  # arrival day of rows that were there before the first close


def newest_over_time(rows: DataFrame, key: str, recency: str, arrived: str) -> DataFrame:
    """Each row that was the newest of its ``key`` at some close, with the days ``since`` (first) and ``until`` (the first no more, or NULL).

    Newest means the same as in ``latest_per_key``.  A row takes over when it
    arrives, unless a newer one is there, and stands until a newer one
    arrives.  Only the newest arrival of each day can do so, which leaves one
    row per key and day however often a key repeats.
    """
    columns = [c for c in rows.columns if c != arrived]
    order = [newest_first(F.col(recency)), *tie_break(rows.select(*columns), [key, recency])]
    daily = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(key, arrived).orderBy(*order))).where("_rank = 1").drop("_rank")
    newer = Window.partitionBy(key).orderBy(*order, arrived).rowsBetween(Window.unboundedPreceding, -1)
    reign = daily.withColumn("until", F.min(arrived).over(newer))
    return reign.where(F.col("until").isNull() | (F.col(arrived) < F.col("until"))).select(*columns, F.col(arrived).alias("since"), "until")


def _without_overlaps(spells: DataFrame) -> DataFrame:
    """Cut ``spells(order_id, since, until)`` so that no day of an order is covered twice."""
    forever = F.lit(dt.date(9999, 12, 31))
    spells = spells.select("order_id", "since", F.coalesce("until", forever).alias("until")).distinct()
    earlier = Window.partitionBy("order_id").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    begun = spells.withColumn("covered", F.max("until").over(earlier)).withColumn("since", F.greatest("since", "covered"))
    return begun.where("since < until").select("order_id", "since", F.when(F.col("until") < forever, F.col("until")).alias("until"))


def _changes(spells: DataFrame, name: str) -> DataFrame:
    """``(day, name, change)``: how many more spells run from ``day`` on than before."""
    steps = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    return spells.select(steps.alias("s")).where("s.day is not null").groupBy("s.day").agg(F.sum("s.n").alias("change")).select("day", F.lit(name).alias("name"), "change")


def kpi_history(orders: DataFrame, ships: DataFrame, closes: DataFrame) -> DataFrame:
    """``(close_date, total_orders, sla_score_percentage, shipped_percentage)`` per row of ``closes(close_date)``.

    ``orders`` and ``ships`` hold the clean orders and ship events with the
    days over which each stood, as ``newest_over_time`` gives them.  Ship
    events are reduced to one row per order and spell, then each order's
    spells of being shipped, and shipped in time, are counted as they begin
    and end.  A running total over the closes, one small row each, gives the
    history.
    """
    orders = orders.where("order_id is not null").select("order_id", "promised_ship_date", "since", "until")
    spells = ships.where("order_id is not null").groupBy("order_id", F.col("since").alias("s"), F.col("until").alias("u")).agg(F.min("event_time").alias("ship_time"))
    both = orders.join(spells, "order_id").select("order_id", "ship_time", "promised_ship_date", F.greatest("since", "s").alias("since"), F.least("until", "u").alias("until")).where("until is null or since < until")
    on_time = both.where(F.col("ship_time") <= midnight("promised_ship_date"))
    changes = _changes(orders, "orders").union(_changes(_without_overlaps(both), "shipped")).union(_changes(_without_overlaps(on_time), "on_time"))
    known = changes.groupBy("day").agg(*[F.coalesce(F.sum(F.when(F.col("name") == n, F.col("change"))), F.lit(0)).alias(n) for n in ("orders", "shipped", "on_time")])
    days = known.join(closes.withColumn("day", F.col("close_date")), "day", "full_outer")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    total = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)) for n in ("orders", "shipped", "on_time")}
    history = days.select("close_date", *[c.alias(n) for n, c in total.items()]).where("close_date is not null")
    return history.select("close_date", F.col("orders").alias("total_orders"), percent("on_time", "orders").alias("sla_score_percentage"), percent("shipped", "orders").alias("shipped_percentage"))
