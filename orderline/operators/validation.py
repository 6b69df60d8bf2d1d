"""Referential-integrity checks between silver tables.

Right-hand keys are unique after cleaning, so semi and anti joins are exact
and never multiply rows.  Equality never matches NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.functions.expressions import midnight


def orders_valid(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders whose customer exists among the clean customers."""
    known = customers.select("customer_id")
    return orders.join(known, "customer_id", "left_semi").select(*orders.columns)


def events_valid(events: DataFrame, orders: DataFrame, employees: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean events of a valid order that a known employee recorded.

    ``carry`` names columns of the order that each event takes along, so that
    later steps need not look up the order again.
    """
    kept = events.join(employees.select("employee_id"), "employee_id", "left_semi")
    kept = kept.join(orders.select("order_id", *carry), "order_id", "inner" if carry else "left_semi")
    return kept.select(*events.columns, *carry)


def _with_order_date(events: DataFrame, orders: DataFrame) -> DataFrame:
    dates = orders.select("order_id", F.col("order_date").alias("_order_date"))
    return events.join(dates, "order_id", "left")


def events_final(events: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Valid events stamped at or after 00:00 of their order's order date; without ``orders``, the events carry ``order_date`` themselves."""
    if orders is None:
        return events.where(F.col("event_time") >= midnight("order_date")).drop("order_date")
    dates = orders.select(F.col("order_id").alias("_oid"), F.col("order_date").alias("_order_date"))
    cond = (F.col("order_id") == F.col("_oid")) & (F.col("event_time") >= midnight("_order_date"))
    return events.join(dates, cond, "left_semi").select(*events.columns)


def events_premature(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid events the time check drops: NULL time, NULL order date, or before it."""
    dated = _with_order_date(events, orders)
    on_time = F.col("event_time") >= midnight("_order_date")
    return dated.filter(~F.coalesce(on_time, F.lit(False))).select(
        "event_id", "order_id", "event_type", "event_time", F.col("_order_date").alias("order_date")
    )


def events_orphaned(events: DataFrame, orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Clean events that validation drops, flagged by the missing reference."""
    order_ids = orders.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_has_order"))
    employee_ids = employees.select(F.col("employee_id").alias("_eid"), F.lit(True).alias("_has_employee"))
    flagged = (
        events.join(order_ids, F.col("order_id") == F.col("_oid"), "left")
        .join(employee_ids, F.col("employee_id") == F.col("_eid"), "left")
        .select(
            "event_id",
            "order_id",
            "employee_id",
            F.col("_has_order").isNull().alias("missing_order"),
            F.col("_has_employee").isNull().alias("missing_employee"),
        )
    )
    return flagged.filter(F.col("missing_order") | F.col("missing_employee"))
