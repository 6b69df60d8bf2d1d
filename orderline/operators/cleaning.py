"""Silver cleaning of the five master files and their quarantines.

Business rules are applied after deduplication: when the newest row of a key
fails a rule the key disappears, even if an older row would pass.  A NULL in
a rule column fails the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.functions.expressions import day_first_date
from orderline.operators.dedup import latest_per_key

# The six process steps a scan event may carry, compared exactly.
EVENT_TYPES = ("pick", "pack", "qc", "ship", "rework", "qc_failed")


def customers_clean(raw: DataFrame, parse_dates: bool = False) -> DataFrame:
    """Newest row per customer.

    By default the registration date is compared as text (day-first text, so
    '28-01-2024' beats '03-02-2024') and a NULL date ranks newest.  With
    ``parse_dates`` it is read as a ``dd-MM-yyyy`` date and NULL, empty or
    malformed dates rank below every real one.
    """
    if parse_dates:
        return latest_per_key(raw, ["customer_id"], day_first_date("registration_date"), nulls_newest=False)
    return latest_per_key(raw, ["customer_id"], "registration_date")


def employees_clean(raw: DataFrame, parse_dates: bool = False) -> DataFrame:
    """Newest row per employee by join date; no row is dropped for its status."""
    if parse_dates:
        return latest_per_key(raw, ["employee_id"], day_first_date("join_date"), nulls_newest=False)
    return latest_per_key(raw, ["employee_id"], "join_date")


def orders_latest(raw: DataFrame) -> DataFrame:
    """Newest row per order by order date, before any business rule."""
    return latest_per_key(raw, ["order_id"], "order_date")


def order_rule_flags(orders: DataFrame) -> dict[str, F.Column]:
    """The three order rules, each as a "fails" flag (NULL counts as failing)."""
    return {
        "bad_item_count": F.coalesce(F.col("item_count") < 1, F.lit(True)),
        "bad_order_value": F.coalesce(F.col("order_value") < 0, F.lit(True)),
        "bad_promise": F.coalesce(F.col("promised_ship_date") < F.col("order_date"), F.lit(True)),
    }


def passes_order_rules() -> F.Column:
    """Items >= 1, value >= 0 and promise >= order date; NULL where one is unknown."""
    return (
        (F.col("item_count") >= 1)
        & (F.col("order_value") >= 0)
        & (F.col("promised_ship_date") >= F.col("order_date"))
    )


def passing_orders(orders: DataFrame) -> DataFrame:
    """Order rows with items >= 1, value >= 0 and promise >= order date."""
    return orders.filter(passes_order_rules())


def orders_clean(raw: DataFrame) -> DataFrame:
    """Newest row per order, kept when it passes the order rules."""
    return passing_orders(orders_latest(raw))


def orders_failing(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Newest order rows that fail a rule, given the clean orders of the same ``raw`` rows.

    An order whose newest row passes is among the clean ones, so the newest
    of the failing rows alone are looked up there.
    """
    latest = orders_latest(raw.filter(~F.coalesce(passes_order_rules(), F.lit(False))))
    passed = clean.select(F.col("order_id").alias("_oid"))
    return latest.join(passed, F.col("order_id").eqNullSafe(F.col("_oid")), "left_anti")


def orders_rejected(raw: DataFrame) -> DataFrame:
    """Newest order rows failing at least one rule, with one flag per rule."""
    latest = orders_latest(raw)
    flags = order_rule_flags(latest)
    out = latest.select("*", *[c.alias(n) for n, c in flags.items()])
    return out.filter(F.col("bad_item_count") | F.col("bad_order_value") | F.col("bad_promise"))


def inventory_latest(raw: DataFrame) -> DataFrame:
    """Newest stock row per (warehouse, SKU) by restock date, NULL dates newest."""
    return latest_per_key(raw, ["warehouse_id", "sku_id"], "last_restock_date")


def inventory_clean(raw: DataFrame) -> DataFrame:
    """Newest stock row per (warehouse, SKU), kept when both quantities are >= 0."""
    return inventory_latest(raw).filter((F.col("on_hand_qty") >= 0) & (F.col("reserved_qty") >= 0))


def inventory_rejected(raw: DataFrame) -> DataFrame:
    """Newest stock rows with a NULL or negative quantity, flagged per quantity."""
    latest = inventory_latest(raw)
    out = latest.select(
        "*",
        F.coalesce(F.col("on_hand_qty") < 0, F.lit(True)).alias("bad_on_hand"),
        F.coalesce(F.col("reserved_qty") < 0, F.lit(True)).alias("bad_reserved"),
    )
    return out.filter(F.col("bad_on_hand") | F.col("bad_reserved"))


def events_latest(raw: DataFrame) -> DataFrame:
    """Newest row per scan event by event time, a NULL time ranking newest."""
    return latest_per_key(raw, ["event_id"], "event_time")


def passes_event_rules() -> F.Column:
    """The type is exactly one of the six steps; NULL without a type."""
    return F.col("event_type").isin(*EVENT_TYPES)


def events_clean(raw: DataFrame) -> DataFrame:
    """Newest row per event, kept when its type is exactly one of the six steps."""
    return events_latest(raw).filter(passes_event_rules())


def events_rejected(raw: DataFrame) -> DataFrame:
    """Events whose newest row has a NULL type or one outside the six steps."""
    latest = events_latest(raw)
    return latest.filter(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)))
