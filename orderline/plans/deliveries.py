"""Jobs over both deliveries: the first one, and the orders and events that arrived in the week after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.operators import cleaning, quality, replay, scd, validation
from orderline.plans.calendar import FIRST_AS_OF, FIRST_NOW, SECOND_AS_OF, SECOND_NOW
from orderline.plans.dimensions import customer_dimension_merge_reopen, employee_dimension_merge_reopen
from orderline.plans.quality import anomaly_rows
from orderline.plans.silver import clean_inventory
from orderline.sources.sinks import read_current, replace_table
from orderline.sources.tables import read_table
from orderline.sources.workspace import new_run_dir


def delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All rows of a raw table that have arrived, later ones included."""
    return read_table(spark, source_dir, name).unionByName(read_table(spark, source_dir, f"{name}_next").drop("arrived_at"))


def customer_version_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean order with the version of its customer that was valid on the order date; NULLs where the customer is unknown."""
    orders = cleaning.orders_clean(delivered(spark, source_dir, "raw_orders")).select("order_id", "customer_id", "order_date")
    versions = scd.version_on(orders, customer_dimension_merge_reopen(spark, source_dir), "customer_id", "order_date")
    return orders.join(versions, ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "customer_sk", "segment", "city", "state", F.col("start_date").alias("version_start")
    )


def anomaly_follow_up(
    spark: SparkSession,
    source_dir: str,
    first_as_of: dt.date = FIRST_AS_OF,
    as_of: dt.date = SECOND_AS_OF,
    now: dt.datetime = SECOND_NOW,
) -> DataFrame:
    """Anomalies that are new, still open or resolved since the detection run over the first delivery."""
    second = quality.detect_anomalies(
        cleaning.orders_clean(delivered(spark, source_dir, "raw_orders")),
        clean_inventory(spark, source_dir),
        cleaning.events_clean(delivered(spark, source_dir, "raw_events")),
        as_of,
        now,
    )
    return quality.follow_up(anomaly_rows(spark, source_dir, first_as_of, FIRST_NOW), second)


def kpi_daily_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count, SLA score and shipped share as they stood at the close of each day on which rows arrived."""

    def dated(name: str) -> DataFrame:
        first = read_table(spark, source_dir, name).withColumn("arrived", F.lit(replay.FROM_THE_START))
        later = read_table(spark, source_dir, f"{name}_next").withColumn("arrived", F.to_date("arrived_at")).drop("arrived_at")
        return first.unionByName(later)

    closes = [read_table(spark, source_dir, n).select(F.to_date("arrived_at").alias("close_date")) for n in ("raw_orders_next", "raw_events_next")]
    orders = cleaning.passing_orders(replay.newest_over_time(dated("raw_orders"), "order_id", "order_date", "arrived"))
    ships = replay.newest_over_time(dated("raw_events"), "event_id", "event_time", "arrived").where("event_type = 'ship'")
    return replay.kpi_history(orders, ships, closes[0].union(closes[1]).distinct())


def event_fact_load(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the fact table of all validated events, keyed to the customer version of the order date and the employee version of the event's day.

    Customers and employees are those of the reload.  Returns the table as
    stored; each load writes a new version.
    """
    customers = cleaning.customers_clean(read_table(spark, source_dir, "raw_customers_reload"))
    employees = cleaning.employees_clean(read_table(spark, source_dir, "raw_employees_reload"))
    orders = validation.orders_valid(cleaning.orders_clean(delivered(spark, source_dir, "raw_orders")), customers)
    buyers = scd.version_on(orders, customer_dimension_merge_reopen(spark, source_dir), "customer_id", "order_date").select("customer_id", "order_date", "customer_sk")
    sold = orders.join(buyers, ["customer_id", "order_date"], "left")
    events = validation.events_valid(cleaning.events_clean(delivered(spark, source_dir, "raw_events")), sold, employees, carry=["order_date", "customer_sk"])
    dated = validation.events_final(events).select("event_id", "order_id", "employee_id", "event_type", "event_time", "customer_sk", F.to_date("event_time").alias("day")).persist()
    staff = scd.version_on(dated, employee_dimension_merge_reopen(spark, source_dir), "employee_id", "day").select("employee_id", "day", "employee_sk")
    facts = dated.join(staff, ["employee_id", "day"], "left").select("event_id", "order_id", "event_type", "event_time", "customer_sk", "employee_sk")
    table = f"{folder or new_run_dir(spark, 'gold')}/fact_events"
    replace_table(facts, table)
    dated.unpersist()
    return read_current(spark, table, facts.schema)
