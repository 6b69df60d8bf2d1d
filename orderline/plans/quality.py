"""Anomaly, exception and lineage jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderline.operators import quality
from orderline.plans import silver
from orderline.plans.calendar import FIRST_AS_OF, FIRST_NOW
from orderline.plans.reports import sla_status
from orderline.sources.schemas import ANOMALY_LOG, DATA_LINEAGE, EXCEPTION_LOG
from orderline.sources.sinks import append_rows, read_log
from orderline.sources.workspace import new_run_dir, new_run_id


def sla_breaches(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Every clean order promised before ``as_of``, shipped or not."""
    return quality.sla_breaches(silver.clean_orders(spark, source_dir), as_of, now)


def sla_breaches_unshipped_only(
    spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW
) -> DataFrame:
    """Breaches that spare orders shipped on time."""
    return quality.sla_breaches(silver.clean_orders(spark, source_dir), as_of, now, sla_statuses=sla_status(spark, source_dir))


def inventory_mismatches(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Clean stock rows reserving more than is on hand."""
    return quality.inventory_mismatches(silver.clean_inventory(spark, source_dir), now)


def sequence_errors(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Orders whose trail lacks pick, pack, qc, ship in order (text rule)."""
    return quality.sequence_errors(silver.clean_events(spark, source_dir), now)


def sequence_errors_exact_steps(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Orders whose trail lacks the whole steps pick, pack, qc, ship in order."""
    return quality.sequence_errors(silver.clean_events(spark, source_dir), now, exact_steps=True)


def anomaly_rows(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """The rows of one detection run over the clean tables, duplicates kept."""
    return quality.detect_anomalies(
        silver.clean_orders(spark, source_dir),
        silver.clean_inventory(spark, source_dir),
        silver.clean_events(spark, source_dir),
        as_of,
        now,
    )


def anomaly_detection(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = FIRST_AS_OF,
    now: dt.datetime = FIRST_NOW,
    log_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the three anomaly rules and append their rows to the anomaly log.

    Returns this run's rows as written.  Each call appends; a caller that
    names its ``run_id`` can repeat a stopped run without adding copies.
    """
    log_dir, run_id = log_dir or new_run_dir(spark, "anomaly_log"), run_id or new_run_id("detect")
    append_rows(anomaly_rows(spark, source_dir, as_of, now), log_dir, run_id)
    return spark.read.schema(ANOMALY_LOG).parquet(f"{log_dir}/run={run_id}")


def anomaly_detection_only_new(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = FIRST_AS_OF,
    now: dt.datetime = FIRST_NOW,
    log_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append only anomalies whose (id, type) no other run of the log holds yet; returns them."""
    log_dir, run_id = log_dir or new_run_dir(spark, "anomaly_log"), run_id or new_run_id("detect-new")
    fresh = quality.only_new_anomalies(anomaly_rows(spark, source_dir, as_of, now), read_log(spark, log_dir, ANOMALY_LOG, without=run_id))
    append_rows(fresh, log_dir, run_id)
    return spark.read.schema(ANOMALY_LOG).parquet(f"{log_dir}/run={run_id}")


def anomaly_type_counts(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_AS_OF, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Rows and distinct ids per anomaly type of one detection run."""
    return quality.type_counts(anomaly_rows(spark, source_dir, as_of, now), "anomaly_type", "id", "anomalies", "distinct_ids")


def missing_customers(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Clean orders whose customer is NULL or unknown."""
    return quality.missing_customers(silver.clean_orders(spark, source_dir), silver.clean_customers(spark, source_dir), now)


def timeline_errors(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Newest order rows (before rules) promised before they were placed."""
    return quality.timeline_errors(silver.latest_orders_unfiltered(spark, source_dir), now)


def exception_rows(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Rows of one exception run: missing customers and timeline errors."""
    return quality.exceptions(
        silver.clean_orders(spark, source_dir),
        silver.latest_orders_unfiltered(spark, source_dir),
        silver.clean_customers(spark, source_dir),
        now,
    )


def exception_logging(
    spark: SparkSession,
    source_dir: str,
    now: dt.datetime = FIRST_NOW,
    log_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append missing-customer and timeline rows to the exception log; returns them."""
    log_dir, run_id = log_dir or new_run_dir(spark, "exception_log"), run_id or new_run_id("exceptions")
    append_rows(exception_rows(spark, source_dir, now), log_dir, run_id)
    return spark.read.schema(EXCEPTION_LOG).parquet(f"{log_dir}/run={run_id}")


def exception_type_counts(spark: SparkSession, source_dir: str, now: dt.datetime = FIRST_NOW) -> DataFrame:
    """Rows and distinct record ids per exception type of one run."""
    return quality.type_counts(exception_rows(spark, source_dir, now), "error_type", "record_id", "errors", "distinct_records")


def lineage_audit(
    spark: SparkSession,
    source_dir: str,
    now: dt.datetime = FIRST_NOW,
    log_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append the audit row of the clean order count to the lineage log; returns it."""
    log_dir, run_id = log_dir or new_run_dir(spark, "data_lineage"), run_id or new_run_id("lineage")
    append_rows(quality.lineage("orders_clean", silver.clean_orders(spark, source_dir), now), log_dir, run_id)
    return spark.read.schema(DATA_LINEAGE).parquet(f"{log_dir}/run={run_id}")
