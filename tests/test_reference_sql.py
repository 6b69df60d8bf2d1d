"""Every job against its DuckDB reference query, on the small and odd tables."""

from __future__ import annotations

import pytest

from orderline.plans import (
    access,
    access_sql,
    catch_up,
    deliveries,
    deliveries_sql,
    dimensions,
    dimensions_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
)
from orderline.streaming import jobs as streams
from orderline.streaming import jobs_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

PAIRS = [
    (silver.clean_customers, silver_sql.CLEAN_CUSTOMERS_SQL),
    (silver.clean_customers_parsed_dates, silver_sql.CLEAN_CUSTOMERS_PARSED_DATES_SQL),
    (silver.clean_employees, silver_sql.CLEAN_EMPLOYEES_SQL),
    (silver.clean_employees_parsed_dates, silver_sql.CLEAN_EMPLOYEES_PARSED_DATES_SQL),
    (silver.clean_orders, silver_sql.CLEAN_ORDERS_SQL),
    (silver.latest_orders_unfiltered, silver_sql.LATEST_ORDERS_UNFILTERED_SQL),
    (silver.clean_inventory, silver_sql.CLEAN_INVENTORY_SQL),
    (silver.clean_events, silver_sql.CLEAN_EVENTS_SQL),
    (silver.rejected_orders, silver_sql.REJECTED_ORDERS_SQL),
    (silver.rejected_inventory, silver_sql.REJECTED_INVENTORY_SQL),
    (silver.rejected_events, silver_sql.REJECTED_EVENTS_SQL),
    (silver.valid_orders, silver_sql.VALID_ORDERS_SQL),
    (silver.valid_events, silver_sql.VALID_EVENTS_SQL),
    (silver.final_events, silver_sql.FINAL_EVENTS_SQL),
    (silver.orphan_events, silver_sql.ORPHAN_EVENTS_SQL),
    (silver.premature_events, silver_sql.PREMATURE_EVENTS_SQL),
    (silver.duplicate_raw_keys, silver_sql.DUPLICATE_RAW_KEYS_SQL),
    (reports.ship_time_per_order, reports_sql.SHIP_TIME_PER_ORDER_SQL),
    (reports.sla_status, reports_sql.SLA_STATUS_SQL),
    (reports.sla_status_whole_day, reports_sql.SLA_STATUS_WHOLE_DAY_SQL),
    (reports.sla_breakdown, reports_sql.SLA_BREAKDOWN_SQL),
    (reports.kpi_sla_score, reports_sql.KPI_SLA_SCORE_SQL),
    (reports.sla_score_whole_day, reports_sql.SLA_SCORE_WHOLE_DAY_SQL),
    (reports.validated_sla_score, reports_sql.VALIDATED_SLA_SCORE_SQL),
    (reports.validated_sla_status, reports_sql.VALIDATED_SLA_STATUS_SQL),
    (reports.kpi_throughput_rate, reports_sql.KPI_THROUGHPUT_RATE_SQL),
    (reports.kpi_employee_productivity, reports_sql.KPI_EMPLOYEE_PRODUCTIVITY_SQL),
    (reports.kpi_inventory_availability, reports_sql.KPI_INVENTORY_AVAILABILITY_SQL),
    (reports.kpi_shipped_share, reports_sql.KPI_SHIPPED_SHARE_SQL),
    (reports.kpi_anomaly_rate, reports_sql.KPI_ANOMALY_RATE_SQL),
    (reports.anomaly_rate_orders_only, reports_sql.ANOMALY_RATE_ORDERS_ONLY_SQL),
    (reports.event_sequence, reports_sql.EVENT_SEQUENCE_SQL),
    (reports.event_count, reports_sql.EVENT_COUNT_SQL),
    (reports.missing_shipments, reports_sql.MISSING_SHIPMENTS_SQL),
    (reports.order_fulfilment_status, reports_sql.ORDER_FULFILMENT_STATUS_SQL),
    (reports.reorder_alerts, reports_sql.REORDER_ALERTS_SQL),
    (reports.channel_sla_score, reports_sql.CHANNEL_SLA_SCORE_SQL),
    (reports.stock_transfer_plan, reports_sql.STOCK_TRANSFER_PLAN_SQL),
    (reports.process_step_waits, reports_sql.PROCESS_STEP_WAITS_SQL),
    (reports.packing_quality, reports_sql.PACKING_QUALITY_SQL),
    (reports.late_order_causes, reports_sql.LATE_ORDER_CAUSES_SQL),
    (reports.order_backlog_by_day, reports_sql.ORDER_BACKLOG_BY_DAY_SQL),
    (reports.late_order_forecast, reports_sql.LATE_ORDER_FORECAST_SQL),
    (silver.load_reconciliation, silver_sql.LOAD_RECONCILIATION_SQL),
    (deliveries.event_fact_load, deliveries_sql.EVENT_FACT_LOAD_SQL),
    (deliveries.kpi_daily_close, deliveries_sql.KPI_DAILY_CLOSE_SQL),
    (deliveries.customer_version_at_order, deliveries_sql.CUSTOMER_VERSION_AT_ORDER_SQL),
    (deliveries.anomaly_follow_up, deliveries_sql.ANOMALY_FOLLOW_UP_SQL),
    (quality.sla_breaches, quality_sql.SLA_BREACHES_SQL),
    (quality.sla_breaches_unshipped_only, quality_sql.SLA_BREACHES_UNSHIPPED_ONLY_SQL),
    (quality.inventory_mismatches, quality_sql.INVENTORY_MISMATCHES_SQL),
    (quality.sequence_errors, quality_sql.SEQUENCE_ERRORS_SQL),
    (quality.sequence_errors_exact_steps, quality_sql.SEQUENCE_ERRORS_EXACT_STEPS_SQL),
    (quality.anomaly_detection, quality_sql.ANOMALY_DETECTION_SQL),
    (quality.anomaly_detection_only_new, quality_sql.ANOMALY_DETECTION_ONLY_NEW_SQL),
    (quality.anomaly_type_counts, quality_sql.ANOMALY_TYPE_COUNTS_SQL),
    (quality.missing_customers, quality_sql.MISSING_CUSTOMERS_SQL),
    (quality.timeline_errors, quality_sql.TIMELINE_ERRORS_SQL),
    (quality.exception_logging, quality_sql.EXCEPTION_LOGGING_SQL),
    (quality.exception_type_counts, quality_sql.EXCEPTION_TYPE_COUNTS_SQL),
    (quality.lineage_audit, quality_sql.LINEAGE_AUDIT_SQL),
    (access.masked_customers, access_sql.MASKED_CUSTOMERS_SQL),
    (access.hub_restricted_employees, access_sql.HUB_RESTRICTED_EMPLOYEES_SQL),
    (access.employee_productivity_for_role, access_sql.EMPLOYEE_PRODUCTIVITY_FOR_ROLE_SQL),
    (access.throughput_for_role, access_sql.THROUGHPUT_FOR_ROLE_SQL),
    (access.masked_customer_dimension, dimensions_sql.MASKED_CUSTOMER_DIMENSION_SQL),
    (dimensions.customer_dimension_seed, dimensions_sql.CUSTOMER_DIMENSION_SEED_SQL),
    (dimensions.employee_dimension_seed, dimensions_sql.EMPLOYEE_DIMENSION_SEED_SQL),
    (dimensions.customer_dimension_merge, dimensions_sql.CUSTOMER_DIMENSION_MERGE_SQL),
    (dimensions.customer_dimension_merge_reopen, dimensions_sql.CUSTOMER_DIMENSION_MERGE_REOPEN_SQL),
    (dimensions.customer_segment_merge, dimensions_sql.CUSTOMER_SEGMENT_MERGE_SQL),
    (dimensions.customer_change_merge, dimensions_sql.CUSTOMER_CHANGE_MERGE_SQL),
    (dimensions.customer_change_reopen, dimensions_sql.CUSTOMER_CHANGE_REOPEN_SQL),
    (dimensions.customer_history_rebuild, dimensions_sql.CUSTOMER_HISTORY_REBUILD_SQL),
    (dimensions.employee_dimension_merge, dimensions_sql.EMPLOYEE_DIMENSION_MERGE_SQL),
    (dimensions.employee_dimension_merge_reopen, dimensions_sql.EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL),
    (dimensions.customer_table_changes, dimensions_sql.CUSTOMER_TABLE_CHANGES_SQL),
    (dimensions.employee_table_changes, dimensions_sql.EMPLOYEE_TABLE_CHANGES_SQL),
    (loads.bronze_load, loads_sql.BRONZE_LOAD_SQL),
    (loads.silver_refresh, loads_sql.SILVER_REFRESH_SQL),
    (loads.gold_refresh, loads_sql.GOLD_REFRESH_SQL),
    (loads.end_to_end_refresh, loads_sql.END_TO_END_REFRESH_SQL),
    (loads.next_day_refresh, loads_sql.NEXT_DAY_REFRESH_SQL),
    (catch_up.catch_up_refresh, loads_sql.CATCH_UP_REFRESH_SQL),
    (streams.bronze_incremental_load, jobs_sql.BRONZE_INCREMENTAL_LOAD_SQL),
    (streams.clean_events_stream, jobs_sql.CLEAN_EVENTS_STREAM_SQL),
    (streams.throughput_stream, jobs_sql.THROUGHPUT_STREAM_SQL),
    (streams.anomaly_stream, jobs_sql.ANOMALY_STREAM_SQL),
    (streams.customer_dimension_stream, jobs_sql.CUSTOMER_DIMENSION_STREAM_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql)
