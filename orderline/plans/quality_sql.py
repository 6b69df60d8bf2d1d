"""DuckDB reference queries of the anomaly and exception jobs (see ``sql_text``)."""

from orderline.plans.reports_sql import anomaly_ctes
from orderline.plans.sql_text import clean_ctes, trail_ctes, with_ctes

_NOW = "TIMESTAMP '2024-07-01 00:00:00'"

SLA_BREACHES_SQL = with_ctes(
    clean_ctes(),
    f"""SELECT CAST(order_id AS VARCHAR) AS id, 'SLA_BREACH' AS anomaly_type, 'Late shipment' AS description, {_NOW} AS created_at
        FROM orders_clean WHERE promised_ship_date < DATE '2024-07-01'""",
)
SLA_BREACHES_UNSHIPPED_ONLY_SQL = with_ctes(
    clean_ctes(),
    f"""SELECT CAST(o.order_id AS VARCHAR) AS id, 'SLA_BREACH' AS anomaly_type, 'Late shipment' AS description, {_NOW} AS created_at
        FROM orders_clean o WHERE o.promised_ship_date < DATE '2024-07-01'
        AND NOT coalesce((SELECT min(e.event_time) FROM events_clean e WHERE e.order_id = o.order_id AND e.event_type = 'ship')
                         <= CAST(o.promised_ship_date AS TIMESTAMP), false)""",
)
INVENTORY_MISMATCHES_SQL = with_ctes(
    clean_ctes(),
    f"""SELECT CAST(inventory_id AS VARCHAR) AS id, 'INVENTORY_MISMATCH' AS anomaly_type, 'Reserved > stock' AS description,
          {_NOW} AS created_at FROM inventory_clean WHERE reserved_qty > on_hand_qty""",
)
SEQUENCE_ERRORS_SQL = with_ctes(
    trail_ctes("->"),
    f"""SELECT CAST(order_id AS VARCHAR) AS id, 'SEQUENCE_ERROR' AS anomaly_type, 'Invalid process flow' AS description,
          {_NOW} AS created_at FROM trails WHERE trail NOT LIKE '%pick%pack%qc%ship%'""",
)
SEQUENCE_ERRORS_EXACT_STEPS_SQL = with_ctes(
    trail_ctes("|"),
    f"""SELECT CAST(order_id AS VARCHAR) AS id, 'SEQUENCE_ERROR' AS anomaly_type, 'Invalid process flow' AS description,
          {_NOW} AS created_at FROM trails
        WHERE NOT regexp_matches('|' || trail || '|', '\\|pick\\|(.*\\|)?pack\\|(.*\\|)?qc\\|(.*\\|)?ship\\|')""",
)
ANOMALY_DETECTION_SQL = with_ctes(anomaly_ctes(), "SELECT * FROM anomalies")
ANOMALY_DETECTION_ONLY_NEW_SQL = with_ctes(
    anomaly_ctes(),
    "SELECT id, anomaly_type, any_value(description) AS description, any_value(created_at) AS created_at FROM anomalies GROUP BY id, anomaly_type",
)
ANOMALY_TYPE_COUNTS_SQL = with_ctes(
    anomaly_ctes(),
    "SELECT anomaly_type, CAST(count(*) AS BIGINT) AS anomalies, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids FROM anomalies GROUP BY anomaly_type",
)

_EXCEPTIONS = f"""
  SELECT 'ORDERS' AS table_name, CAST(o.order_id AS VARCHAR) AS record_id, 'MISSING_CUSTOMER' AS error_type,
         'Customer not found' AS error_message, {_NOW} AS created_at
    FROM orders_clean o WHERE NOT EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id)
  UNION ALL
  SELECT 'ORDERS', CAST(order_id AS VARCHAR), 'TIMELINE_ERROR', 'Invalid date', {_NOW}
    FROM orders_latest WHERE promised_ship_date < order_date"""

MISSING_CUSTOMERS_SQL = with_ctes(clean_ctes(), f"SELECT * FROM ({_EXCEPTIONS}) WHERE error_type = 'MISSING_CUSTOMER'")
TIMELINE_ERRORS_SQL = with_ctes(clean_ctes(), f"SELECT * FROM ({_EXCEPTIONS}) WHERE error_type = 'TIMELINE_ERROR'")
EXCEPTION_LOGGING_SQL = with_ctes(clean_ctes(), _EXCEPTIONS)
EXCEPTION_TYPE_COUNTS_SQL = with_ctes(
    clean_ctes(),
    f"SELECT error_type, CAST(count(*) AS BIGINT) AS errors, CAST(count(DISTINCT record_id) AS BIGINT) AS distinct_records FROM ({_EXCEPTIONS}) GROUP BY error_type",
)
LINEAGE_AUDIT_SQL = with_ctes(
    clean_ctes(),
    f"SELECT 'orders_clean' AS table_name, {_NOW} AS load_time, CAST(count(*) AS BIGINT) AS records_loaded FROM orders_clean",
)
