"""DuckDB reference queries of the pipeline jobs: the row counts they report."""

from orderline.plans import dimensions_sql, quality_sql, reports_sql
from orderline.plans.deliveries_sql import delivered
from orderline.plans.sql_text import EVENT_COLUMNS, ORDER_COLUMNS, clean_ctes, valid_ctes, with_ctes

_RAW = ["raw_customers", "raw_employees", "raw_orders", "raw_inventory", "raw_events"]
_SILVER = ["customers_clean", "employees_clean", "orders_clean", "inventory_clean", "events_clean", "orders_valid", "events_valid", "events_final"]


def _count(name: str, sql: str, label: str = "table_name", value: str = "records") -> str:
    return f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS {value} FROM ({sql})"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


BRONZE_LOAD_SQL = _union([_count(t, f"SELECT * FROM {t}", value="records_loaded") for t in _RAW])
SILVER_REFRESH_SQL = _union([_count(t, with_ctes(valid_ctes(), f"SELECT * FROM {t}")) for t in _SILVER])

_VIEWS = {
    "kpi_sla_score": reports_sql.KPI_SLA_SCORE_SQL,
    "kpi_throughput_rate": reports_sql.KPI_THROUGHPUT_RATE_SQL,
    "kpi_employee_productivity": reports_sql.KPI_EMPLOYEE_PRODUCTIVITY_SQL,
    "kpi_inventory_availability": reports_sql.KPI_INVENTORY_AVAILABILITY_SQL,
    "kpi_shipped_share": reports_sql.KPI_SHIPPED_SHARE_SQL,
    "kpi_anomaly_rate": reports_sql.KPI_ANOMALY_RATE_SQL,
    "vw_ship_time_per_order": reports_sql.SHIP_TIME_PER_ORDER_SQL,
    "vw_sla_status": reports_sql.SLA_STATUS_SQL,
    "vw_event_sequence": reports_sql.EVENT_SEQUENCE_SQL,
    "vw_event_count": reports_sql.EVENT_COUNT_SQL,
    "vw_missing_shipments": reports_sql.MISSING_SHIPMENTS_SQL,
    "vw_sla_breakdown": reports_sql.SLA_BREAKDOWN_SQL,
}
GOLD_REFRESH_SQL = _union([_count(n, sql, "view_name", "row_count") for n, sql in _VIEWS.items()])

END_TO_END_REFRESH_SQL = _union(
    [_count(t, f"SELECT * FROM {t}") for t in _RAW]
    + [_count(t, with_ctes(valid_ctes(), f"SELECT * FROM {t}")) for t in _SILVER]
    + [
        _count("anomaly_log", quality_sql.ANOMALY_DETECTION_SQL),
        _count("exception_log", quality_sql.EXCEPTION_LOGGING_SQL),
        _count("data_lineage", quality_sql.LINEAGE_AUDIT_SQL),
        _count("dim_customers", dimensions_sql.CUSTOMER_DIMENSION_SEED_SQL),
        _count("dim_employees", dimensions_sql.EMPLOYEE_DIMENSION_SEED_SQL),
    ]
)

NEXT_DAY_REFRESH_SQL = _union(
    [
        _count("customers_clean", with_ctes(dimensions_sql.customer_ctes(), "SELECT * FROM reload_clean")),
        _count("employees_clean", with_ctes(dimensions_sql.employee_ctes(), "SELECT * FROM reload_clean")),
        _count("customers_changes", dimensions_sql.CUSTOMER_TABLE_CHANGES_SQL),
        _count("employees_changes", dimensions_sql.EMPLOYEE_TABLE_CHANGES_SQL),
        _count("dim_customers", dimensions_sql.CUSTOMER_DIMENSION_MERGE_REOPEN_SQL),
        _count("dim_employees", dimensions_sql.EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL),
    ]
)


def _second(sql: str) -> str:
    """``sql`` over everything delivered: added orders and events, reloaded customers and employees."""
    for name in ("raw_customers", "raw_employees"):
        sql = sql.replace(f"FROM {name})", f"FROM {name}_reload)")
    return delivered(sql)


def _clean_changes(name: str, key: str, columns: list[str]) -> str:
    before, after = (f"({with_ctes(ctes, f'SELECT * FROM {name}')})" for ctes in (clean_ctes(), {n: _second(sql) for n, sql in clean_ctes().items()}))
    return dimensions_sql.changes(before, after, key, columns)


_LOGS = {"anomaly_log": quality_sql.ANOMALY_DETECTION_SQL, "exception_log": quality_sql.EXCEPTION_LOGGING_SQL, "data_lineage": quality_sql.LINEAGE_AUDIT_SQL}
_CATCH_UP = {  # rows before and after
    **{t: (f"SELECT 1 FROM {t}", f"SELECT 1 FROM {t}_reload") for t in ("raw_customers", "raw_employees")},
    **{t: (f"SELECT 1 FROM {t}", f"SELECT 1 FROM {t} UNION ALL SELECT 1 FROM {t}_next") for t in ("raw_orders", "raw_events")},
    "raw_inventory": ("SELECT 1 FROM raw_inventory", "SELECT 1 FROM raw_inventory"),
    **{t: (with_ctes(valid_ctes(), f"SELECT 1 FROM {t}"), _second(with_ctes(valid_ctes(), f"SELECT 1 FROM {t}"))) for t in _SILVER},
    **{t: (sql, f"SELECT 1 FROM ({sql}) UNION ALL SELECT 1 FROM ({_second(sql).replace('2024-07-01', '2024-07-08')})") for t, sql in _LOGS.items()},
    "dim_customers": (dimensions_sql.CUSTOMER_DIMENSION_SEED_SQL, dimensions_sql.CUSTOMER_DIMENSION_MERGE_REOPEN_SQL),
    "dim_employees": (dimensions_sql.EMPLOYEE_DIMENSION_SEED_SQL, dimensions_sql.EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL),
    "customers_changes": ("SELECT 1 WHERE false", dimensions_sql.CUSTOMER_TABLE_CHANGES_SQL),
    "employees_changes": ("SELECT 1 WHERE false", dimensions_sql.EMPLOYEE_TABLE_CHANGES_SQL),
    "orders_changes": ("SELECT 1 WHERE false", _clean_changes("orders_clean", "order_id", ORDER_COLUMNS)),
    "events_changes": ("SELECT 1 WHERE false", _clean_changes("events_clean", "event_id", EVENT_COLUMNS)),
}
CATCH_UP_REFRESH_SQL = _union(
    [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({before})) AS previous_records, (SELECT count(*) FROM ({after})) AS records" for t, (before, after) in _CATCH_UP.items()]
)
