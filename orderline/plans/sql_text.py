"""Helpers that compose the DuckDB reference queries kept beside the jobs.

The reference queries restate each job's result in plain SQL over the raw
tables (registered as views under their table names), so tests can compare
the Spark plan with an independent evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "city", "state", "segment", "registration_date"]
EMPLOYEE_COLUMNS = ["employee_id", "name", "role", "shift_start", "shift_end", "hub_id", "join_date", "status"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "promised_ship_date", "order_value",
    "item_count", "order_channel", "priority_flag", "status",
]
INVENTORY_COLUMNS = [
    "inventory_id", "sku_id", "sku_name", "category", "on_hand_qty",
    "reserved_qty", "reorder_level", "last_restock_date", "warehouse_id",
]
EVENT_COLUMNS = ["event_id", "order_id", "employee_id", "event_type", "event_time", "remarks"]


def latest(table: str, columns: Sequence[str], keys: Sequence[str], recency: str, nulls_newest: bool = True) -> str:
    """Newest row per key with the tie-break on the other columns."""
    order = [f"{recency} DESC NULLS {'FIRST' if nulls_newest else 'LAST'}"]
    order += [f"{c} ASC NULLS LAST" for c in columns if c not in keys]
    return (
        f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS rn FROM {table}) WHERE rn = 1"
    )


def day_first(text: str) -> str:
    """A strict dd-MM-yyyy text date, NULL for anything else."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({text}, '%d-%m-%Y') END"


def shift(text: str) -> str:
    """Shift text in one of its three layouts, as a timestamp."""
    return (
        f"CASE WHEN {text} IS NULL THEN NULL "
        f"WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN strptime({text}, '%d-%m-%Y %H:%M') "
        f"WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN strptime({text}, '%d-%m-%Y') "
        f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN strptime({text}, '%Y-%m-%d %H:%M:%S') "
        f"ELSE error('unparsable shift ' || {text}) END"
    )


def pct(n: str, d: str) -> str:
    """100 * n / d rounded half up to two places with integers only; NULL on 0."""
    return f"CASE WHEN ({d}) = 0 THEN NULL ELSE ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 END"


def ratio2(n: str, d: str) -> str:
    """n / d rounded half away from zero to two places; NULL on 0 or NULL."""
    return (
        f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END"
    )


def with_ctes(ctes: dict[str, str], final: str) -> str:
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"


def clean_ctes() -> dict[str, str]:
    """The five clean tables plus the newest orders before rules."""
    return {
        "customers_clean": latest("raw_customers", CUSTOMER_COLUMNS, ["customer_id"], "registration_date"),
        "employees_clean": latest("raw_employees", EMPLOYEE_COLUMNS, ["employee_id"], "join_date"),
        "orders_latest": latest("raw_orders", ORDER_COLUMNS, ["order_id"], "order_date"),
        "orders_clean": "SELECT * FROM orders_latest WHERE item_count >= 1 AND order_value >= 0 AND promised_ship_date >= order_date",
        "inventory_latest": latest("raw_inventory", INVENTORY_COLUMNS, ["warehouse_id", "sku_id"], "last_restock_date"),
        "inventory_clean": "SELECT * FROM inventory_latest WHERE on_hand_qty >= 0 AND reserved_qty >= 0",
        "events_latest": latest("raw_events", EVENT_COLUMNS, ["event_id"], "event_time"),
        "events_clean": "SELECT * FROM events_latest WHERE event_type IN ('pick', 'pack', 'qc', 'ship', 'rework', 'qc_failed')",
    }


def valid_ctes() -> dict[str, str]:
    """Clean tables plus the validated orders and events."""
    ctes = clean_ctes()
    ctes["orders_valid"] = "SELECT * FROM orders_clean o WHERE EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id)"
    ctes["events_valid"] = (
        "SELECT * FROM events_clean e WHERE EXISTS (SELECT 1 FROM orders_valid o WHERE o.order_id = e.order_id) "
        "AND EXISTS (SELECT 1 FROM employees_clean m WHERE m.employee_id = e.employee_id)"
    )
    ctes["events_final"] = (
        "SELECT * FROM events_valid e WHERE EXISTS (SELECT 1 FROM orders_valid o WHERE o.order_id = e.order_id "
        "AND e.event_time >= CAST(o.order_date AS TIMESTAMP))"
    )
    return ctes


def trail_ctes(separator: str = "->") -> dict[str, str]:
    ctes = clean_ctes()
    ctes["trails"] = (
        f"SELECT order_id, string_agg(event_type, '{separator}' ORDER BY event_time ASC NULLS LAST, event_id ASC NULLS LAST) AS trail "
        "FROM events_clean GROUP BY order_id"
    )
    return ctes
