"""DuckDB reference queries of the silver jobs (see ``sql_text``)."""

from orderline.plans.sql_text import (
    CUSTOMER_COLUMNS,
    EMPLOYEE_COLUMNS,
    EVENT_COLUMNS,
    INVENTORY_COLUMNS,
    ORDER_COLUMNS,
    clean_ctes,
    day_first,
    latest,
    valid_ctes,
    with_ctes,
)

CLEAN_CUSTOMERS_SQL = with_ctes(clean_ctes(), "SELECT * FROM customers_clean")
CLEAN_CUSTOMERS_PARSED_DATES_SQL = latest(
    "raw_customers", CUSTOMER_COLUMNS, ["customer_id"], day_first("registration_date"), nulls_newest=False
)
CLEAN_EMPLOYEES_SQL = with_ctes(clean_ctes(), "SELECT * FROM employees_clean")
CLEAN_EMPLOYEES_PARSED_DATES_SQL = latest(
    "raw_employees", EMPLOYEE_COLUMNS, ["employee_id"], day_first("join_date"), nulls_newest=False
)
CLEAN_ORDERS_SQL = with_ctes(clean_ctes(), "SELECT * FROM orders_clean")
LATEST_ORDERS_UNFILTERED_SQL = with_ctes(clean_ctes(), "SELECT * FROM orders_latest")
CLEAN_INVENTORY_SQL = with_ctes(clean_ctes(), "SELECT * FROM inventory_clean")
CLEAN_EVENTS_SQL = with_ctes(clean_ctes(), "SELECT * FROM events_clean")

REJECTED_ORDERS_SQL = with_ctes(
    clean_ctes(),
    """SELECT * FROM (SELECT *,
         coalesce(item_count < 1, true) AS bad_item_count,
         coalesce(order_value < 0, true) AS bad_order_value,
         coalesce(promised_ship_date < order_date, true) AS bad_promise
       FROM orders_latest) WHERE bad_item_count OR bad_order_value OR bad_promise""",
)
REJECTED_INVENTORY_SQL = with_ctes(
    clean_ctes(),
    """SELECT * FROM (SELECT *,
         coalesce(on_hand_qty < 0, true) AS bad_on_hand,
         coalesce(reserved_qty < 0, true) AS bad_reserved
       FROM inventory_latest) WHERE bad_on_hand OR bad_reserved""",
)
REJECTED_EVENTS_SQL = with_ctes(
    clean_ctes(),
    "SELECT * FROM events_latest WHERE event_type IS NULL OR event_type NOT IN ('pick', 'pack', 'qc', 'ship', 'rework', 'qc_failed')",
)

VALID_ORDERS_SQL = with_ctes(valid_ctes(), "SELECT * FROM orders_valid")
VALID_EVENTS_SQL = with_ctes(valid_ctes(), "SELECT * FROM events_valid")
FINAL_EVENTS_SQL = with_ctes(valid_ctes(), "SELECT * FROM events_final")
ORPHAN_EVENTS_SQL = with_ctes(
    valid_ctes(),
    """SELECT event_id, order_id, employee_id, missing_order, missing_employee FROM (
         SELECT e.event_id, e.order_id, e.employee_id,
           NOT EXISTS (SELECT 1 FROM orders_valid o WHERE o.order_id = e.order_id) AS missing_order,
           NOT EXISTS (SELECT 1 FROM employees_clean m WHERE m.employee_id = e.employee_id) AS missing_employee
         FROM events_clean e) WHERE missing_order OR missing_employee""",
)
PREMATURE_EVENTS_SQL = with_ctes(
    valid_ctes(),
    """SELECT e.event_id, e.order_id, e.event_type, e.event_time, o.order_date
       FROM events_valid e LEFT JOIN orders_valid o ON o.order_id = e.order_id
       WHERE NOT coalesce(e.event_time >= CAST(o.order_date AS TIMESTAMP), false)""",
)


def _dup_counts(table: str, keys: str) -> str:
    return f"""SELECT '{table}' AS table_name,
         CAST(count(*) AS BIGINT) AS raw_rows,
         CAST((SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS BIGINT) AS distinct_keys,
         CAST((SELECT count(*) FROM (SELECT {keys} FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
         CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS exact_repeats
       FROM {table}"""


DUPLICATE_RAW_KEYS_SQL = "\nUNION ALL\n".join(
    _dup_counts(t, k)
    for t, k in [
        ("raw_customers", "customer_id"),
        ("raw_employees", "employee_id"),
        ("raw_orders", "order_id"),
        ("raw_inventory", "warehouse_id, sku_id"),
        ("raw_events", "event_id"),
    ]
)


def _outcomes(table: str, latest: str, clean: str, columns: list[str], valid: str = "", final: str = "") -> str:
    """Label each raw row by itself: copies are numbered, and the kept row of a key is found again in the tables after it."""
    listed, same = ", ".join(columns), lambda other: " AND ".join(f"x.{c} IS NOT DISTINCT FROM r.{c}" for c in columns)
    among = lambda other: f"EXISTS (SELECT 1 FROM {other} x WHERE {same(other)})"
    steps = f"WHEN NOT {among(latest)} THEN 'superseded' WHEN NOT {among(clean)} THEN 'rejected' "
    steps += f"WHEN NOT {among(valid)} THEN 'orphan' " if valid else ""
    steps += f"WHEN NOT {among(final)} THEN 'premature' " if final else ""
    copies = f"(SELECT {listed}, row_number() OVER (PARTITION BY {listed}) AS copy FROM {table})"
    return f"SELECT '{table}' AS table_name, CASE WHEN copy > 1 THEN 'repeat' {steps}ELSE 'kept' END AS outcome FROM {copies} r"


LOAD_RECONCILIATION_SQL = with_ctes(
    valid_ctes(),
    "SELECT table_name, outcome, count(*) AS row_count FROM ("
    + " UNION ALL ".join(
        [
            _outcomes("raw_customers", "customers_clean", "customers_clean", CUSTOMER_COLUMNS),
            _outcomes("raw_employees", "employees_clean", "employees_clean", EMPLOYEE_COLUMNS),
            _outcomes("raw_orders", "orders_latest", "orders_clean", ORDER_COLUMNS, "orders_valid"),
            _outcomes("raw_inventory", "inventory_latest", "inventory_clean", INVENTORY_COLUMNS),
            _outcomes("raw_events", "events_latest", "events_clean", EVENT_COLUMNS, "events_valid", "events_final"),
        ]
    )
    + ") GROUP BY table_name, outcome",
)
