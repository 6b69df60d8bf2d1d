"""DuckDB reference queries of the jobs over both deliveries (see ``sql_text``)."""

from orderline.plans.dimensions_sql import CUSTOMER_DIMENSION_MERGE_REOPEN_SQL, EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL
from orderline.plans.quality_sql import ANOMALY_DETECTION_SQL
from orderline.plans.sql_text import EVENT_COLUMNS, ORDER_COLUMNS, latest, pct, valid_ctes, with_ctes


def delivered(sql: str) -> str:
    """``sql`` over the rows of both deliveries."""
    for name, columns in (("raw_orders", ORDER_COLUMNS), ("raw_events", EVENT_COLUMNS)):
        listed = ", ".join(columns)
        sql = sql.replace(f"FROM {name})", f"FROM (SELECT {listed} FROM {name} UNION ALL SELECT {listed} FROM {name}_next))")
    return sql


CUSTOMER_VERSION_AT_ORDER_SQL = with_ctes(
    {
        "orders_latest": delivered(latest("raw_orders", ORDER_COLUMNS, ["order_id"], "order_date")),
        "orders_clean": "SELECT * FROM orders_latest WHERE item_count >= 1 AND order_value >= 0 AND promised_ship_date >= order_date",
        "dim": CUSTOMER_DIMENSION_MERGE_REOPEN_SQL,
        "versions": "SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date) = 1 AS first_one FROM dim",
    },
    """SELECT o.order_id, o.customer_id, o.order_date, v.customer_sk, v.segment, v.city, v.state, v.start_date AS version_start
       FROM orders_clean o LEFT JOIN versions v ON v.customer_id = o.customer_id
         AND (v.first_one OR v.start_date <= o.order_date) AND (v.end_date IS NULL OR v.end_date > o.order_date)""",
)

ANOMALY_FOLLOW_UP_SQL = with_ctes(
    {"earlier": ANOMALY_DETECTION_SQL, "later": delivered(ANOMALY_DETECTION_SQL).replace("2024-07-01", "2024-07-08")},
    """SELECT id, anomaly_type, CASE WHEN NOT bool_or(was) THEN 'new' WHEN bool_or(is_now) THEN 'open' ELSE 'resolved' END AS state
       FROM (SELECT id, anomaly_type, true AS was, false AS is_now FROM earlier UNION ALL SELECT id, anomaly_type, false, true FROM later)
       GROUP BY id, anomaly_type""",
)


def _known_at_close(name: str, columns: list[str], key: str, recency: str) -> str:
    """Newest row per key at every close, each close computed from all rows that had arrived."""
    listed = ", ".join(columns)
    rows = f"""(SELECT close_date, {listed} FROM closes, (SELECT {listed}, DATE '0001-01-01' AS day FROM {name}
        UNION ALL SELECT {listed}, CAST(arrived_at AS DATE) FROM {name}_next) WHERE day <= close_date)"""
    return latest(rows, ["close_date", *columns], ["close_date", key], recency)


KPI_DAILY_CLOSE_SQL = with_ctes(
    {
        "closes": "SELECT CAST(arrived_at AS DATE) AS close_date FROM raw_orders_next UNION SELECT CAST(arrived_at AS DATE) FROM raw_events_next",
        "orders_known": _known_at_close("raw_orders", ORDER_COLUMNS, "order_id", "order_date"),
        "events_known": _known_at_close("raw_events", EVENT_COLUMNS, "event_id", "event_time"),
        "ships": "SELECT close_date, order_id, min(event_time) AS ship_time FROM events_known WHERE event_type = 'ship' GROUP BY ALL",
        "counts": """SELECT c.close_date, count(o.order_id) AS n, count(s.order_id) AS shipped,
              count(*) FILTER (WHERE s.ship_time <= CAST(o.promised_ship_date AS TIMESTAMP)) AS on_time
            FROM closes c LEFT JOIN (SELECT * FROM orders_known WHERE order_id IS NOT NULL AND item_count >= 1 AND order_value >= 0
              AND promised_ship_date >= order_date) o USING (close_date)
            LEFT JOIN ships s ON s.close_date = o.close_date AND s.order_id = o.order_id GROUP BY c.close_date""",
    },
    f"SELECT close_date, n AS total_orders, {pct('on_time', 'n')} AS sla_score_percentage, {pct('shipped', 'n')} AS shipped_percentage FROM counts",
)


def _version(key: str, sk: str, day: str) -> str:
    """The surrogate key valid on a day, or that of the first version before it."""
    table = f"dim_{key}"
    return f"""(SELECT v.{sk} FROM {table} v WHERE v.{key}_id = e.{key}_id
        ORDER BY (v.start_date <= {day} AND (v.end_date IS NULL OR v.end_date > {day})) DESC, v.start_date LIMIT 1)"""


_RELOADED = {n: delivered(sql).replace("FROM raw_customers)", "FROM raw_customers_reload)").replace("FROM raw_employees)", "FROM raw_employees_reload)") for n, sql in valid_ctes().items()}
EVENT_FACT_LOAD_SQL = with_ctes(
    {
        **_RELOADED,
        "dim_customer": CUSTOMER_DIMENSION_MERGE_REOPEN_SQL,
        "dim_employee": EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL,
        "sold": "SELECT f.*, o.customer_id, o.order_date FROM events_final f JOIN orders_valid o ON o.order_id = f.order_id",
    },
    f"""SELECT event_id, order_id, event_type, event_time, {_version('customer', 'customer_sk', 'e.order_date')} AS customer_sk,
          {_version('employee', 'employee_sk', 'CAST(e.event_time AS DATE)')} AS employee_sk FROM sold e""",
)
