"""DuckDB reference queries of the gold jobs (see ``sql_text``)."""

from orderline.plans.sql_text import clean_ctes, pct, ratio2, shift, trail_ctes, valid_ctes, with_ctes

_SHIP_TIMES = """SELECT o.order_id, s.ship_time, o.promised_ship_date FROM orders_clean o
  LEFT JOIN (SELECT order_id, min(event_time) AS ship_time FROM events_clean WHERE event_type = 'ship' GROUP BY order_id) s
  ON s.order_id = o.order_id"""


def _status(whole_day: bool) -> str:
    test = (
        "ship_time < CAST(promised_ship_date + INTERVAL 1 DAY AS TIMESTAMP)"
        if whole_day
        else "ship_time <= CAST(promised_ship_date AS TIMESTAMP)"
    )
    return f"""SELECT order_id, ship_time, promised_ship_date,
      CASE WHEN ship_time IS NULL THEN 'NOT SHIPPED' WHEN coalesce({test}, false) THEN 'ON TIME' ELSE 'LATE' END AS sla_status
    FROM ship_times"""


def _with_ship_times(final: str) -> str:
    ctes = clean_ctes()
    ctes["ship_times"] = _SHIP_TIMES
    return with_ctes(ctes, final)


SHIP_TIME_PER_ORDER_SQL = _with_ship_times("SELECT * FROM ship_times")
SLA_STATUS_SQL = _with_ship_times(_status(False))
SLA_STATUS_WHOLE_DAY_SQL = _with_ship_times(_status(True))
SLA_BREAKDOWN_SQL = _with_ship_times(
    """SELECT CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(*) FILTER (WHERE ship_time <= CAST(promised_ship_date AS TIMESTAMP)) AS BIGINT) AS on_time_orders
       FROM ship_times"""
)


def _score(whole_day: bool, orders: str = "orders_clean", events: str = "events_clean") -> str:
    test = (
        "e.event_time < CAST(o.promised_ship_date + INTERVAL 1 DAY AS TIMESTAMP)"
        if whole_day
        else "e.event_time <= CAST(o.promised_ship_date AS TIMESTAMP)"
    )
    n = f"""(SELECT count(DISTINCT o.order_id) FROM {orders} o WHERE EXISTS (
              SELECT 1 FROM {events} e WHERE e.order_id = o.order_id AND e.event_type = 'ship' AND {test}))"""
    d = f"(SELECT count(DISTINCT order_id) FROM {orders})"
    return f"SELECT {pct(n, d)} AS sla_score_percentage"


KPI_SLA_SCORE_SQL = with_ctes(clean_ctes(), _score(False))
SLA_SCORE_WHOLE_DAY_SQL = with_ctes(clean_ctes(), _score(True))
VALIDATED_SLA_SCORE_SQL = with_ctes(valid_ctes(), _score(False, "orders_valid", "events_final"))
VALIDATED_SLA_STATUS_SQL = with_ctes(
    {
        **valid_ctes(),
        "ship_times": """SELECT o.order_id, s.ship_time, o.promised_ship_date FROM orders_valid o
          LEFT JOIN (SELECT order_id, min(event_time) AS ship_time FROM events_final WHERE event_type = 'ship' GROUP BY order_id) s
          ON s.order_id = o.order_id""",
    },
    _status(False),
)

KPI_THROUGHPUT_RATE_SQL = with_ctes(
    clean_ctes(),
    """SELECT m.hub_id, date_trunc('hour', e.event_time) AS event_hour, CAST(count(*) AS BIGINT) AS events_per_hour
       FROM events_clean e JOIN employees_clean m ON m.employee_id = e.employee_id
       GROUP BY ALL""",
)

_PRODUCTIVITY = f"""SELECT m.employee_id,
      CAST(coalesce(c.n, 0) AS BIGINT) AS total_events,
      CAST(date_diff('hour', date_trunc('hour', {shift('m.shift_start')}), date_trunc('hour', {shift('m.shift_end')})) AS BIGINT) AS shift_hours
    FROM __EMPLOYEES__ m
    LEFT JOIN (SELECT employee_id, count(*) AS n FROM events_clean WHERE event_id IS NOT NULL GROUP BY employee_id) c
      ON c.employee_id = m.employee_id"""


def productivity_sql(employees: str = "employees_clean") -> str:
    return f"SELECT employee_id, total_events, shift_hours, {ratio2('total_events', 'shift_hours')} AS productivity_index FROM ({_PRODUCTIVITY.replace('__EMPLOYEES__', employees)})"


KPI_EMPLOYEE_PRODUCTIVITY_SQL = with_ctes(clean_ctes(), productivity_sql())
KPI_INVENTORY_AVAILABILITY_SQL = with_ctes(
    clean_ctes(),
    f"SELECT {pct('count(*) FILTER (WHERE on_hand_qty >= reserved_qty)', 'count(*)')} AS inventory_availability_score FROM inventory_clean",
)
KPI_SHIPPED_SHARE_SQL = with_ctes(
    clean_ctes(),
    "SELECT "
    + pct(
        "(SELECT count(DISTINCT o.order_id) FROM orders_clean o WHERE EXISTS (SELECT 1 FROM events_clean e WHERE e.order_id = o.order_id AND e.event_type = 'ship'))",
        "(SELECT count(DISTINCT order_id) FROM orders_clean)",
    )
    + " AS shipped_percentage",
)

EVENT_SEQUENCE_SQL = with_ctes(trail_ctes(" -> "), "SELECT order_id, trail AS event_sequence FROM trails")
EVENT_COUNT_SQL = with_ctes(clean_ctes(), "SELECT order_id, CAST(count(*) AS BIGINT) AS total_events FROM events_clean GROUP BY order_id")
MISSING_SHIPMENTS_SQL = with_ctes(
    clean_ctes(),
    """SELECT DISTINCT o.order_id FROM orders_clean o
       WHERE NOT EXISTS (SELECT 1 FROM events_clean e WHERE e.order_id = o.order_id AND e.event_type = 'ship')""",
)


def anomaly_ctes() -> dict[str, str]:
    """Clean tables, trails and the rows of one anomaly detection run."""
    ctes = trail_ctes("->")
    ctes["anomalies"] = """
      SELECT CAST(order_id AS VARCHAR) AS id, 'SLA_BREACH' AS anomaly_type, 'Late shipment' AS description,
             TIMESTAMP '2024-07-01 00:00:00' AS created_at
        FROM orders_clean WHERE promised_ship_date < DATE '2024-07-01'
      UNION ALL
      SELECT CAST(inventory_id AS VARCHAR), 'INVENTORY_MISMATCH', 'Reserved > stock', TIMESTAMP '2024-07-01 00:00:00'
        FROM inventory_clean WHERE reserved_qty > on_hand_qty
      UNION ALL
      SELECT CAST(order_id AS VARCHAR), 'SEQUENCE_ERROR', 'Invalid process flow', TIMESTAMP '2024-07-01 00:00:00'
        FROM trails WHERE trail NOT LIKE '%pick%pack%qc%ship%'"""
    return ctes


def _rate(types: str | None) -> str:
    where = f" AND a.anomaly_type IN ({types})" if types else ""
    n = f"""(SELECT count(DISTINCT o.order_id) FROM orders_clean o WHERE EXISTS (
              SELECT 1 FROM anomalies a WHERE a.id IS NOT NULL AND TRY_CAST(a.id AS BIGINT) = o.order_id{where}))"""
    return f"SELECT {pct(n, '(SELECT count(DISTINCT order_id) FROM orders_clean)')} AS anomaly_rate_percentage"


KPI_ANOMALY_RATE_SQL = with_ctes(anomaly_ctes(), _rate(None))
ANOMALY_RATE_ORDERS_ONLY_SQL = with_ctes(anomaly_ctes(), _rate("'SLA_BREACH', 'SEQUENCE_ERROR'"))

ORDER_FULFILMENT_STATUS_SQL = with_ctes(
    {**anomaly_ctes(), "ship_times": _SHIP_TIMES, "seq": "SELECT order_id, string_agg(event_type, ' -> ' ORDER BY event_time ASC NULLS LAST, event_id ASC NULLS LAST) AS event_sequence FROM events_clean GROUP BY order_id"},
    f"""SELECT s.order_id, s.ship_time, s.promised_ship_date, s.sla_status,
          CAST((SELECT count(*) FROM events_clean e WHERE e.order_id = s.order_id) AS BIGINT) AS total_events,
          q.event_sequence,
          coalesce(EXISTS (SELECT 1 FROM anomalies a WHERE a.anomaly_type IN ('SLA_BREACH', 'SEQUENCE_ERROR')
                                  AND TRY_CAST(a.id AS BIGINT) = s.order_id), false) AS has_order_anomaly
        FROM ({_status(False)}) s LEFT JOIN seq q ON q.order_id = s.order_id""",
)

REORDER_ALERTS_SQL = with_ctes(
    clean_ctes(),
    """SELECT inventory_id, sku_id, warehouse_id, on_hand_qty - reserved_qty AS available_qty, reorder_level,
              reorder_level - (on_hand_qty - reserved_qty) AS shortfall
       FROM inventory_clean WHERE on_hand_qty - reserved_qty < reorder_level""",
)
CHANNEL_SLA_SCORE_SQL = with_ctes(
    {**clean_ctes(), "ship_times": _SHIP_TIMES},
    f"""SELECT o.order_channel, CAST(count(*) AS BIGINT) AS orders,
              CAST(count(*) FILTER (WHERE s.ship_time <= CAST(s.promised_ship_date AS TIMESTAMP)) AS BIGINT) AS on_time_orders,
              {pct("count(*) FILTER (WHERE s.ship_time <= CAST(s.promised_ship_date AS TIMESTAMP))", "count(*)")} AS sla_score_percentage
       FROM orders_clean o JOIN ship_times s ON s.order_id = o.order_id
       WHERE o.order_id IS NOT NULL GROUP BY o.order_channel""",
)

# Units one by one: the n-th free unit of a SKU goes to its n-th lacking unit.
STOCK_TRANSFER_PLAN_SQL = with_ctes(
    {
        **clean_ctes(),
        "units": """SELECT sku_id, warehouse_id, on_hand_qty < reserved_qty AS lacks,
              row_number() OVER (PARTITION BY sku_id, on_hand_qty < reserved_qty ORDER BY warehouse_id) AS place
            FROM (SELECT *, unnest(range(abs(on_hand_qty - reserved_qty))) FROM inventory_clean WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL)""",
    },
    """SELECT g.sku_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id, count(*) AS quantity
       FROM units g JOIN units t ON t.sku_id = g.sku_id AND t.place = g.place AND t.lacks AND NOT g.lacks GROUP BY ALL""",
)

_TRAIL = "PARTITION BY order_id ORDER BY event_time, event_id ASC NULLS LAST"
PROCESS_STEP_WAITS_SQL = with_ctes(
    {
        **clean_ctes(),
        "steps": f"""SELECT employee_id, event_type AS to_step, lag(event_type) OVER ({_TRAIL}) AS from_step,
              epoch_us(event_time) - epoch_us(lag(event_time) OVER ({_TRAIL})) AS wait
            FROM events_clean WHERE order_id IS NOT NULL AND event_time IS NOT NULL""",
        "waits": """SELECT m.hub_id, s.from_step, s.to_step, s.wait,
              row_number() OVER (PARTITION BY m.hub_id, s.from_step, s.to_step ORDER BY s.wait) AS place,
              count(*) OVER (PARTITION BY m.hub_id, s.from_step, s.to_step) AS n
            FROM steps s LEFT JOIN employees_clean m ON m.employee_id = s.employee_id WHERE s.wait IS NOT NULL""",
    },
    """SELECT hub_id, from_step, to_step, count(*) AS waits, avg(wait) / 6e7 AS mean_minutes,
         min(wait) FILTER (WHERE place * 100 >= n * 50) / 6e7 AS median_minutes, min(wait) FILTER (WHERE place * 100 >= n * 95) / 6e7 AS p95_minutes
       FROM waits GROUP BY hub_id, from_step, to_step""",
)

PACKING_QUALITY_SQL = with_ctes(
    {
        **clean_ctes(),
        "trail": f"SELECT *, row_number() OVER ({_TRAIL}) AS place FROM events_clean WHERE order_id IS NOT NULL AND event_time IS NOT NULL",
        "work": """SELECT w.employee_id, (SELECT e.event_type FROM trail e WHERE e.order_id = w.order_id AND e.place > w.place
              AND e.event_type IN ('pack', 'rework', 'qc', 'qc_failed') ORDER BY e.place LIMIT 1) AS next_step
            FROM trail w WHERE w.event_type IN ('pack', 'rework')""",
    },
    f"""SELECT m.employee_id, m.hub_id, count(*) AS checked_work, count(*) FILTER (WHERE next_step = 'qc_failed') AS failed_work,
          {pct("count(*) FILTER (WHERE next_step = 'qc_failed')", 'count(*)')} AS failed_percentage
        FROM work w JOIN employees_clean m ON m.employee_id = w.employee_id WHERE next_step IN ('qc', 'qc_failed') GROUP BY m.employee_id, m.hub_id""",
)

LATE_ORDER_CAUSES_SQL = _with_ship_times(
    f"""SELECT order_id, minutes_late, from_step, to_step, wait / 6e7 AS wait_minutes, hub_id FROM (
          SELECT t.*, m.hub_id, row_number() OVER (PARTITION BY t.order_id ORDER BY wait DESC, place) AS pick FROM (
            SELECT o.order_id, e.employee_id, e.event_type AS to_step, row_number() OVER w AS place,
              coalesce(lag(e.event_type) OVER w, 'order') AS from_step,
              epoch_us(e.event_time) - epoch_us(coalesce(lag(e.event_time) OVER w, CAST(o.order_date AS TIMESTAMP))) AS wait,
              count(*) FILTER (WHERE e.event_type = 'ship') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ships_before,
              (epoch_us(s.ship_time) - epoch_us(CAST(o.promised_ship_date AS TIMESTAMP))) / 6e7 AS minutes_late
            FROM ({_status(False)}) s JOIN orders_clean o ON o.order_id = s.order_id JOIN events_clean e ON e.order_id = o.order_id AND e.event_time IS NOT NULL
            WHERE s.sla_status = 'LATE' WINDOW w AS (PARTITION BY o.order_id ORDER BY e.event_time, e.event_id ASC NULLS LAST)
          ) t LEFT JOIN employees_clean m ON m.employee_id = t.employee_id WHERE ships_before = 0
        ) WHERE pick = 1"""
)

# Every order at every close.
ORDER_BACKLOG_BY_DAY_SQL = with_ctes(
    {
        **clean_ctes(),
        "open_at": """SELECT d.close_date, o.order_id, coalesce(last(e.event_type ORDER BY e.event_time, e.event_id NULLS LAST), 'none') AS last_step
            FROM (SELECT DISTINCT order_date AS close_date FROM orders_clean) d JOIN orders_clean o ON o.order_date <= d.close_date
            LEFT JOIN events_clean e ON e.order_id = o.order_id AND CAST(e.event_time AS DATE) <= d.close_date
            GROUP BY d.close_date, o.order_id HAVING NOT coalesce(bool_or(e.event_type = 'ship'), false)""",
    },
    "SELECT close_date, last_step, count(*) AS open_orders FROM open_at GROUP BY close_date, last_step",
)

LATE_ORDER_FORECAST_SQL = with_ctes(
    {
        **clean_ctes(),
        "steps": """SELECT order_id, 'order' AS step, CAST(order_date AS TIMESTAMP) AS stamp, 0 AS place FROM orders_clean
            UNION ALL SELECT order_id, event_type, event_time, row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id NULLS LAST)
            FROM events_clean WHERE event_time IS NOT NULL AND order_id IN (SELECT order_id FROM orders_clean)""",
        "ships": "SELECT order_id, min(place) AS place, min(stamp) AS stamp FROM steps WHERE step = 'ship' GROUP BY order_id",
        "typical": """SELECT step, quantile_disc(epoch_us(h.stamp) - epoch_us(s.stamp), 0.5) AS wait
            FROM steps s JOIN ships h ON h.order_id = s.order_id AND s.place < h.place GROUP BY step""",
        "last_steps": "SELECT * FROM steps s WHERE NOT EXISTS (SELECT 1 FROM steps n WHERE n.order_id = s.order_id AND n.place > s.place)",
        "due": """SELECT o.order_id, o.promised_ship_date, l.step AS last_step,
              CASE WHEN t.wait IS NOT NULL AND l.stamp IS NOT NULL THEN greatest(l.stamp + to_microseconds(t.wait), TIMESTAMP '2024-07-01') END AS expected_ship_time
            FROM orders_clean o JOIN last_steps l ON l.order_id IS NOT DISTINCT FROM o.order_id LEFT JOIN typical t ON t.step = l.step
            WHERE NOT EXISTS (SELECT 1 FROM ships h WHERE h.order_id = o.order_id)""",
    },
    "SELECT *, expected_ship_time > CAST(promised_ship_date AS TIMESTAMP) AS expected_late FROM due",
)
