"""DuckDB reference queries of the role views (see ``sql_text``)."""

from orderline.plans.reports_sql import productivity_sql
from orderline.plans.sql_text import clean_ctes, with_ctes

MASKED_CUSTOMERS_SQL = with_ctes(
    clean_ctes(),
    "SELECT customer_id, customer_name, 'masked@email.com' AS email, phone, city, state, segment, registration_date FROM customers_clean",
)


def _restricted(role: str) -> dict[str, str]:
    ctes = clean_ctes()
    ctes["employees_visible"] = (
        "SELECT * FROM employees_clean m WHERE EXISTS (SELECT 1 FROM employee_role_map r "
        f"WHERE r.role_name = '{role}' AND r.hub_id = m.hub_id)"
    )
    return ctes


HUB_RESTRICTED_EMPLOYEES_SQL = with_ctes(_restricted("REGION_NORTH"), "SELECT * FROM employees_visible")
EMPLOYEE_PRODUCTIVITY_FOR_ROLE_SQL = with_ctes(_restricted("REGION_NORTH"), productivity_sql("employees_visible"))
THROUGHPUT_FOR_ROLE_SQL = with_ctes(
    _restricted("REGION_NORTH"),
    """SELECT m.hub_id, date_trunc('hour', e.event_time) AS event_hour, CAST(count(*) AS BIGINT) AS events_per_hour
       FROM events_clean e JOIN employees_visible m ON m.employee_id = e.employee_id GROUP BY ALL""",
)
