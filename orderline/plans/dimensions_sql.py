"""DuckDB reference queries of the dimension jobs (see ``sql_text``)."""

from orderline.plans.sql_text import (
    CUSTOMER_COLUMNS,
    EMPLOYEE_COLUMNS,
    clean_ctes,
    latest,
    shift,
    with_ctes,
)

_CUSTOMER_VALUES = "customer_id, customer_name, email, phone, segment, city, state"
_DIM_CUSTOMER = f"customer_sk, {_CUSTOMER_VALUES}, start_date, end_date, current_flag"
_EMPLOYEE_VALUES = "employee_id, name, role, shift_start, shift_end, hub_id"
_DIM_EMPLOYEE = f"employee_sk, {_EMPLOYEE_VALUES}, start_date, end_date, current_flag"


def customer_ctes() -> dict[str, str]:
    ctes = clean_ctes()
    ctes["seed"] = f"""SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS BIGINT) AS customer_sk, {_CUSTOMER_VALUES},
        DATE '2024-07-01' AS start_date, CAST(NULL AS DATE) AS end_date, 'Y' AS current_flag FROM customers_clean"""
    ctes["reload_clean"] = latest("raw_customers_reload", CUSTOMER_COLUMNS, ["customer_id"], "registration_date")
    ctes["changes"] = latest(
        "(SELECT * FROM customers_stream WHERE action IN ('INSERT', 'UPDATE'))",
        ["change_seq"] + CUSTOMER_COLUMNS + ["action", "is_update"],
        ["customer_id"],
        "change_seq",
        nulls_newest=False,
    )
    return ctes


def employee_ctes() -> dict[str, str]:
    ctes = clean_ctes()
    parsed = f"employee_id, name, role, {shift('shift_start')} AS shift_start, {shift('shift_end')} AS shift_end, hub_id"
    ctes["seed"] = f"""SELECT CAST(row_number() OVER (ORDER BY employee_id ASC NULLS LAST) AS BIGINT) AS employee_sk, {parsed},
        DATE '2024-07-01' AS start_date, CAST(NULL AS DATE) AS end_date, 'Y' AS current_flag FROM employees_clean"""
    reload = latest("raw_employees_reload", EMPLOYEE_COLUMNS, ["employee_id"], "join_date")
    ctes["reload_clean"] = f"SELECT {parsed} FROM ({reload})"
    return ctes


def _merge(key: str, sk: str, values: str, dim_cols: str, changed: str, reopen: bool) -> str:
    """Merge of ``src`` into ``seed`` (all seed rows are current)."""
    successor = f"OR (s.{key} IN (SELECT {key} FROM expired))" if reopen else ""
    return f""",
expired AS (SELECT d.{key} FROM seed d JOIN src s ON s.{key} = d.{key} WHERE {changed}),
kept AS (SELECT {sk}, {values}, start_date,
           CASE WHEN {key} IN (SELECT {key} FROM expired) THEN DATE '2024-07-02' ELSE end_date END AS end_date,
           CASE WHEN {key} IN (SELECT {key} FROM expired) THEN 'N' ELSE current_flag END AS current_flag
         FROM seed),
adds AS (SELECT s.* FROM src s WHERE s.{key} IS NULL OR s.{key} NOT IN (SELECT {key} FROM seed WHERE {key} IS NOT NULL) {successor}),
keyed AS (SELECT CAST((SELECT coalesce(max({sk}), 0) FROM seed) + row_number() OVER (ORDER BY {key} ASC NULLS LAST) AS BIGINT) AS {sk},
            {values}, DATE '2024-07-02' AS start_date, CAST(NULL AS DATE) AS end_date, 'Y' AS current_flag FROM adds)
SELECT {dim_cols} FROM kept UNION ALL SELECT {dim_cols} FROM keyed"""


def _plain(cols: list[str]) -> str:
    return " OR ".join(f"coalesce(d.{c} <> s.{c}, false)" for c in cols)


def _blank(cols: list[str], numeric: set[str]) -> str:
    parts = []
    for c in cols:
        blank = "0" if c in numeric else "''"
        parts.append(f"coalesce(d.{c}, {blank}) <> coalesce(s.{c}, {blank})")
    return " OR ".join(parts)


CUSTOMER_DIMENSION_SEED_SQL = with_ctes(customer_ctes(), "SELECT * FROM seed")
EMPLOYEE_DIMENSION_SEED_SQL = with_ctes(employee_ctes(), "SELECT * FROM seed")

_SNAPSHOT = ["segment", "city", "state", "email", "phone"]
_CHANGE = ["customer_name", "email", "phone", "segment", "city", "state"]
_EMPLOYEE = ["role", "shift_start", "shift_end", "hub_id"]


def _build(ctes: dict[str, str], src: str, values: str, key: str, sk: str, dim_cols: str, changed: str, reopen: bool) -> str:
    ctes = dict(ctes)
    ctes["src"] = f"SELECT {values} FROM {src}"
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return "WITH " + body + _merge(key, sk, values, dim_cols, changed, reopen)


CUSTOMER_DIMENSION_MERGE_SQL = _build(
    customer_ctes(), "reload_clean", _CUSTOMER_VALUES, "customer_id", "customer_sk", _DIM_CUSTOMER, _plain(_SNAPSHOT), False
)
CUSTOMER_DIMENSION_MERGE_REOPEN_SQL = _build(
    customer_ctes(), "reload_clean", _CUSTOMER_VALUES, "customer_id", "customer_sk", _DIM_CUSTOMER, _plain(_SNAPSHOT), True
)
CUSTOMER_SEGMENT_MERGE_SQL = _build(
    customer_ctes(), "reload_clean", _CUSTOMER_VALUES, "customer_id", "customer_sk", _DIM_CUSTOMER, _plain(["segment"]), False
)
CUSTOMER_CHANGE_MERGE_SQL = _build(
    customer_ctes(), "changes", _CUSTOMER_VALUES, "customer_id", "customer_sk", _DIM_CUSTOMER, _blank(_CHANGE, {"phone"}), False
)
CUSTOMER_CHANGE_REOPEN_SQL = _build(
    customer_ctes(), "changes", _CUSTOMER_VALUES, "customer_id", "customer_sk", _DIM_CUSTOMER, _blank(_CHANGE, {"phone"}), True
)
EMPLOYEE_DIMENSION_MERGE_SQL = _build(
    employee_ctes(), "reload_clean", _EMPLOYEE_VALUES, "employee_id", "employee_sk", _DIM_EMPLOYEE, _plain(_EMPLOYEE), False
)
EMPLOYEE_DIMENSION_MERGE_REOPEN_SQL = _build(
    employee_ctes(), "reload_clean", _EMPLOYEE_VALUES, "employee_id", "employee_sk", _DIM_EMPLOYEE, _plain(_EMPLOYEE), True
)
MASKED_CUSTOMER_DIMENSION_SQL = with_ctes(
    customer_ctes(),
    "SELECT customer_sk, customer_id, customer_name, 'masked@email.com' AS email, phone, segment, city, state, start_date, end_date, current_flag FROM seed",
)


def changes(before: str, after: str, key: str, columns: list[str]) -> str:
    """Change rows between two tables, named or in brackets."""
    cols = ", ".join(columns)
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in columns)
    b_cols = ", ".join(f"b.{c}" for c in columns)
    a_cols = ", ".join(f"a.{c}" for c in columns)
    return f"""SELECT {b_cols}, 'DELETE' AS action, a.{key} IS NOT NULL OR a.present IS NOT NULL AS is_update
         FROM (SELECT *, true AS present FROM {before}) b LEFT JOIN (SELECT *, true AS present FROM {after}) a
           ON a.{key} IS NOT DISTINCT FROM b.{key} WHERE a.present IS NULL OR NOT ({same})
       UNION ALL
       SELECT {a_cols}, 'INSERT', b.present IS NOT NULL
         FROM (SELECT *, true AS present FROM {after}) a LEFT JOIN (SELECT *, true AS present FROM {before}) b
           ON b.{key} IS NOT DISTINCT FROM a.{key} WHERE b.present IS NULL OR NOT ({same})"""


CUSTOMER_TABLE_CHANGES_SQL = with_ctes(
    customer_ctes(), changes("customers_clean", "reload_clean", "customer_id", CUSTOMER_COLUMNS)
)
EMPLOYEE_TABLE_CHANGES_SQL = with_ctes(
    {
        **clean_ctes(),
        "reload_clean": latest("raw_employees_reload", EMPLOYEE_COLUMNS, ["employee_id"], "join_date"),
    },
    changes("employees_clean", "reload_clean", "employee_id", EMPLOYEE_COLUMNS),
)

# The current versions after the change stream, as one batch applies it.
CUSTOMER_DIMENSION_STREAM_SQL = (
    "SELECT customer_id, customer_name, email, phone, segment, city, state, current_flag FROM ("
    + CUSTOMER_CHANGE_REOPEN_SQL
    + ") WHERE current_flag = 'Y' AND customer_id IS NOT NULL"
)

# Each change against all versions before it: it counts if the values before it differ.
CUSTOMER_HISTORY_REBUILD_SQL = with_ctes(
    {
        **clean_ctes(),
        "versions": f"""SELECT NULL::BIGINT AS from_seq, {_CUSTOMER_VALUES} FROM customers_clean WHERE customer_id IS NOT NULL
            UNION SELECT change_seq, {_CUSTOMER_VALUES} FROM customers_stream WHERE action IN ('INSERT', 'UPDATE') AND customer_id IS NOT NULL""",
        "kept": """SELECT * FROM versions v WHERE (coalesce(customer_name, ''), coalesce(email, ''), coalesce(phone, 0), coalesce(segment, ''), coalesce(city, ''), coalesce(state, ''))
            IS DISTINCT FROM (SELECT max_by((coalesce(b.customer_name, ''), coalesce(b.email, ''), coalesce(b.phone, 0), coalesce(b.segment, ''), coalesce(b.city, ''), coalesce(b.state, '')), coalesce(b.from_seq, -1))
              FROM versions b WHERE b.customer_id = v.customer_id AND coalesce(b.from_seq, -1) < coalesce(v.from_seq, -1))""",
    },
    """SELECT customer_id, from_seq, (SELECT min(n.from_seq) FROM kept n WHERE n.customer_id = k.customer_id AND n.from_seq > coalesce(k.from_seq, -1)) AS to_seq,
         customer_name, email, phone, segment, city, state FROM kept k""",
)
