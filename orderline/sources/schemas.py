"""Declared schemas of the raw files, the logs and the dimensions.

Nothing is inferred from files: every table is read and written with the
types declared here.  Integers are 64-bit, ``order_value`` is the only
fractional column, and text dates stay strings until a job parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "boolean": T.BooleanType(),
}


def schema_of(ddl: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)



RAW_CUSTOMERS = schema_of(
    "customer_id bigint, customer_name string, email string, phone bigint, "
    "city string, state string, segment string, registration_date string"
)
RAW_EMPLOYEES = schema_of(
    "employee_id bigint, name string, role string, shift_start string, "
    "shift_end string, hub_id bigint, join_date string, status string"
)
RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("promised_ship_date", T.DateType()),
        T.StructField("order_value", T.DecimalType(10, 2)),
        T.StructField("item_count", T.LongType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("priority_flag", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
RAW_INVENTORY = schema_of(
    "inventory_id bigint, sku_id bigint, sku_name string, category string, "
    "on_hand_qty bigint, reserved_qty bigint, reorder_level bigint, "
    "last_restock_date date, warehouse_id bigint"
)
RAW_EVENTS = schema_of(
    "event_id bigint, order_id bigint, employee_id bigint, event_type string, "
    "event_time timestamp_ntz, remarks string"
)
# Later deliveries also say when each row reached the warehouse.
ARRIVED_AT = T.StructField("arrived_at", T.TimestampNTZType())
RAW_ORDERS_NEXT = T.StructType([*RAW_ORDERS.fields, ARRIVED_AT])
RAW_EVENTS_NEXT = T.StructType([*RAW_EVENTS.fields, ARRIVED_AT])
EMPLOYEE_ROLE_MAP = schema_of("role_name string, hub_id bigint")

# Change rows captured on the clean customer table, in capture order.
CUSTOMERS_STREAM = T.StructType(
    [T.StructField("change_seq", T.LongType())]
    + list(RAW_CUSTOMERS.fields)
    + [T.StructField("action", T.StringType()), T.StructField("is_update", T.BooleanType())]
)

ANOMALY_LOG = schema_of(
    "id string, anomaly_type string, description string, created_at timestamp_ntz"
)
EXCEPTION_LOG = schema_of(
    "table_name string, record_id string, error_type string, "
    "error_message string, created_at timestamp_ntz"
)
DATA_LINEAGE = schema_of("table_name string, load_time timestamp_ntz, records_loaded bigint")

DIM_CUSTOMERS = schema_of(
    "customer_sk bigint, customer_id bigint, customer_name string, email string, "
    "phone bigint, segment string, city string, state string, start_date date, "
    "end_date date, current_flag string"
)
DIM_EMPLOYEES = schema_of(
    "employee_sk bigint, employee_id bigint, name string, role string, "
    "shift_start timestamp_ntz, shift_end timestamp_ntz, hub_id bigint, "
    "start_date date, end_date date, current_flag string"
)

# The five master files, keyed by bronze table name.
RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_employees": RAW_EMPLOYEES,
    "raw_orders": RAW_ORDERS,
    "raw_inventory": RAW_INVENTORY,
    "raw_events": RAW_EVENTS,
}

# The master files as they are delivered in CSV form.
MASTER_FILES = {name: f"{name.removeprefix('raw_')}_master.csv" for name in RAW_TABLES}

# Every input the jobs read, with its declared schema.
INPUT_TABLES = {
    **RAW_TABLES,
    "raw_customers_reload": RAW_CUSTOMERS,
    "raw_employees_reload": RAW_EMPLOYEES,
    "raw_orders_next": RAW_ORDERS_NEXT,
    "raw_events_next": RAW_EVENTS_NEXT,
    "customers_stream": CUSTOMERS_STREAM,
    "employee_role_map": EMPLOYEE_ROLE_MAP,
}

# Business key of each master file, as deduplication uses it.
RAW_KEYS = {
    "raw_customers": ["customer_id"],
    "raw_employees": ["employee_id"],
    "raw_orders": ["order_id"],
    "raw_inventory": ["warehouse_id", "sku_id"],
    "raw_events": ["event_id"],
}
