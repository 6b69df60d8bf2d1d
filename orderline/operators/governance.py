"""Role-dependent views of tables: email masking and hub restriction.

These transforms give a role its view of a table; they are applied when a
table is read, before any aggregation, so stored tables keep true values.
They shape data for dashboards and do not replace file access control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMIN_ROLE = "ACCOUNTADMIN"
MASKED_EMAIL = "masked@email.com"


def mask_email(df: DataFrame, role: str, column: str = "email") -> DataFrame:
    """Show ``column`` only to the administrator role; everyone else sees a fixed mask.

    The mask also replaces NULL values, and the row count never depends on
    the role.
    """
    shown = F.col(column) if role == ADMIN_ROLE else F.lit(MASKED_EMAIL)
    return df.withColumn(column, shown)


def restrict_to_hubs(employees: DataFrame, role_map: DataFrame, role: str) -> DataFrame:
    """Employees in hubs mapped to ``role`` (exact, case-sensitive role names).

    No role bypasses the map, the administrator included; NULL hubs never
    match and a repeated map row does not repeat an employee.
    """
    hubs = role_map.filter(F.col("role_name") == F.lit(role)).select("hub_id")
    return employees.join(hubs, "hub_id", "left_semi").select(*employees.columns)
