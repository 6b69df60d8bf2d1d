"""Role views: masked customer data and hub-restricted employee data.

Restriction happens before aggregation, so a role's KPI only ever counts
the employees it may see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderline.operators import governance, metrics
from orderline.plans import silver
from orderline.plans.calendar import FIRST_AS_OF
from orderline.sources.tables import read_table


def masked_customers(spark: SparkSession, source_dir: str, role: str = "HUB_LEAD") -> DataFrame:
    """Clean customers as ``role`` reads them: email shown to the administrator only."""
    return governance.mask_email(silver.clean_customers(spark, source_dir), role)


def masked_customer_dimension(spark: SparkSession, source_dir: str, role: str = "HUB_LEAD", as_of: dt.date = FIRST_AS_OF) -> DataFrame:
    """The seeded customer dimension as ``role`` reads it."""
    from orderline.plans.dimensions import customer_dimension_seed

    return governance.mask_email(customer_dimension_seed(spark, source_dir, as_of), role)


def hub_restricted_employees(spark: SparkSession, source_dir: str, role: str = "REGION_NORTH") -> DataFrame:
    """Clean employees in the hubs mapped to ``role``."""
    return governance.restrict_to_hubs(
        silver.clean_employees(spark, source_dir), read_table(spark, source_dir, "employee_role_map"), role
    )


def employee_productivity_for_role(spark: SparkSession, source_dir: str, role: str = "REGION_NORTH") -> DataFrame:
    """Employee productivity over the employees ``role`` may see."""
    return metrics.employee_productivity(hub_restricted_employees(spark, source_dir, role), silver.clean_events(spark, source_dir))


def throughput_for_role(spark: SparkSession, source_dir: str, role: str = "REGION_NORTH") -> DataFrame:
    """Hourly hub throughput over the employees ``role`` may see."""
    return metrics.throughput_rate(silver.clean_events(spark, source_dir), hub_restricted_employees(spark, source_dir, role))
