"""DuckDB reference queries of the continuous jobs: once every file has
arrived, each stream equals its batch job."""

from orderline.plans import dimensions_sql, quality_sql, reports_sql, silver_sql
from orderline.plans.loads_sql import BRONZE_LOAD_SQL

BRONZE_INCREMENTAL_LOAD_SQL = BRONZE_LOAD_SQL
CLEAN_EVENTS_STREAM_SQL = silver_sql.CLEAN_EVENTS_SQL
THROUGHPUT_STREAM_SQL = reports_sql.KPI_THROUGHPUT_RATE_SQL
ANOMALY_STREAM_SQL = quality_sql.ANOMALY_DETECTION_SQL
CUSTOMER_DIMENSION_STREAM_SQL = dimensions_sql.CUSTOMER_DIMENSION_STREAM_SQL
