"""Order-fulfilment analytics on Spark.

Raw master files (customers, employees, orders, inventory, warehouse scan
events) are loaded into bronze tables, cleaned and validated into silver
tables, checked for anomalies and exceptions, kept as type-2 dimensions and
reported on through KPI and analytical views.  Every step is a DataFrame
transformation, so Catalyst plans it and the work is spread over the cluster.

Subpackages:

* ``sources``   -- declared schemas, table readers, bronze loads, sinks, views
* ``functions`` -- reusable column expressions (ordering, rounding, parsing)
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, checks,
  access policies, slowly changing dimensions, change capture)
* ``plans``     -- the jobs: each reads the tables of a source directory and
  returns the DataFrame a report or a load produces
* ``streaming`` -- Structured Streaming versions of the continuous jobs
"""

from orderline.session import build_session

__all__ = ["build_session"]
