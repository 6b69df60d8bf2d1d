"""Table sinks: versioned replacement and idempotent appends.

Parquet has no transactions, so tables are folders of versions:

* ``replace_table`` writes a new version folder; readers take the newest
  version whose commit marker exists, so nobody sees a half-written table
  and the previous version stays readable while the next is written.
* ``append_rows`` writes one folder per run id.  Rewriting the same run id
  (a restart or a replayed stream batch) replaces that run's rows instead of
  adding them again; another run id appends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderline.functions.expressions import wall_clock

_COMMITTED = "_SUCCESS"
# smaller files than with Spark's defaults: the second page format stores numbers by their differences
_PACKED = {"compression": "zstd", "parquet.writer.version": "v2"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of a replaced table whose write completed."""
    versions = []
    for name in _children(spark, table_dir):
        if name.startswith("v=") and name[2:].isdigit() and _exists(spark, f"{table_dir}/{name}/{_COMMITTED}"):
            versions.append(int(name[2:]))
    return sorted(versions)


def replace_table(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version of the table at ``table_dir``; returns the version."""
    spark = df.sparkSession
    existing = [int(n[2:]) for n in _children(spark, table_dir) if n.startswith("v=") and n[2:].isdigit()]
    version = max(existing, default=0) + 1
    df.write.mode("error").options(**_PACKED).parquet(f"{table_dir}/v={version}")
    return version


def read_version(spark: SparkSession, table_dir: str, version: int, schema: T.StructType | None = None) -> DataFrame:
    """One version of a replaced table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir}/v={version}")


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a replaced table."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_version(spark, table_dir, versions[-1], schema)


def append_rows(df: DataFrame, log_dir: str, run_id: str, now: dt.datetime | None = None, stamp: str | None = None) -> None:
    """Append ``df`` to the log at ``log_dir`` as the rows of run ``run_id``.

    With ``stamp`` and ``now`` the column ``stamp`` is filled with ``now``
    where it is NULL (the default creation time of log rows).
    """
    if stamp is not None and now is not None:
        df = df.withColumn(stamp, F.coalesce(F.col(stamp), wall_clock(now)))
    df.write.mode("overwrite").options(**_PACKED).parquet(f"{log_dir}/run={run_id}")


def committed_runs(spark: SparkSession, log_dir: str) -> list[str]:
    """Ids of the runs of a log whose write completed."""
    return sorted(n[4:] for n in _children(spark, log_dir) if n.startswith("run=") and _exists(spark, f"{log_dir}/{n}/{_COMMITTED}"))


def last_run(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """The committed run of a log whose id sorts last; empty for an absent log."""
    runs = committed_runs(spark, log_dir)
    return spark.read.schema(schema).parquet(f"{log_dir}/run={runs[-1]}") if runs else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType, without: str | Iterable[str] = ()) -> DataFrame:
    """Every committed run of a log but the one or those named by ``without``; an absent log reads as empty."""
    left_out = {without} if isinstance(without, str) else set(without)
    runs = [run for run in committed_runs(spark, log_dir) if run not in left_out]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{log_dir}/run={run}" for run in runs])
