"""Folder layout of one warehouse: bronze, silver, logs, dimensions, change tables.

Every table lives under ``root``.  Silver tables and dimensions are replaced
by writing a new version; logs and change tables are appended per run id;
bronze tables are appended per stream batch, or replaced by a full delivery.
``sources`` notes which bronze loads a silver version was built from.
Stream progress lives under ``_streams``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderline.sources.bronze import read_bronze, run_bronze_load, single_file_glob
from orderline.sources.schemas import INPUT_TABLES
from orderline.sources.sinks import append_rows, committed_runs, committed_versions, read_current, read_log, replace_table
from orderline.sources.tables import table_path


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    after_write: Callable[[], None] | None = None  # set where published views must follow the tables

    def _written(self) -> None:
        if self.after_write:
            self.after_write()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # bronze
    def load_bronze(self, source_dir: str, names, fmt: str = "parquet", files: Mapping[str, str] | None = None, **options) -> None:
        """Load each named raw file of ``source_dir`` into bronze, once; ``files`` gives the names of files called otherwise."""
        sources = {n: single_file_glob(f"{source_dir.rstrip('/')}/{files[n]}" if files else table_path(source_dir, n, fmt)) for n in names}
        run_bronze_load(self.spark, sources, f"{self.root}/bronze", f"{self.root}/_streams/bronze", fmt, INPUT_TABLES, **options)

    def bronze(self, name: str) -> DataFrame:
        """A bronze table: its newest full delivery where it was replaced by one, else all that was loaded."""
        if committed_versions(self.spark, self.path("bronze", name)):
            return self.current("bronze", name, INPUT_TABLES[name])
        return read_bronze(self.spark, f"{self.root}/bronze", name, INPUT_TABLES)

    def bronze_loads(self, name: str) -> list[str]:
        return committed_runs(self.spark, self.path("bronze", name))

    def note_sources(self, table: str, loads: list[str]) -> None:
        """Remember that the newest version of a silver table holds these bronze loads."""
        append_rows(self.spark.createDataFrame([(load,) for load in loads], "load string"), self.path("sources", table), f"v{self.version('silver', table)}")

    def bronze_since(self, name: str, table: str, version: int) -> DataFrame | None:
        """The bronze rows that a version of a silver table has not seen; None where that is not known."""
        if committed_versions(self.spark, self.path("bronze", name)) or f"v{version}" not in committed_runs(self.spark, self.path("sources", table)):
            return None
        seen = self.spark.read.schema("load string").parquet(f"{self.path('sources', table)}/run=v{version}")
        return read_log(self.spark, self.path("bronze", name), INPUT_TABLES[name], without=[r.load for r in seen.collect()])  # one row per load

    # replaced tables (silver, dimensions)
    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        replace_table(df, self.path(layer, name))
        self._written()
        return self.current(layer, name)

    def replace_all(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables; their write jobs run concurrently.

        Concurrent jobs share the executors, so small tables no longer wait
        for each other's single-task stages.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.replace, layer, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def current(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_current(self.spark, self.path(layer, name), schema)

    def version(self, layer: str, name: str) -> int:
        """Number of the newest version of a replaced table; 0 before the first."""
        return max(committed_versions(self.spark, self.path(layer, name)), default=0)

    # appended tables (logs, change tables)
    def append(self, layer: str, name: str, df: DataFrame, run_id: str) -> DataFrame:
        append_rows(df, self.path(layer, name), run_id)
        self._written()
        return self.spark.read.schema(df.schema).parquet(f"{self.path(layer, name)}/run={run_id}")

    def log(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        return read_log(self.spark, self.path(layer, name), schema)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "records") -> DataFrame:
    """One row per table with its row count, as a single lazy plan."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, records_loaded, filled, distinct_values)`` of every column: rows, non-NULL values and different ones.

    Each row gives one value per column; equal values are added up before
    they are shuffled.
    """
    names, parts = [(t, c) for t, df in tables.items() for c in df.columns], []
    for table, df in tables.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        counted = df.select(F.explode(values).alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
        there = F.col("value").isNotNull()
        totals = counted.groupBy("column_name").agg(F.sum("n").alias("records"), F.sum(F.when(there, F.col("n"))).alias("filled"), F.count_if(there).alias("different"))
        parts.append(totals.select(F.lit(table).alias("table_name"), "*"))
    found = reduce(DataFrame.union, parts)
    listed = found.sparkSession.createDataFrame(names, "table_name string, column_name string")  # columns of an empty table have no values
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return listed.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", zero(F.col("records")).alias("records_loaded"), zero(F.col("filled")).alias("filled"), zero(F.col("different")).alias("distinct_values"))
