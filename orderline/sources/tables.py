"""Typed readers for the input tables and the staged-file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderline.sources.schemas import INPUT_TABLES

# Options of the master CSV files: one header line, which must name the declared
# columns; optional double quotes with doubled quotes inside, around line breaks
# too; day-first dates; NULL as an empty field and empty text as "".  A bad row
# fails the load.  As lines may break inside quotes, one task reads a whole file:
# deliver large tables in several files.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "dd-MM-yyyy",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_FILE_ROWS = 500_000  # per file that is written, so that the task reading it stays small
CSV_OPTIONS = {**CSV_FORMAT, "multiLine": "true", "emptyValue": "", "nullValue": None, "mode": "FAILFAST", "enforceSchema": "false"}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str | None) -> DataFrame:
    """Typed CSV scan with the master-file options; the header must match ``schema``."""
    opts = dict(CSV_OPTIONS)
    opts.update(options)
    return spark.read.options(**opts).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write ``df`` as CSV files of at most ``file_rows`` rows that ``read_csv`` reads back unchanged."""
    df.write.options(**CSV_FORMAT, emptyValue='""', maxRecordsPerFile=file_rows).csv(path)


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read input table ``name`` from ``source_dir`` with its declared schema.

    The declared schema is passed to the reader, so only the columns a job
    selects are decoded and filters reach the scan.
    """
    schema = schema or INPUT_TABLES[name]
    path = table_path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def check_declared_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when a file's columns or types differ from the declaration."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise ValueError(f"{what}: columns {got} differ from the declared {want}")


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Files waiting in a staging directory and the folders in it: path, size and modification time.

    Reads only file metadata (the binary content column is pruned).
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(directory)
        .select(
            F.col("path"),
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )
