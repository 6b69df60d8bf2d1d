"""Bronze loads: raw files into bronze tables, each file exactly once.

Each master file set is read as a file stream with its declared schema.  The
stream's checkpoint records which files were consumed, so a rerun or a
restart after a stop loads only files not yet loaded.  Each micro-batch is
first checked against the declaration -- every new file's own columns and
types must equal it -- and then written to a folder named by the batch id,
so a replayed batch rewrites its own rows instead of adding copies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderline.sources.schemas import RAW_TABLES
from orderline.sources.sinks import append_rows, read_log
from orderline.sources.tables import CSV_OPTIONS, check_declared_schema


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file (a stream source needs a directory or a glob)."""
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


def check_files(spark: SparkSession, files: list[str], declared: T.StructType, fmt: str) -> None:
    """Fail when any file's own columns or types differ."""
    for f in files:
        check_declared_schema(spark.read.format(fmt).load(f).schema, declared, f)


def _batch_writer(spark: SparkSession, declared: T.StructType, table_dir: str, fmt: str, label: str, drop: tuple[str, ...]):
    def write(batch: DataFrame, batch_id: int) -> None:
        if fmt != "csv":  # the CSV reader compares each header with the declaration itself
            check_files(spark, [unquote(r[0]) for r in batch.select(F.input_file_name()).distinct().collect()], declared, fmt)
        append_rows(batch.drop(*drop), table_dir, f"{label}-{batch_id:09d}")

    return write


def load_bronze(
    spark: SparkSession,
    sources: Mapping[str, str],
    bronze_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    schemas: Mapping[str, T.StructType] = RAW_TABLES,
    trigger: dict | None = None,
    into: Mapping[str, str] | None = None,
    drop: tuple[str, ...] = (),
) -> dict[str, object]:
    """Start one file stream per bronze table; returns the started queries.

    ``sources`` maps a bronze table name to a directory or glob of its
    files.  With the default ``availableNow`` trigger every stream consumes
    the files present now and stops; pass e.g. ``{"processingTime":
    "10 minutes"}`` to keep consuming as files arrive.
    """
    trigger = trigger or {"availableNow": True}
    started = {}
    for name, path in sources.items():
        declared, table = schemas[name], (into or {}).get(name, name)
        reader = spark.readStream.schema(declared).format(fmt)
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS)
        query = (
            reader.load(path)
            .writeStream.foreachBatch(_batch_writer(spark, declared, f"{bronze_dir}/{table}", fmt, "batch" if table == name else name, drop))
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .queryName(f"bronze_{name}_{uuid.uuid4().hex[:8]}")
            .trigger(**trigger)
            .start()
        )
        started[name] = query
    return started


def run_bronze_load(
    spark: SparkSession,
    sources: Mapping[str, str],
    bronze_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    schemas: Mapping[str, T.StructType] = RAW_TABLES,
    **options,
) -> None:
    """Load every file not yet loaded and wait until all streams have finished."""
    for query in load_bronze(spark, sources, bronze_dir, checkpoint_dir, fmt, schemas, **options).values():
        query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str, name: str, schemas: Mapping[str, T.StructType] = RAW_TABLES) -> DataFrame:
    """A bronze table: the rows of every committed load batch."""
    return read_log(spark, f"{bronze_dir}/{name}", schemas[name])
