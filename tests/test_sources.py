"""Source helpers: staged-file listing, single-file globs, declared-schema checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from orderline.plans import loads
from orderline.sources.bronze import single_file_glob
from orderline.sources.schemas import RAW_TABLES, schema_of
from orderline.sources.sinks import append_rows, replace_table
from orderline.sources.tables import check_declared_schema
from tests.arrivals import scratch
from tests.conftest import data_dir


def test_raw_file_listing_names_the_five_master_files(spark):
    rows = loads.raw_file_listing(spark, data_dir("sf0.001")).collect()
    assert sorted(r.file_name for r in rows) == sorted(f"{n}.parquet" for n in RAW_TABLES)
    assert all(r.size_bytes > 0 and r.modified_at is not None for r in rows)


def test_single_file_glob_matches_only_that_name():
    assert single_file_glob("/data/in/raw_orders.parquet") == "/data/in/raw_orders.parque[t]"
    assert single_file_glob("/data/in/raw_orders.parquet/") == "/data/in/raw_orders.parque[t]"


def test_declared_schema_check():
    declared = schema_of("order_id bigint, status string")
    check_declared_schema(schema_of("order_id bigint, status string"), declared, "same")
    with pytest.raises(ValueError, match="differ"):
        check_declared_schema(T.StructType([T.StructField("order_id", T.IntegerType()), T.StructField("status", T.StringType())]), declared, "int id")
    with pytest.raises(ValueError, match="differ"):
        check_declared_schema(schema_of("status string, order_id bigint"), declared, "reordered")


def test_replaced_and_appended_tables_are_packed(spark):
    folder = scratch()
    replace_table(spark.range(9), f"{folder}/replaced")
    append_rows(spark.range(9), f"{folder}/log", "first")
    for table in ("replaced/v=1", "log/run=first"):
        assert any(name.endswith(".zstd.parquet") for name in os.listdir(f"{folder}/{table}"))


def test_numbers_are_stored_by_their_differences(spark):
    folder = scratch()
    replace_table(spark.range(100_000).coalesce(1), f"{folder}/replaced")
    part = next(n for n in os.listdir(f"{folder}/replaced/v=1") if n.endswith(".parquet"))
    assert os.path.getsize(f"{folder}/replaced/v=1/{part}") < 20_000  # 8 bytes each else, before compression
    assert spark.read.parquet(f"{folder}/replaced/v=1").agg({"id": "sum"}).first()[0] == 4_999_950_000
