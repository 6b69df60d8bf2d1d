"""Master files delivered as CSV load into bronze with their declared types."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderline.plans import loads
from orderline.plans.warehouse import Warehouse
from orderline.sources.schemas import MASTER_FILES, RAW_TABLES
from orderline.sources.tables import read_csv, write_csv
from tests import golden
from tests.arrivals import scratch

TEXTS = {
    "raw_customers": golden.CUSTOMERS,
    "raw_employees": golden.EMPLOYEES,
    "raw_orders": golden.ORDERS,
    "raw_inventory": golden.INVENTORY,
    "raw_events": golden.EVENTS,
}
FRAMES = {
    "raw_customers": "customers",
    "raw_employees": "employees",
    "raw_orders": "orders",
    "raw_inventory": "inventory",
    "raw_events": "events",
}


def _staged(texts) -> str:
    folder = scratch()
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_csv_master_files_load_typed(spark):
    folder = _staged(TEXTS)
    wh = Warehouse(spark, scratch())
    wh.load_bronze(folder, tuple(RAW_TABLES), fmt="csv")
    expected = golden.tables(spark)
    for name in RAW_TABLES:
        assert _rows(wh.bronze(name)) == _rows(expected[FRAMES[name]]), name
    wh.load_bronze(folder, tuple(RAW_TABLES), fmt="csv")  # a rerun loads nothing again
    assert wh.bronze("raw_events").count() == expected["events"].count()


def test_csv_reader_keeps_quoted_commas(spark):
    folder = _staged({"raw_customers": golden.CUSTOMERS})
    names = {r.customer_name for r in read_csv(spark, os.path.join(folder, "raw_customers.csv"), RAW_TABLES["raw_customers"]).collect()}
    assert "Bo, Ltd" in names


def test_csv_with_a_renamed_column_fails(spark):
    folder = _staged({"raw_orders": golden.ORDERS.replace("item_count", "items", 1)})
    with pytest.raises(Exception, match="item"):
        Warehouse(spark, scratch()).load_bronze(folder, ("raw_orders",), fmt="csv")


def test_odd_values_survive_master_files(spark):
    """Made-up customers whose texts hold everything that CSV treats specially."""
    odd = [None, "", " ", " padded ", "a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "\\", "two\nlines", "\r\n", "old\rmac", "\ttab", "é𝄞\u2028", "null", "NULL", "#no comment"]
    rows = [(i, text, text, i, None, "", text, text) for i, text in enumerate(odd)]
    rows += [rows[3]] * 2 + [(None,) * 8]
    landing, wh = scratch(), Warehouse(spark, scratch())
    expected = golden.tables(spark)
    tables = {name: expected[frame] for name, frame in FRAMES.items()} | {"raw_customers": spark.createDataFrame(rows, RAW_TABLES["raw_customers"]).repartition(3)}
    tables["raw_events"] = tables["raw_events"].withColumn("event_time", F.expr("event_time + interval 7 microseconds"))
    for name, file in MASTER_FILES.items():
        write_csv(tables[name], f"{landing}/{file}")
    profile = loads.master_file_load(spark, landing, wh.root)
    for name, table in tables.items():
        assert _rows(wh.bronze(name)) == _rows(table), name
    found = {r.column_name: (r.records_loaded, r.filled, r.distinct_values) for r in profile.where("table_name = 'raw_customers'").collect()}
    assert found["customer_name"] == (len(rows), len(rows) - 2, len(odd) - 1) and found["city"] == (len(rows), 0, 0)
    loads.master_file_load(spark, landing, wh.root)
    assert wh.bronze("raw_customers").count() == len(rows)


def test_large_tables_become_several_files(spark):
    """One task reads a whole file, so a file stays small whatever one task writes."""
    folder = f"{scratch()}/events_master.csv"
    orders = golden.tables(spark)["orders"].coalesce(1)
    write_csv(orders, folder, file_rows=3)
    found = read_csv(spark, folder, RAW_TABLES["raw_orders"])
    assert _rows(found) == _rows(orders)
    assert max(r["count"] for r in found.groupBy(F.input_file_name()).count().collect()) == 3


def test_value_of_another_type_fails_the_load(spark):
    folder = _staged({"raw_orders": golden.ORDERS.replace("\n", "\nfirst,", 1)})
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        Warehouse(spark, scratch()).load_bronze(folder, ("raw_orders",), fmt="csv")
