"""A clean table's next version follows from the last one and the new rows, as if it were built anew."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderline.operators import changes, cleaning
from orderline.plans import loads
from orderline.plans.calendar import SECOND_NOW
from orderline.plans.warehouse import Warehouse
from orderline.sources.schemas import RAW_EVENTS, RAW_ORDERS
from orderline.sources.workspace import new_run_dir
from tests.conftest import data_dir

# made-up events: (event_id, order_id, employee_id, event_type, day, remarks)
SEEN = [
    (1, 1, 1, "pick", 1, None),  # gets a newer row
    (2, 1, 1, "pick", 5, None),  # gets an older one
    (3, 1, 1, "pick", 1, None),  # repeated
    (4, 1, 1, "pick", 1, None),  # newer row of no known type
    (5, 1, 1, "pick", 1, None), (5, 1, 1, "lost", 4, None),  # hidden by a row that the next one does not beat
    (6, 1, 1, "pick", 1, None), (6, 1, 1, None, 2, None),  # hidden, then shown again
    (7, 1, 1, "pick", None, "x"),  # a tie on the missing time
    (None, 1, 1, "pick", 1, None),
    (8, None, None, "ship", 1, None),
]
ADDED = [
    (1, 1, 1, "pack", 2, None),
    (2, 1, 1, "pack", 2, None),
    (3, 1, 1, "pick", 1, None),
    (4, 1, 1, "lost", 2, None),
    (5, 1, 1, "pack", 3, None),
    (6, 1, 1, "pack", 3, None),
    (7, 1, 1, "pick", None, "a"),
    (None, 2, 1, "qc", 2, None),
    (9, 1, 1, "pick", 1, None), (9, 1, 1, "qc", 2, None),
    (10, 1, 1, "lost", 1, None),
]


def _events(spark, rows):
    stamped = spark.createDataFrame(rows, "event_id long, order_id long, employee_id long, event_type string, day int, remarks string")
    time = F.make_timestamp_ntz(F.lit(2024), F.lit(5), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    return stamped.withColumn("event_time", time).select(*RAW_EVENTS.fieldNames())


def _check(found, before, after, key):
    same = lambda a, b: Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    assert same(found.where("kept").select(*after.columns), after)
    expected = changes.table_changes(before, after, [key])
    assert found.drop("kept").columns == expected.columns
    assert same(found.where("action IS NOT NULL").drop("kept"), expected)


def test_events_follow_from_the_last_version(spark):
    seen, added = _events(spark, SEEN), _events(spark, ADDED)
    before, after = cleaning.events_clean(seen), cleaning.events_clean(seen.union(added))
    failing = seen.where(~F.coalesce(cleaning.passes_event_rules(), F.lit(False)))
    for contenders in (added.union(failing), added.union(seen)):  # rows that were seen do no harm
        _check(changes.newest_changes(before, contenders, "event_id", "event_time", cleaning.passes_event_rules()), before, after, "event_id")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_stores_changes_of_growing_tables_with_their_next_version(spark, folder):
    source, wh = data_dir(folder), Warehouse(spark, new_run_dir(spark, "warehouse"))
    loads.silver_refresh(spark, source, workspace=wh.root).collect()
    wh.load_bronze(source, ("raw_orders_next", "raw_events_next"), into={"raw_orders_next": "raw_orders", "raw_events_next": "raw_events"}, drop=("arrived_at",))
    loads.refresh_silver(wh, SECOND_NOW, "second", {n: 1 for n in loads.GROWING})
    for name, clean in (("orders", cleaning.orders_clean), ("events", cleaning.events_clean)):
        before, after = (spark.read.parquet(f"{wh.path('silver', name + '_clean')}/v={v}") for v in (1, 2))
        rebuilt = clean(wh.bronze(f"raw_{name}"))
        assert after.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(after).isEmpty()
        stored, expected = spark.read.parquet(f"{wh.path('changes', name + '_changes')}/run=second"), changes.table_changes(before, after, [f"{name[:-1]}_id"])
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_table_of_unknown_sources_is_built_anew(spark):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    loads.silver_refresh(spark, data_dir("sf0.001"), workspace=wh.root).collect()
    expected = wh.current("silver", "orders_clean").count()
    wh.replace("silver", "orders_clean", wh.current("silver", "orders_clean").limit(10))
    loads.refresh_silver(wh, SECOND_NOW, "second", {"orders_clean": 2, "events_clean": 1})
    assert wh.current("silver", "orders_clean").count() == expected


def test_newest_failing_orders_are_found_among_failing_rows(spark):
    # made-up orders: (order_id, day of the order, day promised, items)
    rows = [(1, 1, 2, 1), (1, 3, 2, 1), (2, 3, 2, 1), (2, 4, 5, 1), (3, 3, 2, 1), (3, 4, 5, 0), (None, 1, 2, 1), (None, 5, 2, 1), (4, 1, 2, 1), (5, 6, 2, 1), (5, 6, 2, 1)]
    day = lambda c: F.make_date(F.lit(2024), F.lit(5), F.col(c))
    raw = spark.createDataFrame(rows, "order_id long, a int, b int, item_count long").withColumns({"order_date": day("a"), "promised_ship_date": day("b"), "order_value": F.lit(1).cast("decimal(10,2)")})
    raw = raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_ORDERS])
    latest = cleaning.orders_latest(raw)
    expected = latest.where(~F.coalesce(cleaning.passes_order_rules(), F.lit(False)))
    assert sorted(map(str, cleaning.orders_failing(raw, cleaning.orders_clean(raw)).collect())) == sorted(map(str, expected.collect()))
