"""Change rows of orders and events turn the earlier clean table into the later one."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderline.operators import cleaning
from orderline.plans import dimensions
from orderline.plans.calendar import EARLIER_REFRESH
from orderline.sources.tables import read_table
from tests.conftest import data_dir


def _apply(before, delta):
    cols = before.columns
    deleted = delta.filter(F.col("action") == "DELETE").select(*cols)
    inserted = delta.filter(F.col("action") == "INSERT").select(*cols)
    return before.exceptAll(deleted).unionByName(inserted)


def test_order_changes_replay_to_the_later_table(spark):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_orders")
    before = cleaning.orders_clean(raw.filter(F.col("order_date") < F.lit(EARLIER_REFRESH)))
    delta = dimensions.order_table_changes(spark, folder)
    assert _apply(before, delta).exceptAll(cleaning.orders_clean(raw)).count() == 0
    assert cleaning.orders_clean(raw).exceptAll(_apply(before, delta)).count() == 0
    assert delta.filter("is_update").count() % 2 == 0


def test_event_changes_replay_to_the_later_table(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "raw_events")
    before = cleaning.events_clean(raw.filter(F.col("event_time") < F.lit(EARLIER_REFRESH).cast("timestamp_ntz")))
    delta = dimensions.event_table_changes(spark, folder)
    after = cleaning.events_clean(raw)
    assert _apply(before, delta).exceptAll(after).count() == 0
    assert after.exceptAll(_apply(before, delta)).count() == 0
