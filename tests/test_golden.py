"""Operators on the tiny hand-made warehouse, against hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderline.operators import changes, cleaning, governance, metrics, quality, scd, validation
from orderline.operators.trails import event_sequences
from tests import golden


@pytest.fixture(scope="module")
def w(spark):
    t = golden.tables(spark)
    t["customers_clean"] = cleaning.customers_clean(t["customers"])
    t["employees_clean"] = cleaning.employees_clean(t["employees"])
    t["orders_clean"] = cleaning.orders_clean(t["orders"])
    t["inventory_clean"] = cleaning.inventory_clean(t["inventory"])
    t["events_clean"] = cleaning.events_clean(t["events"])
    t["orders_valid"] = validation.orders_valid(t["orders_clean"], t["customers_clean"])
    t["events_valid"] = validation.events_valid(t["events_clean"], t["orders_valid"], t["employees_clean"])
    return t


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def one(df):
    return df.collect()[0][0]


def test_cleaning(w):
    segments = {r.customer_id: r.segment for r in w["customers_clean"].collect()}
    assert segments == {1: "retail", 2: "retail"}  # '28-01-2024' > '03-02-2024' as text
    parsed = {r.customer_id: r.segment for r in cleaning.customers_clean(w["customers"], parse_dates=True).collect()}
    assert parsed == {1: "corporate", 2: "retail"}
    assert ids(w["employees_clean"], "employee_id") == [10, 11, 12]
    assert ids(w["orders_clean"], "order_id") == [100, 101, 102, 103]
    assert ids(w["inventory_clean"], "inventory_id") == [103, 202, 203]
    assert ids(w["events_clean"], "event_id") == list(range(1, 10))
    ship = w["events_clean"].filter("event_id = 4").collect()[0]
    assert ship.event_time == dt.datetime(2024, 3, 3) and ship.remarks == "exactly on the promise"


def test_quarantines_complete_the_clean_tables(w):
    rejected = w["orders"].transform(cleaning.orders_rejected)
    assert ids(rejected, "order_id") == [104, 105]
    row = {r.order_id: r for r in rejected.collect()}
    assert row[104].bad_item_count and not row[104].bad_promise
    assert row[105].bad_promise and not row[105].bad_item_count
    assert ids(cleaning.inventory_rejected(w["inventory"]), "inventory_id") == [204]
    assert ids(cleaning.events_rejected(w["events"]), "event_id") == [10]


def test_validation(w):
    assert ids(w["orders_valid"], "order_id") == [100, 101, 103]
    assert ids(w["events_valid"], "event_id") == [1, 2, 3, 4, 5, 6, 8]
    assert ids(validation.events_final(w["events_valid"], w["orders_valid"]), "event_id") == [1, 2, 3, 4, 6, 8]
    assert ids(validation.events_premature(w["events_valid"], w["orders_valid"]), "event_id") == [5]
    dated = validation.events_valid(w["events_clean"], w["orders_valid"], w["employees_clean"], carry=["order_date"])
    assert ids(dated, "event_id") == [1, 2, 3, 4, 5, 6, 8]
    assert ids(validation.events_final(dated), "event_id") == [1, 2, 3, 4, 6, 8]
    orphans = {r.event_id: (r.missing_order, r.missing_employee) for r in validation.events_orphaned(w["events_clean"], w["orders_valid"], w["employees_clean"]).collect()}
    assert orphans == {7: (False, True), 9: (True, False)}


def test_anomalies_and_exceptions(w):
    assert ids(quality.sla_breaches(w["orders_clean"], golden.AS_OF, golden.NOW), "id") == ["100", "101"]
    assert ids(quality.inventory_mismatches(w["inventory_clean"], golden.NOW), "id") == ["103"]
    assert ids(quality.sequence_errors(w["events_clean"], golden.NOW), "id") == ["102"]
    assert ids(quality.sequence_errors(w["events_clean"], golden.NOW, exact_steps=True), "id") == ["101", "102"]
    assert ids(quality.missing_customers(w["orders_clean"], w["customers_clean"], golden.NOW), "record_id") == ["102"]
    assert quality.timeline_errors(w["orders_clean"], golden.NOW).count() == 0
    assert ids(quality.timeline_errors(cleaning.orders_latest(w["orders"]), golden.NOW), "record_id") == ["105"]
    assert one(quality.lineage("orders_clean", w["orders_clean"], golden.NOW).select("records_loaded")) == 4


def test_governance(w):
    masked = governance.mask_email(w["customers_clean"], "HUB1_LEAD")
    assert {r.email for r in masked.collect()} == {"masked@email.com"}
    assert ids(governance.mask_email(w["customers_clean"], "ACCOUNTADMIN").filter(F.col("email").isNotNull()), "customer_id") == [1]
    assert ids(governance.restrict_to_hubs(w["employees_clean"], w["role_map"], "HUB1_LEAD"), "employee_id") == [10]
    assert governance.restrict_to_hubs(w["employees_clean"], w["role_map"], "ACCOUNTADMIN").count() == 0


def test_kpis(w):
    orders, events = w["orders_clean"], w["events_clean"]
    assert one(metrics.sla_score(orders, events)) == 25.0
    assert one(metrics.sla_score(orders, events, whole_day=True)) == 50.0
    rate = metrics.throughput_rate(events, w["employees_clean"])
    assert rate.count() == 7 and one(rate.agg(F.sum("events_per_hour"))) == 8
    assert one(rate.filter((F.col("hub_id") == 1) & (F.col("event_hour") == dt.datetime(2024, 3, 1, 9))).select("events_per_hour")) == 2
    prod = {tuple(r) for r in metrics.employee_productivity(w["employees_clean"], events).collect()}
    assert prod == {(10, 5, 8, 0.63), (11, 3, 1, 3.0), (12, 0, 0, None)}
    assert one(metrics.inventory_availability(w["inventory_clean"])) == 66.67
    assert one(metrics.shipped_share(orders, events)) == 50.0
    anomalies = quality.detect_anomalies(orders, w["inventory_clean"], events, golden.AS_OF, golden.NOW)
    assert one(metrics.anomaly_rate(orders, anomalies)) == 100.0
    assert one(metrics.anomaly_rate(orders, anomalies, types=quality.ORDER_ANOMALY_TYPES)) == 75.0


def test_views(w):
    orders, events = w["orders_clean"], w["events_clean"]
    status = {r.order_id: (r.sla_status, r.ship_time) for r in metrics.sla_status(metrics.ship_time_per_order(orders, events)).collect()}
    assert status == {
        100: ("ON TIME", dt.datetime(2024, 3, 3)),
        101: ("LATE", dt.datetime(2024, 3, 2, 10)),
        102: ("NOT SHIPPED", None),
        103: ("NOT SHIPPED", None),
    }
    seq = {r.order_id: r.event_sequence for r in event_sequences(events).collect()}
    assert seq == {100: "pick -> pack -> qc -> ship", 101: "pick -> pack -> qc_failed -> ship", 102: "pick"}
    assert {tuple(r) for r in metrics.event_count(events).collect()} == {(100, 4), (101, 4), (102, 1)}
    assert ids(metrics.missing_shipments(orders, events), "order_id") == [102, 103]
    assert tuple(metrics.sla_breakdown(metrics.ship_time_per_order(orders, events)).collect()[0]) == (4, 1)


def _next_snapshot(spark, w):
    # made-up second snapshot: customer 1 moves city, 2 gains an email, 3 appears
    changed = w["customers_clean"].withColumn("city", F.when(F.col("customer_id") == 1, "Ayr").otherwise(F.col("city")))
    changed = changed.withColumn("email", F.when(F.col("customer_id") == 2, "bo@example.com").otherwise(F.col("email")))
    new = spark.createDataFrame([(3, "Cai", "c@example.com", 9000000003, "Crewe", "West", "smb", "01-03-2024")], w["customers"].schema)
    return changed.unionByName(new)


def _current(dim):
    return ids(dim.filter("current_flag = 'Y'"), "customer_id")


def test_scd_scenario(spark, w):
    day2 = dt.date(2024, 3, 11)
    seed = scd.init_dim_customers(w["customers_clean"], golden.AS_OF)
    assert sorted((r.customer_sk, r.customer_id) for r in seed.collect()) == [(1, 1), (2, 2)]
    snapshot = _next_snapshot(spark, w)
    once = scd.merge_dim_customers(seed, snapshot, day2)
    assert once.count() == 3 and _current(once) == [2, 3]
    twice = scd.merge_dim_customers(once, snapshot, day2)
    assert twice.count() == 4 and _current(twice) == [1, 2, 3]
    reopened = scd.merge_dim_customers(seed, snapshot, day2, reopen=True)
    assert reopened.count() == 4 and _current(reopened) == [1, 2, 3]
    delta = changes.table_changes(w["customers_clean"], snapshot, ["customer_id"])
    assert sorted((r.customer_id, r.action, r.is_update) for r in delta.collect()) == [
        (1, "DELETE", True), (1, "INSERT", True), (2, "DELETE", True), (2, "INSERT", True), (3, "INSERT", False),
    ]
    stream = delta.withColumn("change_seq", F.monotonically_increasing_id())
    applied = scd.merge_customer_changes(seed, stream, day2)
    assert applied.count() == 3 and _current(applied) == [3]
    both = scd.reopen_changed(applied, stream, day2)
    assert both.count() == 5 and _current(both) == [1, 2, 3]
    assert both.select("customer_sk").distinct().count() == 5
    segments = scd.merge_customer_segments(seed, snapshot, day2)
    assert segments.count() == 3 and _current(segments) == [1, 2, 3]


def test_null_safe_merge_sees_a_change_from_null(spark, w):
    day2 = dt.date(2024, 3, 11)
    seed = scd.init_dim_customers(w["customers_clean"], golden.AS_OF)
    snapshot = _next_snapshot(spark, w)
    strict = scd.merge_dim_customers(seed, snapshot, day2, compare="null_safe")
    assert strict.count() == 3 and _current(strict) == [3]  # 1 moved city, 2 gained an email
    blank = scd.merge_dim_customers(seed, snapshot, day2, compare="coalesce")
    assert _current(blank) == [3]
    with pytest.raises(ValueError):
        scd.merge_dim_customers(seed, snapshot, day2, compare="fuzzy")
