"""Laws of the jobs over both deliveries, and small hand-made cases with hot keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderline.operators import cleaning, metrics, replay, replenishment, scd, waits
from orderline.plans import deliveries, reports, silver
from orderline.sources.sinks import replace_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_last_close_equals_the_kpis_over_everything(spark, folder):
    last = deliveries.kpi_daily_close(spark, folder).orderBy(F.desc("close_date")).first()
    orders = cleaning.orders_clean(deliveries.delivered(spark, folder, "raw_orders"))
    events = cleaning.events_clean(deliveries.delivered(spark, folder, "raw_events"))
    assert last.sla_score_percentage == metrics.sla_score(orders, events).first()[0]
    assert last.shipped_percentage == metrics.shipped_share(orders, events).first()[0]


def test_every_order_has_one_version_row(spark, folder):
    found = deliveries.customer_version_at_order(spark, folder)
    orders = cleaning.orders_clean(deliveries.delivered(spark, folder, "raw_orders"))
    assert found.count() == orders.count()
    assert found.select("order_id").exceptAll(orders.select("order_id")).count() == 0


def test_transfers_keep_to_what_is_free_and_lacking(spark, folder):
    stock = silver.clean_inventory(spark, folder).where("sku_id is not null and warehouse_id is not null")
    units = {(r.sku_id, r.warehouse_id): r.on_hand_qty - r.reserved_qty for r in stock.collect()}
    given, taken, moved = {}, {}, {}
    for r in reports.stock_transfer_plan(spark, folder).collect():
        given[r.sku_id, r.from_warehouse_id] = given.get((r.sku_id, r.from_warehouse_id), 0) + r.quantity
        taken[r.sku_id, r.to_warehouse_id] = taken.get((r.sku_id, r.to_warehouse_id), 0) + r.quantity
        moved[r.sku_id] = moved.get(r.sku_id, 0) + r.quantity
    assert all(n <= units[key] for key, n in given.items()) and all(n <= -units[key] for key, n in taken.items())
    free, lacking = {}, {}
    for (sku, _), n in units.items():
        free[sku], lacking[sku] = free.get(sku, 0) + max(n, 0), lacking.get(sku, 0) + max(-n, 0)
    assert moved == {sku: min(free[sku], lacking[sku]) for sku in free if min(free[sku], lacking[sku])}


def test_waits_add_up(spark, folder):
    events = silver.clean_events(spark, folder).where("order_id is not null and event_time is not null")
    found = reports.process_step_waits(spark, folder)
    assert found.agg(F.sum("waits")).first()[0] == events.count() - events.select("order_id").distinct().count()


def test_neighbours_across_days(spark):
    """A made-up order that is scanned for weeks, with equal times and missing ids."""
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(None if i % 7 == 0 else i, 1 + (i % 50 == 0), start + dt.timedelta(hours=rng.randint(0, 900)), f"s{i}") for i in range(1, 800)]
    table = spark.createDataFrame(rows, "event_id long, order_id long, event_time timestamp_ntz, event_type string")
    found = {r.event_type: r.previous and r.previous.event_type for r in waits.with_previous(table, "event_type").collect()}
    trails = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0] is None, r[0] or 0)):
        trails.setdefault(r[1], []).append(r)
    place = lambda r: (r[2], r[0])
    before = {b[3]: place(a) for trail in trails.values() for a, b in zip(trail, trail[1:])}
    where = {r[3]: place(r) for r in rows}  # events without an id at one time are equal neighbours
    assert len(found) == len(rows) and {t: where[p] for t, p in found.items() if p} == before


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "a", "a", "b"]), int(rng.expovariate(1e-3)), rng.randint(1, 3)) for _ in range(2_000)] + [("one", -5, 1)]
    table = spark.createDataFrame(rows, "k string, v long, n long").repartition(5)
    found = {r.k: (r.median, r.p95) for r in waits.exact_percentiles(table, ["k"], "v", "n", {"median": 50, "p95": 95}, 100).collect()}
    groups = {}
    for k, v, n in rows:
        groups.setdefault(k, []).extend([v] * n)
    rank = lambda values, p: sorted(values)[-(-len(values) * p // 100) - 1]
    assert found == {k: (rank(v, 50), rank(v, 95)) for k, v in groups.items()}


def test_a_newer_row_that_came_first_keeps_its_place(spark):
    day = lambda n: dt.date(2024, 7, n)
    rows = [(1, day(1), "old", day(1)), (1, day(3), "newest", day(2)), (1, day(2), "late but older", day(4)), (1, day(5), "last", day(6)), (1, day(5), "last", day(7)), (None, None, "no key", day(3))]
    found = replay.newest_over_time(spark.createDataFrame(rows, "id long, at date, what string, arrived date"), "id", "at", "arrived")
    assert {(r.what, r.since, r.until) for r in found.collect()} == {("old", day(1), day(2)), ("newest", day(2), day(6)), ("last", day(6), None), ("no key", day(3), None)}


def test_version_on_the_day_of_a_change(spark):
    day = lambda n: dt.date(2024, 7, n)
    dim = spark.createDataFrame([(1, 7, day(3), day(5)), (2, 7, day(5), None), (3, None, day(3), None)], "sk long, id long, start_date date, end_date date")
    asked = spark.createDataFrame([(7, day(n)) for n in (1, 4, 5, 9)] * 3 + [(None, day(4)), (8, day(4))], "id long, on_day date")
    assert {r.on_day: r.sk for r in scd.version_on(asked, dim, "id", "on_day").collect()} == {day(1): 1, day(4): 1, day(5): 2, day(9): 2}


def test_transfers_of_a_hand_made_stock(spark):
    stock = spark.createDataFrame([(1, 1, 10, 0), (1, 2, 0, 4), (1, 3, 3, 9), (1, 4, 5, 5), (1, 5, 7, 0), (2, 1, 0, 3), (None, 1, 9, 0), (2, None, 9, 0)], "sku_id long, warehouse_id long, on_hand_qty long, reserved_qty long")
    assert {tuple(r) for r in replenishment.stock_transfers(stock).collect()} == {(1, 1, 2, 4), (1, 1, 3, 6)}


def test_facts_are_made_from_events_validated_once(spark, monkeypatch):
    plans = []

    def noted(facts, table):
        plans.append(facts._jdf.queryExecution().optimizedPlan().toString())
        return replace_table(facts, table)

    monkeypatch.setattr(deliveries, "replace_table", noted)
    assert deliveries.event_fact_load(spark, data_dir("sf0.001")).count() > 0
    assert plans[0].count("InMemoryRelation") == 2  # the events, and their look-up of employee versions
