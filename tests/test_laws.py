"""Laws that tie the jobs together, checked on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderline.operators import changes, cleaning, scd
from orderline.plans import access, calendar, dimensions, quality, reports, silver
from orderline.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def d(request):
    return data_dir(request.param)


def keys(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def value(df):
    return df.collect()[0][0]


def test_quarantines_and_clean_tables_partition_the_keys(spark, d):
    latest = keys(silver.latest_orders_unfiltered(spark, d), "order_id")
    assert sorted(keys(silver.clean_orders(spark, d), "order_id") + keys(silver.rejected_orders(spark, d), "order_id"), key=str) == sorted(latest, key=str)
    raw_inv = read_table(spark, d, "raw_inventory").select("warehouse_id", "sku_id").distinct()
    pairs = keys(silver.clean_inventory(spark, d), "warehouse_id", "sku_id") + keys(silver.rejected_inventory(spark, d), "warehouse_id", "sku_id")
    assert sorted(pairs, key=str) == sorted(keys(raw_inv, "warehouse_id", "sku_id"), key=str)
    ids = keys(silver.clean_events(spark, d), "event_id") + keys(silver.rejected_events(spark, d), "event_id")
    assert sorted(ids, key=str) == sorted(keys(read_table(spark, d, "raw_events").select("event_id").distinct(), "event_id"), key=str)
    flags = silver.rejected_orders(spark, d).filter(~(F.col("bad_item_count") | F.col("bad_order_value") | F.col("bad_promise")))
    assert flags.count() == 0


def test_validation_partitions(spark, d):
    clean = keys(silver.clean_orders(spark, d), "order_id")
    valid = keys(silver.valid_orders(spark, d), "order_id")
    missing = [(None if r[0] is None else int(r[0]),) for r in keys(quality.missing_customers(spark, d), "record_id")]
    assert sorted(valid + missing, key=str) == sorted(clean, key=str)
    events = keys(silver.clean_events(spark, d), "event_id")
    assert sorted(keys(silver.valid_events(spark, d), "event_id") + keys(silver.orphan_events(spark, d), "event_id"), key=str) == sorted(events, key=str)
    valid_events = keys(silver.valid_events(spark, d), "event_id")
    assert sorted(keys(silver.final_events(spark, d), "event_id") + keys(silver.premature_events(spark, d), "event_id"), key=str) == sorted(valid_events, key=str)
    assert silver.orphan_events(spark, d).filter(~(F.col("missing_order") | F.col("missing_employee"))).count() == 0


def test_counts_add_up(spark, d):
    events = silver.clean_events(spark, d)
    assert value(reports.event_count(spark, d).agg(F.sum("total_events"))) == events.count()
    known = events.join(silver.clean_employees(spark, d).select("employee_id"), "employee_id", "left_semi").count()
    assert value(reports.kpi_throughput_rate(spark, d).agg(F.sum("events_per_hour"))) == known
    status = reports.sla_status(spark, d)
    breakdown = reports.sla_breakdown(spark, d).collect()[0]
    assert breakdown.total_orders == status.count() == silver.clean_orders(spark, d).count()
    assert breakdown.on_time_orders == status.filter("sla_status = 'ON TIME'").count()
    # the law holds for orders whose ship events all carry a time
    untimed = events.filter("event_type = 'ship' AND event_time IS NULL").select("order_id")
    not_shipped = keys(status.filter("sla_status = 'NOT SHIPPED' AND order_id IS NOT NULL").join(untimed, "order_id", "left_anti"), "order_id")
    assert keys(reports.missing_shipments(spark, d).filter("order_id IS NOT NULL"), "order_id") == not_shipped


def test_kpi_orderings(spark, d):
    sla = value(reports.kpi_sla_score(spark, d))
    assert value(reports.kpi_shipped_share(spark, d)) >= sla
    assert value(reports.sla_score_whole_day(spark, d)) >= sla
    assert value(reports.anomaly_rate_orders_only(spark, d)) <= value(reports.kpi_anomaly_rate(spark, d))
    assert abs(value(reports.sla_score_approx(spark, d)) - sla) <= 0.02 * sla
    exact_rate = value(reports.kpi_anomaly_rate(spark, d))
    assert abs(value(reports.anomaly_rate_approx(spark, d)) - exact_rate) <= 0.02 * exact_rate
    whole_day = {r.order_id: r.sla_status for r in reports.sla_status_whole_day(spark, d).collect()}
    for r in reports.sla_status(spark, d).filter("sla_status = 'ON TIME'").collect():
        assert whole_day[r.order_id] == "ON TIME"


def test_rule_variants_are_nested(spark, d):
    text = set(keys(quality.sequence_errors(spark, d), "id"))
    assert text <= set(keys(quality.sequence_errors_exact_steps(spark, d), "id"))
    assert set(keys(quality.sla_breaches_unshipped_only(spark, d), "id")) <= set(keys(quality.sla_breaches(spark, d), "id"))


def test_role_views(spark, d):
    assert access.masked_customers(spark, d, role="HUB_LEAD").count() == silver.clean_customers(spark, d).count()
    assert keys(access.masked_customers(spark, d, role="ACCOUNTADMIN"), "customer_id", "email") == keys(silver.clean_customers(spark, d), "customer_id", "email")
    assert access.hub_restricted_employees(spark, d, role="ACCOUNTADMIN").count() == 0
    full = {(r.hub_id, r.event_hour): r.events_per_hour for r in reports.kpi_throughput_rate(spark, d).collect()}
    for r in access.throughput_for_role(spark, d).collect():
        assert r.events_per_hour <= full[(r.hub_id, r.event_hour)]
    everyone = {r.employee_id: tuple(r) for r in reports.kpi_employee_productivity(spark, d).collect()}
    for r in access.employee_productivity_for_role(spark, d).collect():
        assert tuple(r) == everyone[r.employee_id]


def _dimension_laws(dim, key, sk):
    assert dim.groupBy(sk).count().filter("count > 1").count() == 0
    current = dim.filter(f"current_flag = 'Y' AND {key} IS NOT NULL")
    assert current.groupBy(key).count().filter("count > 1").count() == 0


def test_dimension_laws(spark, d):
    seed = dimensions.customer_dimension_seed(spark, d)
    assert sorted(r[0] for r in seed.select("customer_sk").collect()) == list(range(1, seed.count() + 1))
    for job, key, sk in [
        (dimensions.customer_dimension_merge_reopen, "customer_id", "customer_sk"),
        (dimensions.customer_change_reopen, "customer_id", "customer_sk"),
        (dimensions.employee_dimension_merge_reopen, "employee_id", "employee_sk"),
    ]:
        _dimension_laws(job(spark, d), key, sk)
    reload = cleaning.customers_clean(read_table(spark, d, "raw_customers_reload"))
    once = scd.merge_dim_customers(seed, reload, calendar.RELOAD_AS_OF, reopen=True)
    twice = scd.merge_dim_customers(once, reload, calendar.RELOAD_AS_OF, reopen=True)
    assert twice.filter("customer_id IS NOT NULL").count() == once.filter("customer_id IS NOT NULL").count()
    changes_rows = read_table(spark, d, "customers_stream")
    applied = scd.merge_customer_changes(seed, changes_rows, calendar.RELOAD_AS_OF, reopen=True)
    replayed = scd.merge_customer_changes(applied, changes_rows, calendar.RELOAD_AS_OF, reopen=True)
    assert replayed.filter("customer_id IS NOT NULL").count() == applied.filter("customer_id IS NOT NULL").count()


def test_change_capture_replays_to_the_later_table(spark, d):
    for before, after, key in [
        (silver.clean_customers(spark, d), cleaning.customers_clean(read_table(spark, d, "raw_customers_reload")), "customer_id"),
        (silver.clean_employees(spark, d), cleaning.employees_clean(read_table(spark, d, "raw_employees_reload")), "employee_id"),
    ]:
        delta = changes.table_changes(before, after, [key])
        cols = before.columns
        rebuilt = before.exceptAll(delta.filter("action = 'DELETE'").select(*cols)).unionByName(delta.filter("action = 'INSERT'").select(*cols))
        assert rebuilt.exceptAll(after).count() == 0 and after.exceptAll(rebuilt).count() == 0
