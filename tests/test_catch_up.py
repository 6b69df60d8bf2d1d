"""A later delivery on top of a first load: resumed after a stop at any step, and seen by the views of its own warehouse only."""

from __future__ import annotations

import pytest

from orderline.operators import cleaning
from orderline.plans import catch_up, deliveries, loads
from orderline.plans.calendar import SECOND_AS_OF, SECOND_NOW
from orderline.plans.warehouse import Warehouse
from orderline.sources.workspace import new_run_dir
from tests.conftest import data_dir


class Stopped(Exception):
    pass


def _records(rows):
    return {r.table_name: (r.previous_records, r.records) for r in rows.collect()}


def test_refresh_resumes_after_a_stop_in_every_step(spark, monkeypatch):
    folder, root = data_dir("sf0.001"), new_run_dir(spark, "warehouse")
    expected = _records(catch_up.catch_up_refresh(spark, folder))
    loads.end_to_end_refresh(spark, folder, workspace=root)
    stops = ["bronze", "silver", "changes", "anomalies", "exceptions", "dimensions"]
    steps = catch_up.refresh_steps

    def stopping(refresh, *args):
        def cut_short(name, work):
            work()  # the step has written its tables, but not yet noted that it has finished
            if name in stops:
                stops.remove(name)
                raise Stopped(name)

        return {name: (lambda name=name, work=work: cut_short(name, work)) for name, work in steps(refresh, *args).items()}

    monkeypatch.setattr(catch_up, "refresh_steps", stopping)
    for _ in range(6):
        with pytest.raises(Stopped):
            catch_up.catch_up_refresh(spark, folder, workspace=root)
    assert not stops
    assert _records(catch_up.catch_up_refresh(spark, folder, workspace=root)) == expected
    assert _records(catch_up.catch_up(Warehouse(spark, root), folder, SECOND_AS_OF, SECOND_NOW)) == expected  # nothing left to do

    orders = cleaning.orders_clean(deliveries.delivered(spark, folder, "raw_orders")).count()
    assert loads.read_view(spark, "vw_sla_status").count() == orders


def test_views_belong_to_one_warehouse(spark):
    small, other = new_run_dir(spark, "warehouse"), new_run_dir(spark, "warehouse")
    loads.gold_refresh(spark, data_dir("sf0.001"), workspace=small).collect()
    before = loads.read_view(spark, "vw_sla_status").count()
    loads.silver_refresh(spark, data_dir("odd"), workspace=other).collect()
    assert loads.read_view(spark, "vw_sla_status").count() == before

    session = spark.newSession()  # another session refreshes a table, and this one's views show it
    wh = Warehouse(session, small)
    wh.replace("silver", "orders_clean", wh.current("silver", "orders_clean").limit(10))
    assert loads.read_view(spark, "vw_sla_status").count() == 10
    loads.open_views(session, small)
    assert session.table("vw_sla_status").count() == 10
