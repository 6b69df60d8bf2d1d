"""Chunked trails equal a brute-force single pass over each order's events."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from orderline.functions.expressions import wall_clock, whole_hours_between
from orderline.operators import trails
from orderline.operators.waits import step_waits
from orderline.sources.schemas import RAW_EVENTS

# made-up events: few orders so groups are hot, times in a few minutes or NULL
_events = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 12)),
        st.one_of(st.none(), st.integers(1, 2)),
        st.just(7),
        st.sampled_from([None, "pick", "pack", "qc", "ship", "rework", "qc_failed", "pickpack", "shipqc"]),
        st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, 1, 8, m, s) for m in (0, 1, 2) for s in (0, 30)])),
        st.none(),
    ),
    max_size=30,
)


def _brute(rows):
    by_order = {}
    for r in rows:
        by_order.setdefault(r[1], []).append(r)
    out = {}
    for order, evs in by_order.items():
        # trail order; complete ties (impossible once event ids are unique) go by type
        evs.sort(key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[0] is None, r[0] or 0, r[3] is not None, r[3] or ""))
        types = [r[3] for r in evs if r[3] is not None]
        text = "->".join(types)
        like = re.search("pick.*pack.*qc.*ship", text, re.S) is not None
        exact = False
        pos = 0
        for t in types:
            if pos < 4 and t == trails.STEPS[pos]:
                pos += 1
        exact = pos == 4
        out[order] = (" -> ".join(types), like, exact) if types else (None, None, None)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_events)
def test_chunked_trails_match_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(trails, "UNTIMED_ID_RANGE", 3)
    df = spark.createDataFrame(rows, RAW_EVENTS)
    text = {r.order_id: (r.event_sequence, r.steps_reached) for r in trails.trail_summaries(df).collect()}
    exact = {r.order_id: r.steps_reached for r in trails.sequence_flags(df, exact_steps=True).collect()}
    want = _brute(rows)
    assert set(text) == set(want)
    for order, (sequence, like, whole) in want.items():
        assert text[order][0] == sequence
        if sequence is None:  # no trail: no sequence state, so never flagged
            assert text[order][1] is None and exact[order] is None
            continue
        assert (text[order][1] == 4) == like
        assert (exact[order] == 4) == whole


def test_trails_do_not_depend_on_the_session_zone(spark):
    """Made-up events around the hour that a New York clock skips."""
    at = lambda hour, minute: dt.datetime(2024, 3, 10, hour, minute)
    rows = [(1, 1, "pick", at(2, 30)), (2, 1, "pack", at(3, 10)), (3, 1, "qc", at(3, 40))]
    events = spark.createDataFrame(rows, "event_id long, order_id long, event_type string, event_time timestamp_ntz").withColumn("employee_id", F.lit(1))
    staff = spark.createDataFrame([(1, 9)], "employee_id long, hub_id long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert trails.event_sequences(events).first().event_sequence == "pick -> pack -> qc"
        assert {r.from_step: r.mean_minutes for r in step_waits(events, staff).collect()} == {"pick": 40.0, "pack": 30.0}
        shift = spark.range(1).select(whole_hours_between(wall_clock(at(1, 59)), wall_clock(at(4, 0))))
        assert shift.first()[0] == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_events_of_an_order_are_shuffled_once_and_narrow(spark):
    """A made-up order handled over a morning is one chunk; events without an order keep one per minute."""
    rows = [(i, order, 7, "pick", dt.datetime(2024, 1, 3, 8 + i, i), "a remark") for i in range(3) for order in (1, None)]
    events = trails._events(spark.createDataFrame(rows, RAW_EVENTS), text=True, check=True, exact=False)
    chunks = events.groupBy("order_id").agg(F.count_distinct("_start").alias("n")).collect()
    assert {r.order_id: r.n for r in chunks} == {1: 1, None: 3}
    plan = trails.trail_summaries(spark.createDataFrame(rows, RAW_EVENTS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
