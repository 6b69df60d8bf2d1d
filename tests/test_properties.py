"""Properties of deduplication and of the partitions it induces."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderline.functions.expressions import percent, round_ratio
from orderline.operators import cleaning
from orderline.operators.dedup import latest_per_key
from orderline.sources.schemas import RAW_EVENTS

# made-up events: few ids and times so that repeats, ties and NULLs are common
_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(100, 102)),
        st.one_of(st.none(), st.integers(7, 8)),
        st.sampled_from([None, "pick", "pack", "qc", "ship", "PICK", " ship", "lost", "qc_failed"]),
        st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, 1, h) for h in (8, 9)])),
        st.sampled_from([None, "", "a", "b", "ü"]),
    ),
    max_size=25,
)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_rows)
def test_dedup_ignores_order_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, RAW_EVENTS)
    once = latest_per_key(df, ["event_id"], "event_time")
    backwards = latest_per_key(spark.createDataFrame(list(reversed(rows)), RAW_EVENTS), ["event_id"], "event_time")
    got = _sorted(tuple(r) for r in once.collect())
    assert got == _sorted(tuple(r) for r in backwards.collect())
    assert got == _sorted(tuple(r) for r in latest_per_key(once, ["event_id"], "event_time").collect())
    assert len(got) == len({r[0] for r in rows})
    for row in got:  # the kept row is the newest of its key, a NULL time counting newest
        times = [r[4] for r in rows if r[0] == row[0]]
        assert row[4] is None if None in times else row[4] == max(times)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_rows)
def test_clean_and_rejected_events_partition_the_keys(spark, rows):
    df = spark.createDataFrame(rows, RAW_EVENTS)
    clean = {r[0] for r in cleaning.events_clean(df).select("event_id").collect()}
    rejected = {r[0] for r in cleaning.events_rejected(df).select("event_id").collect()}
    assert not clean & rejected
    assert clean | rejected == {r[0] for r in rows}


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(-500, 500), d=st.integers(-40, 40))
def test_round_ratio_is_exact_half_away_from_zero(spark, n, d):
    got = spark.range(1).select(round_ratio(F.lit(n), F.lit(d)).alias("r")).collect()[0].r
    if d == 0:
        assert got is None
    else:
        from decimal import ROUND_HALF_UP, Decimal

        assert got == float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_percent_rounds_half_up(spark):
    row = spark.range(1).select(percent(F.lit(2), F.lit(3)).alias("a"), percent(F.lit(1), F.lit(8)).alias("b"), percent(F.lit(1), F.lit(0)).alias("c")).collect()[0]
    assert (row.a, row.b, row.c) == (66.67, 12.5, None)


def test_surrogate_keys_equal_a_global_rank_across_partitions(spark):
    from orderline.operators.scd import assign_surrogate_keys

    # made-up keys: sparse, shuffled over many partitions, one NULL
    rows = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("k")).union(spark.createDataFrame([(None,)], "k long"))
    rows = rows.repartition(13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several sorted ranges
    try:
        keyed_df = assign_surrogate_keys(rows, ["k"], 41, "sk")
        keyed = keyed_df.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ordered = sorted(keyed, key=lambda r: (r.k is None, r.k or 0))
    assert [r.sk for r in ordered] == list(range(42, 42 + len(ordered)))
    assert ordered[-1].k is None
