"""Per-order process trails: the event types of an order in time order.

A trail is built in two levels so that no group has to be gathered whole in
one task.  Level one groups an order's events into chunks -- one per week, or
per clock minute where the order id is missing, and events without a time by
ranges of event ids -- and folds each
chunk's events in trail order (time, NULLs last, then event id).  Level two
folds the chunk summaries of an order in chunk order.  Chunks are contiguous
in the trail order, so the two folds give the same result as one fold over
the whole trail, but a hot group -- the events with a NULL order id, or an
order id reused by a scanner -- is split across as many tasks as it has
minutes or weeks, and its untimed events across id ranges.  Most orders take
one chunk, so level two moves about one row per order.

The sequence check is a small automaton over the four steps pick, pack, qc,
ship.  Each chunk is summarised by its transition table (the state reached
from each start state), and tables compose in order, so the check never
needs the trail text.  Events are shuffled as they are, with few columns; how
far one event advances from each state is then computed per row, in generated
code, and the folds only add and look up small integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.functions.expressions import minute_start

# The steps whose order the sequence check demands.
STEPS = ("pick", "pack", "qc", "ship")
# Events without a time are chunked by ranges of this many event ids.
UNTIMED_ID_RANGE = 1 << 16
_DONE = len(STEPS)
_IDENTITY = list(range(_DONE + 1))


def _advance(event_type: Column, start: int, exact: bool) -> Column:
    """Steps one trail element gains from state ``start``.

    With ``exact`` an element must equal the next step.  Otherwise it follows
    the text rule "the joined trail is LIKE '%pick%pack%qc%ship%'": the
    element advances over each next step it contains after the previous
    match, so 'qc_failed' counts as 'qc'.  Separators hold no letters, so a
    step can never match across two elements.
    """
    if start >= _DONE:
        return F.lit(0)
    if exact:
        return F.when(event_type == STEPS[start], 1).otherwise(0)
    pos = F.lit(1)
    count = F.lit(0)
    found = F.lit(True)
    for step in STEPS[start:]:
        where = F.call_function("locate", F.lit(step), event_type, pos)
        found = found & F.coalesce(where > 0, F.lit(False))
        count = count + F.when(found, 1).otherwise(0)
        pos = where + len(step)
    return count


def _events(events: DataFrame, text: bool, check: bool, exact: bool) -> DataFrame:
    """Project each event to its order, its chunk and what the folds need, with each chunk in one partition."""
    chunk_start = F.when(F.col("order_id").isNull(), minute_start("event_time")).otherwise(F.trunc(F.col("event_time").cast("date"), "week").cast("timestamp_ntz"))
    untimed_range = F.when(F.col("event_time").isNull(), F.floor(F.col("event_id") / UNTIMED_ID_RANGE))
    events = events.select("order_id", "event_id", "event_type", "event_time").repartition("order_id", chunk_start, untimed_range)
    fields = [
        F.col("event_time").isNull().alias("t_null"),
        F.col("event_time").alias("t"),
        F.col("event_id").isNull().alias("id_null"),
        F.col("event_id").alias("id"),
    ]
    if text:
        fields.append(F.col("event_type").alias("type"))
    if check:
        fields.append(F.array(*[_advance(F.col("event_type"), s, exact) for s in _IDENTITY]).alias("adv"))
    return events.select(
        "order_id",
        chunk_start.alias("_start"),
        untimed_range.alias("_ids"),
        F.struct(*fields).alias("_e"),
        F.when(F.col("event_type") == "ship", F.col("event_time")).alias("_ship_time"),
        F.col("event_type").isNotNull().cast("long").alias("_typed"),
    )


def trail_summaries(
    events: DataFrame,
    text: bool = True,
    check: bool = True,
    exact_steps: bool = False,
    separator: str = " -> ",
    facts: bool = False,
) -> DataFrame:
    """One row per order id (NULL ids form one row; orders without events are absent).

    ``event_sequence``: the event types joined by ``separator`` in trail
    order (NULL types are skipped).  ``steps_reached``: how far the trail
    gets through pick, pack, qc, ship (4 means it passes the sequence
    check).  Both are NULL for an order none of whose events has a type.  With ``facts`` also
    ``total_events`` and ``ship_time`` (earliest ship event time), from the
    same two aggregations.
    """
    per_chunk = _events(events, text, check, exact_steps).groupBy("order_id", "_start", "_ids").agg(
        F.array_sort(F.collect_list("_e")).alias("_evs"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_ship_time").alias("_ship"),
        F.sum("_typed").alias("_typed"),
    )
    chunk = [
        F.col("_start").isNull().alias("s_null"),
        F.col("_start").alias("s"),
        F.col("_ids").isNull().alias("i_null"),
        F.col("_ids").alias("i"),
    ]
    if text:  # a chunk without any typed event contributes nothing, not an empty element
        chunk.append(F.when(F.col("_typed") > 0, F.array_join(F.transform("_evs", lambda e: e["type"]), separator)).alias("text"))
    if check:
        table = F.aggregate(
            "_evs",
            F.array(*[F.lit(s) for s in _IDENTITY]),
            lambda acc, e: F.transform(acc, lambda s: s + F.element_at(e["adv"], s + 1)),
        )
        chunk.append(table.alias("table"))
    per_order = per_chunk.select("order_id", F.struct(*chunk).alias("_c"), "_n", "_ship", "_typed").groupBy("order_id").agg(
        F.array_sort(F.collect_list("_c")).alias("_cs"),
        F.sum("_n").alias("_n"),
        F.min("_ship").alias("_ship"),
        F.sum("_typed").alias("_typed"),
    )
    # like a string aggregate, an order whose events all lack a type has no trail
    has_trail = F.col("_typed") > 0
    out = [F.col("order_id")]
    if text:
        out.append(F.when(has_trail, F.array_join(F.transform("_cs", lambda c: c["text"]), separator)).alias("event_sequence"))
    if check:
        composed = F.aggregate(
            "_cs",
            F.array(*[F.lit(s) for s in _IDENTITY]),
            lambda acc, c: F.transform(acc, lambda s: F.element_at(c["table"], s + 1)),
        )
        out.append(F.when(has_trail, F.element_at(composed, 1)).alias("steps_reached"))
    if facts:
        out += [F.col("_n").cast("long").alias("total_events"), F.col("_ship").alias("ship_time")]
    return per_order.select(*out)


def event_sequences(events: DataFrame, separator: str = " -> ") -> DataFrame:
    """``order_id, event_sequence``: each order's event types joined in trail order."""
    return trail_summaries(events, text=True, check=False, separator=separator)


def sequence_flags(events: DataFrame, exact_steps: bool = False) -> DataFrame:
    """``order_id, steps_reached``: how far each order's trail gets through the steps."""
    return trail_summaries(events, text=False, check=True, exact_steps=exact_steps)
