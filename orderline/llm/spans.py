"""Pattern matches in a text column as spans, with column functions only.

A span is a struct ``(start, end, value)``, counted in code points, end
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 128  # array items that are added up at a time
PIECE_BITS = 10  # texts are cut in pieces of 2^10 characters, so that a place is found without reading all that lies before it


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """Running sum, maximum or minimum of an array, beginning with ``start``.

    An array can only grow by copying it, so running values are made for
    short blocks, each from the result of the blocks before it.
    """

    def grown(block: Column, first: Column) -> Column:
        empty = F.struct(first.alias("last"), F.array().cast("array<int>").alias("all"))

        def step(done: Column, n: Column) -> Column:
            return let(combine(done["last"], n), lambda new: F.struct(new.alias("last"), F.concat(done["all"], F.array(new)).alias("all")))

        return F.aggregate(block, empty, step, lambda done: done["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(start), lambda a, b: combine(a, b)))
        firsts = F.slice(F.concat(F.array(F.lit(start)), grown(totals, F.lit(start))), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, firsts, grown))

    def cut(items: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
        return F.when(F.size(items) <= BLOCK, grown(items, F.lit(start))).otherwise(let(F.transform(places, lambda at: F.slice(items, at, BLOCK)), joined))

    return let(numbers, cut)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as spans; none for null.

    What lies between the matches gives their places.  ``value`` is the match,
    or its capturing ``group``.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + F.length(p["found"])), lambda a, b: a + b, 0)
        return F.zip_with(parts, ends, lambda p, end: F.struct((end - F.length(p["found"])).alias("start"), end.alias("end"), p["value"].alias("value")))

    return F.when(text.rlike(pattern), let(F.filter(parts, lambda p: p["found"].isNotNull()), placed)).otherwise(F.array().cast(SPANS))


def of_kind(spans: Column, rank: int) -> Column:
    """Spans as ``(start, kind, end)``, which sort by place and then by kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end")))


def touching(spans: Column, others: Column) -> Column:
    """``spans`` with ``touched`` set where one overlaps any of ``others``.

    All are sorted together.  A span is free if the others before it end by
    its start, and the next one behind it starts no earlier than its end.
    """
    last = 2**31 - 1

    def swept(both: Column) -> Column:
        reached = running(F.transform(both, lambda s: F.when(s["own"], 0).otherwise(s["end"])), F.greatest, 0)
        ahead = F.reverse(running(F.transform(F.reverse(both), lambda s: F.when(s["own"], last).otherwise(s["start"])), F.least, last))
        checked = F.filter(F.arrays_zip(both.alias("s"), reached.alias("reached"), ahead.alias("ahead")), lambda c: c["s"]["own"])
        return F.transform(checked, lambda c: _flagged(c["s"], (c["reached"] > c["s"]["start"]) | (c["ahead"] < c["s"]["end"])))

    def item(s: Column, own: bool) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), (s["value"] if own else F.lit(None).cast("string")).alias("value"))

    def compared(spans: Column) -> Column:
        both = F.array_sort(F.concat(F.transform(spans, lambda s: item(s, True)), F.transform(others, lambda s: item(s, False))))
        return F.when((F.size(spans) == 0) | (F.size(others) == 0), F.transform(spans, lambda s: _flagged(s, F.lit(False)))).otherwise(let(both, swept))

    return let(spans, compared)


def _flagged(span: Column, touched: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), touched.alias("touched"))


def clear_of(spans: Column, others: Column) -> Column:
    """``spans`` that overlap none of ``others``."""
    return F.filter(touching(spans, others), lambda s: ~s["touched"])


def pieces_of(text: Column) -> Column:
    """A text cut in pieces of equal length, for ``excerpt``."""
    return F.when(F.length(text) <= 1 << PIECE_BITS, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PIECE_BITS}}}"), F.lit(0)))


def excerpt(pieces: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text from ``start`` on; only the pieces that hold them are read."""
    around = F.slice(pieces, F.shiftright(start, PIECE_BITS) + 1, F.shiftright(length, PIECE_BITS) + 2)
    return F.substring(F.array_join(around, ""), start.bitwiseAND(F.lit((1 << PIECE_BITS) - 1)) + 1, length)


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of spans with a kind number, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every stretch that sorted ``spans`` cover replaced by ``mask``."""

    def replaced(spans: Column, pieces: Column) -> Column:
        reached = running(F.transform(spans, lambda s: s["end"]), F.greatest, 0)
        begun = F.arrays_zip(spans.alias("s"), F.slice(F.concat(F.array(F.lit(0)), reached), 1, F.size(spans)).alias("at"))
        kept = F.transform(F.filter(begun, lambda b: b["s"]["start"] >= b["at"]), lambda b: F.concat(excerpt(pieces, b["at"], b["s"]["start"] - b["at"]), F.lit(mask)))
        rest = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(kept, ""), F.substring(text, rest + 1, F.length(text)))

    return let(spans, lambda spans: let(pieces_of(text), lambda pieces: replaced(spans, pieces)))
