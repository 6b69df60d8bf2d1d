"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text dates of the master files.
DAY_FIRST = "dd-MM-yyyy"

# Layouts a shift time may have: day-first with minutes, day-first date only
# (midnight), or ISO with seconds.  Any other non-NULL text fails the job.
SHIFT_FORMATS = ("dd-MM-yyyy HH:mm", "dd-MM-yyyy", "yyyy-MM-dd HH:mm:ss")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value) -> Column:
    """A Python datetime as a zone-less timestamp literal (built from text, so
    neither the Python nor the session time zone can shift it)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def id_text(c: str | Column) -> Column:
    """An integer id written as plain decimal text; NULL stays NULL."""
    return col(c).cast("string")


def day_first_date(c: str | Column) -> Column:
    """A ``dd-MM-yyyy`` text date as a date; other layouts and impossible days give NULL."""
    return F.try_to_timestamp(col(c), F.lit(DAY_FIRST)).cast("date")


def midnight(c: str | Column) -> Column:
    """00:00:00 of a date, as a timestamp without zone."""
    return col(c).cast("timestamp_ntz")


def next_midnight(c: str | Column) -> Column:
    """00:00:00 of the day after a date."""
    return F.date_add(col(c), 1).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """A timestamp truncated to the start of its clock hour, without zone."""
    c = col(c).cast("timestamp_ntz")
    return c.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def minute_start(c: str | Column) -> Column:
    """A timestamp truncated to the start of its clock minute, without zone."""
    return hour_start(c) + F.make_dt_interval(mins=F.minute(col(c).cast("timestamp_ntz")))


def clock_micros(c: str | Column) -> Column:
    """Microseconds on the clock since 1970, without zone."""
    c = col(c).cast("timestamp_ntz")
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def parse_shift(c: str | Column, name: str = "shift") -> Column:
    """Parse shift text; NULL stays NULL, unknown layouts raise an error."""
    c = col(c)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in SHIFT_FORMATS])
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparsable {name}: "), c)).cast("timestamp_ntz"))
        .otherwise(F.regexp_replace(F.trim(c), r"^(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1").try_cast("timestamp_ntz"))  # no session time zone in between
    )


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end`` (08:59 to 09:01 is 1)."""
    start, end = col(start).cast("timestamp_ntz"), col(end).cast("timestamp_ntz")
    return F.datediff(end, start).cast("long") * 24 + F.hour(end) - F.hour(start)


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly, as a double.

    Integer arithmetic only, so no binary rounding error can tip a half.
    NULL when the denominator is 0 or NULL.
    """
    n, d = col(numerator).cast("long"), col(denominator).cast("long")
    factor = 10**scale
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    scaled = F.call_function("div", an * (2 * factor) + ad, ad * 2)
    value = (sign.cast("long") * scaled).cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal(38,{scale})").cast("double"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to two places; NULL on 0."""
    return round_ratio(col(numerator).cast("long") * 100, denominator)
