"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str) -> None:
    names, expected = rows_of_duck(con, sql)
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    got = rows_of_spark(spark_df)
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
