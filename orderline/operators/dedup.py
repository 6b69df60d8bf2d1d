"""Newest row per business key.

Expressed as ``row_number() == 1`` over a key window.  Catalyst turns this
shape into a ``WindowGroupLimit`` on both sides of the shuffle, so each map
task already keeps a single row per key before anything is exchanged: a key
holding a large share of the rows (or the group of NULL keys) reaches the
reducer as at most one row per map task, not as its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.ordering import newest_first, tie_break

_RANK = "_newest_rank"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: str | Column,
    nulls_newest: bool = True,
) -> DataFrame:
    """Keep one row per ``keys`` value (NULL keys form one group).

    The kept row has the greatest ``recency``; with ``nulls_newest`` a NULL
    recency wins, otherwise it loses to every value.  Remaining ties go to
    the smallest other columns in schema order, NULLs last, so exact repeats
    collapse to one row and the result ignores input order.
    """
    skip = list(keys)
    if isinstance(recency, str):
        skip.append(recency)  # already ordered on; ties on it are exact ties
        recency = F.col(recency)
    order = [newest_first(recency, nulls_newest)] + tie_break(df, skip)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)
