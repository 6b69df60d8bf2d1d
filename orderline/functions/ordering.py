"""Sort orders for "newest row per key" deduplication.

Ties on the recency column go to the row whose other columns, in schema
order, compare smallest with NULLs last.  This makes the kept row a function
of the row set alone: it does not depend on file or partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first(recency: Column, nulls_newest: bool = True) -> Column:
    """Descending recency; a NULL ranks newest (``nulls_newest``) or oldest."""
    return recency.desc_nulls_first() if nulls_newest else recency.desc_nulls_last()


def tie_break(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Remaining columns in schema order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
