"""Change capture between two versions of a keyed table.

Rows pair by key with NULL pairing with NULL.  A key only in ``after`` is an
``INSERT``, a key only in ``before`` a ``DELETE``; a key whose rows differ
in any column (NULL equal only to NULL) gives a ``DELETE`` of the old row
and an ``INSERT`` of the new one, both marked ``is_update``.  Removing the
DELETE rows from ``before`` and adding the INSERT rows gives ``after``.

``newest_changes`` finds the next version and its change rows at once, for a
table that keeps the newest row per key: only rows that can displace a kept
one meet the table, which is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.ordering import newest_first, tie_break
from orderline.operators.dedup import latest_per_key


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows: the table's columns plus ``action`` and ``is_update``."""
    columns = before.columns
    old = before.select(*[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_b"))
    new = after.select(*[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_a"))
    cond = None
    for k in keys:
        eq = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = eq if cond is None else cond & eq
    paired = old.join(new, cond, "full_outer")

    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    both = F.col("_b").isNotNull() & F.col("_a").isNotNull()
    is_update = both & ~same

    def change(prefix: str, action: str, present: F.Column) -> F.Column:
        row = F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns], F.lit(action).alias("action"), is_update.alias("is_update"))
        return F.when(present, row)

    deletes = F.col("_b").isNotNull() & (F.col("_a").isNull() | is_update)
    inserts = F.col("_a").isNotNull() & (F.col("_b").isNull() | is_update)
    emitted = F.filter(F.array(change("_b_", "DELETE", deletes), change("_a_", "INSERT", inserts)), lambda x: x.isNotNull())
    return paired.select(F.explode(emitted).alias("_c")).select("_c.*")


def newest_changes(before: DataFrame, contenders: DataFrame, key: str, recency: str, passes: Column) -> DataFrame:
    """The next version of a clean table together with its change rows.

    ``before`` holds the newest row per ``key`` where that row passes the
    rules.  ``contenders`` are all rows it has not seen and, of those it has
    seen, at least the failing ones: a newest row that fails hides its key, so
    it must be beaten too.  Rows marked ``kept`` are the next version; rows
    with an ``action`` are what ``table_changes`` gives for the two versions.
    """
    known = before.withColumn("_known", F.lit(True))
    rows = known.unionByName(latest_per_key(contenders, [key], recency).withColumn("_known", F.lit(False)))
    # two rows per key at most; of two equal ones the known row comes first, so nothing changes
    newest = Window.partitionBy(key).orderBy(newest_first(F.col(recency)), *tie_break(before, [key, recency]), F.col("_known").desc())
    valid = F.coalesce(passes, F.lit(False))
    ranked = rows.select(
        "*",
        ((F.row_number().over(newest) == 1) & valid).alias("kept"),
        F.coalesce(F.lag(valid).over(newest), F.lit(False)).alias("_replaced"),
        F.coalesce(F.lead("_known").over(newest), F.lit(False)).alias("_replaces"),
    )
    action = F.when(F.col("_known") & ~F.col("kept"), "DELETE").when(~F.col("_known") & F.col("kept"), "INSERT")
    is_update = F.when(F.col("_known"), F.col("_replaced")).otherwise(F.col("_replaces"))
    return ranked.select(*before.columns, action.alias("action"), is_update.alias("is_update"), "kept").where("kept OR action IS NOT NULL")
