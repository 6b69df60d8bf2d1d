"""Type-2 slowly changing dimensions.

A dimension holds every version of a business key.  The current version has
``current_flag = 'Y'`` and a NULL ``end_date``; to expire it is to set the
flag to ``'N'`` and ``end_date`` to ``as_of``.  A merge compares source rows
with current versions by business key; keys missing from the source are left
alone.  Parquet has no MERGE, so every merge returns the next version of the
whole dimension as a DataFrame, to be written to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.functions.expressions import parse_shift
from orderline.operators.dedup import latest_per_key
from orderline.sources.schemas import DIM_CUSTOMERS, DIM_EMPLOYEES
from orderline.sources.workspace import ensure_checkpoint_dir

CURRENT, EXPIRED = "Y", "N"

CUSTOMER_VALUES = ["customer_id", "customer_name", "email", "phone", "segment", "city", "state"]
EMPLOYEE_VALUES = ["employee_id", "name", "role", "shift_start", "shift_end", "hub_id"]

# Columns each merge compares to decide that a customer or employee changed.
SNAPSHOT_TRACKED = ["segment", "city", "state", "email", "phone"]
CHANGE_TRACKED = ["customer_name", "email", "phone", "segment", "city", "state"]
SEGMENT_TRACKED = ["segment"]
EMPLOYEE_TRACKED = ["role", "shift_start", "shift_end", "hub_id"]

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_surrogate_keys(rows: DataFrame, order_by: Sequence[str], start: int, key: str) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in ascending ``order_by`` (NULLs last).

    Equal to a global rank, without funnelling the rows through one task:
    a range-partitioned sort spreads them, each row takes its partition id
    and index from ``monotonically_increasing_id``, the result is
    checkpointed so the ids are fixed even if executors are lost, and each
    partition adds the sizes of the partitions before it (a table with one
    row per partition, so broadcasting it is bounded).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    value = (F.lit(start) + F.col("_offset") + index + 1).cast("long")
    return keyed.withColumn(key, value).drop("_mid", "_part", "_offset")


def max_key(dim: DataFrame, key: str) -> int:
    """Largest surrogate key in use (0 for an empty dimension)."""
    return dim.agg(F.max(key)).first()[0] or 0


def _versions(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return rows.select(
        "*",
        F.lit(as_of).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(CURRENT).alias("current_flag"),
    )


def _customer_values(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_VALUES)


def _employee_values(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_id",
        "name",
        "role",
        parse_shift("shift_start", "shift_start").alias("shift_start"),
        parse_shift("shift_end", "shift_end").alias("shift_end"),
        "hub_id",
    )


def init_dim_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """First version of every clean customer, keyed 1.. in customer id order."""
    rows = _versions(_customer_values(customers), as_of)
    return assign_surrogate_keys(rows, ["customer_id"], 0, "customer_sk").select(*DIM_CUSTOMERS.fieldNames())


def init_dim_employees(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """First version of every clean employee with shift times parsed."""
    rows = _versions(_employee_values(employees), as_of)
    return assign_surrogate_keys(rows, ["employee_id"], 0, "employee_sk").select(*DIM_EMPLOYEES.fieldNames())


def _differs(cur: Column, new: Column, compare: str, blank: object) -> Column:
    if compare == "plain":  # != : a change to or from NULL is not seen
        return F.coalesce(cur != new, F.lit(False))
    if compare == "coalesce":  # NULL read as '' or 0
        return F.coalesce(cur, F.lit(blank)) != F.coalesce(new, F.lit(blank))
    if compare == "null_safe":
        return ~cur.eqNullSafe(new)
    raise ValueError(f"unknown compare mode {compare!r}")


def merge_dimension(
    dim: DataFrame,
    source: DataFrame,
    *,
    business_key: str,
    surrogate_key: str,
    value_columns: Sequence[str],
    tracked: Sequence[str],
    as_of: dt.date,
    compare: str = "plain",
    reopen: bool = False,
    start_key: int | None = None,
) -> DataFrame:
    """Keyed comparison of ``source`` (one row per key) with current versions.

    * a current version whose ``tracked`` columns differ is expired;
    * a source row with no current version for its key adds a version
      (a NULL key never matches, so it always adds one);
    * with ``reopen`` an expired version also gets its successor in the same
      run, carrying the source values.

    New versions are keyed after the largest key in use (or after
    ``start_key`` when ``dim`` holds only part of the dimension), in
    business-key order, NULLs last.  One full outer join on the business key
    decides every row; it is checkpointed, so that kept and new versions are
    both read from it and the source is cleaned once.
    """
    columns = dim.columns
    flag = F.col("current_flag")
    current = dim.filter(flag == CURRENT).withColumn("_cur", F.lit(True))
    history = dim.filter(~F.coalesce(flag == CURRENT, F.lit(False)))
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in value_columns]).withColumn("_src", F.lit(True))
    ensure_checkpoint_dir(dim.sparkSession)
    joined = current.join(src, current[business_key] == src[f"_s_{business_key}"], "full_outer").checkpoint()

    schema = dict(dim.dtypes)
    changed = F.lit(False)
    for c in tracked:
        blank = "" if schema[c] == "string" else 0
        changed = changed | _differs(F.col(c), F.col(f"_s_{c}"), compare, blank)
    matched = F.col("_cur").isNotNull() & F.col("_src").isNotNull()
    expire = matched & changed

    expired_values = {
        "current_flag": F.when(expire, F.lit(EXPIRED)).otherwise(flag),
        "end_date": F.when(expire, F.lit(as_of).cast("date")).otherwise(F.col("end_date")),
    }
    kept = joined.filter(F.col("_cur").isNotNull()).select(
        *[expired_values.get(c, F.col(c)).alias(c) for c in columns]
    )
    adds = F.col("_src").isNotNull() & (F.col("_cur").isNull() | (F.lit(reopen) & expire))
    new_rows = _versions(
        joined.filter(adds).select(*[F.col(f"_s_{c}").alias(c) for c in value_columns]),
        as_of,
    )
    start = max_key(dim, surrogate_key) if start_key is None else start_key
    keyed = assign_surrogate_keys(new_rows, [business_key], start, surrogate_key)
    return history.unionByName(kept).unionByName(keyed.select(*columns))


def merge_dim_customers(
    dim: DataFrame, customers: DataFrame, as_of: dt.date, reopen: bool = False, compare: str = "plain"
) -> DataFrame:
    """Snapshot merge tracking segment, city, state, email and phone.

    By default values compare with ``!=``, so a change to or from NULL is
    missed; ``compare="null_safe"`` sees it, ``"coalesce"`` reads NULL as
    '' or 0.  Without ``reopen`` a changed customer is expired and gets its
    successor only at the next merge.
    """
    return merge_dimension(
        dim,
        _customer_values(customers),
        business_key="customer_id",
        surrogate_key="customer_sk",
        value_columns=CUSTOMER_VALUES,
        tracked=SNAPSHOT_TRACKED,
        as_of=as_of,
        compare=compare,
        reopen=reopen,
    )


def merge_dim_employees(
    dim: DataFrame, employees: DataFrame, as_of: dt.date, reopen: bool = False, compare: str = "plain"
) -> DataFrame:
    """Snapshot merge tracking role, parsed shift times and hub (not the name)."""
    return merge_dimension(
        dim,
        _employee_values(employees),
        business_key="employee_id",
        surrogate_key="employee_sk",
        value_columns=EMPLOYEE_VALUES,
        tracked=EMPLOYEE_TRACKED,
        as_of=as_of,
        compare=compare,
        reopen=reopen,
    )


def merge_customer_segments(dim: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The scheduled merge that tracks only the segment."""
    return merge_dimension(
        dim,
        _customer_values(customers),
        business_key="customer_id",
        surrogate_key="customer_sk",
        value_columns=CUSTOMER_VALUES,
        tracked=SEGMENT_TRACKED,
        as_of=as_of,
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Non-DELETE change rows, the one with the greatest ``change_seq`` per customer."""
    upserts = changes.filter(F.col("action").isin("INSERT", "UPDATE"))
    return latest_per_key(upserts, ["customer_id"], "change_seq", nulls_newest=False)


def merge_customer_changes(
    dim: DataFrame, changes: DataFrame, as_of: dt.date, reopen: bool = False, start_key: int | None = None
) -> DataFrame:
    """Apply captured change rows to the customer dimension.

    The newest INSERT/UPDATE row per customer is compared with the current
    version, reading NULL text as '' and a NULL phone as 0; DELETE rows
    remove nothing.  With ``reopen`` every customer expired here gets exactly
    one successor carrying its change values.
    """
    return merge_dimension(
        dim,
        _customer_values(latest_changes(changes)),
        business_key="customer_id",
        surrogate_key="customer_sk",
        value_columns=CUSTOMER_VALUES,
        tracked=CHANGE_TRACKED,
        as_of=as_of,
        compare="coalesce",
        reopen=reopen,
        start_key=start_key,
    )


def reopen_changed(dim: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Add the new current version of customers expired on ``as_of``.

    For a dimension already merged without ``reopen``: each customer with a
    version expired on ``as_of``, no current version and a kept change row
    gets one successor.
    """
    latest = _customer_values(latest_changes(changes))
    expired_ids = dim.filter((F.col("current_flag") == EXPIRED) & (F.col("end_date") == F.lit(as_of))).select("customer_id")
    current_ids = dim.filter(F.col("current_flag") == CURRENT).select("customer_id")
    successors = latest.join(expired_ids.distinct(), "customer_id", "left_semi").join(current_ids, "customer_id", "left_anti")
    keyed = assign_surrogate_keys(_versions(successors, as_of), ["customer_id"], max_key(dim, "customer_sk"), "customer_sk")
    return dim.unionByName(keyed.select(*dim.columns))


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """``(customer_id, from_seq, to_seq, ...)``: every version that the captured changes gave each customer, in turn.

    A clean customer's first version has no ``from_seq``, and the last one of
    each customer no ``to_seq``.  A change that leaves the values as they were,
    NULL read as '' or 0, opens no version; a repeated change row is such a
    change.  DELETE rows and rows without a customer are ignored.
    """
    values = [c for c in CUSTOMER_VALUES if c != "customer_id"]
    upserts = changes.where(F.col("action").isin("INSERT", "UPDATE"))
    first = customers.select("customer_id", F.lit(None).cast("long").alias("from_seq"), *values)
    rows = first.union(upserts.select("customer_id", "change_seq", *values)).where("customer_id is not null")
    in_turn = Window.partitionBy("customer_id").orderBy(F.col("from_seq").asc_nulls_first())
    plain = F.struct(*[F.coalesce(c, F.lit(0 if c == "phone" else "")).alias(c) for c in values])
    before = rows.withColumn("_plain", plain).withColumn("_before", F.lag("_plain").over(in_turn))
    opened = before.where("_before is null or _before <> _plain")
    return opened.select("customer_id", "from_seq", F.lead("from_seq").over(in_turn).alias("to_seq"), *values)


def version_on(dates: DataFrame, dim: DataFrame, business_key: str, date: str) -> DataFrame:
    """The version of each key that was valid on each day of ``dates(business_key, date)``: the distinct pairs and the version's columns.

    A version is valid from its ``start_date`` on until before its
    ``end_date``; days before a key's first version take that one.  Pairs
    without a version, or without a key, are absent.  Looking up each day of a
    key once keeps a key that is used very often from filling one task.
    """
    versions = dim.where(F.col(business_key).isNotNull()).withColumn("_first", F.min("start_date").over(Window.partitionBy(business_key)) == F.col("start_date"))
    asked = dates.select(business_key, date).where(F.col(business_key).isNotNull()).distinct()
    valid = (F.col("_first") | (F.col("start_date") <= F.col(date))) & (F.col("end_date").isNull() | (F.col("end_date") > F.col(date)))
    values = F.struct("start_date", *[c for c in dim.columns if c not in (business_key, "start_date")])
    return asked.join(versions, business_key).where(valid).groupBy(business_key, date).agg(F.max(values).alias("_v")).select(business_key, date, "_v.*")
