"""Versioned state tables for ``foreachBatch`` streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderline.operators.dedup import latest_per_key
from orderline.sources.sinks import committed_versions


class VersionedTable:
    """A table whose version ``n + 1`` is written by stream batch ``n``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def write(self, version: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")

    def latest(self) -> DataFrame:
        versions = committed_versions(self.spark, self.path)
        return self.read(versions[-1] if versions else 0)


def upsert_latest(previous: DataFrame, batch: DataFrame, keys: Sequence[str], recency: str) -> tuple[DataFrame, DataFrame]:
    """Rank a batch against the previous newest rows of the same keys.

    ``previous`` holds at most one row per key: the newest row of (at
    least) every key in ``batch``.  Returns ``(removed, added)``: previous
    rows that lost their place and the new newest rows.  Every previous key
    has a winner, so one left join of the winners with the previous rows on
    the key pairs them; NULL keys form one key.
    """
    from pyspark.sql import functions as F

    columns = previous.columns
    winners = latest_per_key(previous.unionByName(batch), keys, recency)
    old = previous.select(*[F.col(c).alias(f"_p_{c}") for c in columns], F.lit(True).alias("_had"))
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = eq if cond is None else cond & eq
    paired = winners.join(old, cond, "left")
    same = F.col("_had").isNotNull()
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    changed = paired.filter(~same)
    added = changed.select(*columns)
    removed = changed.filter(F.col("_had").isNotNull()).select(*[F.col(f"_p_{c}").alias(c) for c in columns])
    return removed, added


class KeyedLog:
    """Append-only log of the newest row per key, partitioned by key range.

    Each batch appends only the rows that became the newest of their key,
    tagged with the batch id; the current table is the row of the greatest
    batch id per key.  The log is partitioned by ``key div width`` so a batch
    that looks up the previous rows of its own keys reads only the key
    ranges it touches (dynamic partition pruning on the range column).  A
    replayed batch looks only at earlier batches and appends the same rows
    again, which the read collapses.
    """

    BUCKET, BATCH = "_key_range", "_batch_id"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, width: int, lookup: str | None = None):
        """``key`` identifies a row's newest state; ``lookup`` (default ``key``)
        is the column batches look rows up by and the log is partitioned on."""
        self.spark, self.path, self.schema, self.key, self.width = spark, path, schema, key, width
        self.lookup = lookup or key

    def _range(self, c: str):
        from pyspark.sql import functions as F

        return F.floor(F.col(c) / self.width).cast("long")

    def _all(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(self.BATCH, T.LongType()), T.StructField(self.BUCKET, T.LongType())])
        if not committed_or_present(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def _newest(self, log: DataFrame) -> DataFrame:
        return latest_per_key(log, [self.key], self.BATCH, nulls_newest=False)

    def current(self) -> DataFrame:
        """The newest row of every key."""
        return self._newest(self._all()).select(*self.schema.fieldNames())

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Newest rows, as of the batches before ``batch_id``, whose lookup
        column holds a value of ``keys``.

        Non-NULL values are matched with plain equality on the key range and
        the key, which lets Spark prune the log to the ranges present in
        ``keys``; the NULL key has its own range partition.
        """
        from pyspark.sql import functions as F

        log = self._all().filter(F.col(self.BATCH) < batch_id)
        wanted = keys.filter(F.col(self.lookup).isNotNull()).select(
            F.col(self.lookup).alias("_k"), self._range(self.lookup).alias("_r")
        ).distinct()
        cond = (F.col(self.BUCKET) == F.col("_r")) & (F.col(self.lookup) == F.col("_k"))
        found = log.join(wanted, cond, "left_semi")
        if keys.filter(F.col(self.lookup).isNull()).take(1):
            found = found.unionByName(log.filter(F.col(self.BUCKET).isNull() & F.col(self.lookup).isNull()))
        return self._newest(found).select(*self.schema.fieldNames())

    def exists(self) -> bool:
        return committed_or_present(self.spark, self.path)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        out = rows.select(*self.schema.fieldNames()).withColumn(self.BATCH, F.lit(batch_id).cast("long")).withColumn(self.BUCKET, self._range(self.lookup))
        # rows of a key range meet before the write, so that a batch adds a few files per range
        out.hint("rebalance", self.BUCKET).write.mode("append").partitionBy(self.BUCKET).parquet(self.path)


def committed_or_present(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))
