"""Connected components of a link table, in a logarithmic number of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.sources.workspace import ensure_checkpoint_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Per node ``a`` the smaller of itself and its smallest neighbour; checkpointed so that the join with it can split hot nodes."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node moves its smaller
    neighbours to the smallest of them.  Each step keeps components whole
    and ends in stars around their smallest node.  Links may repeat, point
    either way or join a node to itself; an empty table gives no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    turned = lambda x: x.select(F.col("b").alias("a"), F.col("a").alias("b"))
    own = links.where("a = b").select("a").distinct()
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _digest(links)
    while before[0]:
        both = links.union(turned(links))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct().checkpoint()
        joined = larger.join(_nearest(larger), "a")
        links = joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*").where("a <> b").distinct().checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = own.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).union(alone).groupBy("node").agg(F.min("component").alias("component"))
