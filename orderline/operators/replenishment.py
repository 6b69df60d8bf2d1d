"""Plan stock transfers between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_transfers(inventory: DataFrame) -> DataFrame:
    """``(sku_id, from_warehouse_id, to_warehouse_id, quantity)``: free stock that covers units reserved beyond what is on hand.

    Per SKU the lacking units of all warehouses stand in one line, by
    warehouse, and the free units in another; units at the same place in both
    lines meet.  Running totals give the places where a warehouse's units end.
    Between two neighbouring ends, of either line, there is one giving and one
    receiving warehouse at most, so each stretch becomes a transfer without
    pairing warehouses.  Rows without a SKU or warehouse take no part.
    """
    spare = F.col("on_hand_qty") - F.col("reserved_qty")
    stock = inventory.where("sku_id is not null and warehouse_id is not null").select("sku_id", "warehouse_id", F.abs(spare).alias("units"), (spare < 0).alias("lacks")).where("units > 0")
    line = Window.partitionBy("sku_id", "lacks").orderBy("warehouse_id")
    ends = stock.withColumn("end", F.sum("units").over(line))
    side = lambda lacks: F.max(F.when(F.col("lacks") == lacks, F.col("warehouse_id")))
    cuts = ends.groupBy("sku_id", "end").agg(side(False).alias("giver"), side(True).alias("taker"))
    # from the far end back, so that the warehouse whose units end next is the last one seen
    back = Window.partitionBy("sku_id").orderBy(F.desc("end"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = cuts.select(
        "sku_id",
        F.last("giver", ignorenulls=True).over(seen).alias("from_warehouse_id"),
        F.last("taker", ignorenulls=True).over(seen).alias("to_warehouse_id"),
        (F.col("end") - F.lead("end", 1, 0).over(back)).alias("quantity"),
    )
    return stretches.where("from_warehouse_id is not null and to_warehouse_id is not null")
