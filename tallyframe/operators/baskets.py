"""Items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def companions(orders: DataFrame, top: int = 5, together: int = 500) -> DataFrame:
    """For every ``itemId``, the ``top`` other items found on most orders with it.

    Returns ``itemId, rank, companion, orders, share``; ``share`` is the part of the
    item's orders that hold the companion too.  Ties go to the first companion in
    code-point order.  Rows with an empty or null ``orderId`` belong to no order.

    The pairs of an order grow with the square of its items, which its size in
    bytes does not show.  So an order with more than ``together`` items is dealt
    out: each share of its items is paired with all of them in a task of its own.
    Pairs are counted once, whichever item comes first, and map-side.
    """
    held = orders.where(F.col("orderId") != "").select("orderId", "itemId").distinct()
    shares = F.ceil(F.count("*").over(Window.partitionBy("orderId")) / together).cast("int")
    sized = held.withColumn("shares", shares)
    some = sized.select("orderId", F.pmod(F.xxhash64("itemId"), "shares").cast("int").alias("share"), F.col("itemId").alias("a"))
    every = sized.select("orderId", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("itemId").alias("b"))
    pairs = some.join(every, ["orderId", "share"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders"))

    ways = F.array(*[F.struct(F.col(x).alias("itemId"), F.col(y).alias("companion"), "orders") for x, y in ("ab", "ba")])
    best = Window.partitionBy("itemId").orderBy(F.col("orders").desc(), "companion")
    ranked = pairs.select(F.inline(ways)).withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= top)
    totals = held.groupBy("itemId").agg(F.count("*").alias("total"))
    return ranked.join(totals, "itemId").select("itemId", "rank", "companion", "orders", (F.col("orders") / F.col("total")).alias("share"))
