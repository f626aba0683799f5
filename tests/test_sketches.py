"""Approximate per-item statistics stay within their stated error."""

import math

from pyspark.sql import functions as F

from tallyframe.plans import messages as PM
from tallyframe.operators.messages import decode_orders, good_orders
from tallyframe.operators.sketches import heavy_hitters, quantiles_per_group


def test_distinct_orders_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    est = {r.itemId: r.orders for r in PM.distinct_orders_per_item_approx(spark, base).collect()}
    good = good_orders(decode_orders(spark.read.parquet(f"{base}/order_messages.parquet"), keep=()), require_time=False)
    exact = {r.itemId: r.n for r in good.groupBy("itemId").agg(F.countDistinct("orderId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_within_rank_tolerance(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.itemId: r for r in PM.price_quantiles_approx(spark, base).collect()}
    good = good_orders(decode_orders(spark.read.parquet(f"{base}/order_messages.parquet"), keep=()), require_time=False)
    prices = good.where(F.col("price").isNotNull()).groupBy("itemId").agg(F.sort_array(F.collect_list("price")).alias("p"))
    for r in prices.collect():
        n = len(r.p)
        assert got[r.itemId].n == n
        for q, value in ((0.5, got[r.itemId].p50), (0.9, got[r.itemId].p90)):
            exact_rank = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(r.p) if v == value]
            assert any(abs(k - exact_rank) <= tol for k in ranks)


def test_skewed_group_quantiles(spark):
    df = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"), F.col("id").cast("int").alias("v"))
    row = {r.g: r for r in quantiles_per_group(df, "g", "v").collect()}["hot"]
    assert row.n == 66_667
    assert abs(row.p50 - 100_000) <= 0.01 * 200_000


def test_heavy_hitters_exact(spark):
    counts = spark.createDataFrame([("a", 50), ("b", 30), ("c", 1)], "itemId string, count long")
    assert sorted(r.itemId for r in heavy_hitters(counts, 0.1).collect()) == ["a", "b"]
