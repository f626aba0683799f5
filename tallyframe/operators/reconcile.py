"""Order-insensitive comparison of results and inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def result_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows missing from ``actual`` or unexpected in it, as multisets, tagged by ``side``."""
    missing = expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    unexpected = actual.exceptAll(expected).withColumn("side", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def multiset_diff(left: DataFrame, right: DataFrame, left_side: str, right_side: str) -> DataFrame:
    """One row per surplus occurrence of a tuple on either side, tagged by ``side``.

    A tuple held ``a`` times on the left and ``b`` times on the right gives
    ``|a - b|`` rows.  Tuples are counted per side in one aggregation (nulls
    match nulls), and only the surplus is expanded again.
    """
    columns = left.columns
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("_l").alias("_a"), F.sum("_r").alias("_b"))
    surplus = counts.where(F.col("_a") != F.col("_b")).select(
        F.when(F.col("_a") > F.col("_b"), F.lit(left_side)).otherwise(F.lit(right_side)).alias("side"),
        *columns,
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_a") - F.col("_b")).cast("int"))).alias("_copy"),
    )
    return surplus.drop("_copy")


def fuller_side(first: DataFrame, second: DataFrame, key: list[Column]) -> DataFrame:
    """Of every group of rows with equal ``key``, nulls included, the rows of the side that has more; on a tie the first's.

    Each side's rows stay as they are.  One window adds up the votes of a group,
    and spills to disk if the group is large.
    """
    both = first.withColumn("_first", F.lit(True)).unionByName(second.withColumn("_first", F.lit(False)))
    votes = F.sum(F.when(F.col("_first"), 1).otherwise(-1)).over(Window.partitionBy(*key))
    return both.withColumn("_votes", votes).where((F.col("_votes") >= 0) == F.col("_first")).select(first.columns)
