"""Intermediate tables, and joins with the result of an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from the session's work folder: computed once, whatever executors are lost, and of known size."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_totals(rows: DataFrame, totals: DataFrame, *on: str, how: str = "inner") -> DataFrame:
    """Join rows to an aggregation by its keys, such that adaptive execution can split the rows of a hot key.

    It splits a key only where both sides are shuffled for the join alone, and an
    aggregation by the same keys would spare its side that shuffle.  One more key,
    which is always 0, makes Spark shuffle the totals again.
    """
    zero = F.pmod(F.xxhash64(*on), F.lit(1))
    return rows.withColumn("_zero", zero).join(totals.withColumn("_zero", zero), [*on, "_zero"], how).drop("_zero")
