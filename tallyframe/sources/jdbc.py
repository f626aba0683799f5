"""Relational tables over JDBC (the orders and window-count tables).

Reads are split into ranges of the integer key so that every executor reads
its own slice in parallel.  The ranges cover all values: the first also takes
nulls and everything below the lower bound, the last everything above the
upper bound, so bounds and range count never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``partitions`` disjoint, covering ranges."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    partitions = min(partitions, upper - lower)
    if partitions <= 1:
        return ["1 = 1"]
    stride = (upper - lower) // partitions
    cuts = [lower + stride * i for i in range(1, partitions)]
    clauses = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    clauses += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    clauses.append(f"{column} >= {cuts[-1]}")
    return clauses


def jdbc_range_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    lower: int = 1,
    upper: int = 1,
    partitions: int = 1,
) -> DataFrame:
    """Read a whole table in parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, predicates=id_range_predicates(column, lower, upper, partitions), properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], omit: tuple[str, ...] = ()) -> None:
    """Append rows; ``omit`` drops columns the database fills itself, such as a sequence key."""
    df.drop(*omit).write.jdbc(url, table, mode="append", properties=properties)
