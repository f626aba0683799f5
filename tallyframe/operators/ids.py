"""Dense surrogate ids without a single-task numbering step.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned and sorted, each row takes its position inside its
partition, and a table of per-partition row counts (one row per partition,
so its size is bounded by the partition count) gives every partition its
starting offset.  The tagged rows are checkpointed first, so the counts and
the ids come from the same materialized rows even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import work_root


def dense_ids(df: DataFrame, order_by: list[Column] | None, start: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` without gaps.

    With ``order_by`` the ids follow that order; rows equal in every sort key
    take consecutive ids in any order.  Without it the order is arbitrary.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order_by) if order_by else df
    part = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_row"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.lit(start).cast("long") + F.col("_offset") + F.col("_row")).alias(id_col),
        *[F.col(c) for c in df.columns],
    )
