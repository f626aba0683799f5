"""Per-group distinct counts, quantiles and heavy hitters.

Sketches have a bounded size per group, so a hot item costs one sketch per
task in the shuffle, however many messages it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Number of distinct non-null ``value``s of each ``group``, counted exactly.

    With many groups a HyperLogLog sketch per group and task would outweigh
    the data, and small groups would miss by one value in a hundred.  Two
    aggregations instead: (group, value) pairs are deduplicated map-side and
    shuffled by the pair, so a hot group is spread over all tasks, then the
    pairs are counted per group, again combined map-side.
    """
    pairs = df.where(F.col(value).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias(out))


def quantiles_per_group(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Row count, median and 90th percentile of ``value`` per group (Greenwald-Khanna).

    The rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        group,
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def heavy_hitters(counts: DataFrame, share: float, key: str = "itemId", count: str = "count") -> DataFrame:
    """Keys holding at least ``share`` of the summed ``count``s.

    ``counts`` holds one exact count per key (already combined map-side), so
    the result meets any error bound; the total is a scalar subquery.
    """
    total = counts.agg(F.coalesce(F.sum(count), F.lit(0))).scalar()
    return counts.where(F.col(count) >= F.lit(share) * total).select(key, count)
