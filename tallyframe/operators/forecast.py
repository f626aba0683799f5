"""Hourly demand of items, forecast from their past order lines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.time import ntz_literal

HOURS = range(24)


def _by_hour() -> Column:
    """Rows in each hour of the day, as an array."""
    return F.array(*[F.count(F.when(F.hour("timestamp") == h, F.lit(1))) for h in HOURS])


def hourly_forecast(orders: DataFrame, start: datetime, end: datetime, days: int = 3, pooled: int = 1000) -> DataFrame:
    """Expected order lines per item and hour of the ``days`` after ``end``, from rows timed ``start`` to ``end``.

    Returns ``itemId, startTime, lines`` for every item of the history; both bounds
    are midnights.  An item keeps its average number of lines a day.  Most items
    have too few lines to tell at which hours they are ordered, so the hours of all
    items together count as ``pooled`` more lines of each.
    """
    history = orders.where((F.col("timestamp") >= ntz_literal(start)) & (F.col("timestamp") < ntz_literal(end)))
    per_item = history.groupBy("itemId").agg(_by_hour().alias("own"), F.count("*").alias("total"))
    everyone = history.agg(F.transform(_by_hour(), lambda n: n / F.count("*"))).scalar()
    share = (F.get("own", F.col("hour")) + pooled * F.get("everyone", F.col("hour"))) / (F.col("total") + pooled)
    hours = [F.struct(ntz_literal(end + timedelta(days=d, hours=h)).alias("startTime"), F.lit(h).alias("hour")) for d in range(days) for h in HOURS]
    return (
        per_item.withColumn("everyone", everyone)
        .select("*", F.inline(F.array(*hours)))
        .select("itemId", "startTime", (F.col("total") / (end - start).days * share).alias("lines"))
    )
