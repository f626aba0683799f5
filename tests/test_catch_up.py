"""Stream jobs that are brought up to date, rejected messages that are repaired, and forecasts held against what came."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import messages as M
from tallyframe.operators.forecast import hourly_forecast
from tallyframe.plans.orders import item_demand_forecast

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_forecast_keeps_daily_lines_and_borrows_hours(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [("rare", start + dt.timedelta(hours=3))] + [("often", start + dt.timedelta(days=d, hours=h)) for d in range(2) for h in (9, 10, 11) for _ in range(500)]
    rows += [("often", start + dt.timedelta(days=2)), ("often", None)]
    orders = spark.createDataFrame(rows, "itemId string, timestamp timestamp_ntz")
    got = hourly_forecast(orders, start, start + dt.timedelta(days=2), days=1).collect()
    lines = {(r.itemId, r.startTime.hour): r.lines for r in got}
    assert len(got) == 48 and {r.startTime.date() for r in got} == {dt.date(2024, 5, 3)}
    assert sum(n for (item, _), n in lines.items() if item == "rare") == pytest.approx(0.5)
    assert lines["rare", 9] == pytest.approx(0.5 / 3, rel=0.01) and lines["often", 9] == pytest.approx(500, rel=0.01) and lines["often", 12] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_simple_ones(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    first, last = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 15)
    came = M.retry_free_orders(spark.read.parquet(f"{base}/order_messages.parquet"))
    came = came.where(F.col("timestamp").between(F.lit(first), F.lit(last))).groupBy("itemId", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("startTime")).count()
    forecast = item_demand_forecast(spark, base)
    from tallyframe.operators.orders import valid_orders

    history = valid_orders(spark.read.parquet(f"{base}/order_rows.parquet")).where(F.col("timestamp").between(F.lit(dt.datetime(2024, 5, 1)), F.lit(first)))
    steady = history.groupBy("itemId").agg((F.count("*") / 264).alias("steady"))
    daily = history.groupBy("itemId", F.hour("timestamp").alias("hour")).agg((F.count("*") / 11).alias("daily"))
    rows = forecast.withColumn("hour", F.hour("startTime")).join(steady, "itemId").join(daily, ["itemId", "hour"], "left").join(came, ["itemId", "startTime"], "left")
    truth = F.coalesce("count", F.lit(0))
    errors = rows.na.fill(0, ["daily"]).agg(*[F.sum((F.col(c) - truth) ** 2).alias(c) for c in ("lines", "steady", "daily")]).first()
    assert errors.lines < errors.steady and errors.lines < errors.daily
