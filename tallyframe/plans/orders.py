"""Order jobs and reports over the exports (``order_rows``) and the orders table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.time import SECOND_MICROS, floor_utc
from tallyframe.operators import orders as O
from tallyframe.operators.baskets import companions
from tallyframe.operators.forecast import hourly_forecast
from tallyframe.operators.ids import dense_ids
from tallyframe.operators.messages import decode_orders, encode_orders, good_orders, body_digest
from tallyframe.operators.reconcile import multiset_diff
from tallyframe.operators.windows import WINDOW_KEY, compare_counts, window_counts
from tallyframe.plans import table, table_path
from tallyframe.session import new_work_dir
from tallyframe.sources.jdbc import id_range_predicates, jdbc_append
from tallyframe.sources.messages import publish_messages
from tallyframe.sources.tables import ORDERS_SCHEMA, WINDOW_COUNTS_SCHEMA, append_table, max_id, read_table, read_table_or_empty, write_new_table

# Event-time span covered by the daily exports: [start, end).
EXPORT_PERIOD = ("2024-05-01 00:00:00", "2024-05-12 00:00:00")


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "order_rows")


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return O.valid_orders(_rows(spark, base))


def _in_period(df: DataFrame, period: tuple[str, str] = EXPORT_PERIOD) -> DataFrame:
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in period)
    return df.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


# ---------------------------------------------------------------- jobs


def orders_load_job(spark: SparkSession, export_rows: DataFrame, orders_table: str, rejects_table: str) -> tuple[DataFrame, DataFrame]:
    """Validate export rows: append the valid ones to the orders table, write the others to a new side table.

    Resent copies count once.  New ids continue above the table's current
    maximum, in time order.  Returns (appended rows, rejected rows with reason).
    """
    write_new_table(O.orders_rejects(export_rows), rejects_table)
    existing = read_table_or_empty(spark, orders_table, ORDERS_SCHEMA)
    after = max_id(existing)
    numbered = O.surrogate_ids(O.valid_orders(export_rows), after)
    append_table(numbered, orders_table)
    appended = read_table_or_empty(spark, orders_table, ORDERS_SCHEMA).where(F.col("id") > after)
    return appended, spark.read.parquet(rejects_table)


def orders_load_jdbc(export_rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Validate export rows and append the valid ones to an orders table over JDBC.

    The database's sequence fills ``id``.  Returns the rejected rows with reason.
    """
    jdbc_append(O.valid_orders(export_rows), url, table, properties)
    return O.orders_rejects(export_rows)


def range_scan(spark: SparkSession, path: str, column: str = "id", lower: int = 1, upper: int = 1, partitions: int = 1) -> DataFrame:
    """Read a table folder as the union of disjoint, covering ranges of ``column``.

    The same ranges a partitioned JDBC read uses; on Parquet each range is a
    pushed-down filter, so row groups outside it are skipped by statistics.
    """
    parts = [read_table(spark, path, ORDERS_SCHEMA).where(p) for p in id_range_predicates(column, lower, upper, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reports


def orders_conform(spark: SparkSession, base: str) -> DataFrame:
    """Every export row typed, with the columns whose text does not fit."""
    return O.orders_conform(_rows(spark, base))


def not_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Export rows missing an order id or item id."""
    return O.not_null_check(_rows(spark, base))


def orders_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct export rows failing a check, with the first check failed."""
    return O.orders_rejects(_rows(spark, base))


def surrogate_id(spark: SparkSession, base: str) -> DataFrame:
    """Valid export rows numbered after the orders table's greatest id."""
    after = max_id(table(spark, base, "stored_orders"))
    return O.surrogate_ids(_valid(spark, base), after)


def orders_resent_lines_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One copy of every export line that a resent file delivered twice."""
    return O.resent_lines_dedup(_rows(spark, base))


def orders_id_check(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the orders table that are null or repeated."""
    return O.primary_key_check(table(spark, base, "stored_orders"), "id")


def stored_orders_scan(
    spark: SparkSession, base: str, lower: int | None = None, upper: int | None = None, partitions: int = 8
) -> DataFrame:
    """The whole orders table, read as disjoint ranges of its id, by default between its least and greatest one."""
    if lower is None or upper is None:
        least, greatest = table(spark, base, "stored_orders").agg(F.min("id"), F.max("id")).first()
        lower, upper = (least or 0) if lower is None else lower, (greatest or 0) if upper is None else upper
    return range_scan(spark, table_path(base, "stored_orders"), "id", lower, upper, partitions)


def item_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid export rows counted per item and one-hour window."""
    return window_counts(_valid(spark, base), "1 hour")


def item_window_counts_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Valid export rows counted per item and one-hour window sliding by 30 minutes."""
    return window_counts(_valid(spark, base), "1 hour", "30 minutes")


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per order: lines, units, value, first and last time of its valid rows."""
    return O.order_totals(_valid(spark, base))


def item_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per item and UTC day: lines, units and value of its valid rows."""
    return O.item_daily_totals(_valid(spark, base))


def top_items_per_day(spark: SparkSession, base: str) -> DataFrame:
    """The ten items with most valid rows on each UTC day."""
    return O.top_items_per_day(_valid(spark, base), 10)


def returns_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Per item: returned lines (negative quantity), units and value."""
    return O.returns_by_item(_valid(spark, base))


def export_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: rows, distinct rows, resent copies, valid and rejected lines."""
    return O.export_file_audit(_rows(spark, base))


def item_id_variants(spark: SparkSession, base: str) -> DataFrame:
    """Item ids that differ only in case or surrounding white space, per source."""
    batch = _rows(spark, base).select("itemId", F.lit("batch").alias("source"))
    stream = decode_orders(table(spark, base, "order_messages"), keep=()).select("itemId", F.lit("stream").alias("source"))
    stored = table(spark, base, "stored_orders").select("itemId", F.lit("table").alias("source"))
    return O.item_id_variants(batch.unionByName(stream).unionByName(stored))


def item_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected order lines per item and hour of the three days after the export period."""
    return hourly_forecast(_valid(spark, base), *[datetime.fromisoformat(t) for t in EXPORT_PERIOD])


def item_companions(spark: SparkSession, base: str) -> DataFrame:
    """For every item, the five items found on most orders with it, over stored and exported orders."""
    stored = table(spark, base, "stored_orders").select("orderId", "itemId")
    return companions(stored.unionByName(_valid(spark, base).select("orderId", "itemId")))


def orders_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish valid export rows as JSON messages to a new topic folder and read them back."""
    out = new_work_dir(spark, "order-topic")
    publish_messages(encode_orders(_valid(spark, base)), out)
    return spark.read.parquet(out)


def orders_batch_stream_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Export lines and stream messages of the export period found on one side only."""
    cols = [F.col(c) for c in ("orderId", "itemId", "quantity", "price")]
    second = floor_utc(F.col("timestamp"), SECOND_MICROS).alias("timestamp")
    batch = _valid(spark, base).select(*cols, second)
    stream = _in_period(good_orders(decode_orders(table(spark, base, "order_messages"), keep=()))).select(*cols, second)
    return multiset_diff(batch, stream, "batch_only", "stream_only")


def window_counts_batch_vs_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly item counts from the exports against the retry-free stream, where they differ."""
    batch = window_counts(_valid(spark, base), "1 hour")
    # Copies of a message share its body and so its time: they can be dropped after the period is cut out.
    messages = decode_orders(table(spark, base, "order_messages"), keep=("key", "value"))
    unique = body_digest(_in_period(messages.where(F.col("reason").isNull())))
    stream = window_counts(unique.select("key", "body_digest", "itemId", "timestamp").distinct(), "1 hour")
    return compare_counts(batch, stream, "batch_count", "stream_count")


def backfill_window_counts_job(spark: SparkSession, orders: DataFrame, window_table: str, duration: str = "1 hour") -> DataFrame:
    """Append per-item window counts of stored orders for windows the table lacks.

    Orders without a time are left out.  New rows get ids above the table's
    maximum.  Returns the appended rows.
    """
    existing = read_table_or_empty(spark, window_table, WINDOW_COUNTS_SCHEMA)
    after = max_id(existing)
    counts = window_counts(orders.where(F.col("timestamp").isNotNull()), duration)
    new = counts.join(existing.select(*WINDOW_KEY), list(WINDOW_KEY), "left_anti")
    append_table(dense_ids(new, [F.col("startTime"), F.col("itemId")], after + 1), window_table)
    return read_table_or_empty(spark, window_table, WINDOW_COUNTS_SCHEMA).where(F.col("id") > after)
