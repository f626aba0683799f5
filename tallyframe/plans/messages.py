"""Reports over the order messages (``order_messages``) and the window-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import messages as M
from tallyframe.operators import sketches as S
from tallyframe.operators import windows as WN
from tallyframe.plans import table
from tallyframe.session import new_work_dir
from tallyframe.sources.tables import write_new_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "order_messages")


def _counted(spark: SparkSession, base: str) -> DataFrame:
    """Good messages with an event time, retries included."""
    return M.good_orders(M.decode_orders(_messages(spark, base), keep=()))


def order_messages_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every message decoded into typed order columns, with a reject reason."""
    return M.decode_orders(_messages(spark, base))


def order_messages_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write rejected messages to a new side table and return its rows."""
    out = new_work_dir(spark, "quarantine")
    write_new_table(M.quarantine(_messages(spark, base)), out)
    return spark.read.parquet(out)


def quarantine_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per reason, topic partition and produce hour."""
    return M.quarantine_summary(_messages(spark, base))


def stream_partition_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: messages, first and last offset, last produce time."""
    return M.partition_offsets(_messages(spark, base))


def stream_consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per stream job and topic partition: how far the committed position trails the last message."""
    # Written first, so that Spark knows its size: a row for each job and partition is broadcast, and no message is shuffled.
    positions = new_work_dir(spark, "stream-positions")
    write_new_table(M.stream_positions(table(spark, base, "stream_commits"), _messages(spark, base)), positions)
    return M.consumer_lag(spark.read.parquet(positions), _messages(spark, base))


def message_lateness_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Good messages counted by how far event time trails produce time."""
    return M.lateness_histogram(_messages(spark, base))


def distinct_orders_per_item_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders among each item's good messages."""
    good = M.good_orders(M.decode_orders(_messages(spark, base), keep=()), require_time=False)
    return S.distinct_per_group(good, "itemId", "orderId", "orders")


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of line price per item."""
    good = M.good_orders(M.decode_orders(_messages(spark, base), keep=()), require_time=False)
    return S.quantiles_per_group(good.where(F.col("price").isNotNull()), "itemId", "price")


def orders_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Counted messages, units and value per UTC hour of event time."""
    return WN.hourly_totals(_counted(spark, base))


def busiest_window_per_item(spark: SparkSession, base: str) -> DataFrame:
    """Each item's one-hour window with most counted messages."""
    return WN.busiest_window(WN.window_counts(_counted(spark, base), "1 hour"))


def hot_item_windows(spark: SparkSession, base: str) -> DataFrame:
    """Items holding at least 5% of a one-hour window's counted messages."""
    return WN.hot_windows(WN.window_counts(_counted(spark, base), "1 hour"), 0.05)


# ---------------------------------------------------------------- window-count table


def _stored_windows(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "stored_window_counts")


def window_counts_duplicate_check(spark: SparkSession, base: str) -> DataFrame:
    """Windows stored more than once in the window-count table."""
    return WN.duplicate_windows(_stored_windows(spark, base))


def window_counts_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored windows from 2024-05-01 on whose count the messages do not confirm."""
    since = F.lit("2024-05-01 00:00:00").cast("timestamp_ntz")
    stored = WN.latest_windows(_stored_windows(spark, base).where(F.col("startTime") >= since))
    return WN.audit_windows(stored, _counted(spark, base))
