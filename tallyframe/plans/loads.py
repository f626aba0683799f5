"""Loads and copies of the orders table that can be stopped anywhere and run again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_control
from tallyframe.functions.time import SECOND_MICROS, floor_utc
from tallyframe.operators import orders as O
from tallyframe.operators.messages import body_digest, quarantine, repair_orders, retry_free_orders
from tallyframe.operators.reconcile import fuller_side
from tallyframe.sources.tables import (
    ORDERS_SCHEMA,
    append_table,
    folder_names,
    max_id,
    path_exists,
    read_table_or_empty,
    rename_folder,
    store,
    write_new_table,
)

# The record of loaded export lines: the file of each, and a digest of the whole line.
LOADED_SCHEMA = "source_file STRING, line BINARY"


def _publish(spark: SparkSession, orders_table: str, record: str) -> list[str]:
    """Move the rows of all recorded loads that still wait into the orders table, and return their folders."""
    names = folder_names(spark, record)
    waiting = [name for name in names if name.startswith("load-") and f"_{name}" in names]
    for name in waiting:
        rename_folder(spark, f"{record}/_{name}", f"{orders_table}/{name}")
    return [f"{orders_table}/{name}" for name in waiting]


def orders_load_once_job(spark: SparkSession, export_rows: DataFrame, orders_table: str, record: str) -> DataFrame:
    """Append the valid export rows that no earlier run has loaded, and return the rows that this run added.

    ``record``, a folder on the table's file system, is where runs note the lines
    they loaded.  A line is the same only if all its columns are, file name and line
    number included, so equal orders on different lines are all loaded.

    A run first writes its rows to a hidden folder.  They count as loaded once the
    record names their lines, in one step, and are then moved into the orders table,
    or by the next run if this one is stopped before.  Nothing else may number rows
    for the table between two such runs.  Of the record, only the part for the range
    of files at hand is read.
    """
    orders_table, record = orders_table.rstrip("/"), record.rstrip("/")
    added = _publish(spark, orders_table, record)
    first, last = export_rows.agg(F.min("source_file"), F.max("source_file")).first()
    loaded = read_table_or_empty(spark, record, LOADED_SCHEMA).where(F.col("source_file").between(first, last))
    new = O.valid_lines(export_rows).join(loaded.select("line"), "line", "left_anti")
    numbered = O.surrogate_ids(new, max_id(read_table_or_empty(spark, orders_table, ORDERS_SCHEMA)))
    if not numbered.isEmpty():
        name = f"load-{uuid.uuid4().hex}"
        numbered.select("id", *O.ORDER_COLUMNS).write.parquet(f"{record}/_{name}")
        store(numbered.select("source_file", "line"), f"{record}/{name}")
        added += _publish(spark, orders_table, record)
    return spark.read.schema(ORDERS_SCHEMA).parquet(*added) if added else spark.createDataFrame([], ORDERS_SCHEMA)


def orders_merge_load_job(
    spark: SparkSession, export_rows: DataFrame, messages: DataFrame, orders_table: str, rejects_table: str, quarantine_table: str
) -> DataFrame:
    """Append orders that came by the exports, by the message topic or both ways, and return the rows added.

    Lines of both sources are the same if order, item (without surrounding white
    space, in any case) and second agree.  The source that has more of them is
    taken whole, the exports on a tie: nothing is counted twice, and what came only
    one way is kept.  Rejected lines and messages go to new side tables.
    """
    write_new_table(O.orders_rejects(export_rows), rejects_table)
    write_new_table(quarantine(messages), quarantine_table)
    same = [F.col("orderId"), F.upper(trim_control(F.col("itemId"))), floor_utc(F.col("timestamp"), SECOND_MICROS)]
    orders = fuller_side(O.valid_orders(export_rows), retry_free_orders(messages).select(*O.ORDER_COLUMNS), same)
    after = max_id(read_table_or_empty(spark, orders_table, ORDERS_SCHEMA))
    append_table(O.surrogate_ids(orders, after), orders_table)
    return read_table_or_empty(spark, orders_table, ORDERS_SCHEMA).where(F.col("id") > after)


def orders_offload_job(spark: SparkSession, orders: DataFrame, copy: str) -> DataFrame:
    """Copy the rows of the orders table that no earlier run has copied into files by day, and return the whole copy.

    ``orders`` may come from a database: only ids above the greatest one copied are
    read, a filter that it can apply itself.  Each run's files appear all at once, as
    ``run`` 1, 2 and so on, so a run that is stopped leaves nothing and is run again.
    """
    schema = f"run INT, day DATE, {ORDERS_SCHEMA}"
    runs = sorted(int(name.removeprefix("run=")) for name in folder_names(spark, copy) if name.startswith("run="))
    if runs:
        orders = orders.where(F.col("id") > max_id(spark.read.schema(ORDERS_SCHEMA).parquet(f"{copy}/run={runs[-1]}")))
    if not orders.isEmpty():
        by_day = orders.withColumn("day", F.to_date("timestamp"))
        # A day's rows go to a few tasks, not one small file from each.
        store(by_day.hint("rebalance", "day"), f"{copy}/run={runs[-1] + 1 if runs else 1}", "day")
    copied = spark.read.schema(schema).parquet(copy) if path_exists(spark, copy) else spark.createDataFrame([], schema)
    return copied.select("run", "day", "id", *O.ORDER_COLUMNS)


def quarantine_reload_job(spark: SparkSession, messages: DataFrame, orders_table: str, quarantine_table: str) -> DataFrame:
    """Append rejected messages whose meaning is clear to the orders table, and return the rows added.

    Copies of a message, with equal key and body, are appended once.  All others
    stay in quarantine, a new table, with their reason.
    """
    rejected = body_digest(repair_orders(messages))
    write_new_table(rejected.where(~F.col("repaired")).select("topic", "partition", "offset", "produced", "reason", "value"), quarantine_table)
    orders = rejected.where("repaired").groupBy("key", "body_digest").agg(F.min(F.struct(*O.ORDER_COLUMNS)).alias("order")).select("order.*")
    after = max_id(read_table_or_empty(spark, orders_table, ORDERS_SCHEMA))
    append_table(O.surrogate_ids(orders, after), orders_table)
    return read_table_or_empty(spark, orders_table, ORDERS_SCHEMA).where(F.col("id") > after)
