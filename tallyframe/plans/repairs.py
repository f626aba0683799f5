"""Jobs that mend the rows of a table in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.orders import item_spellings
from tallyframe.operators.windows import latest_windows
from tallyframe.session import new_work_dir
from tallyframe.sources.tables import ORDERS_SCHEMA, WINDOW_COUNTS_SCHEMA, read_table, replace_table, write_new_table


def window_counts_repair_job(spark: SparkSession, window_table: str) -> DataFrame:
    """Keep only the latest write of every window in the window-count table, and return the table."""
    replace_table(latest_windows(read_table(spark, window_table, WINDOW_COUNTS_SCHEMA)), window_table)
    return read_table(spark, window_table, WINDOW_COUNTS_SCHEMA)


def item_ids_repair_job(spark: SparkSession, orders_table: str, other_ids: DataFrame) -> DataFrame:
    """Give every item one spelling throughout the orders table, and return the table.

    Spellings that differ only in case or surrounding white space are one item's.
    The most common one is right, counting the table's rows and those of
    ``other_ids``, which holds the ``itemId`` of every row of other sources.
    """
    orders = read_table(spark, orders_table, ORDERS_SCHEMA)
    # Written first, so that Spark knows its size: a short list is broadcast, a long one is joined by item.
    spellings = new_work_dir(spark, "item-spellings")
    write_new_table(item_spellings(orders.select("itemId").unionByName(other_ids.select("itemId"))), spellings)
    right = F.coalesce("right", "itemId").alias("itemId")
    mended = orders.join(spark.read.parquet(spellings), "itemId", "left").select(*[right if c == "itemId" else F.col(c) for c in orders.columns])
    replace_table(mended, orders_table)
    return read_table(spark, orders_table, ORDERS_SCHEMA)
