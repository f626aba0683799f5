"""End-to-end jobs and named reports.

Reports take ``(spark, base)``, where ``base`` is a folder holding one
Parquet file per table (``text_lines.parquet``, ``order_rows.parquet``,
``order_messages.parquet``, ``stored_orders.parquet``,
``stored_window_counts.parquet``), and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"
