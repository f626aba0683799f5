"""Text and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of a text file or folder; blank lines kept."""
    return spark.read.text(path)


def line_projection(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """View ``column`` as the string column ``value``, keeping the ``keep`` columns."""
    return df.select(*keep, F.col(column).cast("string").alias("value"))


def csv_sink(df: DataFrame, path: str, quote: str = '"', quote_all: bool = False, mode: str = "errorifexists") -> None:
    """Write headerless comma-separated part files; by default fail if ``path`` exists.

    A space as ``quote`` does not turn quoting off: a field holding a comma or
    space is wrapped in spaces and its backslashes and inner spaces are escaped
    with a backslash, and an empty field is written as ``""``.  A leading ``#`` is
    no reason to quote.
    """
    df.write.option("comment", "\0").csv(path, mode=mode, quote=quote, quoteAll=quote_all, header=False)


def csv_parts_scan(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Lines of every ``*.csv`` file below ``path``, recursively.

    With ``ordered`` the result carries ``file_path``, ``block_start`` and
    ``line_in_block``, which sort the lines in file-name order and, within a
    file, in file order (a large file may be read as several blocks).
    """
    lines = spark.read.text(path, pathGlobFilter="*.csv", recursiveFileLookup=True)
    if not ordered:
        return lines
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_in_block"),
        "value",
    )
