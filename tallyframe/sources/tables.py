"""Tables kept as folders of Parquet files.

A table folder may hold part files directly and in sub-folders written by
separate appends (one per stream micro-batch), so it is always read with a
recursive listing.  Neither appends nor replacements remove existing files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Schema of the orders table; ``id`` is the surrogate key.
ORDERS_SCHEMA = "id BIGINT, orderId STRING, itemId STRING, quantity INT, price INT, timestamp TIMESTAMP_NTZ"

# Schema of the per-item window-count table.
WINDOW_COUNTS_SCHEMA = "id BIGINT, itemId STRING, count INT, startTime TIMESTAMP_NTZ, endTime TIMESTAMP_NTZ"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def rename_folder(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder another name on its file system; fails if the name is taken."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(old), jvm.org.apache.hadoop.fs.Path(new)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"can't rename {old} to {new}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and its files; only for folders that the caller itself has written in the same run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, hidden ones included; none if there is no such path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path) if entry.isDirectory())


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def stream_files(reader, spark: SparkSession, path: str):
    """Point a file stream reader at ``path``: a folder, or one file within its folder."""
    if path_is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a Parquet table folder (or single file), appended parts included."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a table folder, or no rows when nothing was written there yet."""
    if path_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to a Parquet table folder."""
    df.write.mode("append").parquet(path)


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table folder; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def store(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write a new folder of a table so that all its rows appear at once, or none if the job is stopped."""
    hidden = f"{folder.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(hidden)
    rename_folder(rows.sparkSession, hidden, folder)


def replace_table(df: DataFrame, path: str) -> str:
    """Put the rows of ``df``, which may be read from the table itself, in place of the table's rows.

    The rows are written beside the table, which keeps its name until they are
    complete.  Then the folders change names, so no former file is lost: they
    are in the folder whose path is returned.  Nothing else may write to the
    table meanwhile.
    """
    spark, table, version = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex[:12]
    df.write.parquet(f"{table}.new-{version}")
    rename_folder(spark, table, f"{table}.old-{version}")
    rename_folder(spark, f"{table}.new-{version}", table)
    return f"{table}.old-{version}"


def max_id(df: DataFrame, column: str = "id") -> int:
    """Greatest value of ``column``, or 0 for an empty table.  One scalar reaches the driver."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
