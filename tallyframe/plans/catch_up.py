"""Bringing stopped stream jobs up to date from the topic and, where it has forgotten messages, from their archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ids import dense_ids
from tallyframe.operators.messages import stream_positions
from tallyframe.session import new_work_dir
from tallyframe.sources.tables import max_id, path_exists, read_table, store, write_new_table

COMMITS_SCHEMA = "commit_id BIGINT, job STRING, batch_id BIGINT, topic STRING, partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
HANDED_SCHEMA = "job STRING, topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, source STRING"


def catch_up_job(spark: SparkSession, commits_table: str, topic: DataFrame, archive: DataFrame, inbox: str) -> DataFrame:
    """Hand every job the messages it has not read, commit its new positions, and return what was handed over.

    ``archive`` holds all messages, ``topic`` those that the broker still has, which
    are taken from there.  Each run writes one folder of ``inbox``, whose files, read
    in the order of their names, have each partition's messages by offset.

    The folder is named after the last commit before it.  A run stopped between
    handing over and committing has left that folder; the next one commits what is
    in it first, so that no job gets a message twice.
    """
    commits = read_table(spark, commits_table, COMMITS_SCHEMA)
    last = max_id(commits, "commit_id")
    folder = f"{inbox.rstrip('/')}/after-{last:020d}"
    if not path_exists(spark, folder):
        # Written first, so that Spark knows the size of this short list and broadcasts it.
        positions = new_work_dir(spark, "stream-positions")
        kept = topic.groupBy("topic", "partition").agg(F.min("offset").alias("first_kept"))
        start = F.coalesce("committed_offset", "first_offset").alias("start")
        write_new_table(stream_positions(commits, archive).join(kept, ["topic", "partition"], "left").select("job", "topic", "partition", start, "first_kept"), positions)
        due = spark.read.parquet(positions)
        forgotten = F.col("first_kept").isNull() | (F.col("offset") < F.col("first_kept"))
        parts = [
            messages.select("topic", "partition", "offset", "key", "value", "timestamp")
            .join(due, ["topic", "partition"])
            .where((F.col("offset") >= F.col("start")) & condition)
            .select("job", "topic", "partition", "offset", "key", "value", "timestamp", F.lit(source).alias("source"))
            for messages, source, condition in ((topic, "topic", F.lit(True)), (archive, "archive", forgotten))
        ]
        order = ["job", "topic", "partition", "offset"]
        handed = parts[0].unionByName(parts[1])
        store(handed.repartitionByRange(*order).sortWithinPartitions(*order), folder)
    handed = spark.read.schema(HANDED_SCHEMA).parquet(folder)
    reached = handed.groupBy("job", "topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    batches = commits.groupBy("job").agg((F.max("batch_id") + 1).alias("batch_id"))
    numbered = dense_ids(reached.join(batches, "job"), [F.col("job"), F.col("topic"), F.col("partition")], last + 1, "commit_id")
    # Later than every commit so far, whatever this machine's clock says.
    latest = commits.agg(F.max("committed_at")).scalar()
    now = F.greatest(F.current_timestamp(), latest + F.expr("INTERVAL 1 MICROSECOND"))
    if not numbered.isEmpty():
        columns = ["commit_id", "job", "batch_id", "topic", F.col("partition").cast("long").alias("partition"), "next_offset", now.alias("committed_at")]
        store(numbered.select(*columns), f"{commits_table.rstrip('/')}/after-{last:020d}")
    return handed
