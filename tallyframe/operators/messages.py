"""Order messages: decoding, quarantine, retry removal and delivery reports.

Every operator here works the same on a bounded DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.messages import field_lookups, order_object, parsed_body, repaired_fields, timestamp_ok, typed_fields
from tallyframe.functions.time import instant_to_utc, utc_micros, utc_to_instant

DECODED_COLUMNS = ("orderId", "itemId", "quantity", "price", "timestamp")


def _checked(df: DataFrame, keep: tuple[str, ...], repairs: bool = False) -> DataFrame:
    """The ``keep`` columns, the typed fields with a flag ``_ok_<name>`` each, whether the body is an ``_object``, and any repairs.

    The body is parsed once, each field is looked up once, and the time text
    is parsed once, in successive projections that Spark keeps apart because
    their outputs are used several times.
    """
    doc, repaired = F.col("_doc"), [f"_r_{name}" for name in ("quantity", "price", "timestamp")] if repairs else []
    parsed = df.select(*keep, *parsed_body(F.col("value")))
    opened = parsed.select(*keep, order_object().alias("_doc"))
    looked_up = opened.select(*keep, doc.isNotNull().alias("_object"), *field_lookups(doc), *(repaired_fields(doc) if repairs else []))
    typed = looked_up.select(*keep, "_object", "_t_timestamp", *typed_fields(), *repaired)
    return typed.select("*", timestamp_ok().alias("_ok_timestamp"))


def _reason() -> Column:
    """The first check that a message fails, or null."""
    reason = F.when(~F.col("_object"), F.lit("malformed"))
    for name in DECODED_COLUMNS:
        reason = reason.when(~F.col(f"_ok_{name}"), F.lit(name))
    return reason.alias("reason")


def _apart(decoded: DataFrame) -> DataFrame:
    """Keeps filters on decoded columns from being pushed below the projections, with the parse inlined into every condition.

    They don't pass a generator, which here makes one row of each.
    """
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def decode_orders(df: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decode JSON bodies into typed order columns and a ``reason``.

    ``reason`` is null for a good message, ``malformed`` when the body is not
    UTF-8 text of one JSON object, else the first failing field among
    orderId, itemId, quantity, price, timestamp.  Failing fields are null;
    the other fields keep their decoded values.  The ``keep`` columns pass
    through unchanged.
    """
    return _apart(_checked(df, keep).select(*keep, *DECODED_COLUMNS, _reason()))


def repair_orders(df: DataFrame) -> DataFrame:
    """Rejected messages with their ``reason`` and, if all their failing fields are ``repaired``, what they mean.

    A missing order id is the message's key, if that is text.  See
    ``repaired_fields`` for the others.  Item ids and broken bodies are never guessed.
    """
    key = F.col("key").cast("string")
    keep = ("key", "value", "topic", "partition", "offset", "timestamp")
    renamed = df.withColumnRenamed("timestamp", "produced")
    checked = _checked(renamed, (*keep[:-1], "produced"), repairs=True).withColumn("_r_orderId", F.when(F.is_valid_utf8(key), key))
    fields = {name: F.when(F.col(f"_ok_{name}"), F.col(name)).otherwise(F.col(f"_r_{name}")) for name in DECODED_COLUMNS if name != "itemId"}
    repaired = F.col("_object") & F.col("_ok_itemId")
    for name in fields:
        repaired &= F.col(f"_ok_{name}") | F.col(f"_r_{name}").isNotNull()
    values = [fields.get(name, F.col(name)).alias(name) for name in DECODED_COLUMNS]
    return _apart(checked.select(*keep[:-1], "produced", *values, _reason(), repaired.alias("repaired"))).where(F.col("reason").isNotNull())


def good_orders(decoded: DataFrame, require_time: bool = True) -> DataFrame:
    """Decoded messages without a reject reason (and, by default, with an event time)."""
    good = decoded.where(F.col("reason").isNull())
    return good.where(F.col("timestamp").isNotNull()) if require_time else good


def quarantine(df: DataFrame) -> DataFrame:
    """Messages with a reject reason, raw body bytes unchanged, for a side table."""
    produced = df.withColumnRenamed("timestamp", "produced")
    decoded = decode_orders(produced, keep=("topic", "partition", "offset", "produced", "value"))
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "produced",
        "reason",
        "value",
    )


def body_digest(df: DataFrame) -> DataFrame:
    """Add ``body_digest``, the SHA-256 of the body, as a compact retry key."""
    return df.withColumn("body_digest", F.unhex(F.sha2(F.col("value"), 256)))


def retry_free_orders(df: DataFrame) -> DataFrame:
    """Good decoded messages, each producer retry group reduced to its least (partition, offset).

    Copies share the body, so they decode alike; decoding first and keeping
    per (key, body digest) the least position with its fields is one
    map-side combined aggregation over small rows.
    """
    decoded = decode_orders(df, keep=("key", "value", "topic", "partition", "offset"))
    good = body_digest(decoded.where(F.col("reason").isNull()))
    first = good.groupBy("key", "body_digest").agg(
        F.min(F.struct("partition", "offset", "topic", *DECODED_COLUMNS)).alias("first")
    )
    return first.select(
        F.col("first.topic").alias("topic"),
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        *[F.col(f"first.{c}").alias(c) for c in DECODED_COLUMNS],
    )


def partition_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: messages read, first and last offset, last produce time."""
    return df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_produced"),
    )


# Lag buckets of produce time minus event time, lower bound inclusive, in
# microseconds; a negative lag means the event time is ahead.
LAG_BUCKETS = (
    ("0-1s", 0),
    ("1s-1m", 1_000_000),
    ("1m-10m", 60_000_000),
    ("10m-1h", 600_000_000),
    ("1h-1d", 3_600_000_000),
    ("1d+", 86_400_000_000),
)


def lateness_histogram(df: DataFrame) -> DataFrame:
    """Counts of good messages per bucket of produce time minus event time."""
    rows = decode_orders(df.withColumnRenamed("timestamp", "produced"), keep=("produced",))
    rows = good_orders(rows)
    lag = F.unix_micros("produced") - utc_micros(F.col("timestamp"))
    bucket = F.when(lag < 0, F.lit("ahead"))
    for name, low in reversed(LAG_BUCKETS):
        bucket = bucket.when(lag >= low, F.lit(name))
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Typed orders as ``key`` (the order id) and ``value``, a compact JSON object.

    The value is ``{"orderId":..,"itemId":..,"quantity":..,"price":..,"timestamp":..}``
    with nulls written out and the time as UTC with six fraction digits and ``Z``.
    """
    body = F.to_json(
        F.struct(*[F.col(c) for c in DECODED_COLUMNS]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"},
    )
    return orders.select(F.col("orderId").alias("key"), body.alias("value"))


def quarantine_summary(df: DataFrame) -> DataFrame:
    """Rejected messages per reason, topic partition and produce hour, to watch junk rates."""
    rejected = quarantine(df)
    return rejected.groupBy(
        "reason",
        "topic",
        "partition",
        instant_to_utc(F.window("produced", "1 hour").start).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def stream_positions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each stream job stands in every partition of the topics it reads: one row per ``job, topic, partition``.

    ``committed_offset`` is the next offset the job will read, from its last commit
    that names one, even if it is lower than earlier ones; null if there is none.
    ``first_offset`` and ``latest_offset`` are the partition's range.
    """
    commits = commits.withColumn("partition", F.col("partition").cast("int"))
    last = F.max(F.struct("committed_at", "commit_id", "next_offset")).alias("last")
    positions = commits.where(F.col("next_offset").isNotNull()).groupBy("job", "topic", "partition").agg(last)
    ranges = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("latest_offset"))
    return (
        commits.select("job", "topic")
        .distinct()
        .join(ranges, "topic")
        .join(positions, ["job", "topic", "partition"], "left")
        .select("job", "topic", "partition", F.col("last.next_offset").alias("committed_offset"), "first_offset", "latest_offset")
    )


def consumer_lag(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each position trails its partition: ``lag`` messages, of which the oldest was produced at ``oldest_unread``.

    The lag is negative where a position lies beyond the last message.
    """
    start = F.coalesce("committed_offset", "first_offset")
    unread = messages.select("topic", "partition", "offset", "timestamp").join(positions, ["topic", "partition"]).where(F.col("offset") >= start)
    oldest = unread.groupBy("job", "topic", "partition").agg(F.min("timestamp").alias("oldest_unread"))
    return positions.join(oldest, ["job", "topic", "partition"], "left").select(
        "job", "topic", "partition", "committed_offset", "latest_offset", (F.col("latest_offset") + 1 - start).alias("lag"), "oldest_unread"
    )
