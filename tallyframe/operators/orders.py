"""Typing and validation of order lines from CSV exports.

Export rows hold seven text columns: ``source_file``, ``line_no`` and the
five order fields.  A row is loadable when ``orderId`` and ``itemId`` are
present (empty strings pass), ``quantity`` and ``price`` are null or 32-bit
integer text, and ``timestamp`` is null or a real date-time.  The checks
mirror the constraints of the orders table, where a failing row would abort
the insert; here it is returned with the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_control
from tallyframe.functions.values import datetime_text, integer_text
from tallyframe.operators.ids import dense_ids

EXPORT_COLUMNS = ("source_file", "line_no", "orderId", "itemId", "quantity", "price", "timestamp")
ORDER_COLUMNS = ("orderId", "itemId", "quantity", "price", "timestamp")

# Order in which rows are numbered for new ids: time first, then the other
# order fields; ascending with nulls first, strings in code-point order.
ID_ORDER = ("timestamp", "orderId", "itemId", "quantity", "price")


def _typed() -> dict[str, Column]:
    return {
        "quantity": integer_text(F.col("quantity")),
        "price": integer_text(F.col("price")),
        "timestamp": datetime_text(F.col("timestamp")),
    }


def _misfit(name: str, typed: Column) -> Column:
    """True when the raw text is present but its typed value is null."""
    return F.col(name).isNotNull() & typed.isNull()


def orders_conform(df: DataFrame) -> DataFrame:
    """Type quantity, price and timestamp; ``invalid`` lists the columns whose text does not fit."""
    typed = _typed()
    invalid = F.array_compact(F.array(*[F.when(_misfit(c, typed[c]), F.lit(c)) for c in ("quantity", "price", "timestamp")]))
    return df.select(
        "source_file",
        "line_no",
        "orderId",
        "itemId",
        *[typed[c].alias(c) for c in ("quantity", "price", "timestamp")],
        invalid.alias("invalid"),
    )


def not_null_check(df: DataFrame, columns: tuple[str, ...] = ("orderId", "itemId"), keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Rows missing a required column, with ``reason`` naming the first one missing."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return df.select(*keep, *columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def reject_reason(typed: dict[str, Column] | None = None) -> Column:
    """The first failed check of an export row: orderId, itemId, quantity, price, timestamp."""
    typed = typed or _typed()
    return (
        F.when(F.col("orderId").isNull(), F.lit("orderId"))
        .when(F.col("itemId").isNull(), F.lit("itemId"))
        .when(_misfit("quantity", typed["quantity"]), F.lit("quantity"))
        .when(_misfit("price", typed["price"]), F.lit("price"))
        .when(_misfit("timestamp", typed["timestamp"]), F.lit("timestamp"))
    )


def checked_rows(df: DataFrame) -> DataFrame:
    """Distinct export rows (resent copies count once) with typed values and ``reason``."""
    typed = _typed()
    return df.select(*EXPORT_COLUMNS).distinct().select(
        *EXPORT_COLUMNS,
        *[typed[c].alias(f"typed_{c}") for c in ("quantity", "price", "timestamp")],
        reject_reason(typed).alias("reason"),
    )


def orders_rejects(df: DataFrame) -> DataFrame:
    """Distinct export rows that fail a check, raw columns unchanged, with ``reason``."""
    return checked_rows(df).where(F.col("reason").isNotNull()).select(*EXPORT_COLUMNS, "reason")


def valid_lines(df: DataFrame) -> DataFrame:
    """Distinct export rows that pass every check: ``source_file``, ``line`` and the typed order columns.

    ``line`` is a digest of all columns of the row as exported, nulls told from
    empty text, so it identifies the row wherever it turns up again.
    """
    line = F.unhex(F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256))
    return checked_rows(df).where(F.col("reason").isNull()).select(
        "source_file",
        line.alias("line"),
        "orderId",
        "itemId",
        F.col("typed_quantity").alias("quantity"),
        F.col("typed_price").alias("price"),
        F.col("typed_timestamp").alias("timestamp"),
    )


def valid_orders(df: DataFrame) -> DataFrame:
    """Distinct export rows that pass every check, as typed order columns."""
    return valid_lines(df).select(*ORDER_COLUMNS)


def surrogate_ids(orders: DataFrame, after: int) -> DataFrame:
    """Number typed orders ``after + 1 ...`` in time order, continuing a table's sequence."""
    return dense_ids(orders, [F.col(c).asc_nulls_first() for c in ID_ORDER], after + 1)


def resent_lines_dedup(df: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the least copy by the order fields, nulls first."""
    first = F.min(F.struct(*[F.col(c) for c in ORDER_COLUMNS])).alias("first")
    return df.groupBy("source_file", "line_no").agg(first).select("source_file", "line_no", "first.*")


def primary_key_check(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values that are null or repeated, with ``rows`` holding them."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def _sum_or_null(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Per order: lines, units, value and the first and last time."""
    return orders.groupBy("orderId").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_or_null("quantity").alias("units"),
        _sum_or_null("price").alias("value"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def item_daily_totals(orders: DataFrame) -> DataFrame:
    """Per item and UTC day: lines, units and value."""
    return (
        orders.where(F.col("timestamp").isNotNull())
        .groupBy("itemId", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _sum_or_null("quantity").alias("units"),
            _sum_or_null("price").alias("value"),
        )
    )


def top_items_per_day(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most lines per UTC day, ties by item id.

    The rank filter lets Spark keep only the first ``k`` rows per day in each
    task before the shuffle.
    """
    per_item = (
        orders.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "itemId")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("lines").desc(), F.col("itemId").asc()))
    return per_item.select("day", rank.cast("int").alias("rank"), "itemId", "lines").where(F.col("rank") <= k)


def returns_by_item(orders: DataFrame) -> DataFrame:
    """Per item with a return (negative quantity): return lines, units and value returned."""
    returns = orders.where(F.col("quantity") < 0)
    return returns.groupBy("itemId").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("quantity").cast("long")).alias("units"),
        F.sum(-F.col("price").cast("long")).alias("value"),
    )


def export_file_audit(df: DataFrame) -> DataFrame:
    """Per export file: rows, distinct rows, resent copies, valid and rejected lines.

    Rows are first grouped on all seven columns, so copies collapse before the
    per-file totals; both steps combine map-side.
    """
    typed = _typed()
    copies = df.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    checked = copies.select("source_file", "copies", reject_reason(typed).isNull().alias("ok"))
    return checked.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("valid"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected"),
    )


def item_id_variants(item_ids: DataFrame) -> DataFrame:
    """Groups of raw item ids equal after trimming and upper-casing, with rows per id and source.

    ``item_ids`` holds ``itemId`` and ``source``.  Rows are first counted per
    (normalized, itemId, source), so the window that compares the first and the
    last spelling of an id sees a handful of rows per id, however hot the item.
    """
    normalized = F.upper(trim_control(F.col("itemId")))
    counts = (
        item_ids.where(F.col("itemId").isNotNull())
        .groupBy(normalized.alias("normalized"), "itemId", "source")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    group = Window.partitionBy("normalized")
    differ = F.min("itemId").over(group) < F.max("itemId").over(group)
    return counts.select("*", differ.alias("_differ")).where("_differ").drop("_differ")


def item_spellings(item_ids: DataFrame) -> DataFrame:
    """``itemId, right`` for every spelling that isn't its item's most common one; ties go to the first in code-point order."""
    normalized = F.upper(trim_control(F.col("itemId")))
    counts = item_ids.where(F.col("itemId").isNotNull()).groupBy("itemId").agg(F.count("*").alias("rows")).withColumn("item", normalized)
    best = Window.partitionBy("item").orderBy(F.col("rows").desc(), "itemId")
    return counts.select("itemId", F.first("itemId").over(best).alias("right")).where("itemId <> right")
