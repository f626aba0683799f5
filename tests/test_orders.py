"""Typing, validation, loading and numbering of exported order lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyframe.operators import orders as O
from tallyframe.plans.orders import backfill_window_counts_job, orders_load_job, range_scan
from tallyframe.sources.jdbc import id_range_predicates
from tallyframe.sources.tables import ORDERS_SCHEMA, WINDOW_COUNTS_SCHEMA, read_table, write_new_table

EXPORT = "source_file string, line_no long, orderId string, itemId string, quantity string, price string, timestamp string"

# Export lines made up for the test, covering each check.
ROWS = [
    ("f", 1, "o1", "A", "2", "150", "2024-01-01 10:00:00"),
    ("f", 2, "o1", "B", "-1", "90", "2024-01-01 10:05:00"),
    ("f", 3, "o2", "A", None, None, None),
    ("f", 4, None, "A", "1", "150", "2024-01-01 10:06:00"),
    ("f", 5, "o3", None, "1", "150", "2024-01-01 10:07:00"),
    ("f", 6, "o4", "A", "two", "150", "2024-01-01 10:08:00"),
    ("f", 7, "o5", "A", "1", "3000000000", "2024-01-01 10:09:00"),
    ("f", 8, "o6", "A", "1", "150", "2024-13-01 00:00:00"),
    ("f", 9, "", "", " 2", "+7", "2024-02-29T23:59:59.123456"),
    ("f", 10, "o7", "A", "", "1", None),
    ("f", 11, "o8", "A", "3.5", "1e3", "01/05/2024 10:00"),
    ("f", 12, "o9", "A", "1", "12,50", "2023-02-29 00:00:00"),
    ("f", 1, "o1", "A", "2", "150", "2024-01-01 10:00:00"),
]


def export(spark):
    return spark.createDataFrame(ROWS, EXPORT)


def test_rejects_name_the_first_failed_check(spark):
    got = {r.line_no: r.reason for r in O.orders_rejects(export(spark)).collect()}
    assert got == {4: "orderId", 5: "itemId", 6: "quantity", 7: "price", 8: "timestamp", 10: "quantity", 11: "quantity", 12: "price"}


def test_valid_rows_are_distinct_and_typed(spark):
    got = sorted(O.valid_orders(export(spark)).collect(), key=lambda r: (r.orderId, r.itemId))
    assert [tuple(r) for r in got] == [
        ("", "", 2, 7, dt.datetime(2024, 2, 29, 23, 59, 59, 123456)),
        ("o1", "A", 2, 150, dt.datetime(2024, 1, 1, 10, 0)),
        ("o1", "B", -1, 90, dt.datetime(2024, 1, 1, 10, 5)),
        ("o2", "A", None, None, None),
    ]


def test_valid_and_rejected_partition_the_distinct_rows(spark):
    df = export(spark)
    assert O.valid_orders(df).count() + O.orders_rejects(df).count() == df.distinct().count()


def test_conform_lists_every_misfit(spark):
    got = {r.line_no: (r.quantity, r.price, r.invalid) for r in O.orders_conform(export(spark)).collect()}
    assert got[9] == (2, 7, [])
    assert got[11] == (None, None, ["quantity", "price", "timestamp"])
    assert got[10] == (None, 1, ["quantity"])
    assert sum(1 for r in O.orders_conform(export(spark)).collect() if r.line_no == 1) == 2


def test_not_null_check(spark):
    got = {r.line_no: r.reason for r in O.not_null_check(export(spark)).collect()}
    assert got == {4: "orderId", 5: "itemId"}


def test_primary_key_check(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    assert {tuple(r) for r in O.primary_key_check(df).collect()} == {(2, 2), (None, 1)}


def test_surrogate_ids_follow_time_order_without_gaps(spark):
    numbered = O.surrogate_ids(O.valid_orders(export(spark)), 41).orderBy("id").collect()
    assert [r.id for r in numbered] == [42, 43, 44, 45]
    assert [r.orderId for r in numbered] == ["o2", "o1", "o1", ""]


def test_dense_ids_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("k"))
    from tallyframe.operators.ids import dense_ids

    got = dense_ids(df, [F.col("k")], 1).collect()
    assert sorted((r.id, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


def test_resent_lines_keep_the_least_copy(spark):
    df = spark.createDataFrame(
        [("f", 1, "o2", "A", "1", "1", "t"), ("f", 1, "o1", None, "1", "1", "t"), ("f", 1, "o1", "A", "1", "1", "t"), ("f", 2, "o", "B", "1", "1", "t")],
        EXPORT,
    )
    got = {r.line_no: (r.orderId, r.itemId) for r in O.resent_lines_dedup(df).collect()}
    assert got == {1: ("o1", None), 2: ("o", "B")}


def test_export_file_audit_law(spark):
    row = O.export_file_audit(export(spark)).collect()[0]
    assert (row.rows, row.distinct_rows, row.resent) == (13, 12, 1)
    assert row.valid + row.rejected == row.distinct_rows and row.valid == 4


def test_order_reports(spark):
    valid = O.valid_orders(export(spark))
    totals = {r.orderId: (r.lines, r.units, r.value) for r in O.order_totals(valid).collect()}
    assert totals["o1"] == (2, 1, 240) and totals["o2"] == (1, None, None)
    returns = {r.itemId: (r.return_lines, r.units, r.value) for r in O.returns_by_item(valid).collect()}
    assert returns == {"B": (1, 1, -90)}
    top = [(r.rank, r.itemId, r.lines) for r in O.top_items_per_day(valid).where(F.col("day") == "2024-01-01").collect()]
    assert sorted(top) == [(1, "A", 1), (2, "B", 1)]


def test_orders_load_appends_above_the_stored_ids(spark, scratch):
    table = os.path.join(scratch, "orders")
    stored = spark.createDataFrame([(7, "s", "X", 1, 1, dt.datetime(2024, 1, 1))], ORDERS_SCHEMA)
    write_new_table(stored, table)
    appended, rejects = orders_load_job(spark, export(spark), table, os.path.join(scratch, "rejects"))
    assert sorted(r.id for r in appended.collect()) == [8, 9, 10, 11]
    assert rejects.count() == spark.read.parquet(os.path.join(scratch, "rejects")).count() == 8
    assert read_table(spark, table, ORDERS_SCHEMA).count() == 5


def test_range_predicates_cover_every_id(spark, scratch):
    ids = [None, -5, 1, 2, 50, 99, 100, 101, 10_000]
    table = os.path.join(scratch, "t")
    spark.createDataFrame([(i, "o", "i", None, None, None) for i in ids], ORDERS_SCHEMA).write.parquet(table)
    for lower, upper, n in [(1, 100, 4), (1, 100, 1), (50, 60, 30), (100, 1, 3)]:
        got = sorted((r.id for r in range_scan(spark, table, "id", lower, upper, n).collect()), key=lambda v: (v is not None, v))
        assert got == sorted(ids, key=lambda v: (v is not None, v))
    assert len(id_range_predicates("id", 1, 100, 4)) == 4


def test_backfill_skips_stored_windows(spark, scratch):
    table = os.path.join(scratch, "windows")
    stored = spark.createDataFrame([(3, "A", 9, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11))], WINDOW_COUNTS_SCHEMA)
    write_new_table(stored, table)
    orders = spark.createDataFrame(
        [(1, "o", "A", 1, 1, dt.datetime(2024, 1, 1, 10, 30)), (2, "o", "A", 1, 1, dt.datetime(2024, 1, 1, 11, 30)),
         (3, "o", "A", 1, 1, dt.datetime(2024, 1, 1, 11, 59)), (4, "o", "B", 1, 1, None)],
        ORDERS_SCHEMA,
    )
    got = [tuple(r) for r in backfill_window_counts_job(spark, orders, table).collect()]
    assert got == [(4, "A", 2, dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 1, 12))]


def test_range_predicates_reject_zero_ranges():
    import pytest

    with pytest.raises(ValueError):
        id_range_predicates("id", 1, 100, 0)
    assert id_range_predicates("id", 5, 5, 4) == ["1 = 1"]
    clauses = id_range_predicates("id", 0, 3, 10)
    assert len(clauses) == 3 and clauses[0].endswith("IS NULL") and clauses[-1] == "id >= 2"
    assert id_range_predicates("id", 5, 6, 4) == ["1 = 1"]


def test_line_breaks_after_a_value_do_not_fit(spark):
    from tallyframe.functions.values import datetime_text, integer_text, zoned_datetime_text

    rows = spark.createDataFrame([(n, t) for n, t in [("2", "2024-05-01 10:00:00"), ("2\r", "2024-05-01 10:00:00\r"), ("2\n", "2024-05-01 10:00:00\n")]], "n string, t string")
    got = rows.select(integer_text(F.col("n")), datetime_text(F.col("t")), zoned_datetime_text(F.col("t")), zoned_datetime_text(F.concat("t", F.lit("Z")))).collect()
    assert None not in got[0] and all(tuple(r) == (None,) * 4 for r in got[1:])
