"""Loads that are stopped and repeated, orders that come both ways, copies by day, and repairs in place."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import loads
from tallyframe.plans.loads import orders_load_once_job, orders_offload_job
from tallyframe.plans.repairs import item_ids_repair_job, window_counts_repair_job
from tallyframe.sources import tables
from tallyframe.sources.tables import ORDERS_SCHEMA, WINDOW_COUNTS_SCHEMA, append_table, read_table, write_new_table

EXPORT = "source_file string, line_no long, orderId string, itemId string, quantity string, price string, timestamp string"
NOON = dt.datetime(2024, 5, 1, 12)


def line(file, number, order="o", item="A", quantity="1", time="2024-05-01 12:00:00"):
    """An export line made up for the test."""
    return (file, number, order, item, quantity, "5", time)


@pytest.fixture
def orders(spark, scratch):
    """A table that already holds an order equal to those of ``line``."""
    path = os.path.join(scratch, "orders")
    write_new_table(spark.createDataFrame([(7, "o", "A", 1, 5, NOON)], ORDERS_SCHEMA), path)
    return path


def ids(spark, path):
    return sorted(r.id for r in read_table(spark, path, ORDERS_SCHEMA).collect())


def test_a_load_that_is_repeated_adds_only_new_lines(spark, scratch, orders):
    record = os.path.join(scratch, "record")
    rows = [line("f1", 1), line("f1", 1), line("f1", 2), line("f2", 1), line("f2", 2, quantity=None), line("f2", 3, quantity="x")]
    first = orders_load_once_job(spark, spark.createDataFrame(rows, EXPORT), orders, record)
    assert first.count() == 4 and ids(spark, orders) == [7, 8, 9, 10, 11]
    assert orders_load_once_job(spark, spark.createDataFrame(rows[::-1], EXPORT), orders, record).count() == 0
    # The same place with another value is another line, and an empty text is no null.
    more = rows + [line("f1", 1, quantity="2"), line("f3", 1, order=""), line("f0", 1)]
    assert sorted(r.id for r in orders_load_once_job(spark, spark.createDataFrame(more, EXPORT), orders, record).collect()) == [12, 13, 14]
    assert orders_load_once_job(spark, spark.createDataFrame([], EXPORT), orders, record).count() == 0
    assert len(ids(spark, orders)) == 8


@pytest.mark.parametrize("step", [1, 2])
def test_a_load_that_was_stopped_is_completed(spark, scratch, orders, monkeypatch, step):
    record, rows = os.path.join(scratch, "record"), spark.createDataFrame([line("f", 1), line("f", 2)], EXPORT)
    renames, rename = [], tables.rename_folder

    def stop(*args):
        renames.append(args)
        if len(renames) == step:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(tables, "rename_folder", stop)
    monkeypatch.setattr(loads, "rename_folder", stop)
    with pytest.raises(KeyboardInterrupt):
        orders_load_once_job(spark, rows, orders, record)
    monkeypatch.undo()
    assert ids(spark, orders) == [7]
    assert orders_load_once_job(spark, rows, orders, record).count() == 2
    assert orders_load_once_job(spark, rows, orders, record).count() == 0
    assert ids(spark, orders) == [7, 8, 9]


def message(offset, order, item, time="2024-05-01T12:00:00.25Z", quantity=1):
    """An order message made up for the test."""
    body = json.dumps({"orderId": order, "itemId": item, "quantity": quantity, "price": offset, "timestamp": time})
    return (b"k", body.encode(), "orders", 0, offset, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), 0)


def test_copies_by_day_add_what_is_new(spark, scratch, orders, monkeypatch):
    copy = os.path.join(scratch, "copy")
    append_table(spark.createDataFrame([(3, "", "A", None, None, None)], ORDERS_SCHEMA), orders)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "rename_folder", stop)
    with pytest.raises(KeyboardInterrupt):
        orders_offload_job(spark, read_table(spark, orders, ORDERS_SCHEMA), copy)
    monkeypatch.undo()
    for _ in range(2):
        rows = orders_offload_job(spark, read_table(spark, orders, ORDERS_SCHEMA), copy).collect()
        assert {(r.run, r.day, r.id, r.orderId) for r in rows} == {(1, NOON.date(), 7, "o"), (1, None, 3, "")} and len(rows) == 2
    append_table(spark.createDataFrame([(8, "p", "A", 1, 5, NOON + dt.timedelta(days=1))], ORDERS_SCHEMA), orders)
    rows = orders_offload_job(spark, read_table(spark, orders, ORDERS_SCHEMA), copy).collect()
    assert {(r.run, r.day, r.id, r.orderId) for r in rows} == {(1, NOON.date(), 7, "o"), (1, None, 3, ""), (2, dt.date(2024, 5, 2), 8, "p")}
    assert orders_offload_job(spark, spark.createDataFrame([], ORDERS_SCHEMA), f"{copy}-of-nothing").collect() == []


def test_window_counts_are_repaired_in_their_table(spark, scratch):
    table, hour = os.path.join(scratch, "windows"), dt.timedelta(hours=1)
    rows = [(1, "A", 5, NOON, NOON + hour), (2, "A", 6, NOON, NOON + hour), (3, "B", 1, None, None), (4, "B", 2, None, None), (5, "C", 1, NOON, NOON + hour)]
    write_new_table(spark.createDataFrame(rows[:2], WINDOW_COUNTS_SCHEMA), table)
    append_table(spark.createDataFrame(rows[2:], WINDOW_COUNTS_SCHEMA), table)
    window_counts_repair_job(spark, table)
    assert sorted(r.id for r in read_table(spark, table).collect()) == [2, 4, 5]
    # The former rows are still there, in a folder of their own.
    old = [name for name in os.listdir(scratch) if ".old-" in name]
    assert len(old) == 1 and read_table(spark, os.path.join(scratch, old[0])).count() == 5


def test_items_get_their_most_common_spelling(spark, scratch):
    table = os.path.join(scratch, "orders")
    items = ["SKU-1", "sku-1", "sku-1 ", "SKU-2", "sku-2", "x", "x"]
    write_new_table(spark.createDataFrame([(i, "o", item, i, None, NOON) for i, item in enumerate(items)], ORDERS_SCHEMA), table)
    others = spark.createDataFrame([("sku-1",), (None,), ("X",)], "itemId string")
    for _ in range(2):
        rows = item_ids_repair_job(spark, table, others).orderBy("id").collect()
        assert [r.itemId for r in rows] == ["sku-1"] * 3 + ["SKU-2"] * 2 + ["x"] * 2
        assert [(r.id, r.quantity, r.timestamp) for r in rows] == [(i, i, NOON) for i in range(7)]
    assert read_table(spark, table).where(F.col("itemId") == "sku-1").count() == 3
