"""Decoding, quarantine, retries and delivery reports of order messages."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tallyframe.operators import messages as M
from tallyframe.operators.orders import valid_orders

T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=dt.timezone.utc)


# Message bodies made up for the test: good ones, junk and each failing field.
CASES = [
    (b'{"orderId":"O","itemId":"A","quantity":2,"price":150,"timestamp":"2024-05-01T10:00:00.123456Z"}', None),
    (b' {"itemId":"A","orderId":"","meta":{"x":[1]},"timestamp":"2024-05-01 12:00:00+02:00"} ', None),
    (b'{"orderId":"O","itemId":"a ","timestamp":null,"quantity":null}', None),
    (b"", "malformed"),
    (b"null", "malformed"),
    (b"[]", "malformed"),
    (b"heartbeat", "malformed"),
    (b'{"orderId":"O","itemId":"A"', "malformed"),
    (b'{"orderId":"O-\xff\xfe","itemId":"A"}', "malformed"),
    (None, "malformed"),
    (b'{"itemId":"A"}', "orderId"),
    (b'{"orderId":null,"itemId":"A"}', "orderId"),
    (b'{"orderId":5,"itemId":"A"}', "orderId"),
    (b'{"orderId":"O","itemId":null}', "itemId"),
    (b'{"orderId":"O","itemId":"A","quantity":"2"}', "quantity"),
    (b'{"orderId":"O","itemId":"A","quantity":2.0}', "quantity"),
    (b'{"orderId":"O","itemId":"A","quantity":1e3}', "quantity"),
    (b'{"orderId":"O","itemId":"A","price":3000000000}', "price"),
    (b'{"orderId":"O","itemId":"A","price":12.5}', "price"),
    (b'{"orderId":"O","itemId":"A","timestamp":1714529581946}', "timestamp"),
    (b'{"orderId":"O","itemId":"A","timestamp":"yesterday"}', "timestamp"),
    (b'{"orderId":"O","itemId":"A","timestamp":"2024-02-30T00:00:00Z"}', "timestamp"),
    (b'{"orderId":"O","itemId":"A","quantity":"x","price":1.5}', "quantity"),
]


def test_publish_round_trip(spark):
    # Export lines made up for the test, with non-ASCII text and quotes.
    rows = [
        ("f", 1, 'O"1', "Ä-1", "2", "150", "2024-05-01 10:00:00"),
        ("f", 2, "O2", "B", None, None, None),
        ("f", 3, "", "", "-1", "7", "2024-05-01T10:00:00.5"),
    ]
    export = spark.createDataFrame(rows, "source_file string, line_no long, orderId string, itemId string, quantity string, price string, timestamp string")
    valid = valid_orders(export)
    encoded = M.encode_orders(valid)
    bodies = [r.value for r in encoded.collect()]
    assert '{"orderId":"O2","itemId":"B","quantity":null,"price":null,"timestamp":null}' in bodies
    assert '{"orderId":"","itemId":"","quantity":-1,"price":7,"timestamp":"2024-05-01T10:00:00.500000Z"}' in bodies
    as_messages = encoded.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = M.decode_orders(as_messages, keep=())
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    assert sorted(map(tuple, decoded.drop("reason").collect()), key=str) == sorted(map(tuple, valid.collect()), key=str)
