"""Decoding order message bodies held as JSON.

A body is valid when it is UTF-8 text holding exactly one JSON object.  It is
parsed once, all fields are taken from it in one go, and each is then checked by
its JSON type: ``orderId`` and ``itemId`` must be strings, ``quantity`` and ``price``
JSON integers (no fraction or exponent) within 32 bits, and ``timestamp`` a
date-time string with an optional zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.time import instant_to_utc
from tallyframe.functions.values import integer_text, zoned_datetime_text

# The order fields of a message, in the order their checks are applied.
ORDER_FIELDS = ("orderId", "itemId", "quantity", "price", "timestamp")

# A message's fields, each still of any type.
_FIELDS = f"struct<{','.join(f'{name}:variant' for name in ORDER_FIELDS)}>"


def parsed_body(body: Column) -> list[Column]:
    """``_both``, the parsed list of a binary body and its digest, and ``_digest``, null unless the body is UTF-8 text.

    A parser stops after the first value, whatever follows.  No text holds its own
    digest, so if the digest comes second, the body is one whole value.
    """
    text = body.cast("string")
    digest = F.md5(body)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return [both.alias("_both"), F.when(F.is_valid_utf8(text), digest).alias("_digest")]


def order_object() -> Column:
    """From the parsed body: a struct of its order fields as VARIANT values, or null if it isn't one JSON object."""
    whole = F.try_variant_get("_both", "$[1]", "string") == F.col("_digest")
    return F.when(whole, F.try_variant_get("_both", "$[0]", _FIELDS))


def field_lookups(doc: Column) -> list[Column]:
    """For every order field: its JSON type ``_t_<name>`` and raw value ``_v_<name>``.

    The type is STRING, BIGINT, DECIMAL(..), DOUBLE, VOID (null), or null if the
    field is missing.  Strings are read as strings and numbers as 32-bit integers
    (null when out of range); the type decides afterwards whether the value counts.
    """
    as_type = {"orderId": "string", "itemId": "string", "quantity": "int", "price": "int", "timestamp": "string"}
    cols = []
    for name in ORDER_FIELDS:
        cols.append(F.schema_of_variant(doc[name]).alias(f"_t_{name}"))
        cols.append(F.try_variant_get(doc[name], "$", as_type[name]).alias(f"_v_{name}"))
    return cols


#: The last millisecond of the year 9999.
_LAST_MILLISECOND = 253_402_300_799_999


def repaired_fields(doc: Column) -> list[Column]:
    """What fields of the wrong type clearly mean, as ``_r_<name>``, else null.

    Quantities and prices may be integers written as text or with a fraction of
    zero, times may be milliseconds since 1970 in UTC.
    """
    cols = []
    for name in ("quantity", "price"):
        kind, number = F.schema_of_variant(doc[name]), F.try_variant_get(doc[name], "$", "double")
        whole = (number == F.floor(number)) & number.between(-(2**31), 2**31 - 1)
        numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT")
        value = F.when(kind == "STRING", integer_text(F.try_variant_get(doc[name], "$", "string"))).when(numeric & whole, number.try_cast("int"))
        cols.append(value.alias(f"_r_{name}"))
    time = F.try_variant_get(doc["timestamp"], "$", "bigint")
    time = F.when((F.schema_of_variant(doc["timestamp"]) == "BIGINT") & time.between(0, _LAST_MILLISECOND), time)
    return [*cols, instant_to_utc(F.timestamp_millis(time)).alias("_r_timestamp")]


def typed_fields() -> list[Column]:
    """From the lookups: each field's value (null when failing) and ``_ok_<name>``.

    The time is only parsed here; its flag comes from ``timestamp_ok`` in a
    later projection, so the parse is not repeated inside the flag.
    """
    cols = []
    for name in ("orderId", "itemId"):
        ok = F.coalesce(F.col(f"_t_{name}") == "STRING", F.lit(False))
        cols += [F.when(ok, F.col(f"_v_{name}")).alias(name), ok.alias(f"_ok_{name}")]
    for name in ("quantity", "price"):
        kind = F.col(f"_t_{name}")
        value = F.when(kind == "BIGINT", F.col(f"_v_{name}"))
        ok = kind.isNull() | (kind == "VOID") | value.isNotNull()
        cols += [value.alias(name), ok.alias(f"_ok_{name}")]
    cols.append(F.when(F.col("_t_timestamp") == "STRING", zoned_datetime_text(F.col("_v_timestamp"))).alias("timestamp"))
    return cols


def timestamp_ok() -> Column:
    """Whether the decoded ``timestamp`` column holds a usable value or none was given."""
    kind = F.col("_t_timestamp")
    return kind.isNull() | (kind == "VOID") | F.col("timestamp").isNotNull()
