"""Typed parsing of order values written as text or JSON.

Each parser returns null where the input does not fit, so callers can tell
"missing" (null input) from "invalid" (non-null input, null result).  All of
them are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding spaces, optional sign, ASCII digits.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

# Date-time text: YYYY-MM-DD, a space or T, HH:MM:SS and an optional
# fraction of one to six digits.  The calendar check is done by
# the cast, which rejects month 13, 30 February or hour 24.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?"

# Zone suffix accepted on message timestamps: Z or +HH:MM / -HH:MM.
ZONE_SUFFIX = r"(Z|[+-](0[0-9]|1[0-9]|2[0-3]):[0-5][0-9])?\z"


def integer_text(col: Column) -> Column:
    """32-bit integer of integer text; null when null, malformed or out of range."""
    return F.when(col.rlike(INTEGER_TEXT), F.trim(col).try_cast("int"))


def datetime_text(col: Column) -> Column:
    """UTC ``TIMESTAMP_NTZ`` of zone-less date-time text, else null."""
    return F.when(col.rlike(DATETIME_TEXT + r"\z"), col.try_cast("timestamp_ntz"))


def zoned_datetime_text(col: Column) -> Column:
    """UTC ``TIMESTAMP_NTZ`` of date-time text with an optional zone suffix.

    ``Z`` and no suffix mean UTC; ``+02:00`` is two hours ahead of UTC, so it
    is subtracted.  Returns null when the text does not fit.  Once the shape
    is checked, a sign six characters from the end can only start an offset.
    """
    sign = F.substring(col, -6, 1)
    has_offset = (sign == "+") | (sign == "-")
    offset = (F.substring(col, -5, 2).cast("int") * 60 + F.substring(col, -2, 2).cast("int")) * F.when(
        sign == "-", F.lit(-1)
    ).otherwise(F.lit(1))
    length = F.length(col) - F.when(has_offset, F.lit(6)).when(col.endswith("Z"), F.lit(1)).otherwise(F.lit(0))
    local = F.substring(col, F.lit(1), length)
    minutes = F.when(has_offset, offset).otherwise(F.lit(0))
    return F.when(
        col.rlike(DATETIME_TEXT + ZONE_SUFFIX),
        F.timestamp_add("MINUTE", -minutes, local.try_cast("timestamp_ntz")),
    )
