"""Conversions between UTC wall-clock timestamps and instants.

Tables store times as ``TIMESTAMP_NTZ`` holding UTC wall-clock values.  Event
time watermarks need ``TIMESTAMP`` (an instant).  These conversions go through
microseconds since the epoch, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ntz)


def utc_to_instant(ntz: Column) -> Column:
    """The instant (``TIMESTAMP``) of a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_micros(utc_micros(ntz))


def instant_to_utc(ts: Column) -> Column:
    """The UTC wall-clock ``TIMESTAMP_NTZ`` of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def floor_utc(ntz: Column, unit_micros: int) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` rounded down to a multiple of ``unit_micros``.

    Unlike ``date_trunc``, which returns a session-zone ``TIMESTAMP``, the
    result keeps the ``TIMESTAMP_NTZ`` type.
    """
    return F.timestamp_add("MICROSECOND", -F.pmod(utc_micros(ntz), F.lit(unit_micros)), ntz)


SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600_000_000


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive Python datetime, independent of the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
