"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Spark's ``unix_millis``, ``timestamp_millis`` and ``date_trunc`` convert through the session time
zone and shift values around DST transitions. These functions use interval arithmetic
instead, so their results are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MILLISECOND = "INTERVAL '0.001' SECOND"

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_MILLIS = (2**63 - 1) // 1_000

_BAR_TIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal, dropping any time zone without conversion."""
    return F.lit(dt.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return _floor_divide(micros_between(start, end), 1_000)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return _floor_divide(micros_between(start, end), 1_000_000)


def epoch_micros(time: Column) -> Column:
    """Convert ``time``, interpreted as UTC, to epoch microseconds."""
    return micros_between(F.expr(_EPOCH), time)


def epoch_millis(time: Column) -> Column:
    """Convert ``time``, interpreted as UTC, to epoch milliseconds, rounded down."""
    return millis_between(F.expr(_EPOCH), time)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC, or null if out of range."""
    in_range = millis.between(-_MAX_MILLIS, _MAX_MILLIS)
    return F.when(in_range, F.expr(_EPOCH) + F.expr(_MILLISECOND) * millis)


def micros_literal(micros: int) -> str:
    """Return a constant SQL timestamp expression for epoch microseconds, valid for any year."""
    return f"{_EPOCH} + {_MICROSECOND} * {micros}L"


def floor_time(time: Column, width: timedelta) -> Column:
    """Floor ``time`` to the start of its bucket. Widths that divide a day align to midnight."""
    remainder = F.pmod(epoch_micros(time), F.lit(width // timedelta(microseconds=1)))
    return time - F.expr(_MICROSECOND) * remainder


def year_month(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM``."""
    return F.date_format(time.cast("date"), "yyyy-MM")


def parse_bar_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
