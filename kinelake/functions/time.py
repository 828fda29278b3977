"""Exact integer arithmetic on device timestamps.

Devices can send any 64-bit timestamp, so these expressions avoid overflow and casts to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    try_subtract,
    when,
)

from kinelake.settings import SESSION_GAP_MS, WINDOW_MS

DAY_MS = 86_400_000


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def exceeds_interval(earlier: Column, later: Column, limit_ms: int) -> Column:
    """Return whether ``later - earlier`` exceeds ``limit_ms``. True if ``earlier`` is null."""
    return coalesce(try_subtract(later, earlier) > limit_ms, lit(True))


def is_session_gap(
    previous: Column, current: Column, gap_ms: int = SESSION_GAP_MS
) -> Column:
    """Return whether the gap between ``previous`` and ``current`` starts a new session."""
    return exceeds_interval(previous, current, gap_ms)


def window_start(time_ms: Column, origin: Column, window_ms: int = WINDOW_MS) -> Column:
    """Return the start of the tumbling window containing ``time_ms``, aligned to ``origin``."""
    return try_subtract(
        time_ms, pmod(time_ms % window_ms - origin % window_ms, lit(window_ms))
    )


def windows_in_span(
    span_ms: Column, half_up: Column, window_ms: int = WINDOW_MS
) -> Column:
    """Return the number of windows in a span, rounded half up if ``half_up`` and down otherwise."""
    return floor_div(span_ms + when(half_up, window_ms // 2).otherwise(0), window_ms)


def utc_date(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor_div(time_ms, DAY_MS).try_cast("int"))
