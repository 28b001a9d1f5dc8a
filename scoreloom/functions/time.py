"""Window and timer arithmetic on epoch milliseconds.

Windows are computed on integers rather than timestamps, so they support the full 64-bit range
and do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, pmod, timestamp_millis, when

from scoreloom.functions.numbers import (
    Number,
    saturating_add,
    number,
    integer_divide,
    saturating_subtract,
)

# The first millisecond of the year 1 and the last of the year 9999, in UTC.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def event_time(time_ms: Number) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    time_ms = number(time_ms)
    in_range = time_ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    return when(in_range, timestamp_millis(time_ms))


def window_start(time_ms: Number, window_ms: Number) -> Column:
    """Return the start of the epoch-aligned window for ``time_ms``; negative times are floored."""
    return saturating_subtract(time_ms, pmod(number(time_ms), number(window_ms)))


def window_end(time_ms: Number, window_ms: Number) -> Column:
    """Return the exclusive end of the window containing ``time_ms``."""
    return saturating_add(time_ms, _time_to_window_end(time_ms, window_ms))


def window_max_timestamp(time_ms: Number, window_ms: Number) -> Column:
    """Return the last millisecond of the window containing ``time_ms``."""
    return saturating_add(time_ms, _time_to_window_end(time_ms, window_ms) - 1)


def _time_to_window_end(time_ms: Number, window_ms: Number) -> Column:
    return number(window_ms) - pmod(number(time_ms), number(window_ms))


def tick_at_or_after(time_ms: Number, step_ms: int) -> Column:
    """Return the smallest ``n`` such that ``n * step_ms >= time_ms``."""
    return integer_divide(time_ms, step_ms) + (number(time_ms) % step_ms > 0).cast(
        "int"
    )


def count_firings_before(
    start_ms: Number, time_ms: Number, period_ms: Number
) -> Column:
    """Count how many times a periodic timer set at ``start_ms`` fires strictly before ``time_ms``.

    A period of zero disables the timer.
    """
    elapsed = greatest(number(time_ms) - number(start_ms) - 1, lit(0))
    return when(number(period_ms) > 0, integer_divide(elapsed, period_ms)).otherwise(0)
