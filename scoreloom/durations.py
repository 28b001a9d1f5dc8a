"""Duration helpers. All times and durations in the library are integer milliseconds."""

import re

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {"ms": 1, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_duration(text: str) -> int:
    """Parse a duration such as ``20s``, ``5m`` or ``1h`` into milliseconds."""
    match = re.fullmatch(rf"(-?[0-9]+)({'|'.join(_UNITS)})", text)
    if not match:
        raise ValueError(
            f"expected a whole number and one of {', '.join(_UNITS)}, got {text!r}"
        )
    return int(match[1]) * _UNITS[match[2]]


def format_duration(duration_ms: int) -> str:
    """Format a duration as the shortest string that `parse_duration` accepts."""
    unit = max(
        (unit for unit, ms in _UNITS.items() if duration_ms % ms == 0), key=_UNITS.get
    )
    return f"{duration_ms // _UNITS[unit]}{unit}" if duration_ms else "0s"


def to_spark_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"


def require_positive(**durations: int) -> None:
    for name, value in durations.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, got {value}")


def require_non_negative(**durations: int) -> None:
    for name, value in durations.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")
