"""Tests for time and numeric expression edge cases, record formatting, durations and pane specs."""

import pytest
from pyspark.sql.functions import struct

from scoreloom import PaneSpec
from scoreloom.durations import format_duration, parse_duration
from scoreloom.functions.numbers import difference, wrap32
from scoreloom.functions.records import printed
from scoreloom.functions.time import (
    event_time,
    count_firings_before,
    tick_at_or_after,
    window_end,
    window_start,
)
from tests.samples import MAX_INT, MAX_LONG, MIN_INT, MIN_LONG, create_df


def evaluate(spark, expression, values):
    """Return a mapping from each value of column ``x`` to the expression's result."""
    df = spark.createDataFrame([(value,) for value in values], "x BIGINT")
    return dict(df.select("x", expression).collect())


def test_window_bounds_are_floored_and_clamped_to_long_range(spark):
    expected = {
        0: (0, 10),
        9: (0, 10),
        10: (10, 20),
        -1: (-10, 0),
        -10: (-10, 0),
        MAX_LONG: (MAX_LONG - 7, MAX_LONG),
        MIN_LONG: (MIN_LONG, MIN_LONG + 8),
        None: (None, None),
    }
    bounds = struct(window_start("x", 10), window_end("x", 10))
    assert evaluate(spark, bounds, expected) == expected


def test_event_time_is_null_outside_timestamp_range(spark):
    expected = {
        -1: "1969-12-31 23:59:59.999",
        -62_135_596_800_000: "0001-01-01 00:00:00",
        -62_135_596_800_001: None,
        253_402_300_799_999: "9999-12-31 23:59:59.999",
        253_402_300_800_000: None,
        MAX_LONG: None,
    }
    assert evaluate(spark, event_time("x").cast("string"), expected) == expected


def test_ticks_round_up_for_positive_and_negative_times(spark):
    expected = {-11: -1, -10: -1, -9: 0, 0: 0, 1: 1, 10: 1, 11: 2}
    assert evaluate(spark, tick_at_or_after("x", 10), expected) == expected


def test_count_firings_before_excludes_upper_bound(spark):
    expected = {90: 0, 100: 0, 110: 0, 111: 1, 120: 1, 121: 2}
    assert evaluate(spark, count_firings_before(100, "x", 10), expected) == expected
    assert evaluate(spark, count_firings_before(100, "x", 0), [500]) == {500: 0}


def test_differences_do_not_overflow(spark):
    expected = {5: -4, MIN_LONG: MAX_LONG, None: None}
    assert evaluate(spark, difference(1, "x"), expected) == expected


def test_wrap32_emulates_int32_overflow(spark):
    expected = {
        MAX_INT + 1 + 5: -2147483643,
        MIN_INT - 1: MAX_INT,
        2**40 + 3: 3,
        -7: -7,
    }
    assert evaluate(spark, wrap32("x"), expected) == expected


def test_printed_records_format_missing_values_as_null(spark):
    events_df = create_df(spark, [(1, MIN_LONG, None, -5, 1234567, 0)])
    expected = f"User: {MIN_LONG} Team: null Score: -5 Timestamp: 1234567"
    assert events_df.select(printed()).first()[0] == expected


def test_durations_round_trip_and_require_unit():
    durations = ["250ms", "20s", "5m", "2h", "1d", "-1s"]
    assert list(map(parse_duration, durations)) == [
        250,
        20e3,
        300e3,
        7200e3,
        86400e3,
        -1e3,
    ]
    assert [format_duration(parse_duration(text)) for text in durations] == durations
    with pytest.raises(ValueError, match="whole number"):
        parse_duration("20")


def test_pane_spec_defaults_to_on_time_discarding_panes():
    assert PaneSpec(10) == PaneSpec(
        10, early_ms=0, late_ms=0, lateness_ms=0, accumulating=False
    )


@pytest.mark.parametrize(
    "setting",
    [{"window_ms": 0}, {"early_ms": -1}, {"late_ms": -1}, {"lateness_ms": -1}],
)
def test_pane_spec_rejects_invalid_durations(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        PaneSpec(**{"window_ms": 10, **setting})
