"""Forecast a team's total for a window from the events that arrived before its midpoint.

Users play in sessions, so the best predictor for the rest of a window is the team's idle time at
the midpoint. Teams are bucketed by idle time, and a rule ``factor * early_score + bonus`` is
fitted per bucket. Rules are selected by grid search on the symmetric relative error, which is
bounded, so a forged score has no more influence than any other bad prediction.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from scoreloom.durations import DAY
from scoreloom.functions.numbers import (
    saturating_add,
    number,
    integer_divide,
    sum_where,
)
from scoreloom.functions.time import window_end, window_start
from scoreloom.storage.scratch import materialize

_FACTORS = (1.0, 1.1, 1.25, 1.5, 1.75, 2.0, 2.5, 3.0)
_BONUSES = (0, 4, 8, 16, 32, 64, 128, 256)
# Idle time buckets: under 1/60, 3/60, 7/60 and 15/60 of the window, and anything longer.
_QUIET_CLASSES = 5
# Sum errors as scaled integers so the selected rule does not depend on summation order.
_ERROR_UNITS = 1_000_000


def relative_error(forecast: Column, actual: Column) -> Column:
    return F.abs(forecast - actual) / (F.abs(forecast) + F.abs(actual) + 1)


def compute_half_time_results(
    events: DataFrame, window_ms: int, cutoff_ms: int | None
) -> DataFrame:
    """Return one row per team and window with events that arrived before the window's midpoint.

    ``early_score`` and ``quiet_class`` use only those events. ``known_score`` sums the events
    that arrived before ``cutoff_ms``, and ``final_score`` sums all events.
    """
    midpoint_ms = saturating_add("window_start", window_ms // 2)
    is_early = col("arrival_ms") < midpoint_ms
    idle_sixtieths = integer_divide(
        60 * (midpoint_ms - col("last_early_ms")).cast("decimal(20)"), window_ms
    )
    return (
        events.withColumn("window_start", window_start("ts_ms", window_ms))
        .groupBy("team_id", "window_start")
        .agg(
            sum_where(is_early, "score").alias("early_score"),
            sum_where(col("arrival_ms") < number(cutoff_ms), "score").alias(
                "known_score"
            ),
            F.sum("score").alias("final_score"),
            F.max(when(is_early, col("arrival_ms"))).alias("last_early_ms"),
        )
        .filter(col("last_early_ms").isNotNull())
        .withColumn(
            "quiet_class",
            least(floor(log2(idle_sixtieths + 1)), lit(_QUIET_CLASSES - 1)),
        )
    )


def fit_rules(train_df: DataFrame) -> DataFrame:
    """Grid-search ``factor`` and ``bonus`` per ``quiet_class``, preferring lower values on ties."""
    param_grid = [
        struct(lit(factor).alias("factor"), lit(bonus).alias("bonus"))
        for factor, bonus in product(_FACTORS, _BONUSES)
    ]
    error = floor(relative_error(_projected_score(), col("known_score")) * _ERROR_UNITS)
    return (
        train_df.select(
            "quiet_class", "early_score", "known_score", inline(array(*param_grid))
        )
        .groupBy("quiet_class", "factor", "bonus")
        .agg(F.sum(error).alias("error"))
        .groupBy("quiet_class")
        .agg(F.min(struct("error", "factor", "bonus")).alias("best"))
        .select("quiet_class", "best.factor", "best.bonus")
    )


def apply_rules(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``forecast`` column, falling back to ``early_score`` where no rule was fitted."""
    # Safe to broadcast: there are only a few buckets, with at most one rule each.
    joined_df = results.join(broadcast(rules), "quiet_class", "left")
    return joined_df.withColumn(
        "forecast", coalesce(_projected_score(), col("early_score"))
    )


def forecast_last_day(events: DataFrame, window_ms: int) -> DataFrame:
    """Train on arrivals before the last UTC day and forecast the windows from that day onward."""
    cutoff_ms = events.agg(window_start(F.max("arrival_ms"), DAY)).first()[0]
    results = materialize(compute_half_time_results(events, window_ms, cutoff_ms)).frame
    rules = fit_rules(
        results.filter(window_end("window_start", window_ms) <= number(cutoff_ms))
    )
    forecasts = apply_rules(
        results.filter(col("window_start") >= number(cutoff_ms)), rules
    )
    return forecasts.select(
        "team_id", "window_start", "early_score", "final_score", "forecast"
    )


def _projected_score() -> Column:
    return col("factor") * col("early_score") + col("bonus")
