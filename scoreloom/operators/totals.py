"""Score totals by any key, over all time or per window.

All of these use partial aggregation, so a hot key is summed within each task before the
shuffle. Sums are exact 64-bit integers; use `wrap32` for 32-bit wraparound.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    sequence,
    struct,
)

from scoreloom.durations import require_positive
from scoreloom.functions.numbers import saturating_add, number, saturating_subtract
from scoreloom.functions.time import window_end, window_start
from scoreloom.operators.ordered import SUM, compute_running_aggregates
from scoreloom.storage.scratch import materialize


@dataclass(frozen=True)
class FirstEventSpec:
    """The sort order that selects a group's first event, and the fields to add to the total."""

    order: Sequence[str]
    carry: Sequence[str]

    def aggregate(self) -> Column:
        return F.min(struct(*dict.fromkeys([*self.order, *self.carry])))


EARLIEST_OF_USER = FirstEventSpec(
    order=("ts_ms", "team_id"), carry=("team_id", "ts_ms")
)
EARLIEST_OF_TEAM = FirstEventSpec(
    order=("ts_ms", "user_id"), carry=("user_id", "ts_ms")
)


def aggregate_scores(
    events: DataFrame,
    *keys: str | Column,
    value: str = "score",
    first: FirstEventSpec | None = None,
) -> DataFrame:
    """Compute the total ``score`` and ``events`` count per key, for batch or streaming input.

    If ``first`` is given, the first event's ``carry`` fields are added as ``first_<field>``.
    """
    measures = [F.sum(value).alias("score"), count("*").alias("events")]
    if first is None:
        return events.groupBy(*keys).agg(*measures)
    totals = events.groupBy(*keys).agg(*measures, first.aggregate().alias("first"))
    first_event_cols = {f"first_{name}": col("first")[name] for name in first.carry}
    return totals.withColumns(first_event_cols).drop("first")


def merge_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum pre-aggregated ``score`` and ``events`` totals by key."""
    return totals.groupBy(*keys).agg(
        F.sum("score").alias("score"), F.sum("events").alias("events")
    )


def aggregate_tumbling_scores(
    events: DataFrame,
    key: str,
    window_ms: int,
    *,
    value: str = "score",
    first: FirstEventSpec | None = None,
) -> DataFrame:
    """Aggregate scores per key and tumbling window ``[window_start, window_end)`` of ``ts_ms``."""
    require_positive(window_ms=window_ms)
    start = window_start("ts_ms", window_ms).alias("window_start")
    return with_window_end(
        aggregate_scores(events, key, start, value=value, first=first), window_ms
    )


def with_window_end(totals: DataFrame, window_ms: int) -> DataFrame:
    """Insert the exclusive ``window_end`` column immediately after ``window_start``."""
    position = totals.columns.index("window_start") + 1
    end = window_end("window_start", window_ms).alias("window_end")
    return totals.select(*totals.columns[:position], end, *totals.columns[position:])


def explode_window_sizes(
    df: DataFrame, time_col: str, window_sizes_ms: Sequence[int]
) -> DataFrame:
    """Replicate each row per window size, adding ``window_ms`` and ``window_start``."""
    require_positive(window_ms=min(window_sizes_ms))
    df = df.withColumn("window_ms", explode(array(*map(number, window_sizes_ms))))
    return df.withColumn("window_start", window_start(time_col, "window_ms"))


def aggregate_multi_window_scores(
    events: DataFrame, key: str, window_sizes_ms: Sequence[int]
) -> DataFrame:
    """Aggregate scores per key for multiple window sizes, in one scan and one shuffle."""
    windowed_events = explode_window_sizes(events, "ts_ms", window_sizes_ms)
    return aggregate_scores(windowed_events, "window_ms", key, "window_start")


def aggregate_sliding_scores(
    events: DataFrame, key: str, window_ms: int, step_ms: int
) -> DataFrame:
    """Aggregate scores per key in sliding windows that start every ``step_ms``.

    Events are pre-aggregated per slide interval, and only those totals are replicated per window.
    """
    require_positive(window_ms=window_ms, step_ms=step_ms)
    if window_ms % step_ms:
        raise ValueError(
            f"window_ms {window_ms} is not a multiple of step_ms {step_ms}"
        )
    offset_ms = explode(
        sequence(number(0), number(window_ms - step_ms), number(step_ms))
    )
    step_totals = aggregate_tumbling_scores(events, key, step_ms).withColumn(
        "back", offset_ms
    )
    start = saturating_subtract("window_start", "back")
    end = saturating_add("window_end", window_ms - step_ms - col("back"))
    return merge_totals(
        step_totals, key, start.alias("window_start"), end.alias("window_end")
    )


def with_score_to_date(window_totals: DataFrame, key: str) -> DataFrame:
    """Return each key's ``score`` per window, with its running total through that window."""
    materialized = materialize(window_totals)
    window_cols = ["window_start", "window_end"]
    running_totals = compute_running_aggregates(
        materialized.frame,
        window_cols,
        {"score": SUM},
        by=key,
        keep=["score"],
        row_count=materialized.rows,
    )
    return running_totals.select(
        key, *window_cols, "score", col("score_so_far").alias("score_to_date")
    )


def team_totals(events: DataFrame) -> DataFrame:
    """Return each team's all-time totals, exact distinct player count and event-time range."""
    return events.groupBy("team_id").agg(
        F.sum("score").alias("score"),
        count("*").alias("events"),
        count_distinct("user_id").alias("players"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
