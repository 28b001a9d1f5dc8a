"""Compute the state size of the streaming jobs over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    zeroifnull,
)

from scoreloom.durations import require_positive
from scoreloom.functions.structs import make_struct
from scoreloom.functions.time import tick_at_or_after
from scoreloom.operators.history import TEAM_WINDOW_KEY, WINDOW_KEY, History
from scoreloom.operators.ordered import SUM, compute_running_aggregates


def compute_state_sizes(history: History, tick_ms: int) -> DataFrame:
    """Count the team windows and user totals in state at every multiple of ``tick_ms``.

    Each state entry contributes +1 at the tick when it first appears, and each window contributes
    -1 at the tick when it has expired. State sizes are the running sums of these deltas.
    """
    require_positive(tick_ms=tick_ms)
    tick_range = _get_tick_range(history, tick_ms)
    ticks = history.arrivals.sparkSession.range(tick_range.start, tick_range.stop).toDF(
        "tick"
    )
    first_seen = tick_at_or_after(F.min("arrival_ms"), tick_ms).alias("tick")
    new_users = history.arrivals.groupBy("user_id").agg(first_seen)
    new_windows = history.windowed_arrivals().groupBy(*TEAM_WINDOW_KEY).agg(first_seen)
    new_window_counts = new_windows.groupBy(*WINDOW_KEY, "tick").count()

    # State for an already expired window is evicted immediately; other windows may never expire.
    expiry_tick = coalesce(
        tick_at_or_after("expired_at_ms", tick_ms), lit(tick_range.stop)
    )
    insert_delta = make_struct(tick="tick", windows="count")
    evict_delta = make_struct(tick=greatest("tick", expiry_tick), windows=-col("count"))
    deltas = (
        history.milestones.join_to(new_window_counts)
        .select(inline(array(insert_delta, evict_delta)))
        .unionByName(
            new_users.select("tick", lit(1).alias("users")), allowMissingColumns=True
        )
        .unionByName(ticks, allowMissingColumns=True)
        .filter(col("tick") < tick_range.stop)
        .groupBy("tick")
        .agg(F.sum("windows").alias("windows"), F.sum("users").alias("users"))
    )
    aggs = {"windows": SUM, "users": SUM}
    sizes = compute_running_aggregates(
        deltas, ["tick"], aggs, layout=ticks, row_count=len(tick_range)
    )
    size_cols = [zeroifnull(f"{name}_so_far").alias(f"{name}_held") for name in aggs]
    return sizes.select((col("tick") * tick_ms).alias("tick_ms"), *size_cols)


def _get_tick_range(history: History, tick_ms: int) -> range:
    """Return the tick indices between the first and last arrival."""
    if history.last_arrival_ms is None:
        return range(0)
    return range(
        -(-history.first_arrival_ms // tick_ms), history.last_arrival_ms // tick_ms + 1
    )
