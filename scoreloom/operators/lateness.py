"""Reports on event lateness, dropped events and their impact on results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scoreloom.functions.numbers import (
    saturating_add,
    difference,
    number,
    saturating_subtract,
    sum_where,
)
from scoreloom.functions.structs import make_struct
from scoreloom.functions.time import window_end, window_start
from scoreloom.operators.history import TEAM_WINDOW_KEY, History
from scoreloom.operators.ordered import MAX, compute_running_aggregates
from scoreloom.operators.search import with_count_below
from scoreloom.operators.summaries import KeySummary
from scoreloom.operators.totals import FirstEventSpec, aggregate_scores
from scoreloom.pane_spec import PaneSpec
from scoreloom.schema import ARRIVAL_ORDER, SCORE_FIELDS

# Upper bound on the size of a pair of 64-bit integers stored in an array.
_BYTES_PER_EXPIRER = 48


def compute_watermarks(events: DataFrame) -> DataFrame:
    """Compute each delivery's watermark on arrival and its lag behind the maximum event time.

    The watermark is the maximum event time among earlier deliveries minus one millisecond.
    Identical deliveries are deduplicated.
    """
    deliveries_df = compute_running_aggregates(
        events, ARRIVAL_ORDER, {"ts_ms": MAX}, keep=["ts_ms"]
    )
    return deliveries_df.select(
        "event_id",
        "arrival_ms",
        "ts_ms",
        saturating_subtract("ts_ms_before", 1).alias("watermark_ms"),
        greatest(difference("ts_ms_before", "ts_ms"), lit(0)).alias("behind_ms"),
    )


def classify_event_timeliness(history: History) -> DataFrame:
    """Label each event with its window and its ``timing``: ON_TIME, LATE or DROPPED."""
    timing = (
        when(col("on_time"), "ON_TIME").when(col("kept"), "LATE").otherwise("DROPPED")
    )
    return history.timed_arrivals().select(
        "event_id", "arrival_ms", *SCORE_FIELDS, "window_start", timing.alias("timing")
    )


def final_scores(history: History) -> DataFrame:
    """Aggregate kept events per spec, team and window, with details of the first to arrive."""
    first_event = FirstEventSpec(order=ARRIVAL_ORDER, carry=("user_id", "ts_ms"))
    totals_df = aggregate_scores(
        history.timed_arrivals().filter("kept"), *TEAM_WINDOW_KEY, first=first_event
    )
    return totals_df.select(
        "spec_no",
        "team_id",
        "window_start",
        window_end("window_start", history.specs.window_ms).alias("window_end"),
        "score",
        "events",
        "first_user_id",
        "first_ts_ms",
    )


def sum_scores_by_timing(history: History) -> DataFrame:
    """Return each team's score per window, split into on-time, late and dropped points."""
    return history.tallies().select(
        "team_id",
        "window_start",
        window_end("window_start", history.specs.window_ms).alias("window_end"),
        col("kept_score").alias("score"),
        "on_time_score",
        (col("kept_score") - col("on_time_score")).alias("late_score"),
        "dropped_score",
        (col("kept_events") - col("on_time_events")).alias("late_events"),
        "dropped_events",
    )


def get_window_close_times(history: History) -> DataFrame:
    """Return each window's close and expiry times, with the ids of the triggering events."""
    return history.milestones.frame.select(
        "window_start",
        window_end("window_start", history.specs.window_ms).alias("window_end"),
        "closed_at_ms",
        "closed_by",
        "expired_at_ms",
        "expired_by",
    )


def find_prematurely_dropped_events(history: History) -> DataFrame:
    """Summarize events dropped despite arriving before the deadline by the collector's clock.

    This happens when a device's clock runs ahead and expires the window early. That device's user
    is reported as ``culprit_user_id``.
    """
    specs = history.specs
    deadline = saturating_add(
        window_end("window_start", specs.window_ms), specs.lateness_ms
    )
    is_before_deadline = col("arrival_ms") < deadline
    return (
        history.timed_arrivals()
        .filter(is_before_deadline & ~col("kept"))
        .groupBy("team_id", "window_start")
        .agg(
            F.sum("events").alias("lost_events"),
            F.sum("score").alias("lost_score"),
            F.min("expired_by_user").alias("culprit_user_id"),
            F.min("expired_at_ms").alias("expired_at_ms"),
        )
    )


def compare_window_winners(history: History) -> DataFrame:
    """Compare each window's top team by on-time, kept and all events. Ties go to the lowest id."""

    def get_winner(timing: str) -> Column:
        sort_key = struct(-col(f"{timing}_score"), "team_id")
        top_team = F.min(when(col(f"{timing}_events") > 0, sort_key))
        return top_team["team_id"].alias(f"{timing}_winner")

    full_totals = {
        f"full_{m}": col(f"kept_{m}") + col(f"dropped_{m}") for m in ("score", "events")
    }
    matches_full_winner = col("full_winner").eqNullSafe
    return (
        history.tallies()
        .withColumns(full_totals)
        .groupBy("window_start")
        .agg(get_winner("on_time"), get_winner("kept"), get_winner("full"))
        .withColumn(
            "changed",
            ~(
                matches_full_winner(col("on_time_winner"))
                & matches_full_winner(col("kept_winner"))
            ),
        )
    )


def compute_losses_by_lateness(
    events: DataFrame, window_ms: int, thresholds_ms: Sequence[int]
) -> DataFrame:
    """Report what each allowed lateness threshold would keep and drop.

    An event dropped at one threshold is also dropped at all smaller ones. Each event is therefore
    evaluated once to count the thresholds that drop it, and the report is built from a histogram
    of those counts.
    """
    thresholds = sorted(set(thresholds_ms))
    drop_counts_df = _with_dropped_by_count(events, window_ms, thresholds)
    totals_df = aggregate_scores(
        drop_counts_df, "team_id", "window_start", "dropped_by"
    )
    max_dropped_by = F.max("dropped_by").over(
        Window.partitionBy("team_id", "window_start")
    )
    # An empty bucket ensures that every threshold gets a row even if there are no events.
    empty_bucket_df = events.sparkSession.range(1, numPartitions=1).toDF("dropped_by")
    histogram_df = (
        totals_df.withColumn(
            "windows", (col("dropped_by") == max_dropped_by).cast("int")
        )
        .unionByName(empty_bucket_df, allowMissingColumns=True)
        .groupBy("dropped_by")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("events", "score", "windows")
            )
        )
    )
    exploded_thresholds = posexplode(array(*map(number, thresholds))).alias(
        "choice_no", "lateness_ms"
    )
    is_dropped = col("choice_no") < col("dropped_by")
    return (
        histogram_df.select("*", exploded_thresholds)
        .groupBy("lateness_ms")
        .agg(
            sum_where(~is_dropped, "events").alias("kept_events"),
            sum_where(is_dropped, "events").alias("dropped_events"),
            sum_where(is_dropped, "score").alias("dropped_score"),
            sum_where(is_dropped, "windows").alias("affected_windows"),
        )
    )


def _with_dropped_by_count(
    events: DataFrame, window_ms: int, thresholds: list[int]
) -> DataFrame:
    """Return arrivals with ``dropped_by``, the count of earlier expiring events for the window."""
    history = History.of_events(
        events, *(PaneSpec(window_ms, lateness_ms=ms) for ms in thresholds)
    )
    milestones = history.milestones
    expiring_event = make_struct(arrival_ms="expired_at_ms", event_id="expired_by")
    expiring_events = collect_list(when(isnotnull("expired_at_ms"), expiring_event))
    per_window_df = milestones.frame.groupBy("window_start").agg(
        sort_array(expiring_events).alias("expirers"), F.max("weight").alias("weight")
    )
    expiry_lookup = KeySummary(
        per_window_df,
        ["window_start"],
        max_rows=milestones.max_rows // len(thresholds),
        total_weight=milestones.total_weight // len(thresholds),
        extra_row_bytes=_BYTES_PER_EXPIRER * len(thresholds),
    )
    windowed_df = history.arrivals.withColumn(
        "window_start", window_start("ts_ms", window_ms)
    )
    joined_df = expiry_lookup.join_to(windowed_df)
    arrival_key = struct(*ARRIVAL_ORDER)
    return with_count_below(
        joined_df, "dropped_by", arrival_key, col("expirers"), len(thresholds)
    )
