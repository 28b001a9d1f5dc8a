"""Watermark and late-event queries: accepted events, dropped events and state size."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.durations import HOUR, MINUTE
from scoreloom.functions.numbers import integer_divide
from scoreloom.jobs.batch import split_late_events
from scoreloom.operators import lateness
from scoreloom.operators.capacity import compute_state_sizes
from scoreloom.operators.history import History
from scoreloom.operators.settings import TriggerSettings, apply_per_setting
from scoreloom.pane_spec import FRESH_HOURLY, TEAM_WINDOW_MS, PaneSpec
from scoreloom.sources.tables import read_events, read_table
from scoreloom.storage.scratch import new_scratch_path


def _history(
    spark: SparkSession, data_dir: str, spec: PaneSpec = FRESH_HOURLY
) -> History:
    return History.of_events(read_events(spark, data_dir), spec)


def event_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark at each event's arrival and how far out of order the event was."""
    return lateness.compute_watermarks(read_events(spark, data_dir))


def late_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify events as on time, late or dropped, storing dropped ones separately for backfill."""
    classified = split_late_events(
        read_events(spark, data_dir), new_scratch_path(spark)
    )
    return classified.select(
        "event_id", "arrival_ms", "team_id", "score", "window_start", "timing"
    )


def window_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly window's close and expiry times and the events that triggered them."""
    return lateness.get_window_close_times(_history(spark, data_dir))


def fresh_team_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals under allowed lateness, split into on-time, late and dropped."""
    return lateness.sum_scores_by_timing(_history(spark, data_dir))


def team_scores_no_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20-second team totals for out-of-order input with zero allowed lateness."""
    history = _history(spark, data_dir, PaneSpec(TEAM_WINDOW_MS))
    return lateness.final_scores(history).drop("spec_no")


def team_scores_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final team totals for each valid trigger setting, logging rejected settings."""
    settings = TriggerSettings.of_table(read_table(spark, data_dir, "trigger_settings"))
    totals = apply_per_setting(
        read_events(spark, data_dir), settings.accepted, lateness.final_scores
    )
    return totals.select("setting_id", "team_id", "window_start", "score", "events")


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data loss of hourly windows for 0, 10, ... 360 minutes of allowed lateness."""
    lateness_values_ms = [minutes * MINUTE for minutes in range(0, 361, 10)]
    losses = lateness.compute_losses_by_lateness(
        read_events(spark, data_dir), HOUR, lateness_values_ms
    )
    lateness_minutes = (
        integer_divide("lateness_ms", MINUTE).cast("int").alias("lateness_minutes")
    )
    return losses.select(lateness_minutes, "*").drop("lateness_ms")


def early_expired_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team points dropped because one device's clock skew expired a window prematurely."""
    return lateness.find_prematurely_dropped_events(_history(spark, data_dir))


def late_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's winning team at window close, after allowed lateness and over all data."""
    return lateness.compare_window_winners(_history(spark, data_dir))


def state_size_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team windows and user totals in streaming state at 10-minute intervals."""
    return compute_state_sizes(_history(spark, data_dir), 10 * MINUTE)
