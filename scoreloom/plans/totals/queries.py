"""All-time and windowed totals by user and team. No events are treated as late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.durations import DAY, HOUR, MINUTE
from scoreloom.functions.numbers import wrap32
from scoreloom.operators import totals
from scoreloom.operators.duplicates import team_scores_with_duplicates
from scoreloom.pane_spec import TEAM_WINDOW_MS
from scoreloom.sources.tables import read_events


def user_scores_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total with the team and timestamp of their earliest event."""
    events = read_events(spark, data_dir)
    return totals.aggregate_scores(events, "user_id", first=totals.EARLIEST_OF_USER)


def user_scores_wrap32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's exact total with its value under 32-bit integer overflow."""
    exact_totals = totals.aggregate_scores(read_events(spark, data_dir), "user_id")
    return _compare_with_wrap32(exact_totals, "user_id")


def hourly_team_scores_wrap32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's exact hourly total with its value under 32-bit integer overflow."""
    exact_totals = totals.aggregate_tumbling_scores(
        read_events(spark, data_dir), "team_id", HOUR
    )
    return _compare_with_wrap32(exact_totals, "team_id", "window_start")


def _compare_with_wrap32(exact_totals: DataFrame, *keys: str) -> DataFrame:
    return exact_totals.select(
        *keys,
        col("score").alias("exact_score"),
        wrap32("score").alias("wrapped_score"),
        (col("score") != wrap32("score")).alias("overflowed"),
    )


def team_all_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time total and player count."""
    return totals.team_totals(read_events(spark, data_dir))


def user_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hourly total and cumulative total through that hour."""
    hourly_totals = totals.aggregate_tumbling_scores(
        read_events(spark, data_dir), "user_id", HOUR
    )
    return totals.with_score_to_date(hourly_totals.drop("events"), "user_id")


def team_scores_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team totals over 20-second, hourly and daily windows, for zoomable charts."""
    events = read_events(spark, data_dir)
    return totals.aggregate_multi_window_scores(
        events, "team_id", [TEAM_WINDOW_MS, HOUR, DAY]
    )


def team_scores_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team totals over a one-hour window that slides every 10 minutes."""
    return totals.aggregate_sliding_scores(
        read_events(spark, data_dir), "team_id", HOUR, 10 * MINUTE
    )


def hourly_team_scores_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals with and without event deduplication."""
    return team_scores_with_duplicates(read_events(spark, data_dir), HOUR)
