"""Estimates and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.durations import DAY, HOUR
from scoreloom.operators import sketches
from scoreloom.operators.forecast import forecast_last_day
from scoreloom.sources.tables import read_events


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles, to tune trigger intervals and allowed lateness."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    delays = sketches.estimate_delay_quantiles(
        read_events(spark, data_dir), HOUR, quantiles
    )
    return delays.withColumnRenamed("window_start", "arrival_hour")


def active_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily totals with approximate distinct player counts."""
    return sketches.estimate_active_players(read_events(spark, data_dir), [HOUR, DAY])


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and teams that produce at least 1% of all events, such as bots."""
    return sketches.find_hot_keys(read_events(spark, data_dir), min_share=0.01)


def user_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of all-time user totals."""
    return sketches.estimate_user_total_percentiles(read_events(spark, data_dir))


def final_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly team totals at mid-window, training on the preceding days."""
    return forecast_last_day(read_events(spark, data_dir), HOUR)
