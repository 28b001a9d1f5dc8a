"""Queries on persisted totals tables after incremental loads and backfills."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.merges import DailyTeamTotals, PublishedTeamTotals, UserTotals
from scoreloom.sources.tables import read_events, read_table
from scoreloom.storage.scratch import new_scratch_path


def user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all events into the opening totals as one load, repeated to exercise idempotency."""
    table = UserTotals(spark, new_scratch_path(spark))
    table.open(read_table(spark, data_dir, "opening_totals"))
    events = read_events(spark, data_dir)
    table.merge(events, "all-events")
    table.merge(events, "all-events")
    return table.outcomes("all-events")


def hourly_team_scores_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly team totals table after merging in events by arrival day."""
    table = DailyTeamTotals(spark, new_scratch_path(spark))
    table.merge(read_events(spark, data_dir))
    return table.read()


def hourly_team_scores_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dropped events into the published hourly team totals and return the corrections."""
    return PublishedTeamTotals(spark, new_scratch_path(spark)).backfill(
        read_events(spark, data_dir)
    )
