"""Leaderboards and standings."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.durations import HOUR
from scoreloom.operators import leaderboards
from scoreloom.operators.user_panes import UserPanes
from scoreloom.sources.tables import read_events


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's all-time total, rank, and gap to the next higher total."""
    return leaderboards.rank_users(read_events(spark, data_dir))


def hourly_team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams for each hour."""
    return leaderboards.get_top_teams(read_events(spark, data_dir), HOUR, size=10)


def team_member_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's total, broken down by contributing user."""
    return leaderboards.compute_member_contributions(read_events(spark, data_dir))


def team_standings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative total and rank after each hour, including inactive hours."""
    standings = leaderboards.compute_standings(read_events(spark, data_dir), HOUR)
    return standings.withColumnRenamed("window_score", "hour_score")


def all_time_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users at each hour boundary, ranked by the totals emitted up to then."""
    return UserPanes.of_events(read_events(spark, data_dir)).board_history(
        HOUR, size=10
    )
