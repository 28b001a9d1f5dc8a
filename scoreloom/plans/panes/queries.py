"""Queries that reconstruct the output of the team and user jobs from recorded arrival times."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.history import History
from scoreloom.operators.settings import TriggerSettings, apply_per_setting
from scoreloom.operators.team_panes import (
    PANE_COLUMNS,
    TeamPanes,
    count_panes,
    find_unreported_scores,
)
from scoreloom.operators.user_panes import UserPanes, compute_running_totals
from scoreloom.pane_spec import FRESH_HOURLY, PaneSpec
from scoreloom.sources.tables import read_events, read_table


def _build_team_panes(
    spark: SparkSession, data_dir: str, spec: PaneSpec = FRESH_HOURLY
) -> TeamPanes:
    return TeamPanes.of(
        History.of_events(read_events(spark, data_dir), spec, per_team=True)
    )


def team_panes_accumulating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all early, on-time and late hourly team panes in accumulating mode."""
    return _build_team_panes(spark, data_dir).every().select(*PANE_COLUMNS)


def team_panes_discarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly team panes in discarding mode, where the on-time pane resets the total."""
    spec = replace(FRESH_HOURLY, accumulating=False)
    return _build_team_panes(spark, data_dir, spec).every().select(*PANE_COLUMNS)


def team_panes_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time panes and panes containing new events, with their score deltas."""
    return (
        _build_team_panes(spark, data_dir)
        .changed()
        .select(*PANE_COLUMNS, "score_delta")
    )


def unreported_late_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late scores that an hourly window accepted but did not emit before it expired."""
    history = History.of_events(
        read_events(spark, data_dir), FRESH_HOURLY, per_team=True
    )
    return find_unreported_scores(history).drop("spec_no")


def team_panes_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all panes for each valid trigger setting, logging rejected settings.

    Durations default to 0, a period of 0 disables its trigger, and the mode defaults to discarding.
    """
    settings = TriggerSettings.of_table(read_table(spark, data_dir, "trigger_settings"))
    events = read_events(spark, data_dir)
    panes = apply_per_setting(
        events, settings.accepted, lambda history: TeamPanes.of(history).every()
    )
    return panes.select("setting_id", *PANE_COLUMNS)


def pane_counts_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panes of each kind that each valid accumulating setting would emit."""
    settings = TriggerSettings.of_table(read_table(spark, data_dir, "trigger_settings"))
    return apply_per_setting(
        read_events(spark, data_dir), settings.accumulating, count_panes
    )


def all_time_user_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's all-time total as emitted every 10 minutes, even when unchanged."""
    return UserPanes.of_events(read_events(spark, data_dir)).every()


def all_time_user_panes_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute user panes with new events, plus a final pane for remaining events."""
    return UserPanes.of_events(read_events(spark, data_dir)).changed()


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running total after every event, for auditing published scores."""
    return compute_running_totals(read_events(spark, data_dir))
