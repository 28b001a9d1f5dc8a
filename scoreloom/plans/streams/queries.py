"""Queries that run streaming jobs on the event table, replayed in arrival order.

Live jobs run for the whole replay. The others stop between replay batches and restart from their
checkpoint.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from scoreloom.durations import HOUR
from scoreloom.operators.team_panes import PANE_COLUMNS
from scoreloom.pane_spec import ALL_TIME_PERIOD_MS, FRESH_HOURLY, PaneSpec
from scoreloom.sources.files import stream_events
from scoreloom.sources.replay import Replay
from scoreloom.sources.tables import read_table
from scoreloom.storage.scratch import new_scratch_path
from scoreloom.streaming.job import StreamJob
from scoreloom.streaming.live import DEFAULT_TRIGGER_MS, LiveTeamPanes, LiveUserPanes
from scoreloom.streaming.recorded import FinalTeamTotals, RecordedTeamPanes
from scoreloom.streaming.totals import (
    DeduplicatedUserTotals,
    Leaderboards,
    resumed_user_totals,
)
from scoreloom.streaming.windows import TeamWindowUpdates

Job = TypeVar("Job", bound=StreamJob)

# A replay delivers days of events in seconds, so wall-clock periods are scaled down as well.
REPLAY_SPEED = 100


def _prepare_replay_job(
    spark: SparkSession, data_dir: str, job_factory: Callable[[DataFrame, str], Job]
) -> tuple[Replay, Job]:
    replay = Replay.by_arrival(read_table(spark, data_dir, "score_events"))
    return replay, job_factory(
        stream_events(spark, replay.inbox), new_scratch_path(spark)
    )


def _run_to_end(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    replay, job = _prepare_replay_job(spark, data_dir, job_factory)
    replay.play(job.catch_up)
    job.finish()
    return job.results()


def closed_team_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals, each emitted once at window close. The last windows stay open."""
    replay, job = _prepare_replay_job(
        spark, data_dir, partial(FinalTeamTotals, spec=PaneSpec(HOUR))
    )
    replay.play(job.catch_up)
    job.catch_up()
    return job.results().select(
        "team_id", "window_start", "window_end", "score", "events"
    )


def fresh_team_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of hourly team totals.

    Events beyond the allowed lateness may or may not be included.
    """
    return _run_to_end(spark, data_dir, TeamWindowUpdates)


def team_panes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hourly team panes, using recorded arrival times as processing time."""
    job_factory = partial(RecordedTeamPanes, spec=FRESH_HOURLY, name="team-panes")
    return _run_to_end(spark, data_dir, job_factory).select(*PANE_COLUMNS)


def team_panes_discarding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly team panes in discarding mode, where the on-time pane resets the total."""
    spec = replace(FRESH_HOURLY, accumulating=False)
    job_factory = partial(RecordedTeamPanes, spec=spec, name="discarding-team-panes")
    return _run_to_end(spark, data_dir, job_factory).select(*PANE_COLUMNS)


def user_totals_resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of user totals, initialized from the opening totals."""
    opening_totals = read_table(spark, data_dir, "opening_totals")
    totals = _run_to_end(
        spark, data_dir, partial(resumed_user_totals, opening=opening_totals)
    )
    return totals.withColumnRenamed("events", "new_events")


def deduplicated_user_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user totals after deduplicating events from an at-least-once queue."""
    return _run_to_end(spark, data_dir, DeduplicatedUserTotals)


def leaderboards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 100 users and top 100 teams, computed from a single stream."""
    return _run_to_end(spark, data_dir, Leaderboards)


def fresh_team_panes_live(
    spark: SparkSession, data_dir: str, speed: int = REPLAY_SPEED
) -> DataFrame:
    """Return hourly team panes using wall-clock triggers sped up by a factor of ``speed``."""
    early_ms = FRESH_HOURLY.early_ms // speed
    late_ms = FRESH_HOURLY.late_ms // speed
    spec = replace(FRESH_HOURLY, early_ms=early_ms, late_ms=late_ms)
    job_factory = partial(
        LiveTeamPanes, spec=spec, trigger_ms=DEFAULT_TRIGGER_MS // speed
    )
    replay, job = _prepare_replay_job(spark, data_dir, job_factory)
    with job.running() as run:
        replay.play(run.settle)
        run.settle(idle_ms=late_ms)
    job.finish()
    return job.results()


def all_time_user_panes_live(
    spark: SparkSession, data_dir: str, speed: int = REPLAY_SPEED
) -> DataFrame:
    """Return periodic user totals using wall-clock triggers sped up by a factor of ``speed``.

    The job fires again after the input is exhausted, so each user's last pane is the final total.
    """
    period_ms = ALL_TIME_PERIOD_MS // speed
    job_factory = partial(
        LiveUserPanes, period_ms=period_ms, trigger_ms=DEFAULT_TRIGGER_MS // speed
    )
    replay, job = _prepare_replay_job(spark, data_dir, job_factory)
    with job.running() as run:
        replay.play(run.settle)
        run.settle(idle_ms=period_ms)
    return job.results()
