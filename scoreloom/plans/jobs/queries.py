"""Run the standard jobs end to end on archived input lines.

The archives are known to contain invalid lines, so strict validation is disabled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.jobs import batch, streams
from scoreloom.jobs.streams import LineInput
from scoreloom.operators.team_panes import ON_TIME
from scoreloom.sources.files import stream_events
from scoreloom.sources.replay import (
    Replay,
    compute_replay_batch_count,
    restore_log_files_as_parts,
    restore_log_files,
)
from scoreloom.sources.tables import read_events, read_table
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import new_scratch_path
from scoreloom.streaming.backlog import LogBacklog
from scoreloom.streaming.sessions import PlaySessions


def user_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total from the log files, with the job's formatted output record."""
    log_dir = restore_log_files(read_table(spark, data_dir, "score_log"))
    totals = batch.run_user_scores(
        spark, log_dir, new_scratch_path(spark), strict=False
    )
    return totals.select(
        "user_id",
        "score",
        col("first_team_id").alias("team_id"),
        col("first_ts_ms").alias("ts_ms"),
        "printed",
    )


def hourly_team_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly team totals that the batch job writes for the log files."""
    log_dir = restore_log_files(read_table(spark, data_dir, "score_log"))
    return batch.run_hourly_team_scores(
        spark, log_dir, new_scratch_path(spark), strict=False
    ).drop("events")


def team_scores_20s_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in event-time order and return the streaming job's 20-second team totals."""
    replay = Replay.by_event_time(read_table(spark, data_dir, "score_log"))
    job = streams.team_scores(
        spark, LineInput(replay.inbox, strict=False), new_scratch_path(spark)
    )
    replay.play(job.catch_up)
    job.finish()
    return job.results().drop("events")


def fresh_team_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed with early and late panes and return the final hourly team totals."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "score_feed"))
    source = LineInput(replay.inbox, feed=True, strict=False)
    job = streams.fresh_team_scores(spark, source, new_scratch_path(spark))
    replay.play(job.catch_up)
    job.finish()
    return job.final_totals().drop("events")


def all_time_user_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed and return the last all-time user totals that the job emits."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "score_feed"))
    source = LineInput(replay.inbox, feed=True, strict=False)
    job = streams.all_time_user_scores(spark, source, new_scratch_path(spark))
    replay.play(job.catch_up)
    job.finish()
    return job.results().drop("events")


def log_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the server logs incrementally and return 20-second team totals with late events."""
    log_df = read_table(spark, data_dir, "score_log")
    log_dir = restore_log_files_as_parts(log_df)
    batch_bytes = (
        Folder(spark, log_dir).size() // compute_replay_batch_count(log_df) + 1
    )
    job = LogBacklog(
        spark,
        log_dir,
        new_scratch_path(spark),
        batch_bytes,
        strict=False,
        in_parts=True,
    )
    job.finish()
    return job.reconciled()


def fresh_team_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as plain text; return each team's final hourly total and on-time record."""
    replay = Replay.as_text(read_table(spark, data_dir, "score_feed"))
    source = LineInput(replay.inbox, strict=False)
    job = streams.fresh_team_scores(spark, source, new_scratch_path(spark))
    replay.play(job.catch_up)
    job.finish()
    join_keys = ["team_id", "window_start"]
    on_time_panes = job.results().filter(col("pane_kind") == ON_TIME)
    records = on_time_panes.select(
        *join_keys, col("score").alias("on_time_score"), "printed"
    )
    return job.final_totals().select(*join_keys, "score").join(records, join_keys)


def play_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events, regardless of lateness, and return the stored play sessions."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "score_events"))
    job = PlaySessions(stream_events(spark, replay.inbox), new_scratch_path(spark))
    replay.play(job.catch_up)
    job.finish()
    return job.results()


def cheat_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals, excluding scores from users with abnormally high activity."""
    return batch.run_cheat_detection(
        read_events(spark, data_dir), new_scratch_path(spark)
    )
