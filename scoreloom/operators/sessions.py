"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoreloom.functions.numbers import difference
from scoreloom.functions.time import window_start
from scoreloom.operators.ordered import MAX, compute_running_aggregates
from scoreloom.storage.scratch import materialize

SESSION_SCHEMA = """
    user_id BIGINT, first_ts_ms BIGINT, last_ts_ms BIGINT, events BIGINT, score BIGINT
"""
_SESSION_COLUMNS = ("first_ts_ms", "last_ts_ms", "events", "score")


def build_partial_sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate each user's events into ``gap_ms`` buckets, too short to span two sessions.

    This yields few rows even for a bot. The result uses the session schema.
    """
    time_cols = dict.fromkeys(["first_ts_ms", "last_ts_ms"], col("ts_ms"))
    event_sessions_df = events.withColumns({**time_cols, "events": lit(1)})
    return _aggregate_sessions(event_sessions_df, window_start("ts_ms", gap_ms))


def merge_sessions(df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_ms`` apart."""
    sessions = materialize(_aggregate_sessions(df, col("first_ts_ms")))
    intervals_df = sessions.frame.withColumn("reach", col("last_ts_ms"))
    max_end_df = compute_running_aggregates(
        intervals_df,
        _SESSION_COLUMNS,
        {"reach": MAX},
        by="user_id",
        row_count=sessions.rows,
    )
    continues_session = difference("first_ts_ms", "reach_before") <= gap_ms
    session_start = when(continues_session, None).otherwise(col("first_ts_ms"))
    marked = materialize(
        max_end_df.select("user_id", *_SESSION_COLUMNS, session_start.alias("start"))
    )
    sessionized_df = compute_running_aggregates(
        marked.frame,
        _SESSION_COLUMNS,
        {"start": MAX},
        by="user_id",
        row_count=marked.rows,
    )
    return _aggregate_sessions(sessionized_df, col("start_so_far"))


def _aggregate_sessions(df: DataFrame, session_key: Column) -> DataFrame:
    return (
        df.groupBy("user_id", session_key.alias("group"))
        .agg(
            F.min("first_ts_ms").alias("first_ts_ms"),
            F.max("last_ts_ms").alias("last_ts_ms"),
            F.sum("events").alias("events"),
            F.sum("score").alias("score"),
        )
        .drop("group")
    )
