"""Detect users whose score volume in a window is an outlier relative to the median."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_multiply,
    zeroifnull,
)

from scoreloom.durations import require_positive
from scoreloom.functions.numbers import integer_divide, sum_where
from scoreloom.functions.time import window_start
from scoreloom.operators.ordered import SUM, compute_running_aggregates
from scoreloom.operators.summaries import KeySummary, summarize
from scoreloom.storage.scratch import materialize

_USER_WINDOW_KEYS = ("user_id", "window_start")


@dataclass(frozen=True)
class Screening:
    """Outlier detection results for each user and window.

    A user's ``volume`` is the sum of the absolute scores over all teams, so that forged gains and
    losses cannot cancel out.
    """

    shares: DataFrame
    verdicts: KeySummary

    @classmethod
    def of(cls, events: DataFrame, window_ms: int, factor: int) -> "Screening":
        """Flag users whose volume exceeds ``factor`` times the window's exact median."""
        require_positive(window_ms=window_ms, factor=factor)
        window = window_start("ts_ms", window_ms).alias("window_start")
        contributions_df = materialize(
            events.groupBy("user_id", "team_id", window).agg(
                F.sum("score").alias("score"),
                F.sum(F.abs(col("score").cast("bigint"))).alias("volume"),
            )
        ).frame
        volumes_df = materialize(
            contributions_df.groupBy(*_USER_WINDOW_KEYS).agg(
                F.sum("volume").alias("volume"), count("*").alias("weight")
            )
        ).frame
        threshold = try_multiply("median_volume", lit(factor))
        is_suspect = coalesce(col("volume") > threshold, lit(False))
        flagged_df = (
            _compute_window_medians(volumes_df)
            .join_to(volumes_df)
            .withColumn("suspect", is_suspect)
        )
        return cls(
            contributions_df.drop("volume"), summarize(flagged_df, _USER_WINDOW_KEYS)
        )

    def suspects(self) -> DataFrame:
        """Return the flagged users per window, with their volume and the window's median."""
        return self.verdicts.frame.filter("suspect").select(
            *_USER_WINDOW_KEYS, "volume", "median_volume"
        )

    def team_totals(self) -> DataFrame:
        """Return each team's score per window, with flagged users' points reported separately."""
        is_suspect = col("suspect")
        return (
            self.verdicts.join_to(self.shares)
            .groupBy("team_id", "window_start")
            .agg(
                sum_where(~is_suspect, "score").alias("score"),
                sum_where(is_suspect, "score").alias("withheld_score"),
                count_if(is_suspect).alias("suspects"),
                F.max("median_volume").alias("median_volume"),
            )
        )


def _compute_window_medians(volumes_df: DataFrame) -> KeySummary:
    """Compute each window's lower median from a histogram of user volumes."""
    histogram = materialize(
        volumes_df.groupBy("window_start", "volume").agg(count("*").alias("users"))
    )
    window_counts_df = histogram.frame.groupBy("window_start").agg(
        F.sum("users").alias("players"), count("*").alias("weight")
    )
    running_df = compute_running_aggregates(
        histogram.frame,
        ["volume"],
        {"users": SUM},
        by="window_start",
        row_count=histogram.rows,
    )
    median_rank = integer_divide(col("players") + 1, 2)
    contains_median = (zeroifnull("users_before") < median_rank) & (
        median_rank <= col("users_so_far")
    )
    medians_df = (
        summarize(window_counts_df, ["window_start"])
        .join_to(running_df)
        .filter(contains_median)
    )
    result_df = medians_df.select("window_start", "volume", "players")
    return summarize(
        result_df.toDF("window_start", "median_volume", "weight"), ["window_start"]
    )
