"""Rankings of users and teams by their totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from scoreloom.operators.ordered import (
    MIN,
    SUM,
    compute_running_aggregates,
    get_top_n_per_group,
    with_rank,
)
from scoreloom.operators.ranges import explode_range
from scoreloom.operators.summaries import KeySummary, summarize
from scoreloom.operators.totals import aggregate_scores, aggregate_tumbling_scores
from scoreloom.storage.scratch import MaterializedTable, materialize


def rank_users(events: DataFrame) -> DataFrame:
    """Rank users by all-time total, with the gap to the next higher total. Ties share a rank."""
    totals = materialize(aggregate_scores(events, "user_id").drop("events"))
    ranked_df = with_rank(totals.frame, "score", row_count=totals.rows)
    gap = col("next_higher") - col("score")
    return ranked_df.select("user_id", "score", "place", gap.alias("points_behind"))


def get_top_teams(events: DataFrame, window_ms: int, size: int) -> DataFrame:
    """Return the top ``size`` teams in each window."""
    totals_df = aggregate_tumbling_scores(events, "team_id", window_ms)
    top_teams_df = get_top_n_per_group(totals_df, ["window_start"], "team_id", size)
    return top_teams_df.select("window_start", "place", "team_id", "score")


def compute_member_contributions(events: DataFrame) -> DataFrame:
    """Compute each user's score per team, share of the team total and rank within the team."""
    member_totals = materialize(
        aggregate_scores(events, "team_id", "user_id").drop("events")
    )
    team_totals_df = member_totals.frame.groupBy("team_id").agg(
        F.sum("score").alias("team_score"), count("*").alias("weight")
    )
    team_summary = summarize(team_totals_df, ["team_id"])
    ranked_df = with_rank(
        member_totals.frame, "score", by="team_id", row_count=member_totals.rows
    )
    share = try_divide("score", "team_score").alias("score_share")
    return team_summary.join_to(ranked_df).select(
        "team_id", "user_id", "score", "team_score", share, "place"
    )


def compute_standings(events: DataFrame, window_ms: int) -> DataFrame:
    """Compute each team's cumulative total and rank after every non-empty window.

    A team is listed from its first active window onward. Windows are indexed so that totals can
    be forward-filled up to the team's next active window without cross joining teams and windows.
    """
    scores = materialize(
        aggregate_tumbling_scores(events, "team_id", window_ms).drop(
            "window_end", "events"
        )
    )
    windows = _index_windows(scores.frame)
    windows_by_start = KeySummary(
        windows.frame, ["window_start"], windows.rows, scores.rows
    )
    team_totals_df = scores.frame.groupBy("team_id").agg(
        F.sum("score").alias("final_score"), count("*").alias("weight")
    )
    # One pass in reverse time order gives both the team's next window and its later points.
    indexed_df = windows_by_start.join_to(scores.frame).withColumn(
        "latest_first", -col("window_no")
    )
    aggregates = {"score": SUM, "window_no": MIN}
    reverse_running_df = compute_running_aggregates(
        indexed_df,
        ["latest_first"],
        aggregates,
        by="team_id",
        keep=["score"],
        row_count=scores.rows,
    )
    ranges_df = KeySummary(
        team_totals_df, ["team_id"], scores.rows, scores.rows
    ).join_to(reverse_running_df)
    ranges_df = ranges_df.select(
        "team_id",
        "score",
        (-col("latest_first")).alias("played_no"),
        (col("final_score") - zeroifnull("score_before")).alias("total_score"),
        (coalesce("window_no_before", lit(windows.rows)) - 1).alias("idle_until"),
    )
    window_score = when(col("window_no") == col("played_no"), col("score")).otherwise(0)
    filled_df = explode_range(ranges_df, "window_no", "played_no", "idle_until").select(
        "window_no", "team_id", window_score.alias("window_score"), "total_score"
    )
    # The cumulative team count is an upper bound on the number of rows in a window.
    weighted_df = windows.frame.select(
        "window_no", "window_start", col("so_far").alias("weight")
    )
    windows_by_index = KeySummary(
        weighted_df, ["window_no"], windows.rows, windows.metrics["listed"] or 0
    )
    standings = materialize(windows_by_index.join_to(filled_df).drop("window_no"))
    ranked_df = with_rank(
        standings.frame, "total_score", by="window_start", row_count=standings.rows
    )
    return ranked_df.select(
        "window_start", "team_id", "window_score", "total_score", "place"
    )


def _index_windows(scores_df: DataFrame) -> MaterializedTable:
    """Index windows from 0, with their team count (``weight``) and its running sum (``so_far``)."""
    windows_df = scores_df.groupBy("window_start").agg(
        count("*").alias("weight"), lit(1).alias("n")
    )
    aggregates = {"n": SUM, "weight": SUM}
    indexed_df = compute_running_aggregates(
        windows_df, ["window_start"], aggregates, keep=["weight"]
    ).select(
        "window_start",
        zeroifnull("n_before").alias("window_no"),
        "weight",
        col("weight_so_far").alias("so_far"),
    )
    return materialize(indexed_df, listed=F.sum("so_far"))
