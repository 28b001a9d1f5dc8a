"""Reconstruct each user's periodically emitted all-time totals from arrival times.

A user's timer starts when their first event arrives and then fires once per period. Event time
is ignored and the total is never reset.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, when, zeroifnull

from scoreloom.durations import require_positive
from scoreloom.functions.numbers import number
from scoreloom.functions.time import count_firings_before, tick_at_or_after
from scoreloom.operators.ordered import (
    SUM,
    compute_running_aggregates,
    get_top_n_per_group,
)
from scoreloom.operators.ranges import explode_range
from scoreloom.operators.summaries import summarize
from scoreloom.pane_spec import ALL_TIME_PERIOD_MS
from scoreloom.schema import ARRIVAL_ORDER

PERIODIC, FINAL = "PERIODIC", "FINAL"


def _user_pane_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("pane_index")


@dataclass(frozen=True)
class UserPanes:
    """The periodic panes of all users.

    Attributes:
        changes: One row per user and period with events, so even a bot produces few rows.
        last_arrival_ms: The end of the input; no timer fires after it.
    """

    changes: DataFrame
    period_ms: int
    last_arrival_ms: int | None

    @classmethod
    def of_events(
        cls, events: DataFrame, period_ms: int = ALL_TIME_PERIOD_MS
    ) -> "UserPanes":
        require_positive(period_ms=period_ms)
        per_user = events.groupBy("user_id").agg(
            F.min("arrival_ms").alias("opened_ms"),
            F.max("arrival_ms").alias("last_ms"),
            count("*").alias("weight"),
        )
        user_summary = summarize(per_user, ["user_id"], last_ms=F.max("last_ms"))
        pane_index = count_firings_before("opened_ms", "arrival_ms", period_ms) + 1
        changes = (
            user_summary.join_to(events)
            .groupBy("user_id", "opened_ms", pane_index.alias("pane_index"))
            .agg(F.sum("score").alias("score_delta"))
            .withColumn("score", F.sum("score_delta").over(_user_pane_window()))
            .withColumn("next_index", lead("pane_index").over(_user_pane_window()))
        )
        return cls(changes, period_ms, user_summary.metrics["last_ms"])

    def every(self) -> DataFrame:
        """Return all panes that fire up to the last arrival, including unchanged ones."""
        num_firings = count_firings_before(
            "opened_ms", number(self.last_arrival_ms) + 1, self.period_ms
        )
        last_index = least(col("next_index") - 1, num_firings)
        return explode_range(
            self.changes, "pane_index", "pane_index", last_index
        ).select(
            "user_id",
            col("pane_index").cast("int"),
            self._fires_at("pane_index").alias("pane_time_ms"),
            "score",
        )

    def changed(self) -> DataFrame:
        """Return panes with new events. Panes pending at end of input are flushed as ``FINAL``."""
        firing_ms = self._fires_at("pane_index")
        end_of_input = number(self.last_arrival_ms)
        return self.changes.select(
            "user_id",
            col("pane_index").cast("int"),
            when(firing_ms <= end_of_input, PERIODIC)
            .otherwise(FINAL)
            .alias("pane_kind"),
            least(firing_ms, end_of_input).alias("pane_time_ms"),
            "score",
            "score_delta",
        )

    def board_history(self, tick_ms: int, size: int) -> DataFrame:
        """Return the top users at each multiple of ``tick_ms``, by their latest emitted totals.

        Each emitted total is valid for a range of ticks. Among totals with the same range, only
        the top ones can reach the leaderboard, so the rest are pruned before exploding the ranges.
        """

        def get_first_tick(index_col: str) -> Column:
            return tick_at_or_after(self._fires_at(index_col), tick_ms)

        tick_after_input = tick_at_or_after(number(self.last_arrival_ms) + 1, tick_ms)
        tick_ranges = self.changes.select(
            "user_id",
            "score",
            get_first_tick("pane_index").alias("first_tick"),
            (least(get_first_tick("next_index"), tick_after_input) - 1).alias(
                "last_tick"
            ),
        ).filter(col("first_tick") <= col("last_tick"))
        candidates = get_top_n_per_group(
            tick_ranges, ["first_tick", "last_tick"], "user_id", size
        )
        scores_per_tick = explode_range(candidates, "tick", "first_tick", "last_tick")
        return get_top_n_per_group(scores_per_tick, ["tick"], "user_id", size).select(
            (col("tick") * tick_ms).alias("tick_ms"), "place", "user_id", "score"
        )

    def _fires_at(self, index_col: str) -> Column:
        return col("opened_ms") + col(index_col) * self.period_ms


def compute_running_totals(events: DataFrame) -> DataFrame:
    """Compute each user's running total per delivery; exact duplicates share one output row."""
    return compute_running_aggregates(
        events, ARRIVAL_ORDER, {"score": SUM}, by="user_id"
    ).select(
        "event_id",
        "arrival_ms",
        "user_id",
        (col("score_so_far") - zeroifnull("score_before")).alias("score_delta"),
        col("score_so_far").alias("running_score"),
    )
