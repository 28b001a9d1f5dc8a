"""Reconstruct a streaming job's behavior from events with recorded arrival times.

A streaming job's watermark is the maximum event time seen across all teams, updated after every
event. Tracking it row by row would require a global sort. However, only two rows matter for each
window, its milestones: the *closing event*, the first to arrive with an event time at or past the
window end, and the *expiring event*, the first with an event time at least the allowed lateness
past it. Both can be found with a regular aggregation, and each event is then classified as on
time, late or dropped depending on whether it arrived before them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
)

from scoreloom.functions.numbers import saturating_add, saturating_subtract, sum_where
from scoreloom.functions.time import window_max_timestamp
from scoreloom.operators.ordered import (
    MIN,
    compute_running_aggregates,
    compute_small_group_running_aggregates,
)
from scoreloom.operators.spec_set import SpecSet
from scoreloom.operators.summaries import KeySummary, summarize
from scoreloom.pane_spec import PaneSpec
from scoreloom.schema import ARRIVAL_ORDER, SCORE_FIELDS
from scoreloom.session import max_single_task_rows, shuffle_partitions
from scoreloom.storage.scratch import MaterializedTable, materialize

WINDOW_KEY = ("window_start", "spec_no")
TEAM_WINDOW_KEY = ("team_id", "window_start", "spec_no")

# Number of windowed arrivals that one task can sort and aggregate without spilling.
_ROWS_PER_TASK = 1_000_000


def as_arrivals(events: DataFrame) -> DataFrame:
    """Project events to the `History` input schema, where ``events`` is the row's event count."""
    return events.select(*ARRIVAL_ORDER, *SCORE_FIELDS, lit(1).alias("events"))


@dataclass(frozen=True)
class History:
    """Arrivals together with the milestones of their windows under one or more pane specs.

    Attributes:
        milestones: For each non-empty window, the arrival time and id of its closing event
            (``closed_at_ms``, ``closed_by``) and expiring event (``expired_at_ms``, ``expired_by``,
            and ``expired_by_user``). These are null if no event reached the threshold.
        first_arrival_ms, last_arrival_ms: The range of arrival times; None for empty input.
        high_ms: The maximum event time; None for empty input.
        sums: Totals over all arrivals for the columns requested in `of_arrivals`.
        team_spans: If requested, each team's first ``arrival_ms`` and row count (``weight``) per
            span, an event-time interval between consecutive window close or expiry boundaries.
    """

    arrivals: DataFrame
    specs: SpecSet
    milestones: KeySummary
    first_arrival_ms: int | None
    last_arrival_ms: int | None
    high_ms: int | None
    sums: Mapping[str, int | None]
    team_spans: MaterializedTable | None = None

    @classmethod
    def of_events(
        cls, events: DataFrame, *specs: PaneSpec, per_team: bool = False
    ) -> "History":
        """Build a history from complete events that arrived in ``(arrival_ms, event_id)`` order."""
        return cls.of_arrivals(as_arrivals(events), *specs, per_team=per_team)

    @classmethod
    def of_arrivals(
        cls,
        arrivals: DataFrame,
        *specs: PaneSpec,
        per_team: bool = False,
        sums: Sequence[str] = (),
    ) -> "History":
        """Compute the milestones for all specs in a single pass over the arrivals.

        Args:
            per_team: Also pre-aggregate by team for `openings`, saving a scan when building panes.
            sums: Additional columns to sum in the same pass.
        """
        spec_set, team_spans = SpecSet(*specs), None
        measures = {
            "first": (F.min, struct(*ARRIVAL_ORDER, "user_id")),
            "last_arrival_ms": (F.max, "arrival_ms"),
            "high_ms": (F.max, "ts_ms"),
            "weight": (F.sum, lit(1)),
            **{name: (F.sum, name) for name in sums},
        }
        group_keys = [*["team_id"] * per_team, _span_start(spec_set).alias("ts_ms")]
        agg_exprs = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
        ]
        spans_df = arrivals.groupBy(*group_keys).agg(*agg_exprs)
        if per_team:
            team_spans = materialize(spans_df)
            merge_exprs = [
                agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()
            ]
            spans_df = team_spans.frame.groupBy("ts_ms").agg(*merge_exprs)
        spans = materialize(
            spans_df,
            first_ms=F.min("first.arrival_ms"),
            last_ms=F.max("last_arrival_ms"),
            high_ms=F.max("high_ms"),
            **{name: F.sum(name) for name in ("weight", *sums)},
        )
        time_bounds = (
            spans.metrics[name] for name in ("first_ms", "last_ms", "high_ms")
        )
        totals = {name: spans.metrics[name] for name in sums}
        return cls(
            arrivals,
            spec_set,
            _find_milestones(spans, spec_set),
            *time_bounds,
            totals,
            team_spans,
        )

    def openings(self) -> KeySummary:
        """Return the first arrival time per spec, team and window as ``opened_ms``."""
        if self.team_spans is None:
            df = self.arrivals.withColumn("weight", lit(1))
        else:
            df = self.team_spans.frame.select(
                "team_id", "ts_ms", "first.arrival_ms", "weight"
            )
        df = self.specs.assign_windows(df).withColumnRenamed("arrival_ms", "opened_ms")
        columns = (*TEAM_WINDOW_KEY, "opened_ms", "weight")
        if self.team_spans is not None and len(_boundary_grids(self.specs)) == 1:
            # Each span covers a whole window, so no further aggregation is needed.
            row_count = self.team_spans.rows * len(self.specs)
            weight = self.milestones.total_weight
            return KeySummary(df.select(*columns), TEAM_WINDOW_KEY, row_count, weight)
        openings_df = df.groupBy(*TEAM_WINDOW_KEY).agg(
            F.min("opened_ms"), F.sum("weight")
        )
        return summarize(openings_df.toDF(*columns), TEAM_WINDOW_KEY)

    def windowed_arrivals(self) -> DataFrame:
        """Return one row per arrival and spec, with ``spec_no`` and ``window_start``."""
        return self.specs.assign_windows(self.arrivals)

    def opened_arrivals(self) -> list[DataFrame]:
        """Return `windowed_arrivals` with their `openings`, as DataFrames with disjoint teams.

        With multiple specs, arrivals are repartitioned by team before being replicated per spec.
        They are therefore shuffled once, and later steps per team and window need no shuffle.
        Skewed teams too large for one task stay distributed and are joined to their openings.
        """
        if len(self.specs) == 1:
            return [self._joined_to_openings()]
        spark = self.arrivals.sparkSession
        arrivals = self.arrivals.filter(isnotnull("team_id"))
        team_counts_df = arrivals.groupBy("team_id").agg(count("*").alias("weight"))
        skewed_teams = summarize(
            team_counts_df.filter(col("weight") > max_single_task_rows(spark)),
            ["team_id"],
        )
        skewed_dfs = []
        if skewed_teams.max_rows:
            skewed_ids_df = broadcast(skewed_teams.frame.select("team_id"))
            skewed_history = replace(
                self, arrivals=arrivals.join(skewed_ids_df, "team_id", "left_semi")
            )
            skewed_dfs.append(skewed_history._joined_to_openings())
            arrivals = arrivals.join(skewed_ids_df, "team_id", "left_anti")

        row_count = self.milestones.total_weight - skewed_teams.total_weight * len(
            self.specs
        )
        num_partitions = max(shuffle_partitions(spark), row_count // _ROWS_PER_TASK)
        windowed_df = self.specs.assign_windows(
            arrivals.repartition(num_partitions, "team_id")
        )
        opened_ms = F.min("arrival_ms").over(Window.partitionBy(*WINDOW_KEY, "team_id"))
        return [*skewed_dfs, windowed_df.withColumn("opened_ms", opened_ms)]

    def _joined_to_openings(self) -> DataFrame:
        return self.openings().join_to(self.windowed_arrivals())

    def with_timing(self, windowed_df: DataFrame) -> DataFrame:
        """Join windowed arrivals to their milestones and add the ``on_time`` and ``kept`` flags."""
        flags = {
            "on_time": _arrives_before("closed_at_ms", "closed_by"),
            "kept": _arrives_before("expired_at_ms", "expired_by"),
        }
        return self.milestones.join_to(windowed_df).withColumns(flags)

    def timed_arrivals(self) -> DataFrame:
        """Return one row per arrival and spec, with the columns added by `with_timing`."""
        return self.with_timing(self.windowed_arrivals())

    def tallies(self) -> DataFrame:
        """Aggregate scores and event counts per spec, team and non-empty window.

        The result has ``<timing>_score`` and ``<timing>_events`` for ``on_time``, ``kept`` (on
        time or late) and ``dropped``.
        """
        timings = {
            "on_time": col("on_time"),
            "kept": col("kept"),
            "dropped": ~col("kept"),
        }
        sums = [
            sum_where(condition, measure).alias(f"{timing}_{measure}")
            for timing, condition in timings.items()
            for measure in ("score", "events")
        ]
        return self.timed_arrivals().groupBy(*TEAM_WINDOW_KEY).agg(*sums)


def _arrives_before(milestone_ms_col: str, milestone_id_col: str) -> Column:
    """Check whether the row precedes the milestone in arrival order, or the milestone is null."""
    arrival_ms = col("arrival_ms")
    milestone_ms = col(milestone_ms_col)
    precedes_on_tie = (arrival_ms == milestone_ms) & (
        col("event_id") < col(milestone_id_col)
    )
    return milestone_ms.isNull() | (arrival_ms < milestone_ms) | precedes_on_tie


def _boundary_grids(specs: SpecSet) -> list[tuple[int, int]]:
    """Return the distinct ``(period, phase)`` pairs of the window close and expiry boundaries."""
    return sorted(
        {(s.window_ms, ms % s.window_ms) for s in specs for ms in (0, s.lateness_ms)}
    )


def _span_start(specs: SpecSet) -> Column:
    """Return the latest window close or expiry boundary at or before ``ts_ms``.

    Between two boundaries, only the first event to arrive can be a milestone. There are at most
    two spans per window, whether or not the lateness is a multiple of the window size.
    """
    grids = _boundary_grids(specs)
    offsets = [
        pmod(pmod("ts_ms", lit(period)) - phase, lit(period)) for period, phase in grids
    ]
    return saturating_subtract(
        "ts_ms", least(*offsets) if len(offsets) > 1 else offsets[0]
    )


def _find_milestones(spans: MaterializedTable, specs: SpecSet) -> KeySummary:
    """Find the first arrival among the spans past each window's close and expiry thresholds.

    Spans and thresholds are sorted together by descending event time, which reduces the lookup
    to a running minimum.
    """
    max_windows = spans.rows * len(specs)
    # The span count scales with the time range, not the event count, so it is usually small.
    is_small = max_windows <= max_single_task_rows(spans.frame.sparkSession)
    spans_df = spans.frame.coalesce(1) if is_small else spans.frame

    windows_df = (
        specs.assign_windows(spans_df)
        .groupBy(*WINDOW_KEY)
        .agg(F.sum("weight").alias("weight"))
    )
    max_ts_ms = window_max_timestamp("window_start", specs.window_ms)
    thresholds = [
        max_ts_ms.alias("closer"),
        saturating_add(max_ts_ms, specs.lateness_ms).alias("expirer"),
    ]
    timeline_df = (
        windows_df.unpivot(windows_df.columns, thresholds, "role", "ts_ms")
        .unionByName(spans_df.withColumn("role", lit("span")), allowMissingColumns=True)
        .withColumn("latest_first", bitwise_not("ts_ms"))
    )
    # "span" sorts last on ties, so a span exactly at the threshold does not count as past it.
    order_cols = ["latest_first", "role", *windows_df.columns]
    aggregates = {"first": MIN}
    if is_small:
        running_df = compute_small_group_running_aggregates(
            timeline_df.coalesce(1), order_cols, aggregates
        )
    else:
        running_df = compute_running_aggregates(timeline_df, order_cols, aggregates)

    def get_milestone_field(role: str, field: str) -> Column:
        return F.min(when(col("role") == role, col(f"first_before.{field}")))

    milestones_df = (
        running_df.filter(col("role") != "span")
        .groupBy(*windows_df.columns)
        .agg(
            get_milestone_field("closer", "arrival_ms").alias("closed_at_ms"),
            get_milestone_field("closer", "event_id").alias("closed_by"),
            get_milestone_field("expirer", "arrival_ms").alias("expired_at_ms"),
            get_milestone_field("expirer", "event_id").alias("expired_by"),
            get_milestone_field("expirer", "user_id").alias("expired_by_user"),
        )
    )
    return KeySummary(
        milestones_df,
        WINDOW_KEY,
        max_windows,
        (spans.metrics["weight"] or 0) * len(specs),
    )
