"""Reconstruct the early, on-time and late panes of team windows from a `History`.

Each team window has two timers, one that runs while it is open and one after it closes::

    opened_ms                 on_time_ms                       expired_ms
        |------ 1 ------ 2 -------0--------- 1 --------- 2 --------|
              EARLY    EARLY   ON_TIME      LATE        LATE

The first firing to include an event can be computed from its arrival time, so events are
pre-aggregated per firing. Each of these aggregates is a *step* in the window's total, and a pane
is the running sum over the steps. Panes are never joined to their events, and only the steps of
each team and window are sorted, regardless of the event count.
"""

from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    equal_null,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    nullifzero,
    when,
    zeroifnull,
)

from scoreloom.functions.numbers import number, sum_where
from scoreloom.functions.structs import make_struct
from scoreloom.functions.time import count_firings_before, window_end
from scoreloom.operators.history import TEAM_WINDOW_KEY, History
from scoreloom.operators.ranges import explode_range
from scoreloom.operators.spec_set import SpecSet

EARLY, ON_TIME, LATE = "EARLY", "ON_TIME", "LATE"

PANE_COLUMNS = (
    "team_id",
    "window_start",
    "pane_kind",
    "pane_index",
    "window_end",
    "pane_time_ms",
    "score",
)

_FIRST_FIELDS = ("event_id", "user_id", "ts_ms")
_MEASURES = ("score", "events")


@dataclass(frozen=True)
class TeamPanes:
    """Team window panes computed from a `History`.

    In addition to `PANE_COLUMNS`, each pane has its ``spec_no``, its ``events`` count, and the
    ``first_user_id`` and ``first_ts_ms`` of the team's first event to arrive in the window.

    Attributes:
        steps: One row per ON_TIME pane and per other firing with new events, containing at least
            the columns of `STEP_SCHEMA`. A step may fall after its timer's last firing. The last
            step of a team window has a null ``next_index`` and holds the whole window's totals.
    """

    STEP_SCHEMA: ClassVar[str] = """
        team_id INT, window_start BIGINT, is_closed BOOLEAN, pane_index BIGINT, next_index BIGINT,
        opened_ms BIGINT, on_time_ms BIGINT, expired_ms BIGINT,
        first_event_id BIGINT, first_user_id BIGINT, first_ts_ms BIGINT,
        gain BIGINT, score_delta BIGINT, new_events BIGINT, kept_score BIGINT, kept_events BIGINT,
        on_time_score BIGINT, on_time_events BIGINT
    """

    steps: DataFrame
    specs: SpecSet

    @classmethod
    def of(cls, history: History) -> "TeamPanes":
        firing_totals = (
            _aggregate_per_firing(history, df) for df in history.opened_arrivals()
        )
        steps = (
            _with_running_totals(_with_on_time_steps(df), history.specs)
            for df in firing_totals
        )
        return cls(reduce(DataFrame.unionByName, steps), history.specs)

    def every(self, *, spread: bool = True) -> DataFrame:
        """Return all non-empty panes, including those unchanged from the previous pane."""
        runs = self._runs().drop("score_delta")
        panes = explode_range(
            runs, "pane_index", "pane_index", "last_index", spread=spread
        )
        return self._labelled(panes)

    def changed(self) -> DataFrame:
        """Return ON_TIME panes and panes with new events; ``score_delta`` sums the new scores."""
        return self._labelled(
            self._runs().filter(_is_on_time() | (col("new_events") > 0))
        )

    def without_repeats(self) -> DataFrame:
        """Return ON_TIME panes and the last pane in each run of identical periodic panes."""
        runs = self._runs().drop("score_delta")
        last_index = col("last_index")
        indices = array_distinct(
            array(when(_is_on_time(), 0).otherwise(last_index), last_index)
        )
        return self._labelled(runs.withColumn("pane_index", explode(indices)))

    def on_time(self) -> DataFrame:
        """Return the ON_TIME pane for each team and window."""
        return self._labelled(self._runs().filter(_is_on_time()))

    def unreported(self) -> DataFrame:
        """Return totals of the accepted events that arrived after each team window's last pane."""
        never_fires = col("is_closed") & (
            col("pane_index") > _count_late_panes(self.specs)
        )
        return self.steps.filter(never_fires & (col("new_events") > 0)).select(
            *TEAM_WINDOW_KEY,
            col("new_events").alias("unreported_events"),
            col("gain").alias("unreported_score"),
        )

    def _runs(self) -> DataFrame:
        """Return fired steps, with the ``score`` and ``events`` they emit through ``last_index``.

        A discarding window resets after its ON_TIME pane and emits nothing until late data arrives.
        """
        index = col("pane_index")
        is_discarding = ~self.specs.accumulating
        last_firing = (
            when(~col("is_closed"), _count_early_panes(self.specs))
            .when(_is_on_time() & is_discarding, 0)
            .otherwise(_count_late_panes(self.specs))
        )
        was_reset = col("is_closed") & (index > 0) & is_discarding
        output_cols = {"last_index": least(nullifzero("next_index") - 1, last_firing)}
        for measure in _MEASURES:
            discarded = when(was_reset, col(f"on_time_{measure}")).otherwise(0)
            output_cols[measure] = col(f"kept_{measure}") - discarded
        should_fire = (index <= col("last_index")) & (col("events") > 0)
        return self.steps.withColumns(output_cols).filter(should_fire)

    def _labelled(self, panes: DataFrame) -> DataFrame:
        index = col("pane_index")
        is_open = ~col("is_closed")
        open_firing_ms = col("opened_ms") + index * self.specs.early_ms
        closed_firing_ms = col("on_time_ms") + index * self.specs.late_ms
        return panes.withColumns(
            {
                "pane_kind": when(is_open, EARLY)
                .when(_is_on_time(), ON_TIME)
                .otherwise(LATE),
                "pane_index": index.cast("int"),
                "pane_time_ms": when(is_open, open_firing_ms).otherwise(
                    closed_firing_ms
                ),
                "window_end": window_end("window_start", self.specs.window_ms),
            }
        )


def find_unreported_scores(history: History) -> DataFrame:
    """Return totals of events accepted but never emitted in a pane, per team and expired window."""
    unreported = history.milestones.join_to(TeamPanes.of(history).unreported())
    return unreported.filter(isnotnull("expired_at_ms")).select(
        "spec_no", "team_id", "window_start", "unreported_events", "unreported_score"
    )


def count_panes(history: History) -> DataFrame:
    """Count the panes of each kind fired by each spec.

    If all specs are accumulating, the counts are derived from the timers alone. Discarding windows
    skip empty panes, so otherwise the panes are generated and counted.
    """
    specs = history.specs
    if all(spec.accumulating for spec in specs):
        per_window = history.timed_arrivals().filter("kept").groupBy(*TEAM_WINDOW_KEY)
        windows = per_window.agg(
            F.min("arrival_ms").alias("opened_ms"), *_milestone_time_aggregates()
        )
        df = windows.withColumns(_timer_end_times(history))
        counts = [_count_early_panes(specs), lit(1), _count_late_panes(specs)]
    else:
        df = TeamPanes.of(history).every()
        counts = [
            (col("pane_kind") == kind).cast("int") for kind in (EARLY, ON_TIME, LATE)
        ]
    count_names = ("early_panes", "on_time_panes", "late_panes")
    all_specs = df.sparkSession.range(len(specs), numPartitions=1).toDF("spec_no")
    return (
        df.withColumns(dict(zip(count_names, counts)))
        .unionByName(all_specs, allowMissingColumns=True)
        .groupBy(col("spec_no").cast("int").alias("spec_no"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_names))
    )


def _is_on_time() -> Column:
    return col("pane_index") == 0


def _count_early_panes(specs: SpecSet) -> Column:
    return count_firings_before("opened_ms", "on_time_ms", specs.early_ms)


def _count_late_panes(specs: SpecSet) -> Column:
    return count_firings_before("on_time_ms", "expired_ms", specs.late_ms)


def _milestone_time_aggregates() -> list[Column]:
    """Return aggregates that preserve the close and expiry times, which are constant per window."""
    return [F.min(name).alias(name) for name in ("closed_at_ms", "expired_at_ms")]


def _timer_end_times(history: History) -> dict[str, Column]:
    """Return both timers' end times. A null close or expiry time defaults to the last arrival."""
    end_of_input = number(history.last_arrival_ms)
    return {
        "on_time_ms": greatest("opened_ms", coalesce("closed_at_ms", end_of_input)),
        "expired_ms": coalesce("expired_at_ms", end_of_input),
    }


def _aggregate_per_firing(history: History, arrivals: DataFrame) -> DataFrame:
    """Aggregate ``gain`` and ``new_events`` for each potential firing of each team's timers.

    Exactly one group contains the events from the team's first millisecond, and exposes the first
    event's fields as ``first_<field>``. If the window is closed by the end of that millisecond,
    this is the group of the first LATE firing, and ``punctual_<measure>`` is the portion that
    arrived before the event that closed the window.
    """
    specs = history.specs
    accepted = history.with_timing(arrivals).filter("kept")

    timer_ends = _timer_end_times(history)
    is_on_time = col("on_time")
    is_closed = ~is_on_time | equal_null("opened_ms", "closed_at_ms")
    prior_early_firings = count_firings_before(
        "opened_ms", "arrival_ms", specs.early_ms
    )
    prior_late_firings = count_firings_before(
        timer_ends["on_time_ms"], "arrival_ms", specs.late_ms
    )
    index = when(is_closed, prior_late_firings).otherwise(prior_early_firings) + 1
    # The first arrival time is known, so the id alone determines the first event. Ordering by one
    # number keeps this a hash aggregation; ordering by a struct would make Spark sort all events.
    opening_id = when(col("arrival_ms") == col("opened_ms"), col("event_id"))
    first_fields = (*_FIRST_FIELDS, *_MEASURES)
    return (
        accepted.groupBy(
            *TEAM_WINDOW_KEY, is_closed.alias("is_closed"), index.alias("pane_index")
        )
        .agg(
            F.sum("score").alias("gain"),
            F.sum("events").alias("new_events"),
            *(
                sum_where(is_on_time, name).alias(f"punctual_{name}")
                for name in _MEASURES
            ),
            F.min("opened_ms").alias("opened_ms"),
            *_milestone_time_aggregates(),
            *(
                min_by(field, opening_id).alias(f"first_{field}")
                for field in first_fields
            ),
        )
        .withColumns(timer_ends)
    )


def _with_on_time_steps(firing_totals: DataFrame) -> DataFrame:
    """Add a step for the ON_TIME pane of each team window.

    The step is empty unless the team's first aggregate belongs to a LATE firing. In that case the
    firing's on-time events move to this step or, if there are none, one copy of its first event.
    """
    is_first = isnotnull("first_event_id")
    score, events = (
        when(~(is_first & col("is_closed")), 0)
        .when(col("punctual_events") > 0, col(f"punctual_{name}"))
        .otherwise(col(f"first_{name}"))
        for name in _MEASURES
    )
    remainder = {
        "is_closed": col("is_closed"),
        "pane_index": col("pane_index"),
        "gain": col("gain") - score,
        "new_events": col("new_events") - events,
    }
    periodic_step = make_struct(**remainder)
    on_time_step = make_struct(
        is_closed=lit(True), pane_index=lit(0), gain=score, new_events=events
    )
    steps = when(is_first, array(periodic_step, on_time_step)).otherwise(
        array(periodic_step)
    )
    return firing_totals.select(
        *(name for name in firing_totals.columns if name not in remainder),
        inline(steps),
    )


def _with_running_totals(steps: DataFrame, specs: SpecSet) -> DataFrame:
    """Add running totals to each step, both for the whole window and for its ON_TIME pane."""
    step_window = Window.partitionBy(*TEAM_WINDOW_KEY).orderBy(
        "is_closed", "pane_index"
    )
    running_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_on_time_pane = ~col("is_closed") | _is_on_time()
    running_aggs = {
        **{f"first_{field}": first(f"first_{field}") for field in _FIRST_FIELDS},
        "kept_score": F.sum("gain"),
        "kept_events": F.sum("new_events"),
        "on_time_score": sum_where(in_on_time_pane, "gain"),
        "on_time_events": sum_where(in_on_time_pane, "new_events"),
    }
    # Events that arrived after the last EARLY pane count toward the ON_TIME pane's delta.
    after_early_panes = col("is_closed") | (
        col("pane_index") > _count_early_panes(specs)
    )
    on_time_delta = sum_where(after_early_panes, "gain").over(running_window)
    return steps.withColumns(
        {
            **{
                name: aggregate.over(running_window)
                for name, aggregate in running_aggs.items()
            },
            "score_delta": when(_is_on_time(), on_time_delta).otherwise(col("gain")),
            "next_index": lead("pane_index").over(step_window),
        }
    )
