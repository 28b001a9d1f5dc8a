"""Streaming team window aggregations that use the recorded arrival time as processing time.

These jobs close and expire windows at the exact event that passes their end, so their output
is independent of micro-batch boundaries, and processing a backlog gives the same result as a
live run. Spark's watermark cannot do that, as it only advances between batches; nor can
per-key state, as one team's event closes the windows of all other teams.

Each micro-batch therefore runs through the same operators that recompute a full history, and
the open windows are persisted in a state table between batches.
"""

from abc import abstractmethod
from dataclasses import astuple
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.functions.numbers import MIN_LONG, Number, saturating_add, number
from scoreloom.functions.records import format_team_total
from scoreloom.functions.structs import make_struct
from scoreloom.functions.time import window_end, window_max_timestamp
from scoreloom.operators.history import History, as_arrivals
from scoreloom.operators.lateness import final_scores
from scoreloom.operators.spec_set import SpecSet
from scoreloom.operators.team_panes import ON_TIME, TeamPanes
from scoreloom.pane_spec import PaneSpec
from scoreloom.schema import TABLE_SCHEMAS
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import AppendedTable, VersionedTable
from scoreloom.streaming.job import END_OF_INPUT, RETAINED_VERSIONS, WindowJob
from scoreloom.streaming.sinks import (
    LateEventSink,
    make_idempotent_batch_writer,
    get_printed_records_table,
)
from scoreloom.streaming.windows import WINDOW_TOTALS_SCHEMA

_CLOCKS_TYPE = "STRUCT<arrival_ms: BIGINT, high_ms: BIGINT>"
_PANES_SCHEMA = (
    f"{WINDOW_TOTALS_SCHEMA}, pane_kind STRING, pane_index INT, pane_time_ms BIGINT"
)

# Ids are widened so that the synthetic rows representing earlier batches sort before any event.
_WIDE_ID_TYPE = "DECIMAL(19, 0)"
_OPENING_ID = Decimal(MIN_LONG - 2)
_REMAINDER_ID = Decimal(MIN_LONG - 1)


class Clocks(NamedTuple):
    """Stream progress: the latest arrival time and the maximum event time seen so far."""

    arrival_ms: int = MIN_LONG
    high_ms: int = MIN_LONG

    def moved_by(self, history: History) -> "Clocks":
        if history.high_ms is None:
            return self
        return Clocks(*map(max, self, (history.last_arrival_ms, history.high_ms)))

    def is_behind(self) -> Column:
        """Return whether an event's arrival time precedes the stream's latest arrival time."""
        return col("arrival_ms") < number(self.arrival_ms)

    def column(self) -> Column:
        return make_struct(
            arrival_ms=number(self.arrival_ms), high_ms=number(self.high_ms)
        )


class _StatefulWindowJob(WindowJob):
    """Keeps open windows in state and appends a team's final total when its window expires.

    ``events`` must be ordered by ``(arrival_ms, event_id)`` across batches; order within a batch
    does not matter. An out-of-order event is treated as arriving at the start of its batch. It
    is also stored unmodified, since its window may have expired by then.

    The state holds aggregates for the windows that were open during the latest batch, each row
    with the `Clocks` ``before`` and ``after`` that batch. It is written first and all output is
    derived from it, so a replayed batch publishes the same output.
    """

    _STATE_COLUMNS: str

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        spec: PaneSpec,
        name: str,
        trigger_ms: int = 0,
    ) -> None:
        super().__init__(events, folder, name, trigger_ms, fixed=astuple(spec))
        self._spec = spec
        state_schema = (
            f"{self._STATE_COLUMNS}, before {_CLOCKS_TYPE}, after {_CLOCKS_TYPE}"
        )
        self._state = VersionedTable(
            self._folder / "state", state_schema, keep=RETAINED_VERSIONS
        )
        self._finals = AppendedTable(
            self._folder / "final-totals", WINDOW_TOTALS_SCHEMA
        )
        self._stragglers = LateEventSink(self._folder, TABLE_SCHEMAS["score_events"])

    def stragglers(self) -> DataFrame:
        """Return the events whose arrival time precedes one seen in an earlier batch."""
        return self._stragglers.read()

    def final_totals(self) -> DataFrame:
        """Return the totals of the windows that expired or were closed at the end of input."""
        return self._finals.read()

    def open_windows(self) -> DataFrame:
        """Return the running totals of unexpired windows, the only ones carried forward."""
        return self._windows(expired=False).select(*self._finals.columns)

    @abstractmethod
    def _history(self, batch_df: DataFrame, prev_clocks: Clocks) -> History:
        """Build the batch's history, keeping or dropping events as the full stream would."""

    @abstractmethod
    def _next_state(self, history: History) -> DataFrame:
        """Compute the state after the batch, without the clock columns."""

    @abstractmethod
    def _totals(self, state: DataFrame) -> DataFrame:
        """Return one state row per team and window, with the columns of a final total."""

    def _writer(self) -> DataStreamWriter:
        write_batch = make_idempotent_batch_writer(
            self._state, self._advance, then=self._publish
        )
        return self._source.writeStream.foreachBatch(write_batch)

    def _advance(self, batch_df: DataFrame, load_id: str) -> None:
        clocks_row = self._state.read().select("after.*").first()
        prev_clocks = Clocks(*clocks_row) if clocks_row else Clocks()
        if (history := self._look_at(batch_df, prev_clocks, load_id)) is not None:
            clocks = {
                "before": prev_clocks.column(),
                "after": prev_clocks.moved_by(history).column(),
            }
            self._state.replace(self._next_state(history).withColumns(clocks), load_id)

    def _look_at(
        self, batch_df: DataFrame, prev_clocks: Clocks, load_id: str
    ) -> History | None:
        """Report out-of-order events and return the `_history`, or None for a no-op batch."""
        events = self._take(batch_df, prev_clocks, load_id)
        return None if events is None else self._history(events, prev_clocks)

    def _take(
        self, batch_df: DataFrame, prev_clocks: Clocks, load_id: str
    ) -> DataFrame | None:
        """Materialize the batch's events for reuse, or return None for a no-op batch."""
        is_late = prev_clocks.is_behind()
        events = batch_df.select(*self._stragglers.columns)
        staged = materialize(events, behind=count_if(is_late))
        self._stragglers.report(
            staged.frame.filter(is_late), staged.metrics["behind"], load_id
        )
        return staged.frame if staged.rows else None

    def _publish(self, load_id: str) -> None:
        self._finals.append(self._windows(expired=True), load_id)

    def _drain_and_close(self) -> None:
        # Once the open windows are published, another batch would publish duplicates.
        if not self._finals.has(END_OF_INPUT):
            self.catch_up()
            self._finals.append(self._windows(expired=False), END_OF_INPUT)

    def _windows(self, *, expired: bool) -> DataFrame:
        has_expired = self._has_expired("window_start", "after.high_ms")
        return self._totals(self._state.read()).filter(
            has_expired if expired else ~has_expired
        )

    def _has_closed(self, time_col: str, max_event_ms: Number) -> Column:
        """Return whether the maximum event time has closed the window containing ``time_col``."""
        return number(max_event_ms) > window_max_timestamp(
            time_col, self._spec.window_ms
        )

    def _has_expired(self, time_col: str, max_event_ms: Number) -> Column:
        window_max_ms = window_max_timestamp(time_col, self._spec.window_ms)
        return number(max_event_ms) > saturating_add(
            window_max_ms, self._spec.lateness_ms
        )


class FinalTeamTotals(_StatefulWindowJob):
    """Appends each team's total once, when its window expires, and evicts the window from state.

    With no allowed lateness, a window expires as soon as it closes.
    """

    _STATE_COLUMNS = WINDOW_TOTALS_SCHEMA

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        spec: PaneSpec,
        name: str = "final-team-scores",
    ) -> None:
        super().__init__(events, folder, spec, name)
        self._output = self._finals

    def _history(self, batch_df: DataFrame, prev_clocks: Clocks) -> History:
        unexpired_events = batch_df.filter(
            ~self._has_expired("ts_ms", prev_clocks.high_ms)
        )
        return History.of_events(unexpired_events, self._spec)

    def _next_state(self, history: History) -> DataFrame:
        prev_totals = self.open_windows().withColumn("is_new", lit(False))
        deltas = final_scores(history).drop("spec_no").withColumn("is_new", lit(True))
        sum_aggs = [F.sum(name).alias(name) for name in ("score", "events")]
        first_aggs = [
            min_by(name, "is_new").alias(name)
            for name in ("first_user_id", "first_ts_ms")
        ]
        grouped = prev_totals.unionByName(deltas).groupBy(
            "team_id", "window_start", "window_end"
        )
        return grouped.agg(*sum_aggs, *first_aggs)

    def _totals(self, state: DataFrame) -> DataFrame:
        return state


class RecordedTeamPanes(_StatefulWindowJob):
    """Appends every early, on-time and late pane exactly once, when it is due.

    A periodic pane is due as soon as an event from any team arrives after its firing time.

    Args:
        as_text: Also write each pane's formatted record to a text folder.
        store_batches: Materialize each batch instead of reading it twice. Useful when the
            events are expensive to compute, such as when they are parsed from text lines.
    """

    _STATE_COLUMNS = TeamPanes.STEP_SCHEMA.replace(
        "event_id BIGINT", f"event_id {_WIDE_ID_TYPE}"
    )

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        spec: PaneSpec,
        *,
        name: str = "fresh-team-scores",
        trigger_ms: int = 0,
        wrapped: bool = False,
        as_text: bool = False,
        store_batches: bool = False,
    ) -> None:
        super().__init__(events, folder, spec, name, trigger_ms)
        self._output = AppendedTable(self._folder / "panes", _PANES_SCHEMA)
        self._records = get_printed_records_table(self._folder)
        self._wrapped = wrapped
        self._as_text = as_text
        self._store_batches = store_batches

    def records(self) -> DataFrame:
        """Return the lines of the job's text output."""
        return self._records.read()

    def _presented(self, df: DataFrame) -> DataFrame:
        return df.withColumn("printed", format_team_total(wrapped=self._wrapped))

    def _look_at(
        self, batch_df: DataFrame, prev_clocks: Clocks, load_id: str
    ) -> History | None:
        if self._store_batches:
            return super()._look_at(batch_df, prev_clocks, load_id)
        history = self._history(batch_df, prev_clocks)
        if history.sums["stragglers"] is None:
            return None
        self._stragglers.report(
            batch_df.filter(prev_clocks.is_behind()),
            history.sums["stragglers"],
            load_id,
        )
        return history

    def _history(self, batch_df: DataFrame, prev_clocks: Clocks) -> History:
        """Build the history and the ``stragglers`` count (None for an empty batch) in one pass."""
        ordering_cols = {
            "arrival_ms": greatest("arrival_ms", number(prev_clocks.arrival_ms)),
            "event_id": col("event_id").cast(_WIDE_ID_TYPE),
        }
        late_flag = when(prev_clocks.is_behind(), 1).otherwise(0)
        incoming = (
            as_arrivals(batch_df)
            .withColumn("stragglers", late_flag)
            .withColumns(ordering_cols)
        )
        arrivals = incoming.unionByName(self._stand_ins(), allowMissingColumns=True)
        return History.of_arrivals(
            arrivals, self._spec, per_team=True, sums=["stragglers"]
        )

    def _stand_ins(self) -> DataFrame:
        """Build two synthetic arrivals per open window that affect later panes as its events would.

        The first opens the window and carries the totals of its ON_TIME pane. The second carries
        the remainder and restores both clocks, capping event time at the window's max timestamp.
        """
        opening = make_struct(
            arrival_ms="opened_ms",
            event_id=lit(_OPENING_ID),
            ts_ms="first_ts_ms",
            score="on_time_score",
            events="on_time_events",
        )
        remainder = make_struct(
            arrival_ms="after.arrival_ms",
            event_id=lit(_REMAINDER_ID),
            ts_ms=least(
                "after.high_ms",
                window_max_timestamp("window_start", self._spec.window_ms),
            ),
            score=col("score") - col("on_time_score"),
            events=col("events") - col("on_time_events"),
        )
        user_id = col("first_user_id").alias("user_id")
        arrivals = array(opening, remainder)
        return self._windows(expired=False).select("team_id", user_id, inline(arrivals))

    def _next_state(self, history: History) -> DataFrame:
        return TeamPanes.of(history).steps

    def _totals(self, state: DataFrame) -> DataFrame:
        total_cols = {
            "window_end": window_end("window_start", self._spec.window_ms),
            "score": col("kept_score"),
            "events": col("kept_events"),
        }
        return state.filter(isnull("next_index")).withColumns(total_cols)

    def _publish(self, load_id: str) -> None:
        super()._publish(load_id)
        was_closed = self._has_closed("window_start", "before.high_ms")
        was_emitted = was_closed & (col("first_event_id") == _OPENING_ID)
        on_time_due = self._has_closed("window_start", "after.high_ms") & ~was_emitted
        periodic_due = col("pane_time_ms") >= col("before.arrival_ms")
        is_due = when(col("pane_kind") == ON_TIME, on_time_due).otherwise(periodic_due)
        self._emit(self._fired(self._stored_panes()).filter(is_due), load_id)

    def _drain_and_close(self) -> None:
        super()._drain_and_close()
        is_pending = ~self._has_closed("window_start", "after.high_ms")
        self._emit(self._stored_panes().on_time().filter(is_pending), END_OF_INPUT)

    def _emit(self, panes: DataFrame, load_id: str) -> None:
        self._output.append(panes, load_id)
        if self._as_text:
            self._records.append(
                self._presented(self._output.read_load(load_id)), load_id
            )

    def _stored_panes(self) -> TeamPanes:
        return TeamPanes(self._state.read(), SpecSet(self._spec))

    def _fired(self, panes: TeamPanes) -> DataFrame:
        """Select the panes that this job publishes once they are due."""
        return panes.every(spread=False)
