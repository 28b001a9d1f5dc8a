"""Panes driven by processing-time timers, which keep firing while the input is idle.

Each team window and each user has its own timer, started by its first event. A timer is stored as
just a start time and evaluated arithmetically, so no Python code runs per key.

Timers are checked once per batch, so ``trigger_ms`` bounds a pane's delay; it is capped at the
shortest period. Every pane that becomes due while the job runs is emitted, however slow a batch
is. Only periods missed during an outage, up to when the job is recreated, are coalesced into one
pane. A batch with no input and no due timers writes nothing.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, greatest, lit, pmod, when
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.durations import SECOND, require_positive
from scoreloom.functions.numbers import number, integer_divide
from scoreloom.functions.records import format_user_total
from scoreloom.functions.time import count_firings_before
from scoreloom.operators.history import History
from scoreloom.operators.parsing import parse_lines
from scoreloom.operators.positions import with_line_numbers
from scoreloom.operators.ranges import explode_range
from scoreloom.operators.team_panes import TeamPanes
from scoreloom.operators.totals import FirstEventSpec, aggregate_scores
from scoreloom.operators.user_panes import FINAL, PERIODIC
from scoreloom.pane_spec import ALL_TIME_PERIOD_MS, FRESH_HOURLY, PaneSpec
from scoreloom.schema import SCORE_FIELDS
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import AppendedTable, KeyedTable, VersionedTable
from scoreloom.streaming.clocks import batch_time_ms, wall_clock_ms, with_heartbeat
from scoreloom.streaming.job import END_OF_INPUT, RETAINED_VERSIONS, WindowJob
from scoreloom.streaming.recorded import Clocks, RecordedTeamPanes
from scoreloom.streaming.sinks import make_idempotent_batch_writer

DEFAULT_TRIGGER_MS = 30 * SECOND


class LiveTeamPanes(RecordedTeamPanes):
    """Emits early, on-time and late team totals for events with no known arrival order.

    Events in a batch share its processing time as their arrival time and are ordered by event time.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        spec: PaneSpec = FRESH_HOURLY,
        *,
        name: str = "live-team-scores",
        trigger_ms: int = DEFAULT_TRIGGER_MS,
        wrapped: bool = False,
        as_text: bool = False,
    ) -> None:
        super().__init__(
            with_heartbeat(events),
            folder,
            spec,
            name=name,
            trigger_ms=min([trigger_ms, *filter(None, [spec.early_ms, spec.late_ms])]),
            wrapped=wrapped,
            as_text=as_text,
            store_batches=True,
        )
        self._batches_of_run = 0

    def _in_order(self, batch: DataFrame) -> DataFrame:
        """Return the batch's events with an ``event_id`` column that defines their order."""
        return batch.withColumn("event_id", col("ts_ms"))

    def _take(self, batch: DataFrame, before: Clocks, load: str) -> DataFrame | None:
        self._batches_of_run += 1
        if batch.isEmpty() and not self._has_pane_due(wall_clock_ms()):
            return None
        return materialize(
            self._in_order(batch).select("event_id", *SCORE_FIELDS)
        ).frame

    def _has_pane_due(self, now_ms: int) -> bool:
        is_closed = self._has_closed("window_start", "after.high_ms")
        spec = self._spec
        start_ms = when(is_closed, col("on_time_ms")).otherwise(col("opened_ms"))
        period_ms = when(is_closed, spec.late_ms).otherwise(spec.early_ms)
        due, fired = (
            count_firings_before(start_ms, ms, period_ms)
            for ms in (now_ms, "after.arrival_ms")
        )
        return not self._windows(expired=False).filter(due > fired).isEmpty()

    def _history(self, batch: DataFrame, before: Clocks) -> History:
        now_ms = max(wall_clock_ms(), before.arrival_ms)
        history = super()._history(
            batch.withColumn("arrival_ms", number(now_ms)), before
        )
        return replace(history, last_arrival_ms=now_ms)

    def _fired(self, panes: TeamPanes) -> DataFrame:
        return (
            super()._fired(panes)
            if self._batches_of_run > 1
            else panes.without_repeats()
        )


class TextTeamPanes(LiveTeamPanes):
    """`LiveTeamPanes` with text input and output, where line order determines lateness.

    Input files are treated as segments of a single log, ordered by file name.

    Args:
        lines: A stream from `scoreloom.sources.files.stream_split_lines`.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        spec: PaneSpec = FRESH_HOURLY,
        *,
        strict: bool = True,
        wrapped: bool = False,
    ) -> None:
        super().__init__(
            lines, folder, spec, name="text-team-panes", wrapped=wrapped, as_text=True
        )
        self._strict = strict

    def _in_order(self, batch: DataFrame) -> DataFrame:
        events = parse_lines(
            with_line_numbers(batch, per_file=False), strict=self._strict
        )
        return events.withColumnRenamed("line_no", "event_id")


class LiveUserPanes(WindowJob):
    """Appends each user's all-time total once per period, measured from the user's first event.

    Totals are aggregated in Spark's state store. Updated totals are upserted into a table
    partitioned by timer phase, so a batch reads only the phases that have elapsed. Finishing the
    job immediately emits a ``FINAL`` pane for every user.
    """

    _SCHEMA = """
        user_id BIGINT, pane_kind STRING, pane_index INT, pane_time_ms BIGINT, score BIGINT,
        events BIGINT, first_team_id INT, first_ts_ms BIGINT
    """
    _LOOK_SCHEMA = "last_ms BIGINT, now_ms BIGINT"
    _FIRST_FIELDS = ("arrival_ms", "ts_ms", "team_id")
    _PHASES = 64

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        period_ms: int = ALL_TIME_PERIOD_MS,
        *,
        name: str = "live-user-scores",
        trigger_ms: int = DEFAULT_TRIGGER_MS,
        wrapped: bool = False,
    ) -> None:
        require_positive(period_ms=period_ms)
        timestamped_events = with_heartbeat(events).withColumn(
            "arrival_ms", batch_time_ms()
        )
        first_event_spec = FirstEventSpec(
            order=self._FIRST_FIELDS, carry=self._FIRST_FIELDS
        )
        totals = aggregate_scores(timestamped_events, "user_id", first=first_event_spec)
        super().__init__(
            totals, folder, name, min(trigger_ms, period_ms), fixed=[period_ms]
        )
        self._period_ms = period_ms
        self._wrapped = wrapped
        self._launched_ms = wall_clock_ms()
        phase = integer_divide(
            pmod("first_arrival_ms", number(period_ms)) * self._PHASES, period_ms
        )
        self._totals = KeyedTable(
            self._folder / "totals",
            totals.schema,
            ["user_id"],
            part=phase,
            keep=RETAINED_VERSIONS,
        )
        self._looks = VersionedTable(
            self._folder / "clock", self._LOOK_SCHEMA, keep=RETAINED_VERSIONS
        )
        self._output = AppendedTable(self._folder / "panes", self._SCHEMA)

    def _presented(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("printed", format_user_total(wrapped=self._wrapped))

    def _writer(self) -> DataStreamWriter:
        upsert_totals = make_idempotent_batch_writer(self._totals, self._store_changes)

        def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
            upsert_totals(updated_totals, batch_id)
            self._fire_due(f"batch-{batch_id}")

        return self._source.writeStream.outputMode("update").foreachBatch(process_batch)

    def _store_changes(self, totals: DataFrame, load: str) -> None:
        updates = materialize(totals)
        if updates.rows:
            self._totals.upsert(updates.frame, load)

    def _fire_due(self, load: str) -> None:
        interval = self._look_at_clock(load)
        fired = self._periods_until(interval.last_ms)
        due = self._periods_until(interval.now_ms)
        due_totals = self._totals.read(parts=self._phases_passed(interval)).filter(
            due > fired
        )
        if due_totals.isEmpty():
            return
        self._note(interval, load)
        resumed_ms = min(self._launched_ms, interval.now_ms)
        first_index = greatest(fired + 1, self._periods_until(resumed_ms))
        due_ms = col("first_arrival_ms") + col("pane_index") * self._period_ms
        panes = explode_range(due_totals, "pane_index", first_index, due, spread=False)
        self._append(panes, PERIODIC, greatest(due_ms, number(resumed_ms)), load)

    def _drain_and_close(self) -> None:
        if not self._output.has(END_OF_INPUT):
            self.catch_up()
            now_ms = self._look_at_clock(END_OF_INPUT).now_ms
            panes = self._totals.read().withColumn(
                "pane_index", self._periods_until(now_ms) + 1
            )
            self._append(panes, FINAL, number(now_ms), END_OF_INPUT)

    def _append(self, panes: DataFrame, kind: str, time_ms: Column, load: str) -> None:
        metadata_cols = {"pane_kind": lit(kind), "pane_time_ms": time_ms}
        self._output.append(panes.withColumns(metadata_cols), load)

    def _look_at_clock(self, load: str) -> Row:
        """Return the last firing time and the current time, stable across retries once saved."""
        saved_interval = self._looks.read().first()
        if self._looks.has(load):
            return saved_interval
        last_ms = saved_interval.now_ms if saved_interval else 0
        return Row(last_ms=last_ms, now_ms=max(last_ms, wall_clock_ms()))

    def _note(self, interval: Row, load: str) -> None:
        if not self._looks.has(load):
            time_cols = {name: number(ms) for name, ms in interval.asDict().items()}
            self._looks.replace(
                self._folder.spark.range(0, 1, 1, 1).withColumns(time_cols), load
            )

    def _phases_passed(self, interval: Row) -> set[int]:
        first, last = (
            ms * self._PHASES // self._period_ms
            for ms in (interval.last_ms, interval.now_ms)
        )
        return {
            tick % self._PHASES
            for tick in range(max(first, last - self._PHASES), last + 1)
        }

    def _periods_until(self, time_ms: int) -> Column:
        """Count whole periods from a user's first arrival to ``time_ms`` (0 if it is earlier)."""
        elapsed_ms = greatest(number(time_ms) - col("first_arrival_ms"), lit(0))
        return integer_divide(elapsed_ms, self._period_ms)
