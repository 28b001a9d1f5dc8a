"""Windowed team totals, with event time advancing between micro-batches.

See `scoreloom.streaming.recorded` for jobs that advance it with every event.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.durations import to_spark_interval, require_positive
from scoreloom.functions.numbers import MIN_LONG, number
from scoreloom.functions.records import format_team_total
from scoreloom.functions.time import window_start
from scoreloom.operators.totals import (
    EARLIEST_OF_TEAM,
    aggregate_scores,
    with_window_end,
)
from scoreloom.pane_spec import FRESH_HOURLY, TEAM_WINDOW_MS, PaneSpec
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import AppendedTable, VersionedTable
from scoreloom.streaming.clocks import watermark_timestamp, with_watermark
from scoreloom.streaming.job import END_OF_INPUT, RETAINED_VERSIONS, WindowJob
from scoreloom.streaming.sinks import (
    LateEventSink,
    make_idempotent_batch_writer,
    get_printed_records_table,
)
from scoreloom.streaming.totals import TotalsUpsertJob

logger = logging.getLogger(__name__)

WINDOW_TOTALS_SCHEMA = """
    team_id INT, window_start BIGINT, window_end BIGINT, score BIGINT, events BIGINT,
    first_user_id BIGINT, first_ts_ms BIGINT
"""


class TeamWindows(WindowJob):
    """Appends each team's total once, when event time reaches the end of its window.

    Expects event times to ascend across batches; order within a batch does not matter. An event
    that arrives after its window was emitted goes to the late event sink. Spark's watermark
    would drop it silently, so the few open windows are kept in a state table instead.
    """

    _STRAGGLERS = (
        "user_id BIGINT, team_id INT, score INT, ts_ms BIGINT, window_start BIGINT"
    )

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        window_ms: int = TEAM_WINDOW_MS,
        *,
        name: str = "team-scores",
        wrapped: bool = False,
    ) -> None:
        require_positive(window_ms=window_ms)
        super().__init__(events, folder, name, fixed=[window_ms])
        self._window_ms = window_ms
        self._wrapped = wrapped
        # State holds the latest batch's windows. Those starting before ``open_from`` are closed.
        state_schema = f"{WINDOW_TOTALS_SCHEMA}, open_from BIGINT"
        self._state = VersionedTable(
            self._folder / "state", state_schema, keep=RETAINED_VERSIONS
        )
        self._output = AppendedTable(self._folder / "windows", WINDOW_TOTALS_SCHEMA)
        self._records = get_printed_records_table(self._folder)
        self._stragglers = LateEventSink(self._folder, self._STRAGGLERS)

    def records(self) -> DataFrame:
        """Return the lines of the job's text output."""
        return self._records.read()

    def stragglers(self) -> DataFrame:
        """Return the late events that were excluded from the totals."""
        return self._stragglers.read()

    def _presented(self, df: DataFrame) -> DataFrame:
        return df.withColumn("printed", format_team_total(wrapped=self._wrapped))

    def _writer(self) -> DataStreamWriter:
        write_batch = make_idempotent_batch_writer(
            self._state, self._advance, then=self._emit_closed
        )
        return self._source.writeStream.foreachBatch(write_batch)

    def _advance(self, batch_df: DataFrame, load_id: str) -> None:
        self._add(
            self._windowed(batch_df).withColumn("is_straggler", lit(False)), load_id
        )

    def _windowed(self, events: DataFrame) -> DataFrame:
        return events.withColumn("window_start", window_start("ts_ms", self._window_ms))

    def _add(
        self,
        events: DataFrame,
        load_id: str,
        keep_open_from: int | None = None,
        origin: Sequence[str] = (),
    ) -> None:
        """Merge events into state and close windows before both the latest and ``keep_open_from``.

        Args:
            origin: Optional columns that uniquely identify an event. Each late event then gets
                its own row in the aggregation, which avoids recomputing the input.
        """
        state = self._state.read()
        (open_from,) = state.select("open_from").first() or [MIN_LONG]
        is_late = col("is_straggler") | (col("window_start") < number(open_from))
        late_key = when(is_late, struct(*origin) if origin else True).alias("late")
        group_keys = ("team_id", "window_start")
        deltas = materialize(
            aggregate_scores(events, *group_keys, late_key, first=EARLIEST_OF_TEAM),
            stragglers=F.sum(when(isnotnull("late"), col("events"))),
            latest=F.max("window_start"),
        )
        late_events = (
            _extract_late_events(deltas.frame) if origin else events.filter(is_late)
        )
        self._stragglers.report(late_events, deltas.metrics["stragglers"], load_id)
        if not deltas.rows:
            return

        cutoffs = (
            ts for ts in (deltas.metrics["latest"], keep_open_from) if ts is not None
        )
        first_event = F.min(struct("first_ts_ms", "first_user_id"))
        totals = (
            state.filter(~_is_closed())
            .unionByName(deltas.frame.filter(isnull("late")), allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("score", "events")),
                *(
                    first_event[name].alias(name)
                    for name in ("first_user_id", "first_ts_ms")
                ),
            )
            .withColumn("open_from", number(max(open_from, min(cutoffs))))
        )
        self._state.replace(with_window_end(totals, self._window_ms), load_id)

    def _emit_closed(self, load_id: str) -> None:
        self._emit(_is_closed(), load_id)

    def _emit(self, condition: Column, load_id: str) -> None:
        self._output.append(self._state.read().filter(condition), load_id)
        self._records.append(self._presented(self._output.read_load(load_id)), load_id)

    def _drain_and_close(self) -> None:
        # Once the open windows are emitted, another batch would emit duplicates.
        if not self._output.has(END_OF_INPUT):
            self.catch_up()
        self._emit(~_is_closed(), END_OF_INPUT)


def _is_closed() -> Column:
    return col("window_start") < col("open_from")


def _extract_late_events(deltas: DataFrame) -> DataFrame:
    """Reconstruct the late events from their single-event aggregate rows."""
    event_cols = (col(f"first_{name}").alias(name) for name in EARLIEST_OF_TEAM.carry)
    late_rows = deltas.filter(isnotnull("late"))
    return late_rows.select(
        "late.*", "team_id", "window_start", col("score").cast("int"), *event_cols
    )


class TeamWindowUpdates(TotalsUpsertJob):
    """Upserts changed window totals every ``early_ms``, using Spark's watermark and state store.

    The watermark lags, so events past the allowed lateness may still count for a batch or two.
    """

    def __init__(
        self, events: DataFrame, folder: str, spec: PaneSpec = FRESH_HOURLY
    ) -> None:
        timestamped_events = events.withColumn(
            "clock", watermark_timestamp(spec.window_ms)
        )
        totals = aggregate_scores(
            with_watermark(timestamped_events, spec.lateness_ms),
            "team_id",
            window_start("ts_ms", spec.window_ms).alias("window_start"),
            window("clock", to_spark_interval(spec.window_ms)),
        )
        totals, key_cols = (
            with_window_end(totals.drop("window"), spec.window_ms),
            totals.columns[:2],
        )
        super().__init__(
            totals,
            folder,
            key_cols,
            "team-updates",
            spec.early_ms,
            fixed=[spec.window_ms],
        )
        self._drops = AppendedTable(
            self._folder / "drops", "batch BIGINT, team_windows BIGINT"
        )
        self._noted_until = None

    def drops(self) -> DataFrame:
        """Return how many expired team windows had events dropped, for each batch with drops."""
        return self._drops.read()

    def _note_progress(self, query: StreamingQuery) -> None:
        if (
            latest := query.lastProgress
        ) is None or latest.timestamp == self._noted_until:
            return
        self._noted_until = latest.timestamp
        for progress in query.recentProgress:
            dropped = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if dropped and not self._drops.has(load_id := f"batch-{progress.batchId}"):
                metrics = {"batch": lit(progress.batchId), "team_windows": lit(dropped)}
                self._drops.append(
                    self._folder.spark.range(0, 1, 1, 1).withColumns(metrics), load_id
                )
                logger.warning(
                    "%s dropped events of %d expired team windows", self.name, dropped
                )
