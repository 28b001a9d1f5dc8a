"""All-time streaming aggregations. Event time is ignored and state never expires."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.durations import require_positive
from scoreloom.functions.records import format_user_total
from scoreloom.operators.duplicates import first_delivery_aggs
from scoreloom.operators.ordered import get_top_n_per_group
from scoreloom.operators.totals import (
    EARLIEST_OF_USER,
    FirstEventSpec,
    merge_totals,
    aggregate_scores,
)
from scoreloom.pane_spec import ALL_TIME_PERIOD_MS
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import (
    AppendedTable,
    KeyedTable,
    VersionedTable,
    key_bucket,
)
from scoreloom.streaming.clocks import with_heartbeat
from scoreloom.streaming.job import RETAINED_VERSIONS, StreamJob
from scoreloom.streaming.sinks import make_idempotent_batch_writer

_USER_TOTALS_SCHEMA = "user_id BIGINT, score BIGINT, events BIGINT"


class TotalsUpsertJob(StreamJob):
    """Upserts the changed rows of a streaming aggregation into a serving table."""

    def __init__(
        self,
        totals: DataFrame,
        folder: str,
        key: Sequence[str],
        name: str,
        trigger_ms: int = 0,
        *,
        fixed: Sequence[int] = (),
    ) -> None:
        super().__init__(totals, folder, name, trigger_ms, fixed=fixed)
        self._output = KeyedTable(
            self._folder / "totals", totals.schema, key, keep=RETAINED_VERSIONS
        )

    def _writer(self) -> DataStreamWriter:
        write_batch = make_idempotent_batch_writer(self._output, self._output.upsert)
        return self._source.writeStream.outputMode("update").foreachBatch(write_batch)


def resumed_user_totals(
    events: DataFrame, folder: str, opening: DataFrame
) -> TotalsUpsertJob:
    """Create a job that serves user totals, seeded with the initial totals in ``opening``.

    The initial totals are written once to the job's folder and read as a second streaming
    source. The checkpoint records that they were read, so a restart does not double-count them.
    """
    seed_table = AppendedTable(
        Folder(events.sparkSession, folder) / "opening", _USER_TOTALS_SCHEMA
    )
    seed_table.append(opening.withColumn("events", lit(0)), "opening")
    deltas = events.select("user_id", "score", lit(1).alias("events"))
    combined = seed_table.stream_load("opening").unionByName(deltas)
    return TotalsUpsertJob(
        merge_totals(combined, "user_id"), folder, ["user_id"], "user-totals"
    )


class PublishedUserTotals(StreamJob):
    """Publishes a full snapshot of user totals every processing-time period, changed or not.

    A snapshot consists of a totals table and a text folder of the same rows as formatted
    records. A catch-up or final run publishes without waiting for the period. With a period of
    0, only those runs publish.

    Args:
        keep: How many of its own snapshots a run retains. Defaults to all of them.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        period_ms: int = ALL_TIME_PERIOD_MS,
        *,
        first: FirstEventSpec = EARLIEST_OF_USER,
        name: str = "all-time-user-scores",
        wrapped: bool = False,
        keep: int | None = None,
    ) -> None:
        if keep is not None:
            require_positive(keep=keep)
        totals = aggregate_scores(with_heartbeat(events), "user_id", first=first)
        super().__init__(totals, folder, name, period_ms)
        self._wrapped = wrapped
        self._output = VersionedTable(self._folder / "totals", totals.schema, keep=keep)
        self._records = VersionedTable(
            self._folder / "records", "printed STRING", "text", keep=keep
        )

    def start(self) -> StreamingQuery:
        require_positive(period_ms=self._trigger_ms)
        return super().start()

    def records(self) -> DataFrame:
        """Return the text lines of the latest snapshot."""
        return self._records.read()

    def _writer(self) -> DataStreamWriter:
        write_batch = make_idempotent_batch_writer(
            self._output, self._output.replace, then=self._print
        )
        return self._source.writeStream.outputMode("complete").foreachBatch(write_batch)

    def _presented(self, df: DataFrame) -> DataFrame:
        return df.withColumn("printed", format_user_total(wrapped=self._wrapped))

    def _print(self, load_id: str) -> None:
        self._records.replace(self.results(), load_id)


class DeduplicatedUserTotals(StreamJob):
    """Serves user totals deduplicated by ``event_id``, however late a duplicate arrives.

    The state is the set of ids seen. ``dropDuplicates`` would keep an arbitrary delivery within
    a batch, so it is only used to flag new ids; each batch then selects their earliest delivery.
    """

    def __init__(
        self, events: DataFrame, folder: str, name: str = "deduplicated-totals"
    ) -> None:
        super().__init__(events, folder, name)
        self._output = KeyedTable(
            self._folder / "totals",
            _USER_TOTALS_SCHEMA,
            ["user_id"],
            part=key_bucket("user_id"),
            keep=RETAINED_VERSIONS,
        )

    def _writer(self) -> DataStreamWriter:
        deliveries = self._source.select("event_id", "arrival_ms", "user_id", "score")
        new_ids = (
            deliveries.select("event_id")
            .dropDuplicates()
            .withColumn("is_new", lit(True))
        )
        combined = deliveries.unionByName(new_ids, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(
            make_idempotent_batch_writer(self._output, self._add)
        )

    def _add(self, deliveries_and_new_ids: DataFrame, load_id: str) -> None:
        grouped = deliveries_and_new_ids.groupBy("event_id")
        deduplicated = grouped.agg(
            *first_delivery_aggs("user_id", "score"), F.max("is_new").alias("is_new")
        )
        deltas = materialize(
            aggregate_scores(deduplicated.filter("is_new"), "user_id")
        ).frame
        prev_totals = self._output.read(keys=deltas)
        self._output.upsert(
            merge_totals(deltas.unionByName(prev_totals), "user_id"), load_id
        )


class Leaderboards(StreamJob):
    """Maintains the all-time top users and teams (``board`` 'user' and 'team') from one stream.

    Scores can decrease, so an inactive entry may re-enter a leaderboard. Each periodic refresh
    therefore ranks all totals in the state, with each task emitting only its local top N.
    """

    _SCHEMA = "board STRING, place INT, entry_id BIGINT, score BIGINT"

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        size: int = 100,
        period_ms: int = ALL_TIME_PERIOD_MS,
        *,
        name: str = "leaderboards",
    ) -> None:
        super().__init__(events, folder, name, period_ms)
        self._size = size
        self._output = VersionedTable(
            self._folder / "boards", self._SCHEMA, keep=RETAINED_VERSIONS
        )

    def _writer(self) -> DataStreamWriter:
        id_cols = [col("user_id").alias("user"), col("team_id").alias("team")]
        entries = self._source.unpivot("score", id_cols, "board", "entry_id")
        totals = entries.groupBy("board", "entry_id").agg(F.sum("score").alias("score"))
        write_batch = make_idempotent_batch_writer(self._output, self._refresh)
        return totals.writeStream.outputMode("complete").foreachBatch(write_batch)

    def _refresh(self, totals: DataFrame, load_id: str) -> None:
        self._output.replace(
            get_top_n_per_group(totals, ["board"], "entry_id", self._size), load_id
        )
