"""Incremental sessionization of a stream into a table of play sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.durations import require_positive
from scoreloom.operators.sessions import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from scoreloom.pane_spec import SESSION_GAP_MS
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import KeyedTable, key_bucket
from scoreloom.streaming.job import RETAINED_VERSIONS, StreamJob
from scoreloom.streaming.sinks import make_idempotent_batch_writer


class PlaySessions(StreamJob):
    """Maintains each user's sessions, split at inactivity gaps longer than ``gap_ms``.

    Allowed lateness is unbounded: an event may extend or merge sessions of any age, so Spark's
    session windows could never evict their state. Instead, each batch is merged with the stored
    sessions of its users, and only changed sessions are upserted. A session superseded by one
    with a different start is written as a tombstone with zero events, which tells downstream
    consumers of `emitted` to delete it.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        gap_ms: int = SESSION_GAP_MS,
        name: str = "play-sessions",
    ) -> None:
        require_positive(gap_ms=gap_ms)
        super().__init__(events, folder, name, fixed=[gap_ms])
        self._gap_ms = gap_ms
        self._output = KeyedTable(
            self._folder / "sessions",
            SESSION_SCHEMA,
            ["user_id", "first_ts_ms"],
            part=key_bucket("user_id"),
            keep=RETAINED_VERSIONS,
        )

    def results(self) -> DataFrame:
        return super().results().filter("events > 0")

    def _writer(self) -> DataStreamWriter:
        return self._source.writeStream.foreachBatch(
            make_idempotent_batch_writer(self._output, self._merge)
        )

    def _merge(self, events: DataFrame, load_id: str) -> None:
        incoming = materialize(build_partial_sessions(events, self._gap_ms))
        if not incoming.rows:
            return
        user_sessions = self._output.read(
            keys=incoming.frame.select("user_id").distinct()
        )
        existing = materialize(user_sessions.filter("events > 0")).frame
        merged = materialize(
            merge_sessions(existing.unionByName(incoming.frame), self._gap_ms)
        ).frame
        changed = merged.join(existing, [*self._output.key, "events"], "left_anti")
        superseded = existing.join(merged, self._output.key, "left_anti")
        tombstones = superseded.withColumns({"events": lit(0), "score": lit(0)})
        self._output.upsert(changed.unionByName(tombstones), load_id)
