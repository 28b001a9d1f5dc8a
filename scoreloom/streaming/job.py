"""Base classes for streaming jobs: job directory, checkpointing and run modes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.durations import to_spark_interval, require_non_negative
from scoreloom.session import default_settings
from scoreloom.storage.folders import Folder
from scoreloom.storage.tables import StoredTable
from scoreloom.streaming.sinks import FileSink

logger = logging.getLogger(__name__)

# Name of the final load that a job writes when it finishes.
END_OF_INPUT = "end-of-input"
# Number of state versions a running job retains for readers still using an older one.
RETAINED_VERSIONS = 3
_POLL_SECONDS = 0.25

# State grows with the number of players, so store it off-heap and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A named streaming job that stores its checkpoint and outputs in one directory.

    Regardless of how it stopped, a job restarted on the same directory resumes without losing or
    double-counting input. Subclasses set ``_output`` to the table they publish.

    Args:
        trigger_ms: Processing-time trigger interval, used once the job is started.
        fixed: Settings that the job's state depends on. A directory previously used with a
            different job name or different settings is rejected.
    """

    _output: StoredTable | FileSink

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        name: str,
        trigger_ms: int = 0,
        *,
        fixed: Sequence[int] = (),
    ) -> None:
        require_non_negative(trigger_ms=trigger_ms)
        self.name = name
        self._source = source
        self._folder = Folder(source.sparkSession, folder)
        self._trigger_ms = trigger_ms
        self._fixed = fixed
        self._feeders: list[StreamJob] = []

    def fed_by(self, upstream_job: "StreamJob") -> Self:
        """Register the upstream job that prepares the input and runs whenever this job runs."""
        self._feeders = [upstream_job]
        return self

    def start(self) -> StreamingQuery:
        """Start only this job's query, which runs until stopped. See also `running`."""
        return self._launch(
            self._writer(), processingTime=to_spark_interval(self._trigger_ms)
        )

    @contextmanager
    def running(self) -> Iterator["Run"]:
        """Run this job and any upstream job for the duration of the ``with`` block."""
        with ExitStack() as stack:
            queries = []
            for job in (self, *self._feeders):
                queries.append(job.start())
                stack.callback(queries[-1].stop)
            yield Run(queries, lambda: self._note_progress(queries[0]))

    def catch_up(self) -> None:
        """Process all available input, then stop. The job can be resumed with more input."""
        self._run_to_end(self._writer())

    def finish(self) -> None:
        """Process all available input and treat it as the end of the stream."""
        self.catch_up()

    def results(self) -> DataFrame:
        """Return the output published so far."""
        return self._presented(self._output.read())

    def emitted(self) -> DataFrame:
        """Return every row the started job publishes, as a stream for downstream sinks."""
        return self._presented(self._output.stream())

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its output mode and sink."""

    def _presented(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows with any columns derived at read time."""
        return rows

    def _note_progress(self, query: StreamingQuery) -> None:
        """Hook called repeatedly in every run mode, for jobs that record query progress."""

    def _run_to_end(self, writer: DataStreamWriter) -> None:
        self._folder.claim(self._owner)
        for upstream_job in self._feeders:
            upstream_job.catch_up()
        query = self._launch(writer, availableNow=True)
        Run([query], lambda: self._note_progress(query)).follow()

    def _launch(
        self, writer: DataStreamWriter, **trigger: str | bool
    ) -> StreamingQuery:
        self._folder.claim(self._owner)
        configured_writer = writer.queryName(self.name).trigger(**trigger)
        with default_settings(self._folder.spark, _STATE_STORE_SETTINGS):
            return configured_writer.start(
                checkpointLocation=(self._folder / "checkpoint").path
            )

    @property
    def _owner(self) -> str:
        return "_".join(
            [self.name, *map(str, self._fixed), *["fed"] * len(self._feeders)]
        )


class Run:
    """A job's active queries, with its own query first. Waiting re-raises any query failure."""

    def __init__(
        self, queries: Sequence[StreamingQuery], on_progress: Callable[[], None]
    ) -> None:
        self._queries = queries
        self._on_progress = on_progress

    def follow(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until the condition is met or a query terminates."""
        while True:
            is_done = until() or any(
                q.awaitTermination(_POLL_SECONDS) for q in self._queries
            )
            self._on_progress()
            if is_done:
                return

    def settle(self, idle_ms: int = 0) -> None:
        """Block until all available input is processed, then for another ``idle_ms``.

        Only valid for jobs that run a batch on every trigger, even without new input.
        """
        for wait_ms in dict.fromkeys([0, idle_ms]):
            cutoff = datetime.now(UTC) + timedelta(milliseconds=wait_ms)
            self.follow(until=partial(self._has_run_since, cutoff))

    def _has_run_since(self, cutoff: datetime) -> bool:
        progress = self._queries[0].lastProgress
        return (
            progress is not None and datetime.fromisoformat(progress.timestamp) > cutoff
        )


class WindowJob(StreamJob):
    """A job that closes its open windows at end of input and accepts no input afterward."""

    def finish(self) -> None:
        self._folder.claim(self._owner)
        if self._is_finished():
            logger.warning("%s was finished before and reads no more input", self.name)
        else:
            self._drain_and_close()
            (self._folder / "finished").make()

    @abstractmethod
    def _drain_and_close(self) -> None:
        """Process the remaining input and close all windows. Must be idempotent."""

    def _launch(
        self, writer: DataStreamWriter, **trigger: str | bool
    ) -> StreamingQuery:
        if self._is_finished():
            raise RuntimeError(
                f"{self.name} has seen the end of its input; use a new folder"
            )
        return super()._launch(writer, **trigger)

    def _is_finished(self) -> bool:
        return (self._folder / "finished").exists()
