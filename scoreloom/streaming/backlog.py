"""Process a backlog of files with overlapping event-time ranges in bounded micro-batches.

Simply limiting the files per batch would let the first files advance the watermark past the rest.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.durations import require_positive
from scoreloom.functions.numbers import sum_where
from scoreloom.operators.ordered import MAX, compute_running_aggregates
from scoreloom.operators.parsing import filter_complete_events, parse_lines
from scoreloom.operators.positions import StoredLines, with_line_numbers
from scoreloom.operators.summaries import KeySummary, summarize
from scoreloom.pane_spec import TEAM_WINDOW_MS
from scoreloom.schema import SCORE_FIELDS
from scoreloom.session import shuffle_partitions
from scoreloom.sources.files import (
    list_files,
    read_split_lines,
    stream_parquet,
    stream_split_lines,
)
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import AppendedTable, VersionedTable
from scoreloom.streaming.clocks import wall_clock_ms
from scoreloom.streaming.job import RETAINED_VERSIONS, StreamJob
from scoreloom.streaming.sinks import make_idempotent_batch_writer
from scoreloom.streaming.windows import TeamWindows

# Files smaller than this fraction of an average shuffle partition are sorted without splitting.
_LARGE_FILE_FILL_RATIO = 0.25


class LogBacklog(TeamWindows):
    """Computes team totals over time-ordered server logs, with the slowest file as the watermark.

    A window is emitted once every pending file starts after it. If no files are pending, the
    current batch's files hold back the watermark, since other servers' logs for the same hours may
    still arrive.

    A line is late (a straggler) if a preceding line in the same file belongs to a later window, or
    if its file arrived after its window was emitted. It is stored with its file name and line
    number.

    Args:
        in_parts: Whether to treat the files in each directory as segments of a single log file.
            Their names and timestamps must increase in line order.
    """

    _STRAGGLERS = f"file_name STRING, line_no BIGINT, {TeamWindows._STRAGGLERS}"
    _FILES = "file_name STRING, first_window BIGINT, is_read BOOLEAN"
    _PARTS = "file_name STRING, lines BIGINT, last_window BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        step_bytes: int,
        window_ms: int = TEAM_WINDOW_MS,
        *,
        strict: bool = True,
        wrapped: bool = False,
        in_parts: bool = False,
    ) -> None:
        require_positive(step_bytes=step_bytes)
        lines = stream_split_lines(spark, path, bytes_per_batch=step_bytes)
        super().__init__(lines, folder, window_ms, name="log-backlog", wrapped=wrapped)
        self._path = path
        self._strict = strict
        self._files = VersionedTable(
            self._folder / "files", self._FILES, keep=RETAINED_VERSIONS
        )
        self._parts = (
            AppendedTable(self._folder / "parts", self._PARTS) if in_parts else None
        )

    def reconciled(self) -> DataFrame:
        """Return the emitted ``score`` and record per team and window, with late-event totals."""
        keys = ["team_id", "window_start"]
        late = self.stragglers().groupBy(*keys)
        late = late.agg(
            count("*").alias("stragglers"), F.sum("score").alias("straggler_score")
        )
        total_cols = (
            zeroifnull(name).alias(name) for name in ("score", *late.columns[2:])
        )
        return (
            self.results()
            .join(late, keys, "full")
            .select(*keys, *total_cols, "printed")
        )

    def _advance(self, batch: DataFrame, load: str) -> None:
        lines = self._parsed(batch)
        avg_partition_rows = lines.placed.rows / shuffle_partitions(batch.sparkSession)
        is_large = col("weight") >= _LARGE_FILE_FILL_RATIO * avg_partition_rows
        file_stats = summarize(
            _summarize_files(lines.splits.frame),
            ["file_name"],
            in_large=sum_where(is_large, "weight"),
        )
        file_ids = replace(
            file_stats, frame=file_stats.frame.select("file_name", "file_no", "weight")
        )
        events = filter_complete_events(with_line_numbers(lines, per_file=True))
        running_max_df = compute_running_aggregates(
            file_ids.join_to(events),
            ["line_no", *SCORE_FIELDS],
            {"window_start": MAX},
            by="file_no",
            keep=["window_start"],
            layout=replace(file_ids, frame=file_ids.frame.filter(is_large)).join_to(
                events
            ),
            row_count=file_stats.metrics["in_large"] or 0,
        )
        if self._parts is None:
            running_max_df = replace(file_ids, keys=["file_no"]).join_to(running_max_df)
        else:
            self._note_parts(file_stats.frame, load)
            running_max_df = self._across_parts(running_max_df, file_ids)
        is_late = col("window_start") < col("window_start_so_far")
        watermark_hold = self._slowest_start(
            file_stats.frame.select("file_name", "first_window"), load
        )
        flagged_df = running_max_df.withColumn("is_straggler", is_late)
        self._add(flagged_df, load, watermark_hold, origin=["file_name", "line_no"])

    def _parsed(self, batch: DataFrame) -> StoredLines:
        """Parse every line and compute the first and maximum window of each file split."""
        lines = self._windowed(parse_lines(batch, strict=self._strict, keep_gaps=True))
        first = _first_non_null("window_start", "place")
        last = F.max("window_start")
        return StoredLines.of(
            lines, first.alias("first_window"), last.alias("last_window")
        )

    def _note_parts(self, file_stats: DataFrame, load: str) -> None:
        self._parts.append(file_stats.withColumnRenamed("weight", "lines"), load)

    def _across_parts(self, events: DataFrame, file_ids: KeySummary) -> DataFrame:
        """Continue line numbers and the running maximum window from earlier log segments."""
        log_dir = regexp_replace("file_name", "/[^/]*$", "")
        log_window = Window.partitionBy(log_dir).orderBy(
            length("file_name"), "file_name"
        )
        preceding_segments = log_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = self._parts.read().select(
            "file_name",
            F.sum("lines").over(preceding_segments).alias("lines_before"),
            F.max("last_window").over(preceding_segments).alias("window_before"),
        )
        batch_offsets = offsets.join(file_ids.frame, "file_name").withColumn(
            "file_name", log_dir
        )
        adjusted_cols = {
            "line_no": col("line_no") + zeroifnull("lines_before"),
            "window_start_so_far": greatest("window_start_so_far", "window_before"),
        }
        joined_df = summarize(batch_offsets, ["file_no"]).join_to(events)
        return joined_df.withColumns(adjusted_cols).drop(
            "lines_before", "window_before"
        )

    def _slowest_start(self, batch_files: DataFrame, load: str) -> int | None:
        """Mark the batch's files as read and return the earliest window that must stay open."""
        flags = batch_files.select("file_name").withColumn("is_new", lit(True))
        files = self._with_new_files(self._files.read(), batch_files).join(
            flags, "file_name", "left"
        )
        self._files.replace(
            files.withColumn("is_read", coalesce("is_new", "is_read")), load
        )
        min_pending_window = F.min(when(~col("is_read"), col("first_window")))
        min_batch_window = F.min(when(col("is_new"), col("first_window")))
        tracked_files = self._files.read().join(flags, "file_name", "left")
        return tracked_files.agg(
            coalesce(min_pending_window, min_batch_window)
        ).first()[0]

    def _with_new_files(
        self, tracked_files: DataFrame, batch_files: DataFrame
    ) -> DataFrame:
        """Add newly discovered files, each with the window of its first valid line.

        That window is already known for the batch's files, so text is scanned only if other new
        files are pending.
        """
        spark = tracked_files.sparkSession
        untracked = list_files(spark, self._path).join(
            tracked_files, "file_name", "left_anti"
        )
        new_files = materialize(
            untracked.join(
                batch_files.withColumn("is_new", lit(True)), "file_name", "left"
            ),
            since_ms=F.min(when(isnull("is_new"), col("changed_ms"))),
        )
        if not new_files.rows:
            return tracked_files
        new_df = new_files.frame.withColumn("is_read", lit(False))
        if (since_ms := new_files.metrics["since_ms"]) is not None:
            first_windows = self._starts(read_split_lines(spark, self._path, since_ms))
            new_df = new_df.join(first_windows, "file_name", "left")
            new_df = new_df.withColumn(
                "first_window", coalesce("first_window", "start")
            )
        return tracked_files.unionByName(new_df.select(*tracked_files.columns))

    def _starts(self, lines: DataFrame) -> DataFrame:
        """Return the window of each file's first valid line as ``start``."""
        indexed_lines = lines.withColumn("place", monotonically_increasing_id())
        return (
            self._windowed(parse_lines(indexed_lines, strict=False))
            .groupBy("file_name", "split_start")
            .agg(min_by("window_start", "place").alias("start"))
            .groupBy("file_name")
            .agg(min_by("start", "split_start").alias("start"))
        )


def _summarize_files(splits: DataFrame) -> DataFrame:
    """Aggregate split statistics per file. ``file_no`` replaces the long file name in sorts."""
    return splits.groupBy("file_name").agg(
        F.min("first").alias("file_no"),
        F.sum("weight").alias("weight"),
        _first_non_null("first_window", "split_start").alias("first_window"),
        F.max("last_window").alias("last_window"),
    )


def _first_non_null(name: str, order: str) -> Column:
    """Return an aggregate expression for the first non-null value, ordered by ``order``."""
    return min_by(name, when(isnotnull(name), col(order)))


class OrderedBacklog(StreamJob):
    """Range-partitions the pending files into the same number of non-overlapping files.

    This is a single stateless pass. The downstream job can then read any number of files per batch
    and get the same result as reading them all at once.

    Args:
        rows: Streaming DataFrame of all pending rows, including a ``file_name`` column.
    """

    def __init__(self, rows: DataFrame, folder: str, order: Sequence[str]) -> None:
        super().__init__(rows, folder, f"ordering-{'-'.join(order)}")
        self._order = order
        self._schema = rows.drop("file_name").schema
        self._output = _OrderedFiles(self._folder / "files", self._schema)

    def in_steps(self, files_per_batch: int) -> DataFrame:
        """Stream the range-partitioned files in order, ``files_per_batch`` at a time."""
        source_dir = (self._folder / "files").make()
        return stream_parquet(
            source_dir.spark, source_dir.path, self._schema, files_per_batch
        )

    def _writer(self) -> DataStreamWriter:
        return self._source.writeStream.foreachBatch(
            make_idempotent_batch_writer(self._output, self._sort)
        )

    def _sort(self, batch: DataFrame, load: str) -> None:
        if num_files := batch.select("file_name").distinct().count():
            self._output.append(batch.repartitionByRange(num_files, *self._order), load)


class _OrderedFiles(AppendedTable):
    """A table whose files have increasing modification times, so streams read them in order."""

    def _seal(self, staging_dir: Folder) -> None:
        mtime_ms = wall_clock_ms()
        for name in sorted(staging_dir.names(), key=lambda name: (len(name), name)):
            while (now_ms := wall_clock_ms()) <= mtime_ms:
                time.sleep(0.001)
            (staging_dir / name).touch(mtime_ms := now_ms)


def build_rate_limited_job[Job: StreamJob](
    rows: DataFrame,
    job_factory: Callable[[DataFrame], Job],
    folder: str,
    order: Sequence[str],
    files_per_batch: int | None,
) -> Job:
    """Build a job over ``rows``, optionally limited to ``files_per_batch`` ordered files."""
    if files_per_batch is None:
        return job_factory(rows)
    require_positive(files_per_batch=files_per_batch)
    backlog = OrderedBacklog(rows, f"{folder}/backlog", order)
    return job_factory(backlog.in_steps(files_per_batch)).fed_by(backlog)
