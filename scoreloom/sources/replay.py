"""Replay archived tables as input for file-based jobs, preserving every row as recorded."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, sha2, when, zeroifnull

from scoreloom.functions.lines import parse_fields
from scoreloom.functions.numbers import MAX_LONG, MIN_LONG
from scoreloom.session import max_replay_batch_rows
from scoreloom.sources.files import row_index_in_partition
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import (
    materialize,
    create_scratch_folder,
    new_scratch_path,
)
from scoreloom.streaming.clocks import wall_clock_ms

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Fraction of rows sampled to estimate the replay batch boundaries.
_BOUNDARY_SAMPLE_FRACTION = 0.05


def _write_lines(rows: DataFrame, path: str) -> None:
    """Write one text file per partition, doubling a leading BOM because readers strip the first."""
    is_first_row = row_index_in_partition() == 0
    extra_bom = when(
        is_first_row & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    rows.select(concat_ws("", extra_bom, "line")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _write_in_line_order(feed: DataFrame, path: str) -> None:
    """Write text files that yield the lines in arrival order when read in file name order."""
    _write_lines(feed.orderBy("arrival_ms", "line_id"), path)


def restore_log_files_as_parts(log_df: DataFrame) -> str:
    """Restore each archived file as a folder of part files and return the parent folder.

    Part file names and modification times ascend in line order.
    """
    path = new_scratch_path(log_df.sparkSession)
    line = col("line")
    # Double the BOM: readers strip a file's leading BOM, which would make an invalid line valid.
    escaped_line = concat_ws(
        "", when(line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK), line
    )
    lines = log_df.select(
        sha2("file_name", 256).alias("file"), "line_id", escaped_line.alias("line")
    )
    sorted_lines = lines.repartitionByRange("file", "line_id").sortWithinPartitions(
        "file", "line_id"
    )
    sorted_lines.drop("line_id").write.partitionBy("file").option(
        "maxRecordsPerFile", 0
    ).text(path)
    root = Folder(log_df.sparkSession, path)
    now_ms = wall_clock_ms()
    for partition_dir in (
        root / name for name in root.names() if name.startswith("file=")
    ):
        part_names = sorted(
            partition_dir.names(), key=lambda name: (len(name), name), reverse=True
        )
        for age_ms, name in enumerate(part_names):
            (partition_dir / name).touch(now_ms - age_ms)
    return path


def restore_log_files(log_df: DataFrame) -> str:
    """Restore archived lines as text files and return their folder."""
    path = new_scratch_path(log_df.sparkSession)
    _write_lines(log_df, path)
    return path


def compute_replay_batch_count(rows: DataFrame) -> int:
    """Return the number of replay batches: at least two, so that a job restarts mid-replay."""
    return max(2, math.ceil(rows.count() / max_replay_batch_rows(rows.sparkSession)))


class Replay:
    """Replays a whole table into an inbox folder in batches ordered by a time column.

    No row is delivered before one with an earlier time. Each batch is a folder of files that are
    written in parallel and appear in the inbox atomically.
    """

    def __init__(
        self,
        rows: DataFrame,
        time_col: Column,
        write_batch: Callable[[DataFrame, str], None],
    ) -> None:
        self._inbox = create_scratch_folder(rows.sparkSession, "inbox")
        self._write = write_batch
        num_batches, timed_df = compute_replay_batch_count(rows), rows.withColumn(
            "clock", time_col
        )
        if num_batches > 2:
            # Range-partition by time to avoid a full table scan for each batch.
            timed_df = materialize(
                timed_df.repartitionByRange("clock", *rows.columns)
            ).frame
        sample_df = timed_df.sample(_BOUNDARY_SAMPLE_FRACTION, seed=0)
        bounds = sample_df.approxQuantile(
            "clock",
            [n / num_batches for n in range(1, num_batches)],
            0.02 / num_batches,
        )
        self._instalments = [
            timed_df.filter(col("clock").between(lower + 1, upper)).drop("clock")
            for lower, upper in pairwise(
                sorted(
                    {
                        MIN_LONG - 1,
                        *(min(int(bound), MAX_LONG) for bound in bounds),
                        MAX_LONG,
                    }
                )
            )
        ]

    @classmethod
    def by_arrival(cls, rows: DataFrame) -> "Replay":
        """Replay feed lines or events as Parquet files in their original arrival order."""
        return cls(rows, col("arrival_ms"), _write_parquet)

    @classmethod
    def as_text(cls, feed: DataFrame) -> "Replay":
        """Replay feed lines as a single text log, split into files with ascending names."""
        return cls(
            feed.filter(isnotnull("line")), col("arrival_ms"), _write_in_line_order
        )

    @classmethod
    def by_event_time(cls, log_df: DataFrame) -> "Replay":
        """Replay log lines as text files in ascending event time, so that none arrive late."""
        return cls(log_df, zeroifnull(parse_fields(col("line"))["ts_ms"]), _write_lines)

    @property
    def inbox(self) -> str:
        return self._inbox.path

    def play(self, between_batches: Callable[[], None]) -> None:
        """Deliver all batches, calling ``between_batches`` before each one except the first."""
        for batch_index, batch_df in enumerate(self._instalments):
            if batch_index:
                between_batches()
            self._write(batch_df, (self._inbox / "_draft").path)
            (self._inbox / "_draft").move_to(
                self._inbox / f"instalment-{batch_index:06d}"
            )
