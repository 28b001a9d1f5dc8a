"""Assign line numbers, even when a large file is read in splits by multiple tasks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, zeroifnull

from scoreloom.operators.ordered import SUM, compute_running_aggregates
from scoreloom.operators.summaries import summarize
from scoreloom.storage.scratch import MaterializedTable, materialize

_SPLIT_KEYS = ("file_name", "split_start")


@dataclass(frozen=True)
class StoredLines:
    """Lines materialized directly from a scan, with statistics for each input split.

    Attributes:
        placed: The lines, each with a monotonically increasing id (``place``) in scan order.
        splits: Each split's ``first`` id, line count (``weight``) and any additional aggregates.
    """

    placed: MaterializedTable
    splits: MaterializedTable

    @classmethod
    def of(cls, lines: DataFrame, *extra_aggs: Column) -> "StoredLines":
        indexed_lines = materialize(
            lines.withColumn("place", monotonically_increasing_id())
        )
        split_aggs = F.min("place").alias("first"), count("*").alias("weight")
        return cls(
            indexed_lines,
            materialize(
                indexed_lines.frame.groupBy(*_SPLIT_KEYS).agg(*split_aggs, *extra_aggs)
            ),
        )


def with_line_numbers(lines: DataFrame | StoredLines, *, per_file: bool) -> DataFrame:
    """Replace ``split_start`` with a 1-based ``line_no``. Lines must come directly from a scan.

    Unless ``per_file`` is set, numbering continues across files in file name order. Only the
    splits are sorted; a line's number is its position in its split plus the preceding line count.
    """
    stored = lines if isinstance(lines, StoredLines) else StoredLines.of(lines)
    indexed_df = stored.placed.frame
    split_stats = stored.splits
    group_col = "file_name" if per_file else None
    order_cols = [name for name in (*_SPLIT_KEYS, "first") if name != group_col]
    running_df = compute_running_aggregates(
        split_stats.frame,
        order_cols,
        {"weight": SUM},
        by=group_col,
        keep=["weight"],
        row_count=split_stats.rows,
    )
    offset = (zeroifnull("weight_before") + 1 - col("first")).alias("shift")
    joined_df = summarize(
        running_df.select(*_SPLIT_KEYS, "weight", offset), _SPLIT_KEYS
    ).join_to(indexed_df)
    line_no = col("place") + col("shift")
    return joined_df.withColumn("line_no", line_no).drop(
        "split_start", "place", "shift"
    )
