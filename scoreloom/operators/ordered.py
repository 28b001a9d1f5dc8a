"""Running aggregates and ranks over groups of any size, up to a whole table.

A window function sorts each group in one task, so skewed groups are split into `Blocks` instead.
Each block is windowed independently, then combined with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from scoreloom.operators.blocks import BLOCK_COLUMN, Blocks
from scoreloom.session import shuffle_partitions


@dataclass(frozen=True)
class RunningAggregate:
    """A single-column aggregate with a null-safe function for combining partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = RunningAggregate(F.min, least)
MAX = RunningAggregate(F.max, greatest)

Aggregates = Mapping[str, RunningAggregate]

_SUFFIXES = ("before", "so_far")
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def compute_running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    aggregates: Aggregates,
    *,
    by: str | None = None,
    keep: Sequence[str] = (),
    layout: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per distinct ``(by, order_cols)`` with running aggregates.

    For each column named in ``aggregates``, the result has ``<name>_before``, its aggregate over
    all preceding rows of the group (null if there are none), and ``<name>_so_far``, which also
    includes the rows with the current sort key. Rows are shuffled once.

    Args:
        keep: Columns of ``aggregates`` to pass through as well. For each sort key, their aggregate
            must equal the value of every row, such as a maximum over exact duplicates.
        layout: A DataFrame that is cheaper to scan than ``df`` and has a similar key distribution.
        row_count: The number of rows in the layout, or an upper bound, if already known.
    """
    group_cols = [by] if by else []
    blocks = Blocks.sampled(df if layout is None else layout, by, order_cols, row_count)
    if blocks is None:
        return compute_small_group_running_aggregates(
            df, order_cols, aggregates, group_cols, keep
        )

    assigned_df = blocks.assign(df)
    block_aggs_df = _compute_block_aggregates(
        assigned_df.filter(blocks.is_cut), group_cols, aggregates, keep
    )
    interior_df = assigned_df.filter(~blocks.on_split)
    partial_df = compute_small_group_running_aggregates(
        interior_df, order_cols, aggregates, [BLOCK_COLUMN, *group_cols], keep
    )
    between_splits_df = _merge_block_aggregates(
        partial_df, block_aggs_df, aggregates, _SUFFIXES
    )
    at_splits_df = blocks.with_split_point(
        block_aggs_df.filter(blocks.on_split), order_cols
    )
    return between_splits_df.unionByName(at_splits_df).drop(BLOCK_COLUMN)


def compute_small_group_running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    aggregates: Aggregates,
    group_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like `compute_running_aggregates`, for groups known to fit in a single task each."""
    running_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_exprs = [
        agg.aggregate(name).over(window).alias(f"{name}_{suffix}")
        for name, agg in aggregates.items()
        for suffix, window in zip(_SUFFIXES, (preceding_window, running_window))
    ]
    is_first_for_key = (
        row_number().over(running_window) == F.rank().over(running_window)
    ).alias("_leads")
    windowed_df = df.select(
        *group_cols, *order_cols, *keep, *agg_exprs, is_first_for_key
    )
    return windowed_df.filter("_leads").drop("_leads")


def with_rank(
    df: DataFrame,
    score_col: str,
    *,
    by: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Rank the rows of each group by an integer score, in descending order.

    Adds ``place``, 1 plus the number of rows that score strictly higher, and ``next_higher``,
    the lowest of those scores (null at rank 1). ``df`` is scanned more than once.
    """
    columns = df.columns
    group_cols = [by] if by else []
    df = df.withColumns(
        {"_order": -col(score_col), "_count": lit(1), "_low": col(score_col)}
    )
    aggregates = {"_count": SUM, "_low": MIN}
    blocks = Blocks.sampled(df, by, ["_order"], row_count)
    if blocks is None:
        ranked_df = _with_preceding_aggregates(df, group_cols, aggregates)
    else:
        assigned_df = blocks.assign(df)
        block_aggs_df = _compute_block_aggregates(
            assigned_df.filter(blocks.is_cut), group_cols, aggregates
        )
        # Rows tied at a split point share a rank, so they can be salted across tasks.
        salted_df = assigned_df.withColumn(
            "_salt", when(blocks.on_split, F.hash(*columns))
        )
        partial_df = _with_preceding_aggregates(
            salted_df, [BLOCK_COLUMN, *group_cols, "_salt"], aggregates
        )
        ranked_df = _merge_block_aggregates(
            partial_df, block_aggs_df, aggregates, ["before"]
        )
    rank = zeroifnull("_count_before") + 1
    return ranked_df.select(
        *columns, rank.alias("place"), col("_low_before").alias("next_higher")
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], id_col: str, size: int
) -> DataFrame:
    """Return the top ``size`` rows per group by ``score``, with their rank as ``place``.

    Ties go to the lowest ``id_col``. Spark applies a limit of up to 1000 in each task before the
    shuffle, so each task emits at most ``size`` rows per group. For larger sizes, a preliminary
    top-N over hash buckets of each group has the same effect.
    """

    def take_top_n(candidates_df: DataFrame, *group_cols: str | Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(desc("score"), id_col)
        )
        return candidates_df.withColumn("place", rank).filter(col("place") <= size)

    if size > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = take_top_n(
            df, *by, pmod(F.hash(id_col), shuffle_partitions(df.sparkSession))
        )
    return take_top_n(df, *by)


def _with_preceding_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy("_order")
    preceding_window = rank_window.rangeBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            f"{name}_before": agg.aggregate(name).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _compute_block_aggregates(
    skewed_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Aggregates,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute block-level running aggregates: two rows per split point, for any input size."""
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
    per_block_df = skewed_df.groupBy(*group_cols, BLOCK_COLUMN).agg(*agg_exprs)
    return compute_small_group_running_aggregates(
        per_block_df, [BLOCK_COLUMN], aggregates, group_cols, keep
    )


def _merge_block_aggregates(
    partial_df: DataFrame,
    block_aggs_df: DataFrame,
    aggregates: Aggregates,
    suffixes: Sequence[str],
) -> DataFrame:
    """Combine each row's within-block aggregates with those of its group's preceding blocks."""
    preceding_aggs = struct(
        *(col(f"{name}_before").alias(name) for name in aggregates)
    ).alias("_carry")
    joined_df = partial_df.join(
        broadcast(block_aggs_df.select(BLOCK_COLUMN, preceding_aggs)),
        BLOCK_COLUMN,
        "left",
    )
    merged_cols = {
        f"{name}_{suffix}": agg.combine(col("_carry")[name], col(f"{name}_{suffix}"))
        for name, agg in aggregates.items()
        for suffix in suffixes
    }
    return joined_df.withColumns(merged_cols).drop("_carry")
