"""Range-partition the hot groups of an ordered table into blocks that can be sorted in parallel.

Block boundaries are split points: the ``(group, order)`` keys of a small sample. Sampling only
affects the boundaries, never the results. Because the sample follows the data distribution, hot
groups and hot time ranges get more splits. Rows equal to a split point get their own block, so
even a very long run of equal keys never has to be sorted::

    split points            p0        p1        p2
    block              0    1    2    3    4    5    6
"""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from scoreloom.functions.numbers import integer_divide
from scoreloom.operators.search import with_count_below
from scoreloom.session import min_block_rows, shuffle_partitions
from scoreloom.storage.scratch import materialize

BLOCK_COLUMN = "_block"

_POINTS_PER_PARTITION = 24
_MAX_POINTS = 32_000
_MAX_CONSTANTS = 512
_PAGE_COLUMNS = ("_page", "_points", "_earlier")
# A group is hot if it would fill at least this fraction of an average shuffle partition.
_HOT_FILL = 0.25


class Blocks:
    """Split points for a table's hot groups. Without a group column, the table is one group.

    A small set of points is inlined in the query plan as a literal. Larger sets are paged and
    broadcast as a table, with only each page's last point inlined. This bounds the plan size.
    """

    def __init__(self, keys: DataFrame, by: str | None, points: set[tuple]) -> None:
        self._by = by
        self._key = struct(*keys.columns)
        self._type = ArrayType(keys.schema)
        self._hot_groups = {point[0] for point in points} if by else set()
        # Nulls sort first, so these points keep two groups from sharing a block.
        group_starts = {
            (group, *[None] * (len(keys.columns) - 1)) for group in self._hot_groups
        }
        sorted_points = sorted(
            points | group_starts, key=lambda p: [(v is not None, v) for v in p]
        )
        self._points = [
            dict(zip(self._type.elementType.names, point)) for point in sorted_points
        ]
        self._page_size = math.ceil(len(sorted_points) / _MAX_CONSTANTS)
        self._pages = (
            self._stored_pages(keys.sparkSession) if self._page_size > 1 else None
        )

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        by: str | None,
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Blocks | None":
        """Sample split points, or return None if no group is large enough to need splitting.

        Args:
            row_count: The row count, or a bound on it, if already known.
        """
        spark = rows.sparkSession
        num_partitions = shuffle_partitions(spark)
        row_count = rows.count() if row_count is None else row_count
        sample_size = min(
            row_count // min_block_rows(spark),
            _POINTS_PER_PARTITION * num_partitions,
            _MAX_POINTS,
        )
        if not sample_size:
            return None
        keys = rows.select(by, *order) if by else rows.select(*order)
        sample = keys.sample(sample_size / row_count, seed=0).orderBy(
            xxhash64(*keys.columns)
        )
        # The sample size is approximate, so the limit enforces a hard cap on the number of points.
        points = [tuple(key) for key in sample.limit(2 * sample_size).collect()]
        if by:
            group_counts = Counter(point[0] for point in points)
            hot_threshold = _HOT_FILL * len(points) / num_partitions
            points = [
                point for point in points if group_counts[point[0]] >= hot_threshold
            ]
        return cls(keys, by, set(points)) if points else None

    @property
    def is_cut(self) -> Column:
        """Whether the row belongs to a hot group. Requires `BLOCK_COLUMN`."""
        return self._may_be_hot() & (col(BLOCK_COLUMN) >= 0) if self._by else lit(True)

    @property
    def on_split(self) -> Column:
        """Whether the row's key is a split point."""
        return col(BLOCK_COLUMN) % 2 == 1

    def with_split_point(self, blocks: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add the given fields of the block's split point to rows in `on_split` blocks."""
        index = integer_divide(BLOCK_COLUMN, 2).cast("int")
        if self._pages is None:
            point = get(self._constant(self._points), index)
        else:
            paged_df = blocks.withColumn(
                "_page", integer_divide(index, self._page_size)
            )
            blocks = paged_df.join(self._pages, "_page", "left")
            point = get("_points", index % self._page_size)
        return blocks.withColumns({name: point[name] for name in fields}).drop(
            *_PAGE_COLUMNS
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`, a block id that increases with the sort order within a hot group.

        Other groups are not split and get a negative block id. These ids vary by group because
        Spark sorts fastest when the leading sort key distinguishes rows.
        """
        search_key = when(self._may_be_hot(), self._key)
        size = self._page_size
        if self._pages is None:
            points, size, page_offset, prev_point_cols = (
                self._constant(self._points),
                len(self._points),
                0,
                [],
            )
        else:
            page_ends = self._points[size - 1 : -1 : size]
            rows = with_count_below(
                rows, "_page", search_key, self._constant(page_ends), len(page_ends)
            )
            rows = rows.join(self._pages, "_page", "left")
            points, page_offset, prev_point_cols = (
                col("_points"),
                col("_page") * size,
                ["_earlier"],
            )

        rows = with_count_below(rows, BLOCK_COLUMN, search_key, points, size)
        count_below = col(BLOCK_COLUMN)
        is_split_point = get(points, count_below).eqNullSafe(self._key)
        block = 2 * (page_offset + count_below) + is_split_point.cast("int")
        if self._by:
            prev_point = coalesce(
                get(points, count_below - 1),
                *(get(name, 0) for name in prev_point_cols),
            )
            is_hot = is_split_point | isnotnull(prev_point) & prev_point[
                self._by
            ].eqNullSafe(col(self._by))
            block = when(is_hot, block).otherwise(F.hash(self._by).bitwiseOR(-(2**31)))
        return rows.withColumn(BLOCK_COLUMN, block).drop(*_PAGE_COLUMNS)

    def _may_be_hot(self) -> Column:
        """Return a cheap prefilter that lets most rows skip the search when few groups are hot."""
        if not 0 < len(self._hot_groups) <= _MAX_CONSTANTS:
            return lit(True)
        in_hot_groups = col(self._by).isin(sorted(self._hot_groups - {None}))
        return (
            in_hot_groups | isnull(self._by)
            if None in self._hot_groups
            else in_hot_groups
        )

    def _constant(self, points: Sequence[dict]) -> Column:
        return from_json(lit(json.dumps(points)), self._type)

    def _stored_pages(self, spark: SparkSession) -> DataFrame:
        """Materialize and broadcast each page's index, split points and preceding point, if any."""
        size = self._page_size
        points = self._points
        array_type = self._type.simpleString()
        pages = [
            dict(
                zip(_PAGE_COLUMNS, (i // size, points[i : i + size], points[i - 1 : i]))
            )
            for i in range(0, len(points), size)
        ]
        schema = (
            f"ARRAY<STRUCT<_page: INT, _points: {array_type}, _earlier: {array_type}>>"
        )
        json_df = spark.range(0, 1, 1, 1).select(explode(array(lit(json.dumps(pages)))))
        return broadcast(
            materialize(json_df.select(inline(from_json("col", schema)))).frame
        )
