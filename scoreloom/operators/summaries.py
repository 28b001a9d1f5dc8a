"""Skew-aware join of a per-key summary back to its source rows.

This is a scalable alternative to aggregating over ``Window.partitionBy(key)``, which would send
all rows of a hot key to one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull

from scoreloom.session import max_broadcast_bytes, shuffle_partitions
from scoreloom.storage.scratch import materialize

# Spark's fixed size in bytes per row and per field, excluding string and array data.
_ROW_BYTES, _FIELD_BYTES = 16, 8
# A shuffled key takes up at most 1 / _SHARES_PER_PARTITION of an average partition.
_SHARES_PER_PARTITION = 8


@dataclass(frozen=True)
class KeySummary:
    """An aggregate with one row per key, whose ``weight`` column is the key's source row count.

    Attributes:
        max_rows: Upper bound on the row count of ``frame``.
        total_weight: Upper bound on the sum of ``weight``.
        extra_row_bytes: Upper bound on the bytes of string and array data per row.
        metrics: Any aggregates over ``frame`` requested from `summarize`.
    """

    frame: DataFrame
    keys: Sequence[str]
    max_rows: int
    total_weight: int
    extra_row_bytes: int = 0
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def join_to(self, df: DataFrame) -> DataFrame:
        """Inner join the summary to ``df`` without shuffling the rows of hot keys.

        A summary within the broadcast limit is broadcast in full. Otherwise only its hot keys are
        broadcast, and the remaining keys, which partition evenly, use a shuffle join.
        """
        join_keys = list(self.keys)
        num_partitions = shuffle_partitions(df.sparkSession)
        row_bytes = (
            _ROW_BYTES + _FIELD_BYTES * len(self.frame.columns) + self.extra_row_bytes
        )
        max_broadcast_rows = max_broadcast_bytes(df.sparkSession) // row_bytes
        if self.max_rows <= max_broadcast_rows:
            return df.join(broadcast(self.frame.drop("weight")), join_keys)

        # Fewer than ``max_hot_keys`` keys can exceed this threshold, which bounds the broadcast.
        max_hot_keys = max(max_broadcast_rows, _SHARES_PER_PARTITION * num_partitions)
        is_hot = col("weight") > self.total_weight // max_hot_keys
        hot_summary = broadcast(self.frame.filter(is_hot).drop("weight"))
        # A shuffle hash join avoids a sort, but cannot spill its partition of the summary.
        strategy = (
            "shuffle_hash"
            if self.max_rows <= max_broadcast_rows * num_partitions
            else "merge"
        )
        cold_summary = self.frame.filter(~is_hot).drop("weight").hint(strategy)
        cold_rows = df.join(hot_summary, join_keys, "left_anti")
        return df.join(hot_summary, join_keys).unionByName(
            cold_rows.join(cold_summary, join_keys)
        )


def summarize(df: DataFrame, keys: Sequence[str], **metrics: Column) -> KeySummary:
    """Materialize a per-key aggregate with a ``weight`` column, collecting metrics in that pass."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    text_bytes = F.max(sum(map(zeroifnull, string_sizes), lit(0)))
    materialized = materialize(
        df, weight=F.sum("weight"), text_bytes=text_bytes, **metrics
    )
    weight = materialized.metrics["weight"] or 0
    extra_row_bytes = materialized.metrics["text_bytes"] or 0
    return KeySummary(
        materialized.frame,
        keys,
        materialized.rows,
        weight,
        extra_row_bytes,
        materialized.metrics,
    )
