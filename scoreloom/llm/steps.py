"""Helpers for operator steps: materialize intermediate tables and run Python on Arrow batches."""

import gc
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from scoreloom.llm.arrays import lengths_to_offsets, run_offsets
from scoreloom.session import default_settings, max_broadcast_bytes
from scoreloom.storage.scratch import (
    MaterializedTable,
    materialize,
    materialize_partitions,
)

MEBIBYTE = 2**20

_STEP_SPARK_CONF = {
    # Once a step is materialized, retries no longer need its upstream shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * MEBIBYTE),
    # Texts and hashes are mostly unique and are read only a few times.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # A task buffers several copies of a full row group, and a single row can be megabytes. By
    # default, Parquet only checks page and row group sizes after 100 rows.
    "parquet.block.size": str(8 * MEBIBYTE),
    "parquet.page.size.row.check.min": "1",
}
# Share one allocator between Arrow and NumPy so each can reuse memory freed by the other.
_WORKER_ENVIRONMENT = {"ARROW_DEFAULT_MEMORY_POOL": "system"}
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64
# Per-row overhead in a broadcast hash table, excluding the fields.
_JOIN_ROW_BYTES = 64
_BITMAP_FILTER_WORDS = 2**18
# Length of the header that stores a compressed text's uncompressed size.
_SIZE_BYTES = 4


def materialize_step(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write a step's result to the shared scratch directory so it survives executor loss."""
    with default_settings(frame.sparkSession, _STEP_SPARK_CONF):
        return materialize(frame, **metrics)


def materialize_splits(
    frame: DataFrame, key: str, num_splits: int, *sort_cols: str
) -> list[MaterializedTable]:
    """Materialize the rows in one pass as ``num_splits`` tables, hash-partitioned by key."""
    with default_settings(frame.sparkSession, _STEP_SPARK_CONF):
        return materialize_partitions(
            frame, pmod(xxhash64(key), num_splits), num_splits, *sort_cols
        )


def split_by_key(
    df: DataFrame, key: str | Column, num_splits: float
) -> list[DataFrame]:
    """Hash-partition the rows by key into ``ceil(num_splits)`` DataFrames.

    Materializing the splits sequentially keeps only one split's shuffle files at a time.
    """
    num_splits = math.ceil(num_splits)
    if num_splits == 1:
        return [df]
    bucket = pmod(xxhash64(lit(num_splits), key), num_splits)
    return [df.filter(bucket == i) for i in range(num_splits)]


def union_tables(tables: Iterable[MaterializedTable]) -> DataFrame:
    """Union one or more materialized tables by position, using the first table's column names."""
    return reduce(DataFrame.union, (table.frame for table in tables))


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Hint a broadcast join for a small materialized numeric table, otherwise a sort-merge join.

    The size is estimated from the row count. Both sides of the sort-merge join are plain scans,
    so Spark can split skewed partitions.
    """
    size = table.rows * (_JOIN_ROW_BYTES + 8 * len(table.frame.columns))
    can_broadcast = size <= max_broadcast_bytes(table.frame.sparkSession)
    return broadcast(table.frame) if can_broadcast else table.frame.hint("merge")


def hint_shuffle_hash(frame: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between texts and a narrow DataFrame that grows with the corpus.

    It is never broadcast, so the join strategy is the same at any scale and texts are not sorted.
    """
    return frame.hint("shuffle_hash")


def bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = _BITMAP_FILTER_WORDS
) -> DataFrame:
    """Prefilter ``df`` to rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are hashed into a bitmap of at most ``num_words`` 64-bit words, which bounds the
    broadcast size. False positives increase as the bitmap fills, so an exact join must follow.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, num_words)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def prepare_workers(spark: SparkSession) -> None:
    """Configure the Python worker environment and put this library on local workers' path."""
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ENVIRONMENT | environment)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))


@cache
def _freeze_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that follows every task."""
    gc.collect()
    gc.freeze()


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to zero or more Arrow tables."""
    prepare_workers(frame.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in func(batches):
            yield from table.to_batches()
        _freeze_gc()

    return frame.mapInArrow(process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    prepare_workers(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def with_compressed_texts(df: DataFrame) -> DataFrame:
    """Compress the non-null ``text`` column into the format read by `decompress_batches`.

    Spark's default shuffle codec only compresses repeats; other characters take a full byte each.
    """

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        compressed = [
            len(t).to_bytes(_SIZE_BYTES) + codec.compress(t, asbytes=True)
            for t in raw_texts
        ]
        return pa.array(compressed, pa.binary())

    prepare_workers(df.sparkSession)
    return df.withColumn("text", compress("text"))


def decompress_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str
) -> Iterator[pa.RecordBatch]:
    """Decompress the given text columns, splitting batches to bound their uncompressed size."""
    codec = pa.Codec("zstd")

    def get_uncompressed_size(compressed: bytes) -> int:
        return int.from_bytes(compressed[:_SIZE_BYTES])

    def decompress(compressed: bytes) -> bytes:
        return codec.decompress(
            compressed[_SIZE_BYTES:], get_uncompressed_size(compressed), asbytes=True
        )

    for batch in batches:
        columns = [batch[name].to_pylist() for name in text_cols]
        row_sizes = [
            ROW_BYTES + sum(map(get_uncompressed_size, row)) for row in zip(*columns)
        ]
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // MEBIBYTE)
        ):
            chunk = batch.slice(start, end - start).drop_columns(list(text_cols))
            for name, compressed in zip(text_cols, columns):
                texts = pa.array(
                    list(map(decompress, compressed[start:end])), pa.binary()
                )
                chunk = chunk.append_column(name, texts.view(pa.string()))
            yield chunk


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = MEBIBYTE
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch once its text and row overhead reach ``size`` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows without splitting runs of equal keys. The caller must bound the run length."""
    buffer = []
    for batch in filter(len, batches):
        last_run_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_run_start or buffer and buffer[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.concat_batches(buffer)
