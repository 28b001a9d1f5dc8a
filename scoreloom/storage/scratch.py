"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A table written there outlives any executor, cuts the lineage of the plan that made it, and has
a known size, which is what later steps need to choose between a broadcast and a shuffle.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from scoreloom.storage.folders import Folder

_current_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "enclosing_scratch_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return Folder(spark, root)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, tempfile.gettempdir())


def _create_folder(spark: SparkSession, label: str) -> Folder:
    parent = _current_scratch_folder.get() or _get_scratch_root(spark)
    return (parent / f"scoreloom-{label}-{uuid.uuid4().hex}").make()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder, deleted when the application or enclosing `scratch_scope` exits."""
    folder = _create_folder(spark, label)
    if _current_scratch_folder.get() is None:
        folder.remove_at_exit()
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a scratch path that does not exist yet, for use as a job's output path."""
    return (create_scratch_folder(spark, "job") / "output").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't accumulate them."""
    folder = _create_folder(spark, "scope")
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table with its row count and the metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any]
    _folder: Folder

    def discard(self) -> None:
        """Delete the table's files early. ``frame`` must not be read afterwards."""
        self._folder.remove()


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``frame`` to scratch and read it back; ``metrics`` are aggregates over all rows."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    observation = Observation()
    metric_cols = [column.alias(name) for name, column in metrics.items()]
    observed_df = frame.observe(observation, count("*").alias("rows"), *metric_cols)
    observed_df.write.parquet(folder.path, "append")
    metric_values = observation.get
    stored_df = spark.read.schema(frame.schema).parquet(folder.path)
    return MaterializedTable(stored_df, metric_values["rows"], metric_values, folder)


def materialize_partitions(
    frame: DataFrame, partition_col: Column, num_partitions: int, *sort_cols: str
) -> list[MaterializedTable]:
    """Write ``frame`` once, as one table per ``partition_col`` value in ``range(num_partitions)``.

    Each table can be discarded independently, and rows in its files are sorted by ``sort_cols``.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    observation = Observation()
    count_cols = [
        count_if(col("portion") == i).alias(str(i)) for i in range(num_partitions)
    ]
    observed_df = frame.withColumn("portion", partition_col).observe(
        observation, *count_cols
    )
    observed_df.sortWithinPartitions("portion", *sort_cols).write.parquet(
        folder.path, "append", "portion"
    )
    partition_dirs = [(folder / f"portion={i}").make() for i in range(num_partitions)]
    return [
        MaterializedTable(
            spark.read.schema(frame.schema).parquet(partition_dir.path),
            row_count,
            {},
            partition_dir,
        )
        for partition_dir, row_count in zip(
            partition_dirs, (observation.get[str(i)] for i in range(num_partitions))
        )
    ]
