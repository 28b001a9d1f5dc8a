"""Parquet tables with idempotent, exactly-once writes keyed by load name.

Each write goes to a new hidden staging directory, which is renamed on completion and counts as
committed only if it contains Spark's ``_SUCCESS`` marker. Partial writes are therefore invisible,
resubmitted loads are detected by name, and existing data is never overwritten. A table supports
only one writer at a time.
"""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    col,
    collect_set,
    max_by,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_NUM_KEY_BUCKETS = 16
_LOAD_NAME_PATTERN = r"[\w-]+"
_VERSION_NAME_PATTERN = re.compile(
    rf"version=([0-9]+)\.(full|parts|delta)\.({_LOAD_NAME_PATTERN})"
)


class StoredTable(ABC):
    """Base class for tables stored as one subdirectory per load attempt."""

    def __init__(
        self, folder: Folder, schema: StructType | str, file_format: str = "parquet"
    ) -> None:
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    @abstractmethod
    def has(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""

    def stream(self) -> DataFrame:
        """Return the rows of all committed writes as a streaming DataFrame."""
        return self._stream(self._folder)

    def _save(self, df: DataFrame, name: str) -> None:
        writer = self._writer(df.select(*self.columns).to(self._schema.toNullable()))
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
        try:
            writer.save(staging_dir.path, self._format)
            self._seal(staging_dir)
            staging_dir.move_to(self._folder / name)
        finally:
            staging_dir.remove()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _seal(self, staging_dir: Folder) -> None:
        """Pre-commit hook to finalize a staged write before it becomes visible to readers."""

    def _complete(self) -> list[str]:
        return [name for name, _ in self._folder.matches("_SUCCESS")]

    def _is_complete(self, name: str) -> bool:
        return (self._folder / name / "_SUCCESS").exists()

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        spark = self._folder.spark
        if not subdirs:
            return spark.createDataFrame([], self._schema).limit(0)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.load(
            [(self._folder / name).path for name in subdirs], self._format
        )

    def _stream(self, folder: Folder) -> DataFrame:
        reader = folder.spark.readStream.schema(self._schema)
        return reader.load(folder.make().path, self._format, recursiveFileLookup=True)


class AppendedTable(StoredTable):
    """An append-only table stored as ``load=<load>.<attempt>`` subdirectories.

    Appends never list the table directory, so their cost stays constant in long-running streams.
    """

    def has(self, load: str) -> bool:
        return self._is_complete(self._attempt(load))

    def read(self) -> DataFrame:
        load_dirs = [name for name in self._complete() if name.startswith("load=")]
        return self._scan(load_dirs).select(*self.columns)

    def read_load(self, load: str) -> DataFrame:
        """Return the rows of a single committed load."""
        return self._scan([self._attempt(load)]).select(*self.columns)

    def append(self, df: DataFrame, load: str) -> None:
        """Append the rows, unless the load is already committed."""
        attempt_dir = self._attempt(load)
        if not self._is_complete(attempt_dir):
            self._save(df, attempt_dir)

    def stream_load(self, load: str) -> DataFrame:
        """Return the rows of a single committed load as a streaming DataFrame."""
        return self._stream(self._folder / self._attempt(load))

    def _attempt(self, load: str) -> str:
        """Return the load's committed subdirectory, or else the first unused attempt name."""
        names = (f"load={_validate_load_name(load)}.{attempt}" for attempt in count(1))
        return next(
            n for n in names if self._is_complete(n) or not (self._folder / n).exists()
        )


class _Version(NamedTuple):
    number: int
    kind: str
    load: str

    @property
    def name(self) -> str:
        return f"version={self.number:010d}.{self.kind}.{self.load}"


class VersionedTable(StoredTable):
    """A table fully replaced by each load, stored under ``version=<number>.<kind>.<load>``.

    Args:
        keep: Number of full versions to retain. Older versions written by this instance are
            deleted, so their loads are no longer detected as duplicates. This is safe for
            streams, which only replay their last batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        file_format: str = "parquet",
        *,
        keep: int | None = None,
    ) -> None:
        super().__init__(folder, schema, file_format)
        self._keep = keep
        self._written: list[_Version] = []

    def has(self, load: str) -> bool:
        return any(
            v.load == load and self._is_complete(v.name) for v in self._versions()
        )

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        committed = set(self._complete())
        return [
            version.load for version in self._versions() if version.name in committed
        ]

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not self._current()

    def read(self) -> DataFrame:
        return self._scan(self._current()).select(*self.columns)

    def replace(self, df: DataFrame, load: str) -> None:
        """Replace the table's contents, unless the load is already committed."""
        self._write(df, "full", load)

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the table so plain Parquet readers also see only the new version, and return it.

        Previous versions are archived under ``_earlier``, which those readers skip.
        """
        previous_versions = self._versions()
        self.replace(df, f"run-{uuid.uuid4().hex}")
        for version in previous_versions:
            (self._folder / version.name).move_to(
                (self._folder / "_earlier").make() / version.name
            )
        return self.read()

    def _write(self, df: DataFrame, kind: str, load: str) -> None:
        if self.has(_validate_load_name(load)):
            logger.warning(
                "%s already has the load %s, which is skipped", self._folder.path, load
            )
            return
        version = _Version(
            max((v.number for v in self._versions()), default=0) + 1, kind, load
        )
        self._save(df, version.name)
        if self._keep:
            self._written.append(version)
            self._remove_own_old_versions()

    def _remove_own_old_versions(self) -> None:
        full_versions = [version for version in self._written if version.kind == "full"]
        while (
            len(full_versions) >= self._keep
            and self._written[0] < full_versions[-self._keep]
        ):
            (self._folder / self._written.pop(0).name).remove()

    def _versions(self) -> list[_Version]:
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        return [
            _Version(int(match[1]), match[2], match[3]) for match in matches if match
        ]

    def _current(self) -> list[str]:
        """Return the committed subdirectories from the latest full version onward."""
        active_dirs = []
        for version in reversed(self._versions()):
            if self._is_complete(version.name):
                active_dirs.append(version.name)
                if version.kind == "full":
                    break
        return active_dirs


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows as a delta, and reads select the latest row per key.
    After ``max_deltas`` upserts, the next one compacts the table to keep reads cheap.

    Args:
        part: A low-cardinality integer expression over the key to partition the table by. A load
            then reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: Sequence[str],
        *,
        part: Column | None = None,
        max_deltas: int = 16,
        keep: int | None = None,
    ) -> None:
        super().__init__(folder, schema, keep=keep)
        self.key = list(key)
        self._part = part
        self._max_deltas = max_deltas

    def read(
        self, keys: DataFrame | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current snapshot, optionally filtered by partition or by ``keys``.

        ``keys`` may omit key columns that the partition expression does not use.
        """
        layers = self._layers(parts if keys is None else self._parts_of(keys))
        df = self._scan([name for name, _ in layers])
        if keys is not None:
            df = df.join(
                keys, [name for name in self.key if name in keys.columns], "left_semi"
            )
        if _max_layers_per_partition(layers) > 1:
            version = substring_index("version", ".", 1).cast("bigint")
            latest_cols = [
                max_by(c, version).alias(c) for c in self.columns if c not in self.key
            ]
            df = df.groupBy(*self.key).agg(*latest_cols)
        return df.select(*self.columns)

    def upsert(self, df: DataFrame, load: str) -> None:
        """Insert or update the rows (one per key), unless the load is already committed."""
        layers = self._layers()
        if _max_layers_per_partition(layers) <= self._max_deltas or self.has(load):
            self._write(df, "delta", load)
            return
        updates_df = materialize(df.select(*self.columns)).frame
        partitions = self._parts_of(updates_df)
        affected_layers = self._layers(partitions)
        if _max_layers_per_partition(affected_layers) <= self._max_deltas:
            self._write(updates_df, "delta", load)
        else:
            unchanged_df = self.read(parts=partitions).join(
                updates_df, self.key, "left_anti"
            )
            kind = "full" if affected_layers == layers else "parts"
            self._write(unchanged_df.unionByName(updates_df), kind, load)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._part is None:
            return df.write
        return (
            df.withColumn(_PARTITION_COLUMN, self._part)
            .hint("rebalance", _PARTITION_COLUMN)
            .write.partitionBy(_PARTITION_COLUMN)
        )

    def _parts_of(self, keys: DataFrame) -> list[int] | None:
        return (
            None if self._part is None else keys.agg(collect_set(self._part)).first()[0]
        )

    def _layers(self, parts: Collection[int] | None = None) -> list[tuple[str, int]]:
        """Return ``(subdirectory, partition)`` pairs for the current data in these partitions."""
        active_dirs = self._current()
        if self._part is None:
            return [(name, 0) for name in active_dirs]
        layers, compacted = [], set()
        for name, partition_dir in reversed(
            self._folder.matches(f"{_PARTITION_COLUMN}=*")
        ):
            part = int(partition_dir.removeprefix(f"{_PARTITION_COLUMN}="))
            if (
                name in active_dirs
                and part not in compacted
                and (parts is None or part in parts)
            ):
                layers.append((f"{name}/{partition_dir}", part))
                if _VERSION_NAME_PATTERN.fullmatch(name)[2] == "parts":
                    compacted.add(part)
        return layers


def key_bucket(name: str) -> Column:
    """Hash-bucket a 64-bit key to partition a `KeyedTable` whose loads have no key locality."""
    return pmod(xxhash64(col(name).cast("bigint")), _NUM_KEY_BUCKETS)


def _max_layers_per_partition(layers: Sequence[tuple[str, int]]) -> int:
    return max(Counter(part for _, part in layers).values(), default=0)


def _validate_load_name(load: str) -> str:
    if not re.fullmatch(_LOAD_NAME_PATTERN, load):
        raise ValueError(
            f"a load name takes letters, digits, '_' and '-', got {load!r}"
        )
    return load
