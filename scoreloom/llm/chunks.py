"""Corpus-wide aggregation for high-cardinality keys, on the order of one per word.

One row per word would be many times larger than the text, so documents are stored in chunks of a
few megabytes. Each chunk sends its distinct keys and partial aggregates as one packed request row
per key range. Each range is aggregated and the results are returned to the requesting chunks.
A key is shuffled once per chunk, regardless of its frequency.

A chunk's side data is stored as *parts*: ``(chunk, part, position, data)`` rows whose bytes are
concatenated in ``position`` order.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from scoreloom.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    group_hashes,
    run_offsets,
)
from scoreloom.llm.steps import (
    MEBIBYTE,
    rebatch_by_size,
    map_groups,
    map_partitions,
    materialize_step,
)
from scoreloom.llm.varints import pack, unpack
from scoreloom.session import shuffle_partitions
from scoreloom.sources.files import row_index_in_partition
from scoreloom.storage.scratch import MaterializedTable

CHUNK_BYTES = 6 * MEBIBYTE
PARTS_SCHEMA = "chunk long, part string, position long, data binary"
REQUESTS_SCHEMA = f"{PARTS_SCHEMA}, keys binary"
# Sentinel ID for rows that belong to the whole corpus rather than a single chunk.
CORPUS_CHUNK_ID = -1


@dataclass(frozen=True)
class Chunk:
    """A chunk loaded in a task, with its named parts and, if requested, its documents."""

    id: int
    docs: pa.RecordBatch | None
    parts: Mapping[str, np.ndarray]

    def numbers(self, part: str, num_columns: int) -> np.ndarray:
        """Decode a part into ``num_columns`` integer columns."""
        return (
            unpack(self.parts.get(part, np.empty(0, np.uint8)))
            .reshape(-1, num_columns)
            .T
        )

    def new_parts(self, **parts: np.ndarray) -> pa.Table:
        count = len(parts)
        data = [values.tobytes() for values in parts.values()]
        return pa.table(
            {
                "chunk": [self.id] * count,
                "part": list(parts),
                "position": [0] * count,
                "data": data,
            }
        )

    def ask(self, num_ranges: int, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Build requests for `resolve_requests`. Keys must be distinct, ascending 64-bit hashes."""
        range_ids = ((keys >> 32) * num_ranges >> 32).astype(np.int64)
        offsets = run_offsets(range_ids)
        packed = pack(*columns)
        return pa.table(
            {
                "chunk": np.full(len(offsets) - 1, self.id),
                "part": pa.repeat("question", len(offsets) - 1),
                "position": range_ids[offsets[:-1]],
                "data": to_binary_array(packed.values, packed.offsets[offsets]),
                "keys": to_binary_array(keys, offsets),
            }
        )


def materialize_chunks(
    docs: DataFrame,
    chunk_bytes: int,
    encode: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]] | None = None,
) -> MaterializedTable:
    """Materialize a ``chunk`` ID and ``docs`` row per roughly ``chunk_bytes`` of non-null ``text``.

    Args:
        encode: Encodes a chunk's documents as parts, which are stored in place of their text.
    """

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_size(batches, chunk_bytes):
            parts, chunk_docs = (
                (encode(batch), batch.drop_columns("text")) if encode else ({}, batch)
            )
            structs = pa.StructArray.from_arrays(
                chunk_docs.columns, chunk_docs.column_names
            )
            entries = [[(name, values.tobytes()) for name, values in parts.items()]]
            lists = pa.ListArray.from_arrays([0, len(chunk_docs)], structs)
            yield pa.table(
                {
                    "docs": lists,
                    "own": pa.array(entries, pa.map_(pa.string(), pa.binary())),
                }
            )

    row_type = (docs.drop("text") if encode else docs).schema.simpleString()
    chunks = map_partitions(
        docs, build_chunks, f"docs array<{row_type}>, own map<string, binary>"
    )
    indexed = chunks.withColumns(
        {"task": spark_partition_id(), "place": row_index_in_partition()}
    )
    stored = materialize_step(indexed, tasks=F.max("task") + 1)
    # Nearly consecutive IDs let `cogroup_chunks` distribute chunks evenly across partitions.
    chunk_id = col("place") * (stored.metrics["tasks"] or 0) + col("task")
    return replace(
        stored, frame=stored.frame.select(chunk_id.alias("chunk"), "docs", "own")
    )


def map_chunks(
    chunks: DataFrame, func: Callable[[Chunk], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each materialized chunk, without a shuffle."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield func(_load_chunk(batch, row_index))

    return map_partitions(chunks, process_partition, schema)


def cogroup_chunks(
    dfs: Sequence[DataFrame], func: Callable[[Chunk], pa.Table], schema: str
) -> DataFrame:
    """Cogroup chunk and part DataFrames by chunk ID and apply a function to each chunk."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    union_df, has_docs = union_df.drop("totals", "keys"), "docs" in union_df.columns

    def process_group(group: pa.Table) -> pa.Table:
        chunk = Chunk(group["chunk"][0].as_py(), None, {})
        if has_docs:
            chunk = _load_chunk(group, group["docs"].is_valid().index(True).as_py())
        return func(replace(chunk, parts={**chunk.parts, **_extract_parts(group)}))

    if not has_docs:
        return map_groups(union_df, ["chunk"], process_group, schema)
    # Full chunks are few and large, so assign them round-robin: hash partitioning would cause skew.
    keyed_df = union_df.withColumn("turn", col("chunk").cast("int"))
    partitioned_df = keyed_df.repartitionById(
        shuffle_partitions(union_df.sparkSession), "turn"
    )
    return map_groups(partitioned_df, ["turn"], process_group, schema)


def resolve_requests(
    requests: DataFrame,
    part: str,
    merge: np.ufunc = np.add,
    finish: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]] | None = None,
    elect: bool = False,
) -> DataFrame:
    """Aggregate request columns by key and return the results as a part of each requesting chunk.

    The part has one row of integers per key, in request order. Summing the additional ``totals``
    column across the DataFrame gives each merged column's total over all distinct keys.

    Args:
        finish: Computes the final columns from the distinct keys and their merged columns.
        elect: Append a column that is 1 for exactly one of the chunks that requested each key.
    """

    def resolve_range(group: pa.Table) -> pa.Table:
        key_range = _KeyRange(group)
        merged = key_range.merged(merge)
        if finish:
            merged = finish(key_range.keys, merged)
        responses = key_range.replies(
            part, merged, *([key_range.elected()] if elect else [])
        )
        totals = [[int(column.sum()) for column in merged]] + [None] * (
            len(responses) - 1
        )
        return responses.append_column("totals", pa.array(totals))

    return map_groups(
        requests, ["position"], resolve_range, f"{PARTS_SCHEMA}, totals array<long>"
    )


def aggregate_requests(requests: DataFrame, num_ranges: int) -> DataFrame:
    """Sum all chunks' requests by key into `CORPUS_CHUNK_ID` requests, with each key once."""

    def aggregate_range(group: pa.Table) -> pa.Table:
        key_range = _KeyRange(group)
        return Chunk(CORPUS_CHUNK_ID, None, {}).ask(
            num_ranges, key_range.keys, *key_range.merged(np.add)
        )

    return map_groups(requests, ["position"], aggregate_range, REQUESTS_SCHEMA)


def propagate_responses(
    requests: DataFrame, responses: DataFrame, part: str
) -> DataFrame:
    """Propagate all `CORPUS_CHUNK_ID` responses to the chunks whose requests were aggregated.

    The new part concatenates the columns of those responses, ordered by part name.
    """

    def propagate_range(group: pa.Table) -> pa.Table:
        key_range = _KeyRange(group.filter(group["keys"].is_valid()))
        parts = _extract_parts(group.filter(group["keys"].is_null()))
        tables = [
            unpack(parts[name]).reshape(len(key_range.keys), -1)
            for name in sorted(parts)
        ]
        return key_range.replies(part, np.hstack(tables).T)

    corpus_responses = responses.filter(col("chunk") == CORPUS_CHUNK_ID).drop("totals")
    union_df = requests.unionByName(corpus_responses, allowMissingColumns=True)
    return map_groups(union_df, ["position"], propagate_range, PARTS_SCHEMA)


class _KeyRange:
    """Requests from all chunks for one key range. ``keys`` holds the distinct keys."""

    def __init__(self, requests: pa.Table):
        self._asked = requests.sort_by("chunk")
        key_bytes, byte_offsets = to_byte_buffers(self._asked["keys"].combine_chunks())
        self._groups = group_hashes(key_bytes.view(np.uint64))
        self._borders = byte_offsets // 8
        self.keys = key_bytes.view(np.uint64)[self._groups.firsts()]

    def merged(self, merge: np.ufunc) -> list[np.ndarray]:
        order = self._groups.values
        starts = self._groups.offsets[:-1]
        partials = unpack(_concat_bytes(self._asked["data"])).reshape(len(order), -1)
        return [merge.reduceat(column[order], starts) for column in partials.T]

    def elected(self) -> np.ndarray:
        """Flag one occurrence of each key, chosen by key hash to spread the flags across chunks."""
        groups = self._groups
        chosen = groups.values[
            groups.offsets[:-1] + self.keys.astype(np.uint32) % groups.lengths
        ]
        return np.bincount(chosen, minlength=len(groups.values))

    def replies(
        self, part: str, per_key: Sequence[np.ndarray], *per_occurrence
    ) -> pa.Table:
        key_indices = self._groups.inverse()
        if per_occurrence:
            packed = pack(
                *(column.take(key_indices) for column in per_key), *per_occurrence
            )
        else:
            packed = pack(*per_key).take(key_indices)
        return pa.table(
            {
                "chunk": self._asked["chunk"],
                "part": pa.repeat(part, len(self._asked)),
                "position": self._asked["position"],
                "data": to_binary_array(packed.values, packed.offsets[self._borders]),
            }
        )


def _load_chunk(table: pa.Table | pa.RecordBatch, row_index: int) -> Chunk:
    names, data = table["own"][row_index].values.flatten()
    parts = {
        name.as_py(): np.frombuffer(d.as_buffer(), np.uint8)
        for name, d in zip(names, data)
    }
    docs = pa.RecordBatch.from_struct_array(table["docs"][row_index].values)
    return Chunk(table["chunk"][row_index].as_py(), docs, parts)


def _extract_parts(table: pa.Table) -> dict[str, np.ndarray]:
    fragments = (
        table.select(["part", "position", "data"]).drop_null().sort_by("position")
    )
    return {
        name: _concat_bytes(fragments["data"].filter(pc.equal(fragments["part"], name)))
        for name in fragments["part"].unique().to_pylist()
    }


def _concat_bytes(fragments: pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffers(fragments.combine_chunks())[0]
