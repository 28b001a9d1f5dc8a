"""Pack tokenized documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for two unpacked pieces if that leaves less unused space.

Documents are distributed evenly into partitions of a few thousand, regardless of order or keys,
and each partition is packed independently. This wastes half a sequence per partition of over a
thousand sequences.
"""

import math
import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
)

from scoreloom.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from scoreloom.llm.columns import text_or_empty
from scoreloom.llm.steps import MEBIBYTE, ROW_BYTES, rebatch_by_size, map_partitions
from scoreloom.llm.tokens import shared_encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ROWS_PER_BATCH = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
    eos_id: int = 1,
    group_bytes: int = 16 * MEBIBYTE,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than a sequence
    are split, into full pieces and a remainder. Returns ``doc_id``, ``piece`` (0-based), ``start``
    (token offset in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset``. Pieces are contiguous within each sequence, starting at offset 0.

    A null or empty text yields one piece containing ``eos_id``. Rows with null or duplicate ids are
    each packed. Pieces of equal length are ordered by id and content. Other columns are ignored,
    and empty input yields empty output.

    Args:
        tokenizer_file: Path readable by every executor. Defaults to ``word_bpe_49k.json`` in the
            directory given by the ``TOKENIZER_DIR`` environment variable.
        group_bytes: Average number of text bytes packed per task.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        tables = [
            _pieces(batch, path, capacity, eos_id)
            for batch in rebatch_by_size(batches, 2 * MEBIBYTE)
        ]
        if tables:
            yield from _pack_group(
                pa.concat_tables(tables), capacity, TaskContext.get().partitionId()
            )

    partitioned = texts.repartition(math.ceil(total_bytes / group_bytes))
    return map_partitions(
        partitioned, pack_partition, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths into bins using best-two-fit. No length may exceed ``capacity``."""
    unpacked, bins = sorted(lengths), []
    length_counts = np.bincount(np.array(unpacked, np.int64), minlength=capacity + 1)

    def pop_longest(max_length: int) -> int:
        length = unpacked.pop(bisect_right(unpacked, max_length) - 1)
        length_counts[length] -= 1
        return length

    while unpacked:
        contents, free_space = [], capacity
        while unpacked and unpacked[0] <= free_space:
            contents.append(pop_longest(free_space))
            free_space -= contents[-1]
        # Never swap out a bin's only piece, since it would just need its own bin later.
        if free_space and len(contents) > 1:
            pair = _find_best_fit_pair(length_counts, free_space + contents[-1])
            if sum(pair) > contents[-1]:
                shortest = contents.pop()
                contents += [pop_longest(length) for length in pair]
                insort(unpacked, shortest)
                length_counts[shortest] += 1
        bins.append(contents)
    return bins


def _find_best_fit_pair(length_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the available pair with the largest sum within ``free_space``, or () if none fits."""
    lengths = np.flatnonzero(length_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), longer + shorter, 0
    )
    if not sums.any():
        return ()
    # Break ties with the most balanced pair, which saves short pieces for small gaps.
    best = len(sums) - 1 - int(np.argmax(sums[::-1]))
    return int(longer[best]), int(shorter[best])


def _pieces(docs: pa.RecordBatch, path: str, capacity: int, eos_id: int) -> pa.Table:
    encoded = shared_encoder(path).encode(docs["text"])
    ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = encoded.lengths + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(docs)), n_pieces)
    piece_index = concat_ranges(np.int64(0), n_pieces)
    length = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": length,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )


def _pack_group(
    pieces: pa.Table, capacity: int, partition_id: int
) -> Iterator[pa.Table]:
    """Assign a sequence id and offset to each piece in a partition, independent of input order."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    )
    bins = best_two_fit(pieces["length"].to_pylist(), capacity)
    lengths = np.concatenate(bins)
    counts = np.array([len(contents) for contents in bins])
    sequence_index = np.repeat(np.arange(len(bins)), counts)
    prefix_sums = lengths_to_offsets(lengths)
    offset = prefix_sums[:-1] - prefix_sums[lengths_to_offsets(counts)[sequence_index]]
    sort_order = np.argsort(lengths, kind="stable")
    pieces = pieces.append_column(
        "sequence_id", pa.array((partition_id << 32) + sequence_index[sort_order])
    )
    pieces = pieces.append_column("offset", pa.array(offset[sort_order]))
    for start in range(0, len(pieces), _ROWS_PER_BATCH):
        yield pieces.slice(start, _ROWS_PER_BATCH)
