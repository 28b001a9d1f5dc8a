"""Array helpers for vectorized processing of text batches within a task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of values per block, small enough to stay in a core's cache between passes.
CACHE_BLOCK_SIZE = 2**15

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def cache_block_slices(length: int) -> list[slice]:
    return [
        slice(start, start + CACHE_BLOCK_SIZE)
        for start in range(0, length, CACHE_BLOCK_SIZE)
    ]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with the bijective 64-bit SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    return _splitmix64_in_place(values.astype(np.uint64, order="C"), seed)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise."""
    pairs = first.astype(np.uint64, order="C")
    pairs *= _GOLDEN_GAMMA
    pairs += second.astype(np.uint64, copy=False)
    return _splitmix64_in_place(pairs, 0)


def _splitmix64_in_place(values: np.ndarray, seed: int) -> np.ndarray:
    for block_slice in cache_block_slices(values.size):
        block = values.reshape(-1)[block_slice]
        block += (seed + 1) * _GOLDEN_GAMMA % 2**64
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            block ^= block >> shift
            block *= factor
        block ^= block >> 31
    return values


def uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return uniform values in (0, 1) that are deterministic per key and seed across tasks."""
    return ((splitmix64(keys, seed) >> 12).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    for block_slice in cache_block_slices(len(indices)):
        indices[block_slice] += np.arange(*block_slice.indices(len(indices)))
    return indices


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_hashes(hashes: np.ndarray) -> "Ragged":
    """Group indices by hash, with groups sorted by hash and indices ascending within each group.

    Sorting the hashes with their indices packed into the low bits is much faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return Ragged(order, run_offsets(sorted_hashes))


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element's value."""
    groups = group_hashes(values.astype(np.uint64, copy=False))
    counts = np.empty(len(values), np.int64)
    counts[groups.values] = np.arange(len(values)) - np.repeat(
        groups.offsets[:-1], groups.lengths
    )
    return counts


def sliding_reduce(
    values: np.ndarray, width: int, merge: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, using O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered = covered + step
    return values


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow string or binary array."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def firsts(self) -> np.ndarray:
        """Return the first value of each sequence. All sequences must be non-empty."""
        return self.values[self.offsets[:-1]]

    def inverse(self) -> np.ndarray:
        """Map each array index to the sequence containing it. ``values`` must be a permutation."""
        increments = np.zeros(len(self.values), np.int32)
        increments[self.offsets[1:-1]] = 1
        sequence_ids = np.empty_like(increments)
        sequence_ids[self.values] = np.cumsum(increments, dtype=np.int32)
        return sequence_ids

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the sequences at the given indices."""
        lengths = self.lengths.take(indices)
        positions = concat_ranges(self.offsets.take(indices), lengths)
        return Ragged(self.values.take(positions), lengths_to_offsets(lengths))

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        ]

    def window_starts(self, width: int) -> "Ragged":
        """Return the start of every window of ``width`` values that fits within one sequence."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def shingles(self, width: int) -> "Ragged":
        """Hash every sliding window, zero-padding sequences shorter than ``width``."""
        padding = np.maximum(width - self.lengths, 0)
        values = np.insert(self.values, np.repeat(self.offsets[1:], padding), 0)
        starts = Ragged(
            values, lengths_to_offsets(self.lengths + padding)
        ).window_starts(width)
        return Ragged(sliding_reduce(values, width)[starts.values], starts.offsets)

    def ring_shingles(self, width: int) -> "Ragged":
        """Compute circular `shingles`, so values at the ends count as much as interior values."""
        nonempty = self.lengths > 0
        wrap_idx = (
            self.offsets[:-1][nonempty, None]
            + np.arange(width - 1) % self.lengths[nonempty, None]
        )
        ends = np.repeat(self.offsets[1:][nonempty], width - 1)
        values = np.insert(self.values, ends, self.values[wrap_idx.ravel()])
        return Ragged(
            values, lengths_to_offsets(self.lengths + nonempty * (width - 1))
        ).shingles(width)


@dataclass(frozen=True)
class HashedWords(Ragged):
    """Word hashes for a batch of texts, with each word's byte span in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the words. Texts must be non-null."""
    return split_bytes(*to_byte_buffers(texts))


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, splits: np.ndarray | None = None
) -> HashedWords:
    """Split and hash raw bytes like `split_words`, with optional extra ``splits`` inside words."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets if splits is None else np.concatenate([offsets, splits])] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), "u8")
    for block in cache_block_slices(len(starts)):
        hashes[block] = _hash_spans(
            u64_view, starts[block], ends[block] - starts[block]
        )
    return HashedWords(hashes, np.searchsorted(starts, offsets), data, starts, ends)


def _hash_spans(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans using a uint64 view with a one-byte stride. Most words need a single read."""

    def hash_segment(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return chain(
            remaining,
            splitmix64(u64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
        )

    hashes = hash_segment(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_reads = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_reads)
    offsets = 8 * concat_ranges(np.int64(1), extra_reads)
    segment_hashes = hash_segment(
        starts[span_ids] + offsets, lengths[span_ids] - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        segment_hashes, lengths_to_offsets(extra_reads)[:-1]
    )
    return hashes
