"""Find substrings shared by multiple sequences using a generalized suffix array."""

import numpy as np

from scoreloom.llm.arrays import (
    Ragged,
    group_hashes,
    lengths_to_offsets,
    run_offsets,
    sliding_reduce,
)

# A token window's hash and the number of streams that contain it.
WINDOW_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("streams", "<i4")])


def sort_suffixes(tokens: np.ndarray, depth: int) -> Ragged:
    """Build a suffix array sorted by the first ``depth`` tokens, grouped by equal prefix.

    Uses prefix doubling (Manber and Myers, 1993). Sorting deeper would only reorder the suffixes
    within a group.
    """
    groups = group_hashes(tokens.astype(np.uint64, copy=False))
    sorted_depth = 1
    rank_bits = len(tokens).bit_length()
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        ranks = np.zeros(len(tokens) + step, np.uint64)
        ranks[:-step] = groups.inverse() + 1
        # Grouping is fastest when keys differ in their high bits.
        groups = group_hashes(
            (ranks[:-step] << rank_bits | ranks[step:]) << 64 - 2 * rank_bits
        )
        sorted_depth += step
    return groups


def count_sharing_streams(
    streams: Ragged, min_length: int, global_counts: np.ndarray | None = None
) -> np.ndarray:
    """Return, for each token, the maximum number of streams sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens count. A longer repeat is the union of its
    ``min_length`` windows, so checking those is sufficient. Tokens in shorter streams get 0.

    Args:
        global_counts: If the streams are a subset of a larger set, the number of streams in that
            set containing each window, in window order. May be 0 if no other stream contains it.
    """
    starts, stream_counts = _windows(streams, min_length)
    if global_counts is not None:
        stream_counts = np.maximum(stream_counts, global_counts)
    counts = np.zeros(len(streams.values) + min_length - 1, np.uint32)
    counts[starts + min_length - 1] = stream_counts
    return sliding_reduce(counts, min_length, np.maximum)


def window_hashes(streams: Ragged, width: int) -> Ragged:
    """Hash each stream's sliding windows. Streams shorter than ``width`` produce no hashes."""
    starts = streams.window_starts(width)
    return Ragged(sliding_reduce(streams.values, width)[starts.values], starts.offsets)


def window_counts(windows: Ragged, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted stream count for each distinct hash from `window_hashes`.

    Returns `WINDOW_COUNT_DTYPE` records in ascending hash order.
    """
    hash_groups = group_hashes(windows.values)
    stream_ids = windows.owners()[hash_groups.values]
    is_new_stream = np.diff(stream_ids, prepend=0) != 0
    is_new_stream[hash_groups.offsets[:-1]] = True
    counts = np.empty(len(hash_groups.lengths), WINDOW_COUNT_DTYPE)
    counts["hash"] = windows.values[hash_groups.firsts()]
    counts["streams"] = np.diff(
        lengths_to_offsets(is_new_stream * weights[stream_ids])[hash_groups.offsets]
    )
    return counts


def _windows(streams: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset and the number of streams that contain it."""
    num_streams = len(streams.lengths)
    starts = streams.window_starts(width)
    group_ids = (
        sort_suffixes(streams.values, width).inverse()[starts.values].astype(np.int64)
    )
    group_stream_keys = np.sort(group_ids * num_streams + starts.owners())
    streams_per_group = np.bincount(
        group_stream_keys[run_offsets(group_stream_keys)[:-1]] // num_streams
    )
    return starts.values, streams_per_group[group_ids]
