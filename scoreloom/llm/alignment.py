"""Edit distance between sequences, using banded alignment with fast paths and cheap bounds."""

import re
from functools import cache

import numpy as np

from scoreloom.llm.arrays import group_hashes, sliding_reduce

_UNREACHABLE = -(2**40)
_MAX_CELLS = 2**18
_COLUMN_BATCH_SIZE = 256
# Extending the diagonals by one edit costs about as much as computing this many full columns.
_COLUMNS_PER_EDIT = 128
_WINDOW_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOTS_PER_WINDOW = 8


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, budget: int) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``budget``.

    Tracks the furthest row reached on each diagonal as the edit count increases (Ukkonen, 1985).
    The band contains only the diagonals from which the final cell is still reachable. This is
    fast only for small edit counts, so once its cost reaches that of a column-wise pass over the
    same band, it falls back to `edit_distance`.
    """
    n, m = len(left), len(right)
    length_diff, min_length = m - n, min(n, m)
    if abs(length_diff) > budget:
        return False
    if (
        np.count_nonzero(left[:min_length] != right[:min_length]) + abs(length_diff)
        <= budget
    ):
        return True

    center = budget + 1
    furthest = np.full(2 * center + 1, _UNREACHABLE)
    furthest[center] = -1
    for edits in range(budget + 1):
        if edits * _COLUMNS_PER_EDIT > min_length:
            return edit_distance(*trim_common_affixes(left, right), budget) <= budget
        remaining = budget - edits
        low = max(-edits, length_diff - remaining, -n)
        high = min(edits, length_diff + remaining, m)
        diagonals = np.arange(low, high + 1)
        band = furthest[center + low - 1 : center + high + 2]
        ends = np.minimum(n, m - diagonals)
        rows = np.minimum(
            np.maximum(band[:-2], np.maximum(band[1:-1], band[2:]) + 1), ends
        )
        _follow_matches(left, right, rows, diagonals, ends)
        band[1:-1] = rows
        if np.maximum(n - rows, m - diagonals - rows).min() <= remaining:
            return True
    return False


def edit_distance_upper_bound(left: np.ndarray, right: np.ndarray, width: int) -> int:
    """Return an upper bound on the edit distance from a fast anchor-based alignment.

    Anchors are windows of ``width`` symbols that occur exactly once in each sequence and in the
    same order in both. Everything between two anchors is counted as replaced.
    """
    windows = sliding_reduce(left, width), sliding_reduce(right, width)
    groups = group_hashes(np.concatenate(windows).astype(np.uint64, copy=False))
    pair_starts = groups.offsets[:-1][groups.lengths == 2]
    rows = groups.values[pair_starts]
    columns = groups.values[pair_starts + 1] - len(windows[0])
    in_both = (rows < len(windows[0])) & (columns >= 0)
    matches = np.full(len(windows[0]), -1)
    matches[rows[in_both]] = columns[in_both]
    anchors = np.flatnonzero(
        (matches >= 0) & (matches == np.maximum.accumulate(matches))
    )

    row_gaps = np.diff(anchors, prepend=-width, append=len(left))
    col_gaps = np.diff(matches[anchors], prepend=-width, append=len(right))
    return int(
        np.sum(
            np.maximum(row_gaps, col_gaps)
            - np.minimum(np.minimum(row_gaps, col_gaps), width)
        )
    )


def edit_distance_lower_bound(left: np.ndarray, right: np.ndarray, width: int) -> int:
    """Return a lower bound on the edit distance without sorting or aligning.

    Each non-overlapping window of ``left`` that is missing from ``right`` requires its own edit.
    Hash collisions can only hide missing windows, so the bound remains valid.
    """
    bits = min((_SLOTS_PER_WINDOW * (len(right) + 1)).bit_length(), 32)

    def hash_windows(symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.uint32, copy=False)
        hashes = np.zeros(max(len(symbols) - width + 1, 0), np.uint32)
        for offset in range(width):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= _WINDOW_HASH_MULTIPLIER
        return (hashes >> 32 - bits).astype(np.intp)

    is_missing = np.ones(2**bits, bool)
    is_missing[hash_windows(right)] = False
    flags = is_missing[hash_windows(left)].tobytes() + bytes(width)
    edits = 0
    position = 0
    for num_windows in (128, 16, 4, 1):
        match_windows = _missing_windows_pattern(width, num_windows).match
        while match := match_windows(flags, position):
            edits, position = edits + num_windows, match.end()
    return edits


@cache
def _missing_windows_pattern(width: int, many: int) -> re.Pattern:
    """Compile a regex over per-window flags matching ``many`` non-overlapping missing windows."""
    return re.compile((rb"\x00*+\x01" + b"." * (width - 1)) * many, re.DOTALL)


def trim_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, preserving edit distance; return the shorter first."""
    shorter, longer = sorted((left, right), key=len)
    for _ in range(2):
        start = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[start:][::-1]
        longer = longer[start:][::-1]
    return shorter, longer


def edit_distance(
    shorter: np.ndarray, longer: np.ndarray, budget: int | None = None
) -> int:
    """Return the exact edit distance, or some value above ``budget`` if the distance exceeds it.

    Each alignment column is encoded as two bit vectors, ``vp`` and ``vn``, marking its positive
    and negative vertical deltas (Myers, 1999). They cover only the rows reachable within the
    budget in the next batch of columns.
    """
    length_diff = len(longer) - len(shorter)
    band_margin = len(longer) if budget is None else (budget - length_diff) // 2
    if band_margin < 0 or not len(shorter):
        return length_diff
    top = bottom = vp = vn = delta_above = 0
    for start in range(0, len(shorter), _COLUMN_BATCH_SIZE):
        dropped = max(start - band_margin, 0) - top
        added = (
            min(start + _COLUMN_BATCH_SIZE + length_diff + band_margin, len(longer))
            - bottom
        )
        vp |= (1 << added) - 1 << bottom - top
        delta_above += (vp % (1 << dropped)).bit_count() - (
            vn % (1 << dropped)
        ).bit_count()
        top, bottom = top + dropped, bottom + added
        columns = shorter[start : start + _COLUMN_BATCH_SIZE]
        vp, vn = _compute_last_column(
            columns, longer[top:bottom], vp >> dropped, vn >> dropped
        )
        # The distance is non-decreasing along the final cell's diagonal, so early exit is safe.
        end = start + len(columns)
        row_mask = (1 << end + length_diff - top) - 1
        distance = (
            end
            + delta_above
            + (vp & row_mask).bit_count()
            - (vn & row_mask).bit_count()
        )
        if budget is not None and distance > budget:
            break
    return distance


def _compute_last_column(
    columns: np.ndarray, rows: np.ndarray, vp: int, vn: int
) -> tuple[int, int]:
    alphabet, symbol_ids = np.unique(columns, return_inverse=True)
    match_bits = np.packbits(alphabet[:, None] == rows, axis=1, bitorder="little")
    match_masks = [int.from_bytes(row, "little") for row in match_bits]
    row_mask = (1 << len(rows)) - 1
    for symbol_id in symbol_ids.tolist():
        match_or_vn = match_masks[symbol_id] | vn
        diag_zero = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
        hp = (vn | ((diag_zero | vp) ^ row_mask)) << 1 | 1
        vp = ((vp & diag_zero) << 1 | ((diag_zero | hp) ^ row_mask)) & row_mask
        vn = hp & diag_zero
    return vp, vn & row_mask


def _follow_matches(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance ``rows`` in place along their diagonals while symbols match, in growing strides."""
    active = np.flatnonzero(rows < ends)
    active = active[left[rows[active]] == right[rows[active] + diagonals[active]]]
    stride = 32
    while len(active):
        left_idx = rows[active, None] + np.arange(stride)
        right_idx = left_idx + diagonals[active, None]
        is_equal = left.take(left_idx, mode="clip") == right.take(
            right_idx, mode="clip"
        )
        matched = np.logical_and.accumulate(
            is_equal & (left_idx < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += matched
        active = active[matched == stride]
        stride = max(1, min(8 * stride, _MAX_CELLS // max(len(active), 1)))
