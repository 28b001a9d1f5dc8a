"""Select a tile's candidate pairs for exact verification using a *profile* of each text.

A profile holds the ``size`` of the text's feature set and a ``bitmap`` in which each feature
flips one bit. Shared features cancel out, so the Hamming distance between two bitmaps is a lower
bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). The filter
has no false negatives. Where it is not worth the cost, the bitmap is all zeros and is ignored.

Input batches must contain complete tiles, sorted by ``tile`` and ``size``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa

from scoreloom.llm.arrays import Ragged, to_byte_buffers, chain, run_offsets
from scoreloom.llm.similarity import NO_FEATURES, Similarity
from scoreloom.llm.steps import MEBIBYTE

# Two rows on the same ``side`` of a tile are compared in another tile, if at all.
NO_SIDE, LOW_SIDE, HIGH_SIDE = 0, 1, 2
# Columns passed through unchanged from profile tiles to text tiles.
PASSTHROUGH_COLUMNS = [
    "group",
    "node",
    "component",
    "digest",
    "bytes",
    "size",
    "places",
    "pivots",
]

_BLOCK_BYTES = MEBIBYTE
_BITS_PER_FEATURE = 12
_SCALES_PER_DOUBLING = 6


def build_bitmaps(features: Sequence[np.ndarray], num_bits: int) -> np.ndarray:
    """Build one row of 64-bit words per feature set. ``num_bits`` must be a power of two."""
    bitmaps = np.zeros((len(features), num_bits // 8), np.uint8)
    for bitmap, values in zip(bitmaps, features):
        if len(values):
            flip_counts = np.zeros(num_bits, np.uint8)
            np.add.at(flip_counts, values.view(np.int64) & num_bits - 1, np.uint8(1))
            bitmap[:] = np.packbits(flip_counts & 1)
    return bitmaps.view(np.uint64)


@dataclass(frozen=True)
class TileSearch:
    """Two-phase similarity search within a tile: filter on profiles, then verify on texts.

    Attributes:
        close_bands: A node has already been verified against any pivot that it has in at least
            this many bands.
    """

    similarity: Similarity
    close_bands: int

    def screen(self, batch: pa.RecordBatch) -> pa.Table:
        """Split tiles into one subtile per block pair, keeping rows with a candidate match there.

        The ``crowd`` column is the row count of the subtile.
        """
        block = _blocks(batch)
        has_candidate = np.zeros((len(batch), block.max() + 1), bool)
        bitmaps = (
            to_byte_buffers(batch["bitmap"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        labels = batch["component"].to_numpy()

        def needs_check(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_scheduled = (
                has_candidate[left, block[right]] & has_candidate[right, block[left]]
            )
            return (labels[left] != labels[right]) & ~is_scheduled

        for left, right in self._pairs(batch, bitmaps, needs_check):
            has_candidate[left, block[right]] = has_candidate[right, block[left]] = True
        row, other_block = np.nonzero(has_candidate)
        row_block = block[row]
        tile = chain(
            chain(batch["tile"].to_numpy()[row], np.minimum(row_block, other_block)),
            row_block + other_block,
        )
        side = np.select(
            [row_block < other_block, row_block > other_block],
            [LOW_SIDE, HIGH_SIDE],
            NO_SIDE,
        ).astype(np.int32)
        passthrough_cols = {name: batch[name].take(row) for name in PASSTHROUGH_COLUMNS}
        scale = self._scales(tile, passthrough_cols["size"].to_numpy())
        _, tile_index, tile_sizes = np.unique(
            tile, return_inverse=True, return_counts=True
        )
        tile_cols = {
            "tile": tile.view(np.int64),
            "side": side,
            "scale": scale,
            "crowd": tile_sizes[tile_index],
        }
        return pa.table(passthrough_cols | tile_cols)

    def links(self, batch: pa.RecordBatch) -> pa.Table:
        """Verify candidate pairs on ``text`` and return one edge per merge of two components."""
        similarity = self.similarity
        labels = batch["component"].to_numpy().copy()
        edges = []
        symbols = similarity.symbols(batch["text"]).split()
        get_features = cache(lambda row: similarity.features(symbols[row]))
        tile_sizes = np.diff(run_offsets(batch["tile"].to_numpy()))
        in_large_tile = np.repeat(tile_sizes > similarity.few_texts, tile_sizes)
        bitmap_features = [
            get_features(row) if use_bitmap else NO_FEATURES
            for row, use_bitmap in enumerate(in_large_tile)
        ]
        num_bits = (
            _BITS_PER_FEATURE
            * sum(map(len, bitmap_features))
            // max(int(in_large_tile.sum()), 1)
        )
        bitmaps = build_bitmaps(bitmap_features, max(64, 2 ** num_bits.bit_length()))
        for pairs in self._pairs(
            batch, bitmaps, lambda left, right: labels[left] != labels[right]
        ):
            for left, right in np.column_stack(pairs).tolist():
                if (
                    labels[left] != labels[right]
                    and not similarity.is_plainly_far(symbols[left], symbols[right])
                    and similarity.shares_enough(
                        get_features(left), get_features(right)
                    )
                    and similarity.confirms(symbols[left], symbols[right])
                ):
                    edges.append((labels[left], labels[right]))
                    labels[labels == labels[right]] = labels[left]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    def _scales(self, tile: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Assign approximate log-size buckets. Rows of a tile that may match share a bucket."""
        order = np.argsort(tile, kind="stable")
        tile = tile[order]
        size = size[order]
        is_boundary = np.ones(len(order) + 1, bool)
        is_gap = size[:-1] < self.similarity.least_size(size[1:])
        is_boundary[1:-1] = (tile[:-1] != tile[1:]) | is_gap
        runs = Ragged(order, np.flatnonzero(is_boundary))
        median_sizes = size[runs.offsets[:-1] + runs.lengths // 2]
        return (_SCALES_PER_DOUBLING * np.log2(median_sizes + 1)).astype(np.int32)[
            runs.inverse()
        ]

    def _pairs(
        self, batch: pa.RecordBatch, bitmaps: np.ndarray, needs_check: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of unresolved candidate pairs assigned to each tile, closest sizes first."""
        columns = ("tile", "size", "side", "group", "node")
        tile, size, side, group, node = (batch[name].to_numpy() for name in columns)
        min_size = self.similarity.least_size(size)
        pivots = _pivots_by_band(batch)
        has_bitmap = bitmaps.any(axis=1)

        def passes_side_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return side[left] & side[right] == 0

        def passes_bitmap_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            hamming_distance *= has_bitmap[left] & has_bitmap[right]
            max_overlap = (size[left] + size[right] - hamming_distance) // 2
            return max_overlap >= self.similarity.least_shared(size[left], size[right])

        def passes_pivot_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_pivots = pivots[left]
            right_pivots = pivots[right]
            first_band = (left_pivots == right_pivots).argmax(axis=1)
            is_assigned_group = (pivots[left, first_band] == group[left]) & (
                pivots[right, first_band] == group[left]
            )
            pivot_counts = (left_pivots == node[right, None]).sum(axis=1), (
                right_pivots == node[left, None]
            ).sum(axis=1)
            return is_assigned_group & (np.maximum(*pivot_counts) < self.close_bands)

        active = np.arange(len(batch))
        for offset in count(1):
            active = active[: np.searchsorted(active, len(batch) - offset)]
            active = active[
                (tile[active] == tile[active + offset])
                & (size[active] >= min_size[active + offset])
            ]
            if not len(active):
                return
            candidates = active
            for predicate in (
                passes_side_filter,
                needs_check,
                passes_bitmap_filter,
                passes_pivot_filter,
            ):
                if len(candidates):
                    candidates = candidates[predicate(candidates, candidates + offset)]
            if len(candidates):
                yield candidates, candidates + offset


def _pivots_by_band(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's pivot per band, or a row-specific negative sentinel for singletons."""
    bands = batch["places"].flatten().to_numpy()
    row_indices = np.arange(len(batch))
    pivots = np.repeat(~row_indices[:, None], bands.max() + 1, axis=1)
    parent_indices = np.repeat(row_indices, batch["places"].value_lengths().to_numpy())
    pivots[parent_indices, bands] = batch["pivots"].flatten().to_numpy()
    return pivots


def _blocks(batch: pa.RecordBatch) -> np.ndarray:
    """Assign each row a block in its tile: a bounded run of same-side texts of similar size."""
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    fill_ratios = np.clip(
        batch["bytes"].to_numpy() / _BLOCK_BYTES, 1 / batch["per_block"].to_numpy(), 1
    )
    tiles = Ragged(tile, run_offsets(tile))
    tile_start = tiles.offsets[tiles.owners()]
    order = np.lexsort((side, tile_start))
    fill_offsets = np.cumsum(fill_ratios[order]) - fill_ratios[order]
    blocks = np.empty(len(batch), np.int64)
    blocks[order] = (fill_offsets - fill_offsets[tile_start]).astype(np.int64) + side[
        order
    ]
    return blocks
