"""Similarity measures for clustering texts: LSH candidate generation and exact verification."""

import math
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.alignment import is_within_edit_distance
from scoreloom.llm.arrays import (
    Ragged,
    chain,
    count_prior_occurrences,
    sliding_reduce,
    split_words,
)
from scoreloom.llm.steps import MEBIBYTE

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
EPSILON = 1e-9
NO_FEATURES = np.empty(0, np.uint64)
# Bitmaps of unrelated texts differ in about half of their bits and rarely reach this fraction.
_MAX_DIFFERING_BIT_FRACTION = 0.55


class Similarity(ABC):
    """Base similarity: texts match if they share a band and enough features and pass `confirms`."""

    # Bytes of text that a task sketches per batch.
    batch_bytes = MEBIBYTE
    # Up to this many texts, pairwise `is_plainly_far` checks are cheaper than extracting features.
    few_texts = 0

    def symbols(self, texts: pa.Array) -> Ragged:
        """Tokenize texts into the sequences to compare. Defaults to lowercased words."""
        return split_words(pc.utf8_lower(texts))

    @abstractmethod
    def bands(self, symbols: Ragged) -> np.ndarray:
        """Return a row of 64-bit band keys per text. Similar texts very likely share a band."""

    @abstractmethod
    def features(self, symbols: np.ndarray) -> np.ndarray:
        """Return the set of 64-bit features for one text."""

    @abstractmethod
    def least_shared(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum feature overlap of similar texts with the given feature counts."""

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum feature count of a match. Must be non-decreasing in ``size``."""
        return np.zeros_like(size)

    def profile(self, symbols: np.ndarray, n_bits: int) -> tuple[int, np.ndarray]:
        """Return the feature count, plus the features if an ``n_bits`` bitmap can prune pairs."""
        features = self.features(symbols)
        return len(features), features

    def is_plainly_far(self, symbols: np.ndarray, other_symbols: np.ndarray) -> bool:
        """Return whether a cheap prefilter, needing no features, proves the texts dissimilar."""
        return False

    def shares_enough(self, features: np.ndarray, other_features: np.ndarray) -> bool:
        overlap = len(np.intersect1d(features, other_features, assume_unique=True))
        return bool(overlap >= self.least_shared(len(features), len(other_features)))

    def confirms(self, symbols: np.ndarray, other_symbols: np.ndarray) -> bool:
        """Run the final check on a pair that passed the feature overlap filter."""
        return True

    def verifies(self, symbols: np.ndarray, other_symbols: np.ndarray) -> bool:
        """Run the full exact verification for one pair."""
        meets_overlap = self.shares_enough(
            self.features(symbols), self.features(other_symbols)
        )
        return bool(meets_overlap and self.confirms(symbols, other_symbols))


class EditSimilarity(Similarity):
    """Normalized edit similarity: ``1 - distance / max_length`` must be at least ``threshold``.

    One edit changes at most ``gram`` n-grams of length ``gram``, so pairs that share too few
    n-grams (counting duplicates) are filtered out before alignment.
    """

    threshold: float
    gram = 1

    def features(self, symbols: np.ndarray) -> np.ndarray:
        ngrams = sliding_reduce(
            np.concatenate([symbols, np.zeros(self.gram - 1, symbols.dtype)]), self.gram
        )
        return chain(ngrams, count_prior_occurrences(ngrams))

    def least_shared(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        max_size = np.maximum(size, other_size)
        return max_size - self.gram * self._budget(max_size)

    def least_size(self, size: np.ndarray) -> np.ndarray:
        return size - self._budget(size)

    def profile(self, symbols: np.ndarray, n_bits: int) -> tuple[int, np.ndarray]:
        """Omit the features if similar texts could differ in more bits than unrelated texts do."""
        if (2 * self.gram - 1) * self._budget(
            len(symbols)
        ) > _MAX_DIFFERING_BIT_FRACTION * n_bits:
            return len(symbols), NO_FEATURES
        return super().profile(symbols, n_bits)

    def confirms(self, symbols: np.ndarray, other_symbols: np.ndarray) -> bool:
        max_edits = self._budget(max(len(symbols), len(other_symbols)))
        return is_within_edit_distance(symbols, other_symbols, int(max_edits))

    def window_overlap(self, width: int) -> float:
        """Estimate the n-gram Jaccard similarity at the threshold, assuming random edits."""
        unchanged_fraction = self.threshold**width
        return unchanged_fraction / (2 - unchanged_fraction)

    def _budget(self, length: np.ndarray) -> np.ndarray:
        return np.floor((1 - self.threshold) * length + EPSILON)


def bands_for_recall(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach ``recall`` at ``similarity``."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("the similarity must lie in (0, 1] and the recall in (0, 1)")
    if similarity == 1:
        return 1
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band)))
