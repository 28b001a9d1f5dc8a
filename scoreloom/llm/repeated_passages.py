"""Find word sequences, at any position, that also appear in an earlier document.

Shuffling a hash of every window would move several times the corpus size. Instead, winnowing first
reduces each window to its *anchor*, the minimum hash of the shorter n-grams inside it. Adjacent
windows usually share an anchor and identical windows always do (Schleimer, Wilkerson and Aiken,
2003). Only windows whose anchor is repeated in the corpus are compared, with no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import (
    Ragged,
    HashedWords,
    splitmix64,
    run_offsets,
    sliding_reduce,
    split_words,
)
from scoreloom.llm.chunks import (
    REQUESTS_SCHEMA,
    Chunk,
    resolve_requests,
    map_chunks,
    cogroup_chunks,
)
from scoreloom.llm.columns import MAX_RANK
from scoreloom.llm.steps import materialize_step
from scoreloom.storage.scratch import MaterializedTable


def tokenize_chunk(chunk: Chunk) -> HashedWords:
    """Split a chunk into words, lowercasing only ASCII to preserve byte offsets."""
    return split_words(pc.ascii_lower(chunk.docs["text"]))


@dataclass(frozen=True)
class RepeatedPassages:
    """Detector for duplicate passages of at least ``min_words`` words."""

    min_words: int

    def parts(self, chunks: MaterializedTable) -> list[DataFrame]:
        """Compute the cross-chunk anchor counts and earliest ranks required by `copied_words`."""
        key_ranges = chunks.rows

        def count_anchors(chunk: Chunk) -> pa.Table:
            _, anchors, _ = self._anchored_windows(tokenize_chunk(chunk))
            return chunk.ask(key_ranges, *np.unique(anchors, return_counts=True))

        def request_min_ranks(chunk: Chunk) -> pa.Table:
            _, hashes, ranks = self._candidates(chunk, tokenize_chunk(chunk))
            keys, key_indices = np.unique(hashes, return_inverse=True)
            min_ranks = np.full(len(keys), MAX_RANK)
            np.minimum.at(min_ranks, key_indices, ranks)
            return chunk.ask(key_ranges, keys, min_ranks)

        counts = materialize_step(
            resolve_requests(
                map_chunks(chunks.frame, count_anchors, REQUESTS_SCHEMA), "anchors"
            )
        ).frame
        rank_requests = cogroup_chunks(
            [chunks.frame, counts], request_min_ranks, REQUESTS_SCHEMA
        )
        return [
            counts,
            materialize_step(
                resolve_requests(rank_requests, "earliest", merge=np.minimum)
            ).frame,
        ]

    def copied_words(self, chunk: Chunk, words: HashedWords) -> np.ndarray:
        """Return a boolean mask of the words in passages that appear in an earlier document."""
        starts, hashes, ranks = self._candidates(chunk, words)
        (min_ranks,) = chunk.numbers("earliest", 1)
        starts = starts[min_ranks[np.unique(hashes, return_inverse=True)[1]] < ranks]
        coverage_deltas = np.zeros(len(words.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.min_words] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _anchored_windows(
        self, words: HashedWords
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Group consecutive windows into runs with the same document and anchor.

        Returns the window starts, anchor and document index of each run.
        """
        ngram_size = max(1, 2 * self.min_words // 3)
        windows = words.window_starts(self.min_words)
        min_hashes = sliding_reduce(
            sliding_reduce(words.values, ngram_size),
            self.min_words - ngram_size + 1,
            np.minimum,
        )
        anchors = min_hashes[windows.values]
        run_bounds = np.union1d(run_offsets(anchors), windows.offsets)
        doc_indices = (
            np.searchsorted(windows.offsets, run_bounds[:-1], side="right") - 1
        )
        return (
            Ragged(windows.values, run_bounds),
            splitmix64(anchors[run_bounds[:-1]]),
            doc_indices,
        )

    def _candidates(
        self, chunk: Chunk, words: HashedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, hash and document rank of each window whose anchor is repeated."""
        runs, anchors, doc_indices = self._anchored_windows(words)
        (counts,) = chunk.numbers("anchors", 1)
        is_repeated = counts[np.unique(anchors, return_inverse=True)[1]] > 1
        starts = runs.values[np.repeat(is_repeated, runs.lengths)]
        ranks = chunk.docs["doc_id"].fill_null(MAX_RANK).to_numpy()[doc_indices]
        hashes = sliding_reduce(words.values, self.min_words)[starts]
        return starts, hashes, np.repeat(ranks, runs.lengths * is_repeated)
