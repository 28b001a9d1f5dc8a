"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer, a window of k words, is labelled with its number of prior occurrences in the text. A
band selects the few labelled k-mers with the smallest hashes and lists them in text order. Like
edit distance, and unlike plain MinHash, this distinguishes texts that contain the same k-mers in a
different order or frequency. Candidates are verified by banded alignment of their words.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from scoreloom.llm.arrays import Ragged, chain, splitmix64, count_prior_occurrences
from scoreloom.llm.clustering import cluster_by_similarity
from scoreloom.llm.columns import text_digest, document_rank, text_or_empty
from scoreloom.llm.similarity import EditSimilarity, bands_for_recall
from scoreloom.llm.steps import hint_shuffle_hash

_POSITION_MASK = np.uint64(2**32 - 1)
_TAKEN_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class OrderMinHash(EditSimilarity):
    """Edit similarity over lowercase words.

    Attributes:
        threshold: Minimum edit similarity for two texts to match.
        kmer_words: Words per k-mer, and so the number of k-mers one edit changes. Must be less than
            the edit spacing at the threshold, or evenly spaced edits would leave no shared k-mer.
        picks: Number of k-mers per band. At least two are needed to capture order.
        recall: Probability that two texts at the threshold become candidates, assuming randomly
            placed edits. Together with their k-mer overlap, it determines the number of bands.
    """

    threshold: float = 0.8
    kmer_words: int = 3
    picks: int = 2
    recall: float = 0.99999

    def bands(self, symbols: Ragged) -> np.ndarray:
        kmers = symbols.ring_shingles(self.kmer_words)
        labelled = chain(
            kmers.values, count_prior_occurrences(chain(kmers.values, kmers.owners()))
        )
        overlap = self.window_overlap(self.kmer_words)
        multipliers = (
            splitmix64(np.arange(bands_for_recall(overlap, self.picks, self.recall)))
            | 1
        )
        return np.column_stack(
            [self._band(kmers, labelled * multiplier) for multiplier in multipliers]
        )

    def _band(self, kmers: Ragged, hashes: np.ndarray) -> np.ndarray:
        # Pack the position into the low bits so that the minimum also gives the argmin.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        starts, positions = kmers.offsets[:-1], []
        for _ in range(self.picks):
            min_hashes = np.minimum.reduceat(packed, starts)
            position = (min_hashes & _POSITION_MASK).astype(np.int64)
            positions.append(np.where(min_hashes == _TAKEN_SENTINEL, starts, position))
            packed[positions[-1]] = _TAKEN_SENTINEL
        band = np.zeros(len(starts), np.uint64)
        for kmer_indices in np.sort(positions, axis=0):
            band = chain(band, kmers.values[kmer_indices])
        return band


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each row to a cluster, a connected component of the near-duplicate graph.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` (its row
    count) and ``is_duplicate``, which is true unless the row has that smallest id.

    Texts without words, including nulls, form one cluster. Texts too short to allow an edit match
    only texts with the same words. Texts are never truncated, and the similarity threshold is
    inclusive. Rows with null or duplicate ids each get a result; a cluster with only null ids has
    a null ``class_id``. Other columns are ignored, and empty input yields empty output.
    """
    clusters = cluster_by_similarity(
        docs.select("doc_id", text_or_empty().alias("text")), method
    )
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The earliest row by id is kept. Ties are broken by text hash, and if both id and hash are
    equal, an arbitrary row is kept.
    """
    keys = ["rank", "digest"]
    clusters = cluster_by_similarity(
        docs.select("doc_id", text_or_empty().alias("text")), method
    )
    min_key = F.min(struct(document_rank().alias("rank"), "digest")).alias("first")
    canonical_keys = hint_shuffle_hash(
        clusters.groupBy("component").agg(min_key).select("first.*")
    )
    keyed = docs.select(
        document_rank(), text_digest(text_or_empty()), struct("*")
    ).toDF(*keys, "row")
    return (
        keyed.dropDuplicates(keys)
        .join(canonical_keys, keys, "left_semi")
        .select("row.*")
    )
