"""Remove long passages that appear in an earlier document, using MinHash LSH on paragraphs.

Each line is treated as a paragraph. Its word shingles are MinHashed, candidate pairs that collide
in a band are verified by exact Jaccard similarity, and matches are grouped into connected
components. Each component is kept in its earliest document and removed from all others.

Paragraph similarity misses passages embedded in a longer line or spread over short lines.
`repeated_passages` finds those by exact word matching, and they are removed in the same pass.
"""

from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, posexplode, shiftleft, split, unhex

from scoreloom.llm.arrays import (
    Ragged,
    HashedWords,
    to_byte_buffers,
    chain,
    splitmix64,
    sliding_reduce,
)
from scoreloom.llm.chunks import CHUNK_BYTES, Chunk, materialize_chunks, cogroup_chunks
from scoreloom.llm.clustering import cluster_by_similarity
from scoreloom.llm.columns import text_or_empty
from scoreloom.llm.repeated_passages import RepeatedPassages, tokenize_chunk
from scoreloom.llm.similarity import EPSILON, Similarity, bands_for_recall
from scoreloom.llm.steps import materialize_step

_WHITESPACE = " \t\n\v\f\r"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = """doc_id long, text string, n_removed_words long, n_removed_paragraphs long,
    removed_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class ParagraphMinHash(Similarity):
    """Jaccard similarity over shingles of lowercased words.

    Attributes:
        recall: Target collision probability for a pair at the threshold; higher for closer pairs.
        max_hashes: Maximum number of MinHash values to compute per paragraph.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 100

    def layout(self) -> tuple[int, int]:
        """Return (bands, rows) for the target recall, maximizing rows to reduce false positives."""
        layouts = (
            (bands_for_recall(self.threshold, rows, self.recall), rows)
            for rows in count(1)
        )
        feasible = list(
            takewhile(lambda shape: shape[0] * shape[1] <= self.max_hashes, layouts)
        )
        if not feasible:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
            )
        return feasible[-1]

    def bands(self, symbols: Ragged) -> np.ndarray:
        shingles, (n_bands, rows) = symbols.shingles(self.shingle_words), self.layout()
        hashes = (shingles.values >> 32).astype(np.uint32)
        bands = np.zeros((n_bands, len(symbols.lengths)), np.uint64)
        for i, multiplier in enumerate(
            splitmix64(np.arange(n_bands * rows)).astype(np.uint32) | 1
        ):
            min_hashes = np.minimum.reduceat(hashes * multiplier, shingles.offsets[:-1])
            bands[i // rows] = chain(bands[i // rows], min_hashes)
        return bands.T

    def features(self, symbols: np.ndarray) -> np.ndarray:
        shingles = np.sort(
            sliding_reduce(symbols, min(self.shingle_words, len(symbols)))
        )
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def least_shared(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * self.threshold / (1 + self.threshold) - EPSILON

    def least_size(self, size: np.ndarray) -> np.ndarray:
        return np.floor(size * self.threshold)


def deduplicate_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    similarity: ParagraphMinHash = ParagraphMinHash(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that appear in an earlier document.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_removed_words``,
    ``n_removed_paragraphs`` (whole paragraphs removed as near duplicates) and ``removed_spans``
    (code point offsets into the original text). Around a removed span, the whitespace on the side
    with more newlines is kept.

    Null text becomes an empty string, and long texts are never truncated. The similarity threshold
    is inclusive. Null ids sort last. Rows with the same id count as one document, so none precedes
    another, and duplicates within a document are kept. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    chunks = materialize_chunks(texts, chunk_bytes)
    passages = RepeatedPassages(min_words)
    parts = [
        *passages.parts(chunks),
        _find_duplicate_paragraphs(chunks.frame, min_words, similarity),
    ]
    return cogroup_chunks(
        [chunks.frame, *parts],
        lambda chunk: _clean_chunk(chunk, passages),
        _RESULT_SCHEMA,
    )


def _find_duplicate_paragraphs(
    chunks: DataFrame, min_words: int, similarity: ParagraphMinHash
) -> DataFrame:
    """Build the ``paragraphs`` part: each duplicate's (row, line) as big-endian 32-bit integers."""
    paragraphs = (
        chunks.select("chunk", posexplode("docs").alias("row", "doc"))
        .select("chunk", "row", "doc.doc_id", posexplode(split("doc.text", "\n")))
        .toDF("chunk", "row", "doc_id", "line", "text")
        .filter(col("text").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S"))
    )
    clusters = cluster_by_similarity(paragraphs, similarity)
    duplicates = clusters.filter(~col("doc_id").eqNullSafe(col("class_id")))
    position = shiftleft(col("row").cast("long"), 32) + col("line")
    data = unhex(lpad(F.hex(position), 16, "0"))
    part = duplicates.select("chunk", lit("paragraphs"), position, data)
    return materialize_step(part.toDF("chunk", "part", "position", "data")).frame


def _clean_chunk(chunk: Chunk, passages: RepeatedPassages) -> pa.Table:
    words = tokenize_chunk(chunk)
    n_docs = len(chunk.docs)
    doc_offsets = to_byte_buffers(chunk.docs["text"])[1]
    word_rows = words.owners()
    rows, lines = (
        np.frombuffer(chunk.parts.get("paragraphs", b""), ">i4").reshape(-1, 2).T
    )
    is_removed = passages.copied_words(chunk, words) | _words_in_lines_mask(
        words, doc_offsets, rows, lines
    )

    extends_span = np.zeros(len(is_removed) + 1, bool)
    extends_span[1:-1] = is_removed[1:] & is_removed[:-1]
    extends_span[words.offsets] = False
    first = np.flatnonzero(is_removed & ~extends_span[:-1])
    last = np.flatnonzero(is_removed & ~extends_span[1:])
    # Convert byte offsets to code point offsets by excluding UTF-8 continuation bytes.
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    doc_start, start, end = (
        byte_offsets - np.searchsorted(continuations, byte_offsets)
        for byte_offsets in (
            doc_offsets[word_rows[first]],
            words.starts[first],
            words.ends[last],
        )
    )
    spans = [[] for _ in range(n_docs)]
    for row, *span in zip(
        word_rows[first], (start - doc_start).tolist(), (end - doc_start).tolist()
    ):
        spans[row].append(tuple(span))
    return pa.table(
        {
            "doc_id": chunk.docs["doc_id"],
            "text": list(map(_remove_spans, chunk.docs["text"].to_pylist(), spans)),
            "n_removed_words": np.bincount(word_rows[is_removed], minlength=n_docs),
            "n_removed_paragraphs": np.bincount(rows, minlength=n_docs),
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _words_in_lines_mask(
    words: HashedWords, doc_offsets: np.ndarray, rows: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words in the given (row, line) pairs."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    word_lines = np.searchsorted(newlines, words.starts) + words.owners()
    return np.isin(
        word_lines, np.searchsorted(newlines, doc_offsets[rows]) + rows + lines
    )


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    output, separator = [], ""
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        segment = text[start:end]
        content = segment.strip(_WHITESPACE)
        leading, _, trailing = (
            segment.partition(content) if content else (segment, "", "")
        )
        separator = max(
            separator or leading, leading, key=lambda space: space.count("\n")
        )
        if content:
            output += [
                separator if output or start == 0 else "",
                content,
                trailing if end == len(text) else "",
            ]
            separator = trailing
    return "".join(output)
