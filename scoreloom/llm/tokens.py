"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.llm.arrays import (
    Ragged,
    HashedWords,
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_bytes,
)

MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 1000
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_PROBE_TEXT = (
    "One two,\tThree!#\n\nfour.Five  6's; zzqxj%& a$ b* c: d? \N{DEGREE SIGN}."
)


class Encoder:
    """Caching tokenizer wrapper that returns the same ids, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits on punctuation, texts can be encoded
    word by word. Each distinct word is then tokenized once and cached, up to ``max_words``
    entries, which is much faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._max_words = max_words
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_word = np.array_equal(
            self._by_word(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text in a non-empty array."""
        return self._by_word(texts) if self._goes_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return Ragged(
            np.concatenate(ids),
            lengths_to_offsets([len(token_ids) for token_ids in ids]),
        )

    def _by_word(self, texts: pa.Array) -> Ragged:
        words = _split_normalized_words(texts)
        hashes, inverse = np.unique(words.values, return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        self._learn(words, hashes, word_indices)
        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][inverse]
        counts = self._counts[cache_indices][inverse]
        return Ragged(
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)

    def _learn(
        self, words: HashedWords, hashes: np.ndarray, word_indices: np.ndarray
    ) -> None:
        """Tokenize and cache new words. ``word_indices`` locates one occurrence of each hash."""
        if len(self._hashes) > self._max_words:
            self._forget()
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_new = cache_indices == np.searchsorted(self._hashes, hashes, side="right")
        starts = words.starts[word_indices[is_new]]
        ends = words.ends[word_indices[is_new]]
        new_words = to_binary_array(
            words.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        new_words = new_words.cast(pa.string())
        # Words of only a-z can skip normalization and pre-tokenization, which take half the time.
        is_plain = pc.match_substring_regex(new_words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )

        ids, (token_starts, counts) = [self._ids], np.empty(
            (2, len(new_words)), np.int32
        )
        for tokenizer, mask in (
            (self._bare_model, is_plain),
            (self._tokenizer, ~is_plain),
        ):
            indices = np.flatnonzero(mask)
            for chunk in np.array_split(indices, len(indices) // _WORDS_PER_CALL + 1):
                texts = new_words.take(chunk).to_numpy(zero_copy_only=False).tolist()
                encoding = tokenizer.encode(
                    texts, is_pretokenized=True, add_special_tokens=False
                )
                counts[chunk] = np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(chunk)
                )
                token_starts[chunk] = (
                    sum(map(len, ids)) + lengths_to_offsets(counts[chunk])[:-1]
                )
                ids.append(np.array(encoding.ids, np.uint32))
        self._hashes = np.insert(self._hashes, cache_indices[is_new], hashes[is_new])
        self._starts = np.insert(self._starts, cache_indices[is_new], token_starts)
        self._counts = np.insert(self._counts, cache_indices[is_new], counts)
        self._ids = np.concatenate(ids)


def _split_normalized_words(texts: pa.Array) -> HashedWords:
    """Split into words, lowercasing initials and separating punctuation to reduce cardinality."""
    data, offsets = to_byte_buffers(texts)
    punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    follows_letter = (data[punct_indices - 1] | 32) - ord("a") < 26
    # Preserve capitals inside a word, which may distinguish it from a special token, and before
    # an accent, which may combine with them.
    upper_indices = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    data = data.copy()
    data[
        upper_indices[(data[upper_indices - 1] <= 32) & (data[upper_indices + 1] < 128)]
    ] |= 32
    return split_bytes(data, offsets, punct_indices[follows_letter])


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """Return a cached encoder that is reused across tasks on the same Python worker."""
    return Encoder(path)
