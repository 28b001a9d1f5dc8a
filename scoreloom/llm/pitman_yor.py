"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each table adds a customer to a shared root restaurant, whose base
distribution is uniform over the vocabulary plus one unknown token. A *dish* is therefore a bigram,
or a unigram at the root.

Counts are never pruned, collected or broadcast. The corpus stays in `chunks`; bigram counts are
aggregated once, and each bigram is assigned to one owner chunk. A Gibbs sweep resamples the table
counts of owned bigrams, sums them by word, and resamples the root. Token probabilities are averaged
over the final sweeps. All draws are keyed by the words, so scores are independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, try_element_at

from scoreloom.llm.arrays import (
    cache_block_slices,
    chain,
    group_hashes,
    splitmix64,
    lengths_to_offsets,
    split_words,
)
from scoreloom.llm.chunks import (
    CHUNK_BYTES,
    CORPUS_CHUNK_ID,
    REQUESTS_SCHEMA,
    Chunk,
    resolve_requests,
    map_chunks,
    propagate_responses,
    aggregate_requests,
    materialize_chunks,
    cogroup_chunks,
)
from scoreloom.llm.columns import text_or_empty
from scoreloom.llm.seating import RestaurantParams
from scoreloom.llm.steps import rebatch_by_size, materialize_step
from scoreloom.llm.varints import pack
from scoreloom.storage.scratch import MaterializedTable

# End-of-text token, also used as the context of a text's first token.
_END_TOKEN = np.uint64(0)
# Positions, in a sweep's result, of the columns that are summed over the vocabulary.
_SUMS = {"root_tables": -1, "root_customers": -2, "tokens": -4}
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both model levels, and the number of burn-in and sampling sweeps."""

    context: RestaurantParams = RestaurantParams(discount=0.8)
    root: RestaurantParams = RestaurantParams(discount=0.7)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "at least one sample is needed, after any number of discarded sweeps"
            )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Each text is tokenized into ASCII-lowercased words followed by an end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, the log10 probability ``score``, its ``perplexity``, and ``base_score``, a
    unigram baseline with add-0.5 smoothing.

    Null or empty text yields only the end token, and long texts are never truncated. A null
    ``held_out`` is treated as false. Rows with null or duplicate ids are each used for training and
    scoring. Without training data, every token is out of vocabulary and scores are 0. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty(), coalesce(held_out, lit(False))
    )
    chunks = materialize_chunks(
        texts.toDF("doc_id", "text", "held_out"), chunk_bytes, _encode
    )
    key_ranges = chunks.rows
    requests = map_chunks(
        chunks.frame,
        lambda chunk: _ContextWordPairs(chunk).ask_counts(key_ranges),
        REQUESTS_SCHEMA,
    )
    inputs = [
        chunks.frame,
        materialize_step(resolve_requests(requests, "pairs", elect=True)).frame,
    ]
    owned_bigrams = materialize_step(
        cogroup_chunks(
            inputs,
            lambda chunk: _ContextWordPairs(chunk).own(key_ranges),
            REQUESTS_SCHEMA,
        )
    )
    seating, sweeps = _sample_seatings(owned_bigrams.frame, model, key_ranges)
    owned_bigrams.discard()
    scores = cogroup_chunks(
        [*inputs, seating],
        lambda chunk: _ContextWordPairs(chunk).scores(sweeps),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _sample_seatings(
    owned_bigrams: DataFrame, model: PitmanYor, key_ranges: int
) -> tuple[DataFrame, list["_Sweep"]]:
    """Run the Gibbs sampler and return the ``seating`` part and the retained sweeps.

    The retained sweeps are the samples, preceded by the sweep the first sample was drawn from. The
    part holds each word's count followed by its `_SeatingCounts` after each retained sweep. While
    sampling, a chunk requests only the few words whose bigrams it has to resample.
    """
    word_requests = owned_bigrams.filter(isnotnull("keys"))
    bigrams = owned_bigrams.filter(isnull("keys"))
    vocabulary = materialize_step(aggregate_requests(word_requests, key_ranges))
    metrics = {
        name: F.sum(try_element_at("totals", lit(i))) for name, i in _SUMS.items()
    }
    sweeps, results = [_Sweep(model)], []
    for sweep_index in range(1 + model.burn_in + model.samples):
        last_sweep = sweeps[-1]
        responses = [
            r.frame.filter(col("chunk") != CORPUS_CHUNK_ID) for r in results[-1:]
        ]
        table_counts = cogroup_chunks(
            [bigrams, *responses],
            partial(last_sweep.reseat, key_ranges),
            REQUESTS_SCHEMA,
        )
        seating_counts = resolve_requests(
            table_counts.union(vocabulary.frame),
            _part(sweep_index),
            finish=last_sweep.reseat_root,
        )
        results.append(materialize_step(seating_counts, **metrics))
        sweeps.append(last_sweep.followed_by(results[-1]))

    retained = reduce(
        DataFrame.union, (result.frame for result in results[model.burn_in :])
    )
    seating = materialize_step(propagate_responses(word_requests, retained, "seating"))
    for table in (vocabulary, *results):
        table.discard()
    return seating.frame, sweeps[-1 - model.samples :]


def _part(sweep_index: int) -> str:
    return f"sweep{sweep_index:06d}"


class _SeatingCounts(NamedTuple):
    """Per-word counts of context-level tables, root customers and root tables."""

    own_tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray


@dataclass(frozen=True)
class _Sweep:
    """Vocabulary-wide totals after a Gibbs sweep, with methods to sample the next sweep.

    Sweep 0 initializes the sampler with one table per dish. Its result, like that of the last
    burn-in sweep, includes each word's count before its `_SeatingCounts`.
    """

    model: PitmanYor
    number: int = -1
    tokens: int = 0
    vocabulary: int = 0
    root_customers: int = 0
    root_tables: int = 0

    def followed_by(self, result: MaterializedTable) -> "_Sweep":
        tables, customers, tokens = (result.metrics[name] or 0 for name in _SUMS)
        corpus_stats = (
            (self.tokens, self.vocabulary) if self.number >= 0 else (tokens, tables)
        )
        return _Sweep(self.model, self.number + 1, *corpus_stats, customers, tables)

    def root_probability(self, seating: _SeatingCounts) -> np.ndarray:
        totals = (self.root_customers, self.root_tables)
        base_prob = 1 / (self.vocabulary + 1)
        return self.model.root.predict(
            seating.root_customers, seating.root_tables, *totals, base_prob
        )

    def next_tables(
        self, seating: _SeatingCounts, words, context_ids, word_ids, customers
    ) -> np.ndarray:
        """Sample the next sweep's bigram table counts. Both id arrays index into ``words``."""
        scale = self.model.context.draw_appetite(
            seating.own_tables, words, self._seed(0)
        )
        weight = scale.take(context_ids) * self.root_probability(seating).take(word_ids)
        keys = chain(words.take(context_ids), words.take(word_ids))
        return self.model.context.draw_tables(customers, weight, keys, self._seed(1))

    def reseat(self, key_ranges: int, chunk: Chunk) -> pa.Table:
        """Resample the chunk's bigrams and sum their extra tables (beyond the first) by word."""
        words = chunk.parts["dish_words"].view(np.uint64)
        extra_tables = np.zeros((3, len(words)), np.int64)
        if self.number >= 0:
            context_ids, word_ids, customers = chunk.numbers("dishes", 3)
            responses = chunk.numbers(
                _part(self.number), 3 + self._has_counts(self.number)
            )
            tables = self.next_tables(
                _SeatingCounts(*responses[-3:]), words, context_ids, word_ids, customers
            )
            np.add.at(extra_tables[0], context_ids, tables - 1)
            np.add.at(extra_tables[1], word_ids, tables - 1)
        return chunk.ask(key_ranges, words, *extra_tables)

    def reseat_root(
        self, words: np.ndarray, sums: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Resample root table counts and return the next sweep's result columns for ``words``."""
        (context_tables, customers, counts), root = sums, self.model.root
        tables = np.minimum(customers, 1)
        if self.number >= 0:
            scale = root.draw_appetite(
                np.array([self.root_tables]), np.zeros(1), self._seed(2)
            )
            weight = np.broadcast_to(scale / (self.vocabulary + 1), len(words))
            tables = root.draw_tables(customers, weight, words, self._seed(3))
        return [counts] * self._has_counts(self.number + 1) + [
            context_tables,
            customers,
            tables,
        ]

    def _has_counts(self, sweep_index: int) -> bool:
        return sweep_index in (0, self.model.burn_in)

    def _seed(self, stream_id: int) -> int:
        return int(
            splitmix64(np.array([4 * (self.number + 1) + stream_id]), self.model.seed)[
                0
            ]
        )


def _encode(docs: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Dictionary-encode ``tokens`` as indices into the hashed ``words``, most frequent first."""
    batches = (
        split_words(pc.ascii_lower(batch["text"])) for batch in rebatch_by_size([docs])
    )
    hashes = np.concatenate(
        [np.insert(hashed.values, hashed.offsets[1:], _END_TOKEN) for hashed in batches]
    )
    groups = group_hashes(hashes)
    by_frequency = np.argsort(-groups.lengths)
    ranks = np.empty_like(by_frequency)
    ranks[by_frequency] = np.arange(len(ranks))
    words = hashes[groups.firsts()[by_frequency]]
    tokens = ranks.take(groups.inverse())
    return {"words": words, "tokens": pack(tokens).values}


class _ContextWordPairs:
    """A chunk's tokens grouped into distinct (context, word) bigrams, in request order."""

    def __init__(self, chunk: Chunk):
        self._chunk = chunk
        self._words = chunk.parts["words"].copy().view(np.uint64)
        self._tokens = chunk.numbers("tokens", 1)[0].astype(np.int32)
        hashes = self._words.take(self._tokens)
        self._n_tokens = np.diff(np.flatnonzero(hashes == _END_TOKEN), prepend=-1)
        # Rolling by one makes each text's end token the context of the next text's first token.
        hashes = chain(np.roll(hashes, 1), hashes)
        self._pairs = group_hashes(hashes)
        self._examples = self._pairs.firsts()
        self._keys = hashes.take(self._examples)

    def ask_counts(self, key_ranges: int) -> pa.Table:
        held_out = self._chunk.docs["held_out"].to_numpy(zero_copy_only=False)
        train_cumsum = lengths_to_offsets(
            np.repeat(~held_out, self._n_tokens).take(self._pairs.values)
        )
        return self._chunk.ask(
            key_ranges, self._keys, np.diff(train_cumsum.take(self._pairs.offsets))
        )

    def own(self, key_ranges: int) -> pa.Table:
        """Aggregate owned bigrams by word at one table each, and list those that can have more."""
        customers = np.multiply(*self._chunk.numbers("pairs", 2))
        owned = np.flatnonzero(customers)
        (context_ids, word_ids), customers = self._spelled(owned), customers[owned]
        sums = np.zeros((3, len(self._words)), np.int64)
        key_order = np.argsort(self._words)
        np.add.at(sums[0], context_ids, 1)
        np.add.at(sums[1], word_ids, 1)
        np.add.at(sums[2], word_ids, customers)
        requests = self._chunk.ask(
            key_ranges, self._words[key_order], *sums[:, key_order]
        )

        repeated = np.flatnonzero(customers > 1)
        words, indices = np.unique(
            self._words[[context_ids[repeated], word_ids[repeated]]],
            return_inverse=True,
        )
        bigrams = pack(*indices, customers[repeated]).values
        parts = self._chunk.new_parts(dish_words=words, dishes=bigrams)
        return pa.concat_tables([requests, parts], promote_options="default")

    def scores(self, sweeps: Sequence[_Sweep]) -> pa.Table:
        responses = self._chunk.numbers("seating", 1 + 3 * len(sweeps))
        counts, *columns = responses.T.take(
            group_hashes(self._words).inverse(), axis=0
        ).T.copy()
        seatings = [
            _SeatingCounts(*columns[i : i + 3]) for i in range(0, len(columns), 3)
        ]
        bigram_prob = self._probabilities(counts, sweeps, seatings)
        last_sweep = sweeps[-1]
        unigram_prob = (counts + 0.5) / (
            last_sweep.tokens + 0.5 * (last_sweep.vocabulary + 1)
        )
        sum_by_doc = partial(
            np.add.reduceat, indices=lengths_to_offsets(self._n_tokens)[:-1]
        )
        return pa.table(
            {
                "doc_id": self._chunk.docs["doc_id"],
                "held_out": self._chunk.docs["held_out"],
                "n_tokens": self._n_tokens,
                "n_known": sum_by_doc(np.minimum(counts, 1).take(self._tokens)),
                "train_tokens": np.full(len(self._n_tokens), last_sweep.tokens),
                "base_score": sum_by_doc(np.log10(unigram_prob).take(self._tokens)),
                "score": sum_by_doc(np.log10(bigram_prob).take(self._pairs.inverse())),
            }
        )

    def _probabilities(
        self,
        counts: np.ndarray,
        sweeps: Sequence[_Sweep],
        seatings: Sequence[_SeatingCounts],
    ) -> np.ndarray:
        """Average each bigram's probability over the samples, replaying its owner chunk's draws."""
        customers = self._chunk.numbers("pairs", 2)[0].copy()
        context_ids, word_ids = self._spelled(slice(None))
        tables = np.minimum(customers, 1)
        repeated = np.flatnonzero(customers > 1)
        repeated = repeated[
            np.argsort(np.minimum(customers[repeated], 255).astype("u1"), kind="stable")
        ]
        bigrams = (context_ids[repeated], word_ids[repeated], customers[repeated])
        prob_sum = np.zeros(len(tables))
        for (prev_sweep, prev_seating), (sweep, seating) in pairwise(
            zip(sweeps, seatings)
        ):
            tables[repeated] = prev_sweep.next_tables(
                prev_seating, self._words, *bigrams
            )
            root_prob = sweep.root_probability(seating)
            for block in cache_block_slices(len(prob_sum)):
                context_totals = counts.take(
                    context_ids[block]
                ), seating.own_tables.take(context_ids[block])
                prob_sum[block] += sweep.model.context.predict(
                    customers[block],
                    tables[block],
                    *context_totals,
                    root_prob.take(word_ids[block]),
                )
        return prob_sum / (len(sweeps) - 1)

    def _spelled(self, bigram_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigrams' context and word indices into the chunk's vocabulary."""
        positions = self._examples[bigram_ids]
        return self._tokens.take(positions - 1), self._tokens.take(positions)
