"""Tests for the table count sampler and the Pitman-Yor language model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scoreloom.llm.pitman_yor import PitmanYor, score_documents
from scoreloom.llm.plain_sql import UNIGRAM_SCORES_SQL
from scoreloom.llm.queries import language_model_scores
from scoreloom.llm.seating import RestaurantParams, log_stirling
from tests.llm.corpus import (
    assert_close_to_sql,
    create_documents_df,
    make_edge_case_rows,
    words_in,
)
from tests.samples import sort_rows, collect_sorted_rows

NUM_DRAWS = 40_000
FAST_PITMAN_YOR = PitmanYor(burn_in=0, samples=1)


def sample_table_counts(restaurant, customers, weight):
    repeated_args = np.full(NUM_DRAWS, customers), np.full(NUM_DRAWS, weight)
    return restaurant.draw_tables(
        *repeated_args, np.arange(NUM_DRAWS, dtype=np.uint64), seed=3
    )


def test_sampled_table_counts_match_enumerated_distribution():
    discount, weight, seatings = 0.6, 1.7, [((1,), 1.0)]
    for _ in range(5):
        seatings = [
            (sizes[:i] + (size + 1,) + sizes[i + 1 :], mass * (size - discount))
            for sizes, mass in seatings
            for i, size in enumerate(sizes)
        ] + [((*sizes, 1), mass * weight) for sizes, mass in seatings]
    expected = np.bincount(
        [len(sizes) for sizes, _ in seatings], [mass for _, mass in seatings]
    )
    frequencies = (
        np.bincount(sample_table_counts(RestaurantParams(discount), 6, weight))
        / NUM_DRAWS
    )
    assert frequencies == pytest.approx(expected / expected.sum(), abs=0.01)


@pytest.mark.parametrize("customers", [65, 600])
@pytest.mark.parametrize("weight", [0.01, 2.0, 30.0, 400.0, 1e6])
def test_large_count_approximation_matches_exact_mean_and_std(customers, weight):
    tables = np.arange(customers + 1)
    logits = log_stirling(0.75, customers)[customers] + tables * math.log(weight)
    exact_pmf = np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
    mean = exact_pmf @ tables
    samples = sample_table_counts(RestaurantParams(0.75), customers, weight)
    assert samples.mean() == pytest.approx(mean, rel=0.04, abs=0.1)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_pmf @ (tables - mean) ** 2), rel=0.15, abs=0.15
    )


def generate_markov_texts(count):
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        words = [rng.randrange(30)]
        for _ in range(rng.randrange(5, 40)):
            words.append(
                rng.choice(
                    [words[-1] * 7 % 30, (words[-1] + 1) % 30, rng.randrange(30)]
                )
            )
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


class ReferenceGibbsSampler:
    """Sequential Gibbs sampler for the same model, with explicit Chinese restaurant seatings."""

    def __init__(self, model, texts):
        self.model, self.rng = model, random.Random(0)
        self.tables = defaultdict(list)
        self.customers = Counter()
        self.n_tables = Counter()
        self.pairs = [bigram for text in texts for bigram in self.pairs_of(text)]
        self.uniform = 1 / (len({word for _, word in self.pairs}) + 1)
        for bigram in self.pairs:
            self.seat(*bigram)

    @staticmethod
    def pairs_of(text):
        return list(zip(["", *text.split()], [*text.split(), ""]))

    def odds(self, context, word):
        params = self.model.root if context is None else self.model.context
        parent_prob = self.uniform if context is None else self.probability(None, word)
        new_table_weight = (
            params.strength + params.discount * self.n_tables[context]
        ) * parent_prob
        weights = [size - params.discount for size in self.tables[context, word]] + [
            new_table_weight
        ]
        return [
            weight / (params.strength + self.customers[context]) for weight in weights
        ]

    def probability(self, context, word):
        return sum(self.odds(context, word))

    def seat(self, context, word):
        weights = self.odds(context, word)
        tables = self.tables[context, word]
        (table,) = self.rng.choices(range(len(weights)), weights)
        self.customers[context] += 1
        if table == len(tables):
            tables.append(0)
            self.n_tables[context] += 1
            if context is not None:
                self.seat(None, word)
        tables[table] += 1

    def unseat(self, context, word):
        tables = self.tables[context, word]
        (table,) = self.rng.choices(range(len(tables)), tables)
        self.customers[context] -= 1
        tables[table] -= 1
        if not tables[table]:
            del tables[table]
            self.n_tables[context] -= 1
            if context is not None:
                self.unseat(None, word)

    def score(self, texts, sweeps=20):
        bigrams = [bigram for text in texts for bigram in self.pairs_of(text)]
        samples = []
        for _ in range(sweeps):
            for bigram in self.pairs:
                self.unseat(*bigram)
                self.seat(*bigram)
            samples.append([self.probability(*bigram) for bigram in bigrams])
        return np.log10(np.mean(samples[sweeps // 2 :], axis=0)).sum()


def test_scores_match_reference_sampler_regardless_of_partitioning(spark):
    texts = generate_markov_texts(150)
    model = PitmanYor()
    rows = list(enumerate(texts))
    held_out = col("doc_id") >= 100
    baseline_scores = collect_sorted_rows(
        score_documents(create_documents_df(spark, rows, 1), held_out, model),
        "doc_id",
        "score",
    )
    chunked_df = score_documents(
        create_documents_df(spark, rows), held_out, model, chunk_bytes=2000
    )
    assert collect_sorted_rows(chunked_df, "doc_id", "score") == [
        pytest.approx(row) for row in baseline_scores
    ]
    expected = ReferenceGibbsSampler(model, texts[:100]).score(texts[100:])
    assert sum(score for _, score in baseline_scores[100:]) == pytest.approx(
        expected, rel=0.01
    )


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1, text) for text in ["", "a", "", "a", "A a"] * 9]
    texts = longest = [""]
    for _ in range(8):
        longest = [f"{text} {word}" for text in longest for word in ("a", "unknown")]
        texts = texts + longest
    scores = score_documents(
        create_documents_df(spark, [*train_rows, *enumerate(texts)]),
        expr("doc_id >= 0"),
    )
    assert sum(
        10**row.score for row in scores.collect() if row.held_out
    ) == pytest.approx(1, 1e-4)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = spark.createDataFrame(language_model_scores(spark, sample_dir).toArrow())
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    assert_close_to_sql(scores, UNIGRAM_SCORES_SQL, documents=docs, folds=folds)
    score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


def test_trains_on_and_scores_edge_case_rows(spark):
    scores = score_documents(
        create_documents_df(spark, make_edge_case_rows()),
        col("doc_id") == 1008,
        FAST_PITMAN_YOR,
    ).collect()
    token_counts = [
        (doc_id, len(words_in(text)) + 1) for doc_id, text in make_edge_case_rows()
    ]
    train_tokens = sum(n for doc_id, n in token_counts if doc_id != 1008)
    expected = [
        (doc_id, doc_id == 1008, n, 1 if doc_id == 1008 else n, train_tokens)
        for doc_id, n in token_counts
    ]
    held_out_rows = [row for row in scores if row.held_out]
    assert all(row.n_known < 20 for row in held_out_rows)
    actual = [
        (*row[:3], 1 if row.held_out else row.n_known, row.train_tokens)
        for row in scores
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scores)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    scores = score_documents(
        create_documents_df(spark, rows), lit(True), FAST_PITMAN_YOR
    )
    assert (
        collect_sorted_rows(
            scores, "n_tokens", "n_known", "train_tokens", "base_score", "score"
        )
        == expected
    )
