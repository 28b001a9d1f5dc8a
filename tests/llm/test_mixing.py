"""Test the domain classifier on held-out texts and fitted sampling rates against their targets."""

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.mixing import (
    Mixture,
    fit_rates,
    mix_documents,
    compute_sampling_rates,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tests.samples import sort_rows, collect_sorted_rows

# Each synthetic language has two letters unique to it.
LANGUAGES = {"one": "ab", "two": "cd", "three": "ef"}
WEIGHTS = {"one": 2, "two": 1, "three": 1}


def make_corpus_rows(start_id, count):
    languages = ["one"] * 7 + ["two"] * 2 + ["three"]
    return [
        (
            n,
            generate_text(n, 20 + n % 50, LANGUAGES[languages[n % 10]]),
            None,
            languages[n % 10],
        )
        for n in range(start_id, start_id + count)
    ]


def create_examples_df(spark, count=100):
    return create_documents_df(spark, make_corpus_rows(5000, count)).selectExpr(
        "text", "lang AS domain"
    )


def test_classifies_held_out_texts_and_meets_target_token_shares(spark):
    labelled_rows = make_corpus_rows(0, 300)
    rows = [*labelled_rows, *make_edge_case_rows()]
    rate_rows = compute_sampling_rates(
        create_documents_df(spark, rows), create_examples_df(spark), Mixture(WEIGHTS)
    ).collect()
    assert sort_rows(row[:2] for row in rate_rows) == sort_rows(
        (r[0], len(words_in(r[1]))) for r in rows
    )
    rows_by_id = {row.doc_id: row for row in rate_rows}
    assert [rows_by_id[doc_id].domain for doc_id, *_ in labelled_rows] == [
        lang for *_, lang in labelled_rows
    ]
    assert (rows_by_id[1001].domain, rows_by_id[1001].posteriors) == (
        "one",
        pytest.approx([1 / 3] * 3),
    )

    token_totals = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rate_rows
    )
    assert token_totals / sum(row.n_tokens for row in rate_rows) == pytest.approx(
        [0.5, 0.25, 0.25], 0.01
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )


def collect_fitted_rates(spark, posteriors, mixture):
    table = pa.table({"posteriors": posteriors, "rows": [1] * 3, "n_tokens": [100] * 3})
    df = spark.createDataFrame(table).coalesce(1)
    return [row[0] for row in df.select(fit_rates(df, mixture)).collect()]


def test_rates_stay_within_bounds_when_targets_are_infeasible(spark):
    posteriors = [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]
    high_cap, low_cap = (Mixture({"a": 1, "b": 0}, max_rate=rate) for rate in (4, 2))
    assert collect_fitted_rates(spark, posteriors, high_cap) == pytest.approx(
        [3, 0, 0], abs=0.01
    )
    assert collect_fitted_rates(spark, posteriors, low_cap) == pytest.approx(
        [2, 1, 0], abs=0.01
    )


def test_sampling_preserves_columns_and_approximates_target_shares(spark):
    docs_df = create_documents_df(spark, make_corpus_rows(0, 1500))
    mixed_df = mix_documents(docs_df, create_examples_df(spark), Mixture(WEIGHTS))
    assert mixed_df.columns == docs_df.columns
    sampled_rows = collect_sorted_rows(mixed_df, "lang", "text", *CLASHING_COLUMNS)
    token_totals = np.array(
        [
            sum(len(r[1].split()) for r in sampled_rows if r[0] == lang)
            for lang in WEIGHTS
        ]
    )
    assert token_totals / token_totals.sum() == pytest.approx(
        [0.5, 0.25, 0.25], abs=0.02
    )
    assert {row[2:] for row in sampled_rows} == {tuple(CLASHING_COLUMNS)}


@pytest.mark.parametrize("count", [0, 5])
def test_sampling_rate_is_uniform_without_training_examples(spark, count):
    mixture = Mixture(WEIGHTS, budget=0.5)
    rates_df = compute_sampling_rates(
        create_documents_df(spark, make_corpus_rows(0, count)),
        create_examples_df(spark, 0),
        mixture,
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx([0.5] * count)
