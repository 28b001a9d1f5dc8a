"""Sample documents to match target token shares per domain, using soft domain memberships.

A document with n tokens, posteriors p and sampling rate r contributes an expected ``r * n * p[d]``
tokens to domain d. Rates are fitted by projected-gradient least squares: each step runs one
aggregation to sum the expected totals, then updates every document's rate by gradient descent and
clips it to the allowed range. Only one number per domain is collected to the driver.

Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    element_at,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from scoreloom.llm.columns import document_rank, text_or_empty
from scoreloom.llm.domains import DomainClassifier
from scoreloom.llm.steps import hint_shuffle_hash, materialize_step


@dataclass(frozen=True)
class Mixture:
    """Target domain mixture and sampling settings.

    Attributes:
        weights: Target share of each domain. The weights need not sum to one.
        budget: Number of tokens to sample, as a multiple of the corpus size. A token is a word.
        max_rate: Maximum number of times a document may be sampled. At 1, none is repeated.
        tolerance: Fitting stops once a step changes no total by more than this share of the budget.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        values = [*self.weights.values(), self.budget, self.max_rate]
        if min(values) < 0 or not any(self.weights.values()):
            raise ValueError(
                "weights, budget and rates cannot be negative, nor all weights zero"
            )


def compute_sampling_rates(
    docs: DataFrame, labelled: DataFrame, mixture: Mixture
) -> DataFrame:
    """Compute each row's sampling rate, learning domains from labelled ``text``/``domain`` rows.

    Returns ``doc_id``, ``n_tokens``, the most likely ``domain``, all ``posteriors`` in the order of
    the weights, the ``rate``, and ``copies``: the rate after stochastic rounding, reproducible
    across runs. Targets that the corpus cannot reach within ``max_rate`` are met as closely as
    possible.

    A null or empty text has no tokens and uniform posteriors, and texts are never truncated. Ties
    are broken by domain order. Rows with null or duplicate ids are each counted and each get a
    result. Other columns are ignored, and empty input yields empty output.
    """
    top_position = array_position("posteriors", array_max("posteriors")).cast("int")
    rates = _with_sampling_rates(docs, labelled, mixture).withColumn(
        "domain", element_at(lit(list(mixture.weights)), top_position)
    )
    joined = _with_join_keys(docs, col("doc_id")).join(rates, ["rank", "text_hash"])
    return joined.select("doc_id", "n_tokens", "domain", "posteriors", "rate", "copies")


def mix_documents(docs: DataFrame, labelled: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row, with all its columns, ``copies`` times (see `compute_sampling_rates`)."""
    sampled = _with_sampling_rates(docs, labelled, mixture).filter(col("copies") > 0)
    joined = _with_join_keys(docs, struct("*").alias("row")).join(
        sampled, ["rank", "text_hash"]
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_rates(memberships: DataFrame, mixture: Mixture) -> Column:
    """Fit the sampling rate as an expression over rows of ``rows``, ``n_tokens`` and ``posteriors``.

    The rate is a function of the posteriors and the step history, so no table is rewritten. Each
    domain's error is weighted by the inverse of its token count in the corpus. As a result, a step
    size of one cannot overshoot, and hard memberships converge in a single step.
    """
    initial_rate = float(min(mixture.budget, mixture.max_rate))
    tokens = col("rows") * col("n_tokens")
    posteriors = [col("posteriors")[i] for i in range(len(mixture.weights))]

    def compute_domain_totals(rate: Column) -> list[float]:
        expected = memberships.select("posteriors", (rate * tokens).alias("drawn"))
        sums = expected.agg(
            *(F.sum(col("drawn") * posterior) for posterior in posteriors)
        ).first()
        return [total or 0.0 for total in sums]

    def build_rate_expr(steps: Sequence[Sequence[float]]) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            updated = rate + sum(
                posterior * step[i] for i, posterior in enumerate(posteriors)
            )
            return least(greatest(updated, lit(0.0)), lit(float(mixture.max_rate)))

        history = from_json(lit(json.dumps(steps)), "array<array<double>>")
        return aggregate(history, lit(initial_rate), apply_step)

    corpus_totals = compute_domain_totals(lit(1.0))
    token_budget = mixture.budget * sum(corpus_totals)
    total_weight = sum(mixture.weights.values())
    targets = [
        token_budget * weight / total_weight for weight in mixture.weights.values()
    ]
    steps, totals = [], [initial_rate * available for available in corpus_totals]
    while len(steps) < mixture.max_steps:
        domain_stats = zip(targets, totals, corpus_totals)
        steps.append(
            [
                (target - total) / max(available, 1.0)
                for target, total, available in domain_stats
            ]
        )
        prev_totals, totals = totals, compute_domain_totals(build_rate_expr(steps))
        if (
            max(abs(new - old) for new, old in zip(totals, prev_totals))
            <= mixture.tolerance * token_budget
        ):
            break
    return build_rate_expr(steps)


def _with_join_keys(docs: DataFrame, payload: Column) -> DataFrame:
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return docs.select(payload, document_rank().alias("rank"), text_hash)


def _with_sampling_rates(
    docs: DataFrame, labelled: DataFrame, mixture: Mixture
) -> DataFrame:
    classifier = DomainClassifier.fit(labelled, list(mixture.weights))
    ranked = docs.select(document_rank().alias("doc_id"), "text")
    memberships = materialize_step(
        classifier.predict(ranked).withColumnRenamed("doc_id", "rank")
    ).frame
    uniform_noise = (
        pmod(xxhash64(lit(mixture.seed), "rank", "text_hash"), 2**32) / 2**32
    )
    rates = memberships.withColumn("rate", fit_rates(memberships, mixture))
    return hint_shuffle_hash(
        rates.withColumn("copies", floor(col("rate") + uniform_noise))
    )
