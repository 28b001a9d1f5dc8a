"""Predict each document's domain probabilities using naive Bayes over hashed words.

Only built-in Spark functions are used. The model has a fixed number of word buckets, which bounds
its broadcast size regardless of the corpus size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from scoreloom.llm.columns import text_or_empty, extract_words
from scoreloom.llm.steps import materialize_step

WORD_BUCKETS = 2**16
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. Column ``weight<i>`` holds each bucket's log probability in domain i."""

    domains: Sequence[str]
    buckets: int
    weights: DataFrame
    log_priors: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        domains: Sequence[str],
        buckets: int = WORD_BUCKETS,
    ) -> "DomainClassifier":
        """Train on rows of ``text`` and ``domain``, ignoring those with an unlisted domain.

        A domain with no training words is never predicted. If no domain has any, every document
        gets a uniform distribution over the domains.
        """
        indices = range(len(domains))
        domain_index = array_position(lit(list(domains)), col("domain")) - 1
        examples = labelled_docs.select(domain_index.alias("number"), "text").filter(
            col("number") >= 0
        )
        words = examples.select(
            "number", explode(extract_words(text_or_empty())).alias("word")
        )
        counts = words.groupBy(_hash_bucket(col("word"), buckets)).agg(
            *(count_if(col("number") == i).alias(f"count{i}") for i in indices)
        )
        counts_table = materialize_step(
            counts, **{f"count{i}": F.sum(f"count{i}") for i in indices}
        )
        totals = [counts_table.metrics[f"count{i}"] or 0 for i in indices]
        likelihoods = (
            (col(f"count{i}") + _SMOOTHING)
            / (total + _SMOOTHING * max(counts_table.rows, 1))
            for i, total in enumerate(totals)
        )
        weights = (
            log(likelihood).alias(f"weight{i}")
            for i, likelihood in enumerate(likelihoods)
        )
        log_priors = [
            0.0 if total or not any(totals) else -math.inf for total in totals
        ]
        return cls(
            domains, buckets, counts_table.frame.select("bucket", *weights), log_priors
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the ``posteriors``, in domain order, for each distinct ``doc_id`` and text.

        Also returns ``text_hash``, ``n_tokens`` (word count) and ``rows`` (number of copies).
        Words violate the naive Bayes independence assumption, so a text of n words is weighted as
        sqrt(n) words. This keeps the posteriors soft for short and mixed-domain texts.
        """
        indices = range(len(self.domains))
        words = docs.select(
            "doc_id",
            xxhash64(text_or_empty()).alias("text_hash"),
            text_or_empty().alias("text"),
        ).select(
            "doc_id",
            "text_hash",
            posexplode_outer(extract_words("text")).alias("at", "word"),
        )
        log_likelihoods = (
            words.withColumn(
                "bucket", when(col("at") >= 0, _hash_bucket("word", self.buckets))
            )
            .join(broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                count_if(zeroifnull("at") == 0).alias("rows"),
                zeroifnull(F.max("at") + 1).cast("long").alias("n_tokens"),
                *(zeroifnull(F.sum(f"weight{i}")).alias(f"sum{i}") for i in indices),
            )
        )
        scale = col("rows") * sqrt(greatest("n_tokens", lit(1)))
        scores = [col(f"sum{i}") / scale + self.log_priors[i] for i in indices]
        exp_scores = [exp(score - array_max(array(*scores))) for score in scores]
        posteriors = array(
            *(exp_score / sum(exp_scores) for exp_score in exp_scores)
        ).alias("posteriors")
        return log_likelihoods.select(
            "doc_id", "text_hash", "rows", "n_tokens", posteriors
        )


def _hash_bucket(word: Column | str, buckets: int) -> Column:
    return pmod(xxhash64(word), buckets).alias("bucket")
