"""Rule-based document quality filtering and host-level blocking.

A host that serves mostly low-quality pages is blocked entirely, including any pages that pass the
rules. A raw failure rate would block a host for a single bad page, so each rate is shrunk towards
that of the other hosts using a beta prior fitted to all hosts (empirical Bayes).

Only built-in Spark functions are used, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from scoreloom.llm.columns import (
    WORD_PATTERN,
    bind,
    pair_hashes,
    drop_first,
    text_or_empty,
    extract_words,
)
from scoreloom.llm.steps import materialize_step
from scoreloom.operators.summaries import summarize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8
# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and blocking hosts.

    Attributes:
        max_repeat_percent: Maximum percentage of words in 8-word windows that repeat in the text.
        max_symbol_percent: Maximum number of ``#*$%&|<>`` characters per 100 words.
        max_duplicate_line_percent: Maximum percentage of non-blank lines equal to an earlier line.
        max_capital_percent: Maximum percentage of characters in words that are uppercase letters.
        max_host_rate: A host is blocked if its smoothed failure rate exceeds both this value and
            the prior mean by ``host_margin`` posterior standard deviations.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 40
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 50
    max_host_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> Column:
        """Return the names of the rules a document violates, based on its metric columns."""

        def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * col(numerator) > percent * col(denominator)

        violations = {
            "short": col("n_words") < self.min_words,
            "repeats": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds_percent("n_symbols", self.max_symbol_percent, "n_words"),
            "duplicate_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
            "capitals": exceeds_percent(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the quality metrics and the filter decision for every row.

    Returns ``doc_id``, ``host``, the counts ``n_words``, ``word_chars``, ``n_repeat_words``,
    ``n_lines``, ``n_dup_lines``, ``n_symbols`` and ``n_capitals``, the violated rule names in
    ``failures``, the smoothed ``host_rate``, ``host_blocked`` and ``kept``.

    A null or empty text has no words and fails the ``short`` rule. Texts are never truncated.
    Rows with a null host share one rate but are never blocked by it. Rows with null or duplicate
    IDs are counted and evaluated individually. A metric exactly at its threshold passes. Other
    columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, col("doc_id"), host_col, rules)


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows `evaluate_documents` keeps, with all input columns regardless of name."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), host_col, rules)
        .filter("kept")
        .select("row.*")
    )


def evaluate_hosts(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host_rate`` and ``host_blocked`` to rows of ``host``, ``n_docs`` and ``n_failed``."""
    prior_mean, prior_weight = _fit_beta_prior(counts.filter(col("host").isNotNull()))
    posterior_weight = col("n_docs") + prior_weight
    rate = (col("n_failed") + prior_mean * prior_weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    exceeds_threshold = rate - rules.host_margin * stddev > max(
        rules.max_host_rate, prior_mean
    )
    blocked = col("host").isNotNull() & exceeds_threshold
    return counts.withColumns({"host_rate": rate, "host_blocked": blocked})


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, host_col: str, rules: QualityRules
) -> DataFrame:
    metrics = bind(text_or_empty(), _quality_metrics)
    doc_metrics = docs.select(
        passthrough, col(host_col).alias("host"), inline(array(metrics))
    )
    doc_metrics = materialize_step(
        doc_metrics.withColumn("failures", rules.failures())
    ).frame
    doc_metrics = doc_metrics.withColumn("host_key", xxhash64("host"))
    failed = size("failures") > 0
    counts = doc_metrics.groupBy("host_key", "host").agg(
        F.count("*").alias("n_docs"), count_if(failed).alias("n_failed")
    )
    host_results = evaluate_hosts(materialize_step(counts).frame, rules).select(
        "host_key", "host_rate", "host_blocked", col("n_docs").alias("weight")
    )
    evaluated = (
        summarize(host_results, ["host_key"]).join_to(doc_metrics).drop("host_key")
    )
    return evaluated.withColumn("kept", ~failed & ~col("host_blocked"))


def _fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and weight of a beta prior on true host rates by the method of moments."""
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_count = counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return 0.0, _PRIOR_WEIGHT_BOUNDS[0]
    # Part of the variance in the observed rates is sampling noise from small samples.
    true_variance = variance - mean * (1 - mean) * mean_inverse_count
    if true_variance <= 0:
        return mean, _PRIOR_WEIGHT_BOUNDS[1]
    weight = mean * (1 - mean) * (1 - mean_inverse_count) / true_variance - 1
    return mean, min(max(weight, _PRIOR_WEIGHT_BOUNDS[0]), _PRIOR_WEIGHT_BOUNDS[1])


def _quality_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_repeat_words": bind(_window_hashes(words), _count_words_in_repeats),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        extract_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by combining the hashes of its two halves."""
    hashes, width = words, 1
    while width < _REPEAT_WINDOW:
        hashes = pair_hashes(hashes, width)
        width = 2 * width
    return hashes


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_hash = get(sorted_windows, index - 1)["hash"]
            next_hash = get(sorted_windows, index + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The last start has no successor; ``least`` skips that null, so its window counts in full.
        new_word_counts = zip_with(
            starts,
            drop_first(starts, 1),
            lambda a, b: least(b - a, lit(_REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    indexed_windows = transform(
        windows, lambda h, index: struct(h.alias("hash"), index.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind(
            bind(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
