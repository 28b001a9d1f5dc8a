"""Detect licences in documents using the Dice coefficient of word bigrams.

Texts and templates are normalised to lower-case words, so line wrapping, comment markers and
punctuation are ignored. A licence is usually a small part of its document, so templates are matched
against each *passage*: a span with a high density of template bigrams. Sets of a and b bigrams have
a Dice coefficient of at most ``2 * min(a, b) / (a + b)``, which prunes most templates by size.
Adjacent licences merge into one passage, so sliding windows of each template's length are also
scored.

Uses only built-in Spark functions, in a single scan with no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from scoreloom.llm.columns import bind, pair_hashes, text_or_empty
from scoreloom.llm.licence_templates import TEMPLATES

# Maximum run of non-template bigrams allowed within a passage, e.g. a copyright holder's name.
_MAX_GAP = 5
_WINDOWS_SCHEMA = "array<struct<match: struct<minus_dice: double, licence: string>, first: int, end: int>>"


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Detect the licences in each document.

    Returns ``doc_id``, the best matching ``licence`` with its ``dice`` coefficient (both null if
    none meets the threshold), and all ``licences`` that are the best match for a passage or for a
    window within one.

    Null and empty texts have no licence, and long texts are never truncated. The threshold is
    inclusive, and ties are broken by licence name. Rows with null or duplicate ids each get a
    result. Other columns are ignored, and empty input produces empty output.

    Args:
        templates: Template texts for each licence. They are embedded in the query plan.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    matches = _TemplateMatcher(docs.sparkSession, templates, threshold).matches_in(
        text_or_empty()
    )

    def summarise_matches(sorted_matches: Column) -> Column:
        best_match = get(sorted_matches, 0)
        return struct(
            best_match["licence"].alias("licence"),
            (-best_match["minus_dice"]).alias("dice"),
            sort_array(array_distinct(sorted_matches["licence"])).alias("licences"),
        )

    return docs.select("doc_id", inline(array(bind(matches, summarise_matches))))


def normalised_words(text: Column) -> Column:
    normalised_text = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised_text, lit(r"[\p{L}\p{N}]+"), 0)


def _score_template(bigrams: Column, template: Column) -> Column:
    n_shared = F.size(array_intersect(bigrams, template["bigrams"]))
    dice = 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))
    return struct((-dice).alias("minus_dice"), template["licence"].alias("licence"))


class _TemplateMatcher:
    """Holds the template bigram sets as literals and builds the expressions that match them."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Mapping[str, Sequence[str]],
        threshold: float,
    ) -> None:
        names = [name for name, texts in templates.items() for _ in texts]
        texts = lit([text for texts in templates.values() for text in texts]).cast(
            "array<string>"
        )
        bigram_hashes = transform(
            texts, lambda text: pair_hashes(normalised_words(text))
        )
        sequences = spark.range(1).select(bigram_hashes).first()[0]
        bigram_sets = [list(dict.fromkeys(bigrams)) for bigrams in sequences]
        if not bigram_sets or not all(bigram_sets):
            raise ValueError("templates are needed, each of two words or more")
        self._threshold = threshold
        self._known = sorted({bigram for bigrams in bigram_sets for bigram in bigrams})
        self._smallest = min(map(len, bigram_sets))
        literals = (
            expr(f"array({', '.join(f'{h}L' for h in hashes)})")
            for hashes in bigram_sets
        )
        self._templates = array(
            *(
                struct(
                    lit(name).alias("licence"),
                    bigrams.alias("bigrams"),
                    lit(len(sequence)).alias("length"),
                )
                for name, bigrams, sequence in zip(names, literals, sequences)
            )
        )

    def matches_in(self, text: Column) -> Column:
        """Return each passage's best match, if any, plus sliding-window matches, best first."""

        def find_matches(lines: Column) -> Column:
            # Notices on adjacent lines merge into one passage, so also match each line separately.
            def match_passages(text_passages: Column) -> Column:
                line_passages = flatten(
                    transform(lines, lambda words: self._passages(words))
                )
                bigram_sets = transform(
                    concat(text_passages, line_passages), lambda p: array_distinct(p)
                )
                passage_matches = array_compact(
                    transform(bigram_sets, lambda s: self._best(s))
                )
                window_matches = flatten(
                    transform(text_passages, lambda p: self._inside(p))
                )
                return when(
                    F.size(text_passages) > 0, concat(passage_matches, window_matches)
                ).otherwise(array())

            return bind(self._passages(flatten(lines)), match_passages)

        return sort_array(
            bind(transform(split(text, "\n"), normalised_words), find_matches)
        )

    def _passages(self, words: Column) -> Column:
        """Return the bigrams of each passage long enough to match the smallest template."""

        def split_passages(bigrams: Column, hits: Column) -> Column:
            def is_boundary(hit: Column, neighbour: Column) -> Column:
                return coalesce(F.abs(hit - neighbour) > _MAX_GAP + 1, lit(True))

            def slice_passage(start: Column, end: Column) -> Column:
                size = least(end - start + 1, lit(self._smallest))
                passage_bigrams = transform(
                    F.sequence(start, end), lambda i: bigrams[i]
                )
                may_match = self._reaches(size, size + self._smallest)
                return when(may_match, passage_bigrams)

            starts = F.filter(hits, lambda hit, i: is_boundary(hit, get(hits, i - 1)))
            ends = F.filter(hits, lambda hit, i: is_boundary(hit, get(hits, i + 1)))
            return array_compact(zip_with(starts, ends, slice_passage))

        def extract_passages(bigrams: Column) -> Column:
            positions = transform(
                bigrams, lambda bigram, i: when(self._is_known(bigram), i)
            )
            return bind(
                array_compact(positions), lambda hits: split_passages(bigrams, hits)
            )

        return bind(pair_hashes(words), extract_passages)

    def _best(self, passage: Column) -> Column:
        """Return the passage's best template match, or null if none meets the threshold."""

        def passes_size_filter(template: Column) -> Column:
            sizes = F.size(passage), F.size(template["bigrams"])
            return self._reaches(least(*sizes), sizes[0] + sizes[1])

        scores = transform(
            F.filter(self._templates, passes_size_filter),
            lambda t: _score_template(passage, t),
        )
        return array_min(F.filter(scores, lambda score: self._is_match(score)))

    def _inside(self, passage: Column) -> Column:
        """Return the passage's sliding-window matches after non-maximum suppression.

        A window is dropped if a better, already selected window overlaps more than half of it.
        """

        def passes_overlap_filter(template: Column) -> Column:
            n_shared = F.size(array_intersect(passage, template["bigrams"]))
            return bind(
                n_shared, lambda n: self._reaches(n, n + F.size(template["bigrams"]))
            )

        def match_windows(template: Column) -> Column:
            length = least(template["length"], F.size(passage))

            def score_window(start: Column) -> Column:
                bigrams = array_distinct(F.slice(passage, start, length))
                match = bind(bigrams, lambda b: _score_template(b, template)).alias(
                    "match"
                )
                return struct(
                    match, start.alias("first"), (start + length).alias("end")
                )

            windows = transform(
                F.sequence(lit(1), F.size(passage) - length + 1), score_window
            )
            return F.filter(windows, lambda window: self._is_match(window["match"]))

        def suppress_overlaps(acc: Column, window: Column) -> Column:
            def covers_majority(other: Column) -> Column:
                overlap = least(window["end"], other["end"]) - greatest(
                    window["first"], other["first"]
                )
                return 2 * overlap > window["end"] - window["first"]

            return when(exists(acc, covers_majority), acc).otherwise(
                concat(acc, array(window))
            )

        candidates = flatten(
            transform(F.filter(self._templates, passes_overlap_filter), match_windows)
        )
        return aggregate(
            sort_array(candidates), array().cast(_WINDOWS_SCHEMA), suppress_overlaps
        )["match"]

    def _is_match(self, score: Column) -> Column:
        return -score["minus_dice"] >= self._threshold

    def _reaches(self, n_shared: Column, total_size: Column) -> Column:
        return 2 * n_shared / total_size >= self._threshold

    def _is_known(self, bigram: Column) -> Column:
        return bigram.isin(self._known)
