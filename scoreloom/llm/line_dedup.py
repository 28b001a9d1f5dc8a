"""Remove lines that are exact or near duplicates (one word edit) of an earlier line.

Near duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A
*variant* is a line with one gap, either replacing a deleted word or inserted where a longer line
may have an extra word. Two distinct lines share a variant if and only if they differ by one word
substitution, insertion or deletion. A variant encodes its gap position, so all lines sharing it are
within one edit of each other. Each is therefore compared only with the earliest, avoiding an
all-pairs comparison.

A single edit leaves one half of a line unchanged, so the halves act as blocking keys. Variants are
generated only for lines that share a half with a different line, and only with gaps in the other
half.

Uses only built-in Spark functions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from scoreloom.llm.columns import WORD_PATTERN, bind, document_rank, text_or_empty
from scoreloom.llm.steps import hint_shuffle_hash, materialize_step
from scoreloom.storage.scratch import MaterializedTable

MIN_NEAR_WORDS = 8
# Rows with the same id and text count as one document. The position key identifies a line of a
# document and defines the order of lines.
_DOCUMENT_KEY = ("rank", "text_hash")
_POSITION_KEY = (*_DOCUMENT_KEY, "line_no")
_CONTENT_KEY = ("line_hash", "line_check")


def deduplicate_lines(
    docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS
) -> DataFrame:
    """Remove duplicate lines across documents, returning one row per input row.

    Texts are split on line feeds and lines are compared word by word, ignoring spacing. A line is
    removed if an earlier line (in any document, retained or not) has the same words, or if both
    have at least ``min_near_words`` words and are one word edit apart. Blank lines are always kept.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, the ``removed_lines``
    (zero-based) and ``n_near``, the number of removed lines with no earlier exact duplicate.

    Null text is returned as an empty string, and long texts and lines are never truncated. Null ids
    sort last, and ties on id are broken by text hash. Rows with the same id and text count as one
    document, and each gets that document's result. Other columns are ignored, and empty input
    produces empty output.
    """
    return _remove_duplicate_lines(docs, col("doc_id"), min_near_words)


def drop_repeated_lines(
    docs: DataFrame, min_near_words: int = MIN_NEAR_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in `deduplicate_lines`, preserving all other columns.

    Rows that lose all their words to deduplication are dropped.
    """
    passthrough_col = struct("*").withField("text", lit("")).alias("row")
    deduplicated = _remove_duplicate_lines(docs, passthrough_col, min_near_words)
    has_content = (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    rows = deduplicated.filter(has_content).select(
        col("row").withField("text", col("text"))
    )
    return rows.toDF("row").select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, passthrough_col: Column, min_near_words: int
) -> DataFrame:
    if min_near_words < 2:
        raise ValueError("lines of one word would all be one edit apart")
    keyed_docs = docs.select(
        passthrough_col,
        text_or_empty().alias("text"),
        document_rank().alias("rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    removals = _find_lines_to_remove(
        keyed_docs.select(*_DOCUMENT_KEY, "text"), min_near_words
    )
    removed_line_nos = coalesce("removed_lines", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        text = array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return struct(text.alias("text"), size(lines).cast("long").alias("n_lines"))

    return keyed_docs.join(
        hint_shuffle_hash(removals), list(_DOCUMENT_KEY), "left"
    ).select(
        keyed_docs.columns[0],
        inline(array(bind(split("text", "\n"), rebuild_text))),
        removed_line_nos.alias("removed_lines"),
        zeroifnull("n_near").alias("n_near"),
    )


def _find_lines_to_remove(docs: DataFrame, min_near_words: int) -> DataFrame:
    """Return the line numbers to remove for each document that has duplicate lines."""
    lines = materialize_step(_hash_lines(docs))
    position = struct(*_POSITION_KEY)
    distinct_lines = materialize_step(
        lines.frame.groupBy(*lines.frame.drop(*_POSITION_KEY).columns).agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
    )
    candidates = _find_candidates(
        docs, distinct_lines.frame.filter(col("n_words") >= min_near_words)
    )

    duplicate_groups = distinct_lines.frame.filter(col("copies") > 1).select(
        *_CONTENT_KEY, "first"
    )
    exact_duplicates = lines.frame.join(duplicate_groups, list(_CONTENT_KEY)).filter(
        position != col("first")
    )
    duplicate_positions = exact_duplicates.select(
        *_POSITION_KEY, lit(False).alias("near")
    ).unionByName(
        _find_near_duplicates(candidates.frame).select(
            "place.*", lit(True).alias("near")
        )
    )
    removals = materialize_step(
        duplicate_positions.distinct()
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            count_if("near").alias("n_near"),
        )
    )
    for table in (lines, distinct_lines, candidates):
        table.discard()
    return removals.frame


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace to single spaces. Most lines can skip the regex."""
    needs_regex = reduce(or_, map(line.contains, ("  ", "\t", "\v", "\f", "\r")))
    return trim(when(needs_regex, regexp_replace(line, r"\s+", " ")).otherwise(line))


# Line halves used as blocking keys: name -> (is_tail, number of extra words in the other line).
_HALVES = {
    "head": (False, 0),
    "tail": (True, 0),
    "head_of_longer": (False, 1),
    "tail_of_longer": (True, 1),
}


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the position of each non-blank line, with hashes of the full line and its halves."""
    line, n_words = col("line"), col("n_words")

    def hash_half(is_tail: bool, n_missing: int) -> Column:
        n_slots = n_words + n_missing
        count = shiftright(n_slots, 1) * (-1 if is_tail else 1)
        words = call_function("substring_index", line, lit(" "), count)
        return xxhash64(n_slots, lit(is_tail), words)

    normalized_lines = transform(split("text", "\n"), _normalize_whitespace)
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return (
        docs.select(
            *_DOCUMENT_KEY, posexplode(normalized_lines).alias("line_no", "line")
        )
        .filter(line != "")
        .withColumn("n_words", n_spaces + 1)
        .select(
            *_POSITION_KEY,
            xxhash64(line).alias("line_hash"),
            F.hash(line).alias("line_check"),
            n_words,
            *(hash_half(*spec).alias(name) for name, spec in _HALVES.items()),
        )
    )


def _find_candidates(docs: DataFrame, distinct_lines: DataFrame) -> MaterializedTable:
    """Return ``line``, ``place`` and shared ``halves`` for distinct lines that share a half."""
    half_structs = [
        struct(
            col(name).alias("half"),
            lit(is_tail).alias("is_tail"),
            lit(n_missing).alias("missing"),
        )
        for name, (is_tail, n_missing) in _HALVES.items()
    ]
    halves = distinct_lines.select("first.*", inline(array(*half_structs)))
    shared_halves = materialize_step(
        halves.groupBy("half")
        .agg(F.count("*").alias("lines"), F.min("missing").alias("missing"))
        .filter((col("lines") > 1) & (col("missing") == 0))
        .select("half")
    )
    candidates_by_doc = materialize_step(
        halves.join(shared_halves.frame.hint("merge"), "half", "left_semi")
        .groupBy(*_POSITION_KEY)
        .agg(collect_list(struct("is_tail", "missing")).alias("halves"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("line_no", "halves")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda c: c.withField("line", _normalize_whitespace(lines[c["line_no"]])),
        )

    candidates = materialize_step(
        docs.join(hint_shuffle_hash(candidates_by_doc.frame), list(_DOCUMENT_KEY))
        .select(*_DOCUMENT_KEY, inline(bind(split("text", "\n"), attach_line_text)))
        .select(struct(*_POSITION_KEY).alias("place"), "line", "halves")
        .dropDuplicates(["place"])
    )
    candidates_by_doc.discard()
    return candidates


def _generate_variants(candidates: DataFrame) -> DataFrame:
    """Generate a ``variant`` hash of the line at ``place`` for each gap outside a shared half.

    The hash is the XOR of one term per (word, slot) pair, so moving the gap changes only one or two
    terms and generating a line's variants takes time linear in its length.
    """
    n_missing = col("missing")
    gap = col("gap")
    word = col("word")
    word_hashes = transform(
        "words", lambda token, slot: xxhash64(token, slot + n_missing)
    )
    n_slots = size("words") + n_missing
    gaps = (
        candidates.select("place", split("line", " ").alias("words"), inline("halves"))
        .withColumn(
            "total",
            aggregate(word_hashes, xxhash64(n_slots), lambda acc, x: acc.bitwiseXOR(x)),
        )
        .withColumn("slots", n_slots)
        .select("*", posexplode(array_append("words", "")).alias("gap", "word"))
        .drop("words")
    )
    half_length = shiftright("slots", 1)
    is_in_other_half = when(col("is_tail"), gap < col("slots") - half_length).otherwise(
        gap.between(half_length, col("slots") - 1)
    )
    deletions = gaps.filter(n_missing == 0).withColumn("change", xxhash64(word, gap))
    # For a line that is one word short, "total" assumes the gap is in slot 0. Moving the gap right
    # shifts each word before it one slot to the left.
    gap_window = Window.partitionBy("place", "is_tail").orderBy(gap)
    shift_delta = bit_xor(xxhash64(word, gap).bitwiseXOR(xxhash64(word, gap + 1)))
    insertions = gaps.filter(n_missing == 1).withColumn(
        "change",
        zeroifnull(
            shift_delta.over(gap_window.rowsBetween(Window.unboundedPreceding, -1))
        ),
    )
    variant = col("total").bitwiseXOR(col("change"))
    return (
        deletions.unionByName(insertions)
        .filter(is_in_other_half)
        .select(variant.alias("variant"), "place")
    )


def _find_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the ``place`` of each line verified to be one word edit from an earlier line."""
    variants = _generate_variants(candidates)
    # Materialize so that Spark can split skewed join partitions when many lines share a variant.
    first_occurrences = materialize_step(
        variants.groupBy("variant")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    pairs = variants.join(first_occurrences.frame.hint("merge"), "variant").filter(
        "place != earliest"
    )
    lines = candidates.select("place", "line")
    return (
        pairs.select("place", "earliest")
        .distinct()
        .join(lines, "place")
        .join(lines.toDF("earliest", "earlier_line"), "earliest")
        .filter(is_within_one_edit(split("line", " "), split("earlier_line", " ")))
        .select("place")
    )


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Return whether two arrays have an edit distance of at most one."""

    def has_matching_affixes(a: Column, b: Column) -> Column:
        max_size = greatest(size(a), size(b))
        return (
            _common_prefix_length(a, b) + _common_prefix_length(reverse(a), reverse(b))
            >= max_size - 1
        )

    return bind(
        left,
        lambda a: bind(
            right, lambda b: has_matching_affixes(a, b) & _sizes_within_one(a, b)
        ),
    )


def _sizes_within_one(a: Column, b: Column) -> Column:
    return F.abs(size(a) - size(b)) <= 1


def _common_prefix_length(a: Column, b: Column) -> Column:
    equality_mask = zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(equality_mask, False), False) - 1
