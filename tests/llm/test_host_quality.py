"""Test quality metrics against reference counts, and host filtering. Junk text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from scoreloom.llm.host_quality import evaluate_documents, filter_by_quality
from scoreloom.llm.plain_sql import HOST_QUALITY_SQL
from scoreloom.llm.queries import host_quality
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_close_to_sql,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tests.samples import sort_rows, collect_sorted_rows


def compute_text_metrics(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b# ", "\n", "\t"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = sort_rows((doc_id, *compute_text_metrics(text)) for doc_id, text in rows)
    assert (
        collect_sorted_rows(
            evaluate_documents(create_documents_df(spark, rows)), *columns
        )
        == expected
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    phrase = generate_text(1, 12)
    cases = [
        (generate_text(2, 19), ["short"]),
        (generate_text(2, 20), []),
        (f"{phrase} {generate_text(3, 56)} {phrase}", []),
        (f"{phrase} {generate_text(3, 55)} {phrase}", ["repeats"]),
        (generate_text(4, 30).replace(" ", " | "), ["symbols"]),
        (generate_text(5, 30) + "\nmenu" * 5, ["duplicate_lines"]),
        (generate_text(6, 30).upper(), ["capitals"]),
    ]
    evaluated_df = evaluate_documents(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, failures, not failures) for n, (_, failures) in enumerate(cases)]
    assert collect_sorted_rows(evaluated_df, "doc_id", "failures", "kept") == expected


def test_drops_entire_low_quality_host_but_not_host_with_small_sample(spark):
    hosts = {f"fine{n}": (40, n) for n in range(12)}
    hosts |= {"farm": (5, 95), "unlucky": (1, 2), None: (5, 95)}
    rows = [
        (None, generate_text(n, 30) if n < n_good else "junk", host)
        for host, (n_good, n_bad) in hosts.items()
        for n in range(n_good + n_bad)
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        (host, *CLASHING_COLUMNS): n_good
        for host, (n_good, _) in hosts.items()
        if host != "farm"
    }
    assert (
        Counter(collect_sorted_rows(filtered_df, "source", *CLASHING_COLUMNS))
        == expected
    )


def test_host_quality_matches_reference_sql_on_sample_documents(spark, sample_dir):
    docs_table = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_close_to_sql(
        host_quality(spark, sample_dir), HOST_QUALITY_SQL, documents=docs_table
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_documents_df(spark, [])).count() == 0
