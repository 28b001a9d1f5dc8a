"""Test line deduplication against a brute-force comparison with every earlier line."""

import random

from scoreloom.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tests.samples import sort_rows, collect_sorted_rows


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(0)

    def generate_line():
        words = rng.choices("abcde", k=rng.choice([0, 1, 3, 4, 5, 5, 6, 6, 7, 8]))
        return rng.choice(["", " "]) + rng.choice([" ", " ", "\t", "  "]).join(words)

    doc_lines = [[generate_line() for _ in range(8)] for _ in range(60)]
    seen, expected = [], []
    for doc_id, lines in enumerate(doc_lines):
        removed, n_near_duplicates = [], 0
        for line_number, words in enumerate(map(words_in, lines)):
            candidates = (other for other in seen if min(len(other), len(words)) >= 4)
            is_near_duplicate = words not in seen and any(
                edit_distance(words, other) <= 1 for other in candidates
            )
            if is_near_duplicate or words and words in seen:
                removed.append(line_number)
            n_near_duplicates += is_near_duplicate
            seen.append(words)
        text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        expected.append((doc_id, text, 8, removed, n_near_duplicates))

    assert sum(row[-1] for row in expected) > 50
    docs_df = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)]
    )
    assert collect_sorted_rows(deduplicate_lines(docs_df, min_near_words=4)) == expected


def test_handles_very_long_lines_and_edge_case_rows(spark):
    long_line = generate_text(1, 30_000)
    shared_line = generate_text(2, 10)
    twice_edited = f"first {long_line} last"
    cases = [
        (1, f"{long_line}\n\n{shared_line}", f"{long_line}\n\n{shared_line}"),
        *(
            (
                2 + seed,
                f"own {seed}\n{apply_random_edits(long_line, seed, 1)}",
                f"own {seed}",
            )
            for seed in range(6)
        ),
        (10, twice_edited, twice_edited),
        (None, f"{shared_line}\r\nmine", "mine"),
        *((doc_id, text, text or "") for doc_id, text in make_edge_case_rows()),
    ]
    docs_df = create_documents_df(
        spark,
        [(11, f"{shared_line}\n \n{shared_line} more"), *(case[:2] for case in cases)],
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = sort_rows((doc_id, text, *CLASHING_COLUMNS) for doc_id, _, text in cases)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", *CLASHING_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).count() == 0
