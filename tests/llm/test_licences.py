"""Test licence detection across layouts. Copyright holders and surrounding text are synthetic."""

import re
import textwrap

import pytest

from scoreloom.llm.licence_templates import TEMPLATES
from scoreloom.llm.licences import scan_licences
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.samples import sort_rows, collect_sorted_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def max_dice_coefficient(doc_bigrams, template_bigrams):
    """Return the highest Dice coefficient over the full text and all template-length windows."""
    length = len(template_bigrams)
    template_set = set(template_bigrams)
    windows = [
        doc_bigrams,
        *(
            doc_bigrams[start : start + length]
            for start in range(len(doc_bigrams) - length + 1)
        ),
    ]
    return max(
        2 * len(window & template_set) / (len(window) + len(template_set))
        for window in map(set, windows)
    )


def test_size_pruning_preserves_best_match(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [text for _, text in templates]
    for words in (text.split() for _, text in templates if len(text) > 200):
        texts += [
            " ".join(words[: len(words) * tenths // 10]) for tenths in (6, 7, 8, 9)
        ]
        texts.append(" ".join([*words[:20], "Example Holder Inc", *words[20:]]))

    expected = []
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        negated_dice, name = min(
            (-max_dice_coefficient(doc_bigrams, b), name)
            for name, b in template_bigrams
        )
        expected.append(
            (
                doc_id,
                *((name, -negated_dice) if negated_dice <= -0.85 else (None, None)),
            )
        )
    single_line_rows = [
        (doc_id, " ".join(text.split())) for doc_id, text in enumerate(texts)
    ]
    scanned_df = scan_licences(create_documents_df(spark, single_line_rows))
    assert collect_sorted_rows(scanned_df, "doc_id", "licence", "dice") == [
        pytest.approx(row) for row in expected
    ]


def test_detects_licences_inside_long_texts(spark):
    header = textwrap.indent(textwrap.fill(TEMPLATES["MIT"][0], 60), " * ")
    cases = [
        (
            f"/* Copyright (c) Example Holder\n{header}\n */\n{generate_text(1, 900)}",
            ["MIT"],
        ),
        (
            f"{generate_text(2, 9000)} (Released under the ISC LICENCE!) {generate_text(3, 40)}",
            ["ISC"],
        ),
        (
            "All rights reserved.\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        (
            f"{generate_text(4, 20)}\nShe lost the license, and all of the rights to the software.",
            [],
        ),
        ("Released under the Example License.", []),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    expected = [(doc_id, licences) for doc_id, (_, licences) in enumerate(cases)]
    expected += [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    scanned_df = scan_licences(create_documents_df(spark, rows + make_edge_case_rows()))
    assert collect_sorted_rows(scanned_df, "doc_id", "licences") == sort_rows(expected)


def test_detects_each_licence_adjacent_to_other_licence_text(spark):
    def wrap_templates(*names):
        return textwrap.fill(" ".join(TEMPLATES[name][0] for name in names), 60)

    cases = [
        (
            "All rights reserved. Licensed under the MIT License.",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        ("Licensed under the MIT License. See the LICENSE file.", ["MIT"]),
        (wrap_templates("MIT", "ISC"), ["ISC", "MIT"]),
        (
            wrap_templates(ALL_RIGHTS_RESERVED, "BSD-3-Clause", "GPL-3.0"),
            ["BSD-3-Clause", "GPL-3.0", ALL_RIGHTS_RESERVED],
        ),
        *(
            (" ".join(text.split()), [name])
            for name in TEMPLATES
            for text in TEMPLATES[name]
        ),
    ]
    texts, expected = zip(*cases)
    scanned_df = scan_licences(create_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(scanned_df, "doc_id", "licences") == list(
        enumerate(expected)
    )


def test_custom_templates_match_at_threshold_and_break_ties_by_name(spark):
    templates = {"second": ["a b c d e f g"], "first": ["a b c d e x y"]}
    scanned_df = scan_licences(
        create_documents_df(spark, [(1, "a b c d e"), (2, "a b c d")]), templates, 0.8
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licence", "dice") == [
        (1, "first", 0.8),
        (2, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).count() == 0
