"""Test near-duplicate clustering against brute-force pairwise edit distances."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from scoreloom.llm import alignment, clustering
from scoreloom.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from scoreloom.llm.tiles import HIGH_SIDE, LOW_SIDE, NO_SIDE
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    find_connected_components,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.samples import sort_rows, collect_sorted_rows


def matching_band_fraction(left, right):
    minhash = OrderMinHash()
    bands = minhash.bands(minhash.symbols(pa.array([left, right])))
    return (bands[0] == bands[1]).mean()


def test_bands_are_sensitive_to_kmer_order_and_count():
    blocks = [generate_text(seed, 200) for seed in range(8)]
    text = " ".join(blocks)
    assert matching_band_fraction(text, text.upper().replace(" ", "\n")) == 1
    assert (
        sum(
            matching_band_fraction(text, apply_random_edits(text, seed, 8))
            for seed in range(20)
        )
        / 20
        > 0.8
    )
    assert matching_band_fraction(text, " ".join(reversed(blocks))) < 0.2
    assert (
        matching_band_fraction(" ".join([blocks[0]] * 2), " ".join([blocks[0]] * 9))
        < 0.2
    )


def test_clusters_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(seed % 4, 100), seed, seed % 3)
        for seed in range(24)
    ] + [generate_text(9, 100)]
    for seed in range(12):
        texts.append(
            " ".join(texts[-1].split()[9:] + generate_text(100 + seed, 9).split())
        )
    words = generate_text(10, 100).split()
    texts += [
        " ".join(w) for w in (words, words[50:] + words[:50], words[:80], words[21:])
    ]

    def is_near_duplicate(a, b):
        return bool(set(a) & set(b)) and 5 * edit_distance(a, b) <= max(len(a), len(b))

    labels = find_connected_components(
        [text.split() for text in texts], is_near_duplicate
    )
    assert len(set(labels)) == 8
    expected = [
        (n, label, labels.count(label), n != label) for n, label in enumerate(labels)
    ]
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(create_documents_df(spark, list(enumerate(texts))))
        )
        == expected
    )


def test_detects_near_duplicates_with_scattered_edits_down_to_threshold(spark):
    # Synthetic copies with either 10 to 22 percent of the words or every fifth word edited.
    texts = [
        generate_text(seed, (20, 50, 150)[seed % 3]).split() for seed in range(120)
    ]
    copies = [
        apply_random_edits(
            " ".join(words), n, len(words) * (10 + n % 13) // 100
        ).split()
        for n, words in enumerate(texts[:100])
    ]
    copies += [
        [w if pos % 5 else f"{w}0" for pos, w in enumerate(words)]
        for words in texts[100:]
    ]
    expected = [
        5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in zip(texts, copies)
    ]
    assert 100 < sum(expected) < 120
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts + copies))))
    labels = dict(
        collect_sorted_rows(cluster_near_duplicates(docs_df), "doc_id", "class_id")
    )
    assert [labels[120 + n] == n for n in range(120)] == expected


@pytest.mark.parametrize("edits", [2, 30, 150])
def test_edit_distance_check_is_exact_at_boundary_with_bounded_steps(edits):
    texts = [generate_text(1, 700), apply_random_edits(generate_text(1, 700), 1, edits)]
    distance = edit_distance(*(text.split() for text in texts))
    left, right = OrderMinHash().symbols(pa.array(texts)).split()
    with patch.object(
        alignment, "_follow_matches", wraps=alignment._follow_matches
    ) as spy_follow_matches:
        for pair in ((left, right), (right, left)):
            assert alignment.is_within_edit_distance(*pair, distance)
            assert not alignment.is_within_edit_distance(*pair, distance - 1)
    assert spy_follow_matches.call_count < 40


def test_texts_are_not_shuffled_to_every_shared_bucket(spark):
    # Synthetic data: near duplicates, a few less similar variants, and texts sharing one line.
    texts = [
        apply_random_edits(generate_text(1, 100), seed, 2 if seed < 200 else 32)
        for seed in range(210)
    ]
    texts += [
        f"{generate_text(2, 30)}\n{generate_text(seed, 40)}" for seed in range(10, 210)
    ]
    read_count = spark.sparkContext.accumulator(0)

    class CountingMinHash(OrderMinHash):
        def symbols(self, texts):
            read_count.add(len(texts))
            return super().symbols(texts)

    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, list(enumerate(texts))), CountingMinHash()
    )
    labels = [
        label for _, label in collect_sorted_rows(clusters_df, "doc_id", "class_id")
    ]
    assert labels[:200] + labels[210:] == [0] * 200 + list(range(210, 410))
    assert read_count.value < 12 * len(texts)


def test_small_tiles_and_multiple_passes_preserve_all_matches(spark, monkeypatch):
    # Synthetic pairs near the threshold, with bands chosen so that no pivot is a close match.
    class CoarseMinHash(OrderMinHash):
        def bands(self, symbols):
            bands = super().bands(symbols)
            bands[:, 2], bands[:, 1] = bands.sum(axis=1), 0
            return bands[:, :3]

    def is_near_duplicate(a, b):
        return bool(set(a) & set(b)) and 5 * edit_distance(a, b) <= max(len(a), len(b))

    texts = [
        apply_random_edits(generate_text(n % 50, 30 + n % 50), n, n // 50 * (2 + n % 7))
        for n in range(150)
    ]
    expected = find_connected_components(
        [text.split() for text in texts], is_near_duplicate
    )
    assert 50 < len(set(expected)) < 100
    monkeypatch.setattr(clustering, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(clustering, "_BAND_BYTES", 100)
    monkeypatch.setattr(clustering, "_PROFILE_BYTES", 40)
    docs_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", "text"
    )
    clusters_df = clustering.cluster_by_similarity(
        docs_df, CoarseMinHash(), tile_texts=2
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("sides", "lots"), [([NO_SIDE], 8), ([LOW_SIDE, HIGH_SIDE], 4)]
)
def test_splitting_oversized_tile_yields_each_candidate_pair_once(spark, sides, lots):
    def get_candidate_pairs(rows):
        candidates = (
            (a, b) for a, b in combinations(rows, 2) if a[0] == b[0] and not a[2] & b[2]
        )
        return sorted(sorted((a[1], b[1])) for a, b in candidates)

    nodes_by_tile = {1: range(120), 2: range(120, 130)}
    rows = [
        (t, n, sides[n % len(sides)], len(nodes_by_tile[t]))
        for t in nodes_by_tile
        for n in nodes_by_tile[t]
    ]
    tiles_df = spark.createDataFrame(rows, "tile long, node long, side int, crowd long")
    split_rows = collect_sorted_rows(clustering._split_oversized_tiles(tiles_df, 30))
    assert get_candidate_pairs(split_rows) == get_candidate_pairs(rows)
    assert max(Counter(tile for tile, *_ in split_rows).values()) < 60
    assert len(split_rows) == lots * 120 + 10


def test_single_bucket_near_threshold_stays_below_tile_size_limit(spark, monkeypatch):
    # Synthetic variants of one text with words swapped, so their profiles are indistinguishable.
    def make_swapped_variant(seed):
        words = generate_text(1, 40).split()
        for pos in random.Random(seed).sample(range(20, 39), 5):
            words[pos : pos + 2] = words[pos + 1], words[pos]
        return words

    def spy_tile_links(tiles_df, search, tile_links=clustering._tile_links):
        tile_sizes.extend(
            count for _, count in tiles_df.groupBy("tile").count().collect()
        )
        return tile_links(tiles_df, search)

    class SingleBucketMinHash(OrderMinHash):
        def bands(self, symbols):
            return super().bands(symbols)[:, :1] * 0

    texts = [make_swapped_variant(seed) for seed in range(60)]
    tile_sizes = []
    expected = find_connected_components(
        texts, lambda a, b: edit_distance(a[20:], b[20:]) <= 4
    )
    assert 20 < len(set(expected)) < 60
    monkeypatch.setattr(clustering, "_tile_links", spy_tile_links)
    docs_df = create_documents_df(spark, list(enumerate(map(" ".join, texts)))).select(
        "doc_id", "text"
    )
    clusters_df = clustering.cluster_by_similarity(
        docs_df, SingleBucketMinHash(threshold=0.9), tile_texts=48
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )
    assert max(tile_sizes) < 48


def make_rows_with_duplicates():
    long_text = dict(make_edge_case_rows())[1005]
    duplicates = [
        (2000, apply_random_edits(long_text, 1, 200)),
        (None, generate_text(9103, 60)),
        (1, "a b"),
        (2, "A  b"),
    ]
    return [*make_edge_case_rows(), *duplicates, (3, "a c")]


def test_assigns_cluster_to_every_edge_case_row(spark):
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, make_rows_with_duplicates())
    )
    duplicate_assignments = [
        (1002, 1001),
        (1003, 1001),
        (None, 1001),
        (2000, 1005),
        (None, 1008),
        (2, 1),
    ]
    representative_ids = [
        1001,
        1004,
        1005,
        1006,
        None,
        1007,
        1007,
        1008,
        1008,
        -(2**63),
        1,
        3,
    ]
    expected = [*duplicate_assignments, *zip(representative_ids, representative_ids)]
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == sort_rows(expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = create_documents_df(spark, make_rows_with_duplicates())
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [1001, 1004, 1005, 1006, None, 1007, 1008, 1008, -(2**63), 1, 3]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", *CLASHING_COLUMNS
    ) == sort_rows((doc_id, *CLASHING_COLUMNS) for doc_id in expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
