"""Test the array helpers, alignment and connected components against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.alignment import is_within_edit_distance
from scoreloom.llm.arrays import Ragged, lengths_to_offsets, split_words
from scoreloom.llm.components import connected_components
from scoreloom.llm.steps import (
    ROW_BYTES,
    rebatch_by_size,
    bitmap_filter,
    materialize_step,
)
from scoreloom.llm.suffix_array import count_sharing_streams, sort_suffixes
from scoreloom.llm.varints import pack, unpack
from scoreloom.session import MAX_SINGLE_TASK_ROWS
from tests.llm.corpus import edit_distance, words_in

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
texts_strategy = st.lists(
    st.text("ab \t\n\x00é\N{NO-BREAK SPACE}", max_size=40), max_size=6
)
sequence_strategy = st.lists(st.integers(0, 2), max_size=14)


@thorough_settings
@given(texts_strategy)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_in(text)]
    assert words.lengths.tolist() == [len(words_in(text)) for text in texts]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.values)))
        == len(set(expected))
        == len(set(words.values))
    )


@thorough_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    column = np.array(numbers, np.int64)
    assert (
        unpack(pack(column, column[::-1]).values).reshape(-1, 2)[:, 0].tolist()
        == numbers
    )


@thorough_settings
@given(st.lists(texts_strategy, max_size=4), st.integers(1, 300))
def test_rebatch_splits_by_size_and_preserves_rows(batches, batch_bytes):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(input_batches, batch_bytes)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(
        sum(len(text.encode()) + ROW_BYTES for text in texts[:-1]) < batch_bytes
        for texts in rebatched
    )


@thorough_settings
@given(sequence_strategy, sequence_strategy, st.integers(0, 80))
def test_banded_alignment_matches_exact_edit_distance(left, right, padding):
    common = [7] * padding
    arrays = [
        np.array([*side[:5], *common, *side[5:]], np.uint64) for side in (left, right)
    ]
    distance = edit_distance(*(array.tolist() for array in arrays))
    assert is_within_edit_distance(*arrays, distance)
    assert distance == 0 or not is_within_edit_distance(*arrays, distance - 1)


@thorough_settings
@given(sequence_strategy)
def test_full_depth_suffix_array_sorts_all_suffixes(tokens):
    order = sort_suffixes(np.array(tokens, np.uint64), depth=len(tokens) + 1).values
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@thorough_settings
@given(st.lists(sequence_strategy, min_size=1, max_size=4), st.integers(1, 5))
def test_count_sharing_streams_matches_brute_force(streams, width):
    def sliding_windows(stream):
        return [
            stream[start : start + width] for start in range(len(stream) - width + 1)
        ]

    def max_stream_count(windows):
        return max(
            (sum(w in sliding_windows(other) for other in streams) for w in windows),
            default=0,
        )

    expected = [
        max_stream_count(sliding_windows(stream)[max(pos - width + 1, 0) : pos + 1])
        for stream in streams
        for pos in range(len(stream))
    ]
    ragged_streams = Ragged(
        np.array(sum(streams, []), np.uint64),
        lengths_to_offsets(list(map(len, streams))),
    )
    assert count_sharing_streams(ragged_streams, width).tolist() == expected


@pytest.mark.parametrize("single_task_rows", [5, 10_000])
def test_finds_connected_components_of_path_and_star_graphs(spark, single_task_rows):
    session = spark.newSession()
    session.conf.set(MAX_SINGLE_TASK_ROWS, single_task_rows)
    path = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(101, 400)),
        (500, 501),
    ] * 2
    edges_df = session.createDataFrame(
        pa.table(dict(zip(("node", "other"), zip(*edges))))
    )
    members = {}
    for node, component in connected_components(
        materialize_step(edges_df)
    ).frame.collect():
        members.setdefault(component, []).append(node)
    expected = [sorted(path), list(range(100, 400)), [500, 501]]
    assert sorted(map(sorted, members.values())) == expected


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (2**10, 600)])
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(5000)
    passed_ids = [
        row.id
        for row in bitmap_filter(df, df.filter("id % 10 = 0"), "id", words).collect()
    ]
    assert set(passed_ids) >= set(range(0, 5000, 10))
    assert len(passed_ids) == len(set(passed_ids)) <= most
    assert bitmap_filter(df, df.limit(0), "id", words).isEmpty()
