"""Test that sequence packing preserves the tokenizer's IDs exactly and wastes little capacity."""

import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoreloom.llm.packing import assemble_sequences, best_two_fit, pack_documents
from scoreloom.llm.queries import with_checksums
from scoreloom.llm.tokens import Encoder
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.samples import sort_rows, collect_sorted_rows


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def test_replaces_shortest_piece_with_two_to_save_a_bin():
    # Greedy packing would need three bins: 5+4, 4+3+2 and 2.
    assert best_two_fit([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("seed", range(20))
def test_packs_every_length_once_within_bin_capacity(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([20, 50, 100])) for _ in range(30 * seed)]
    bins = best_two_fit(lengths, 100)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(0 < sum(contents) <= 100 for contents in bins)
    assert len(bins) <= math.ceil(sum(lengths) / 100) + 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"  \n\t\x1c\x85\xa0\u2028'sSJΣİe\u0301\u030c,.!1\x00字",
        "The",
        "\U0001f600",
    ]
    fragments += ["<|endoftext|>", "<|Endoftext|>"]
    encoder = Encoder(tokenizer_file(name), max_words=300)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(30)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts)).split()
        ] == expected


def test_sequences_contain_every_document_piece_without_gaps(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, n % 90)) for n in range(400)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 512)):
            piece_tokens = ids[start : start + 512]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )

    packed_df = pack_documents(
        create_documents_df(spark, rows), capacity=512, group_bytes=200_000
    )
    pieces_df = spark.createDataFrame(with_checksums(packed_df).toArrow())
    assert collect_sorted_rows(
        pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    assert max(map(len, sequences.values())) == 4 * 512
    assert len(sequences) <= sum(row[3] for row in expected) / 512 + 4


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).count() == 0
