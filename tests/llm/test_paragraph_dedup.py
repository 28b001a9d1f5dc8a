"""Test that only duplicate paragraphs and passages are removed, matching a brute-force search."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, sha2

from scoreloom.llm.chunks import materialize_chunks
from scoreloom.llm.clustering import cluster_by_similarity
from scoreloom.llm.paragraph_dedup import ParagraphMinHash, deduplicate_paragraphs
from scoreloom.llm.steps import MEBIBYTE
from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tests.samples import sort_rows, collect_sorted_rows


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_layout_uses_longest_bands_that_meet_target_recall():
    minhash = ParagraphMinHash()
    n_bands, rows_per_band = minhash.layout()
    assert n_bands * rows_per_band <= minhash.max_hashes
    assert 1 - (1 - 0.8**rows_per_band) ** n_bands >= minhash.recall
    assert (
        1
        - (1 - 0.8 ** (rows_per_band + 1))
        ** (minhash.max_hashes // (rows_per_band + 1))
        < minhash.recall
    )


def test_clusters_match_brute_force_with_small_tiles(spark):
    # Many variants near the threshold, plus a chain of edits whose endpoints have no overlap.
    texts = [
        apply_random_edits(generate_text(1, 90), seed, 1 + seed % 3)
        for seed in range(120)
    ] + [generate_text(2, 70)]
    for seed in range(40):
        texts.append(apply_random_edits(texts[-1], seed, 1))
    docs_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", "text"
    )
    expected = find_connected_components(
        list(map(shingles, texts)), lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    assert 10 < len(set(expected)) < 110
    clusters_df = cluster_by_similarity(docs_df, ParagraphMinHash(), tile_texts=16)
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_removes_later_duplicates_and_preserves_clean_documents(spark):
    paragraph = generate_text(1, 90)
    passage = generate_text(2, 50)
    short_passage = generate_text(3, 49)
    near_duplicate = paragraph.replace(paragraph.split()[45], "changed")
    wrapped_passage = re.sub(r"((?:\S+ ){7}\S+) ", "\\1\n", passage)
    unique = [generate_text(seed, 30) for seed in range(10, 22)]
    cases = [
        (
            1,
            f"{unique[0]}\n{paragraph}\n{unique[1]} {passage} {unique[2]} {short_passage}",
            None,
        ),
        (
            2,
            f"{unique[3]}\n\n{near_duplicate}\n{unique[4]}\n",
            f"{unique[3]}\n\n{unique[4]}\n",
        ),
        (3, f" {unique[5]} {passage} {unique[6]}", f" {unique[5]} {unique[6]}"),
        (4, f"{unique[7]} {wrapped_passage}\n{unique[8]}", f"{unique[7]}\n{unique[8]}"),
        (5, f"{unique[9]} {short_passage} {unique[10]}", None),
        (6, paragraph.upper(), ""),
        (7, f"{generate_text(4, 60)}\n{generate_text(4, 60)}", None),
        (None, f"{passage} {unique[11]}\n{paragraph}", unique[11]),
        *((doc_id, text, text or "") for doc_id, text in make_edge_case_rows()),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    deduplicated_rows = deduplicate_paragraphs(docs_df, chunk_bytes=1500).collect()
    expected = [
        (doc_id, text if expected_text is None else expected_text)
        for doc_id, text, expected_text in cases
    ]
    assert sort_rows(row[:2] for row in deduplicated_rows) == sort_rows(expected)

    second_doc = next(row for row in deduplicated_rows if row.doc_id == 2)
    assert [cases[1][1][start:end] for start, end in second_doc.removed_spans] == [
        near_duplicate
    ]
    assert (second_doc.n_removed_words, second_doc.n_removed_paragraphs) == (90, 1)


def test_removed_passages_match_brute_force(spark):
    source_words = generate_text(5, 400).split()
    fragments = [
        source_words[start * 37 % 380 :][: 3 + start % 14] for start in range(150)
    ]
    texts = ["\n".join(sum(fragments[doc_id::30], [])) for doc_id in range(30)]
    seen, expected = set(), []
    for words in map(words_in, texts):
        windows = [tuple(words[start : start + 9]) for start in range(len(words) - 8)]
        removed_positions = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(9)
        }
        expected.append(
            "\n".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            )
        )
        seen.update(windows)
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    deduplicated_df = deduplicate_paragraphs(docs_df, min_words=9, chunk_bytes=900)
    assert texts != expected
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(create_documents_df(spark, [])).count() == 0


def test_single_task_writes_chunks_in_small_row_groups(spark):
    text_col = sha2(col("id").cast("string"), 512).alias("text")
    chunks_df = materialize_chunks(
        spark.range(0, 400_000, 1, 1).select(text_col), 2 * MEBIBYTE
    ).frame
    (metadata,) = (pq.read_metadata(path) for path in chunks_df.inputFiles())
    row_group_sizes = [
        metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) > 48 * MEBIBYTE
    assert max(row_group_sizes) < 20 * MEBIBYTE
