"""Test that each pipeline stage processes the previous stage's output. Documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from scoreloom.llm.steps import materialize_step
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_mixing import LANGUAGES

FOOTER = generate_text(1, 12)


def make_clean_rows():
    languages = ["en"] * 5 + ["de", "de", "fr", "fr", "es"]
    alphabets = dict(zip(["en", "de", "fr", "es"], [*LANGUAGES.values(), "gh"]))
    return [
        (
            n,
            f"{generate_text(n, 80, alphabets[languages[n % 10]])}\n{FOOTER}",
            "site",
            languages[n % 10],
        )
        for n in range(100)
    ]


@pytest.fixture
def data_dir(tmp_path):
    labels = {
        "doc_id": [*range(40), None],
        "quality": [1] * 40 + [None],
        "toxic": [0] * 41,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, data_dir):
    clean_rows = make_clean_rows()
    body = clean_rows[5][1].split("\n")[0]
    bad_rows = [
        (200, "spam " * 99),
        (201, clean_rows[4][1]),
        (202, f"so {body} it goes"),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, *bad_rows, *make_edge_case_rows()]
    ).selectExpr("*", "0L AS n_chars")
    columns, rows_by_stage = docs_df.columns, {}
    for name, stage in STAGES:
        docs_df = materialize_step(stage(spark, docs_df, data_dir)).frame
        rows_by_stage[name] = docs_df.collect()
        assert docs_df.columns == columns or name == "packing"

    def get_doc_ids(stage_name):
        return {row.doc_id for row in rows_by_stage[stage_name]}

    assert get_doc_ids("quality_rules") == {
        *range(100),
        201,
        202,
        1005,
        1007,
        1008,
        -(2**63),
        None,
    }
    assert get_doc_ids("line_dedup") == get_doc_ids("quality_rules") - {201}
    assert [
        row.doc_id for row in rows_by_stage["line_dedup"] if FOOTER in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["line_dedup"])
    assert get_doc_ids("near_dedup") == get_doc_ids("line_dedup") - {202}
    assert len(rows_by_stage["near_dedup"]) == len(rows_by_stage["line_dedup"]) - 2
    assert (
        get_doc_ids("mixing") < get_doc_ids("near_dedup")
        and len(rows_by_stage["mixing"]) > 40
    )
    assert get_doc_ids("packing") == get_doc_ids("mixing")


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    pq.write_table(
        create_documents_df(spark, []).toArrow(), f"{data_dir}/documents.parquet"
    )
    assert run(spark, data_dir).count() == 0
