"""Synthetic test documents and helpers to load them into Spark and DuckDB."""

import random
import re
from collections.abc import Callable, Sequence

import duckdb
import pyarrow as pa
import pytest

from tests.samples import sort_rows

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rank digest text_hash host host_key kept failures n_words line node component chunk "
    "class_id copies rate rows domain bands bytes removed_lines n_near length licence fingerprint"
).split()


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate a text of ``num_words`` random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions and substitutions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type > 0)] = [f"new{seed}x{i}"] * (edit_type < 2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null/extreme ids, and duplicates."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f\n"),
        (
            1004,
            "Ünï\N{NO-BREAK SPACE}cöde \U0001f600 İ \x00 <|endoftext|>\r\nA\tb  a B\n",
        ),
        (1005, "\n".join(generate_text(9000 + line, 300) for line in range(100))),
        (1006, "x" * 50_000),
        (None, generate_text(9101, 70)),
        (None, None),
        (1007, generate_text(9102, 60)),
        (1007, generate_text(9102, 60)),
        (1008, generate_text(9103, 60)),
        (1008, generate_text(9104, 60)),
        (-(2**63), generate_text(9105, 60)),
    ]


def create_documents_df(spark, rows: Sequence[tuple], num_partitions: int = 3):
    """Create a DataFrame from (id, text[, source[, lang]]) rows and add the `CLASHING_COLUMNS`."""
    columns = ("doc_id", "text", "source", "lang")
    schema = pa.schema(
        [(name, "int64" if name == "doc_id" else "string") for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def find_connected_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component, checking all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            low, high = sorted((labels[j], labels[i]))
            if low != high and has_edge(items[j], item):
                labels = [low if label == high else label for label in labels]
    return labels


def assert_close_to_sql(df, sql: str, **tables: pa.Table) -> None:
    """Assert that ``df`` approximately equals the DuckDB query result on the query's columns."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(sql)
    actual = sort_rows(df.select(*expected.columns).collect())
    assert actual == [pytest.approx(row) for row in sort_rows(expected.fetchall())]
