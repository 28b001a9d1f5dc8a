"""Helpers for independently verifying results with DuckDB queries over a data directory."""

import duckdb

from scoreloom.schema import TABLE_SCHEMAS


def connect(data_dir: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(actual, sql: str, data_dir: str) -> None:
    """Assert that the Arrow table matches the query's columns and rows, including duplicates."""
    connection = connect(data_dir)
    connection.register("actual", actual)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    columns = [row[0] for row in connection.execute("DESCRIBE expected").fetchall()]
    assert actual.column_names == columns
    assert connection.execute("FROM actual EXCEPT ALL FROM expected").fetchall() == []
    assert connection.execute("FROM expected EXCEPT ALL FROM actual").fetchall() == []
