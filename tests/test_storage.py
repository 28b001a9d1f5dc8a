"""Tests for idempotent table loads and scratch storage shared by all executors."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize, create_scratch_folder, scratch_scope
from scoreloom.storage.tables import AppendedTable, KeyedTable, VersionedTable
from tests.samples import collect_sorted_rows

SCHEMA = "key INT, value INT"


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture(params=[(AppendedTable, "append"), (VersionedTable, "replace")])
def open_table(request, spark, folder):
    """Return a factory that reopens the same table and returns it with its write method."""
    table_class, method_name = request.param

    def reopen():
        table = table_class(Folder(spark, folder), SCHEMA)
        return table, getattr(table, method_name)

    return reopen


def test_loads_are_idempotent_and_atomic(spark, open_table):
    table, write = open_table()
    assert collect_sorted_rows(table.read()) == []
    write(pairs(spark, (1, 1)), "monday")
    with pytest.raises(PySparkException):
        failing_col = raise_error("made-up failure").cast("int")
        write(pairs(spark, (2, 2)).withColumn("value", failing_col), "tuesday")
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    write(pairs(spark, (2, 2)), "tuesday")
    table, write = open_table()
    write(pairs(spark, (1, 1)), "monday")
    retained_rows = [(1, 1)] if isinstance(table, AppendedTable) else []
    assert collect_sorted_rows(table.read()) == [*retained_rows, (2, 2)]


def test_files_without_success_marker_are_ignored(spark, open_table, folder):
    table, write = open_table()
    write(pairs(spark, (1, 1)), "monday")
    next(Path(folder).glob("*/_SUCCESS")).unlink()
    assert not table.has("monday")
    write(pairs(spark, (1, 1)), "monday")
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_load_name_with_path_traversal_is_rejected(spark, open_table):
    _, write = open_table()
    with pytest.raises(ValueError, match="load name"):
        write(pairs(spark, (1, 1)), "../elsewhere")


def test_compaction_preserves_upserts_and_cleanup_keeps_other_writers_loads(
    spark, folder
):
    table_folder = Folder(spark, folder)
    KeyedTable(table_folder, SCHEMA, ["key"]).upsert(
        pairs(spark, (-1, 0), (0, 0)), "earlier-run"
    )
    table = KeyedTable(table_folder, SCHEMA, ["key"], max_deltas=1, keep=1)
    expected = {-1: 0, 0: 0}
    for load_no, (key, value) in enumerate([(1, 1), (0, None), (1, 2), (2, 3)]):
        table.upsert(pairs(spark, (key, value)), f"load-{load_no}")
        expected[key] = value
        assert dict(collect_sorted_rows(table.read())) == expected
        assert collect_sorted_rows(
            table.read(keys=pairs(spark, (key, 9), (77, 9)))
        ) == [(key, value)]
    retained_loads = sorted(path.name.split(".")[-1] for path in Path(folder).iterdir())
    assert retained_loads == ["earlier-run", "load-3"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized = materialize(spark.range(5), top=F.max("id"))
        data_file = Path(urlparse(materialized.frame.inputFiles()[0]).path)
        assert (materialized.rows, materialized.metrics["top"], data_file.exists()) == (
            5,
            4,
            True,
        )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert data_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not data_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_partitioned_table_reads_and_rewrites_only_affected_partitions(spark, folder):
    table = KeyedTable(
        Folder(spark, folder), SCHEMA, ["key"], part=col("key") % 2, max_deltas=1
    )
    table.upsert(pairs(spark, (0, 0), (1, 0), (3, 0)), "both")
    for value in range(1, 5):
        table.upsert(pairs(spark, (1, value)), f"odd-{value}")
        assert collect_sorted_rows(table.read()) == [(0, 0), (1, value), (3, 0)]
    assert len(list(Path(folder).glob("*/part=0"))) == 1
    (data_file,) = table.read(keys=pairs(spark, (3, 9))).inputFiles()
    assert "odd-4/part=1" in data_file


def test_streaming_reader_ignores_uncommitted_writes(spark, folder, tmp_path):
    table = AppendedTable(Folder(spark, folder), SCHEMA)
    with patch.object(Folder, "move_to"), patch.object(Folder, "remove"):
        table.append(pairs(spark, (1, 1)), "monday")
    table.append(pairs(spark, (1, 1)), "monday")
    assert len(list(Path(folder).glob("*/part-*"))) == 2
    streamed_rows = []
    stream_writer = table.stream().writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    query = stream_writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "follower")
    )
    query.awaitTermination()
    assert streamed_rows == collect_sorted_rows(table.read()) == [(1, 1)]
