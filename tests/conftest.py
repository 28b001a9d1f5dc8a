"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoreloom import session
from tests.samples import StreamInputDir, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=session.SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark


@pytest.fixture(scope="session")
def stretched_spark(spark):
    """Return a session that forces the large-table code paths even for small inputs."""
    large_table_session = spark.newSession()
    large_table_session.conf.set(session.MAX_BROADCAST_BYTES, "0")
    large_table_session.conf.set(session.MAX_SINGLE_TASK_ROWS, "0")
    large_table_session.conf.set(session.MIN_BLOCK_ROWS, "4")
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return large_table_session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDir(tmp_path)


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path for a job or table."""
    return str(tmp_path / "output")
