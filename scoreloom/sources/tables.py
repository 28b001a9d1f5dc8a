"""Readers for the game's tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.parsing import filter_complete_events
from scoreloom.sources.files import read_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``score_events``, dropping rows with missing fields."""
    return filter_complete_events(read_table(spark, data_dir, "score_events"))
