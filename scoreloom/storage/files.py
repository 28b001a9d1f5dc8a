"""One-off outputs. A folder that already exists is never written over."""

from pyspark.sql import DataFrame


def write_records(records: DataFrame, path: str) -> None:
    """Write the ``printed`` column as text, one record per line."""
    records.select("printed").write.text(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the DataFrame as Parquet and return the stored table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
