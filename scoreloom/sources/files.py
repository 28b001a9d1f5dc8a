"""Batch and streaming readers for score line and score event files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scoreloom.operators.parsing import filter_complete_events
from scoreloom.schema import TABLE_SCHEMAS
from scoreloom.session import limit_listing_parallelism

# Split on line feeds only. Carriage returns stay in the line and are treated as whitespace.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a folder, as ``(file_name, line)`` rows."""
    return _select_file_lines(spark.read.text(path, **_TEXT_OPTIONS))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding a ``line_id`` that increases, with gaps, in each file.

    Large files are read as parallel splits. The ID combines the split's offset in KiB with the
    row index in its partition, which supports files of up to 1 TiB without a shuffle.
    """
    split_offset_kib = shiftright("_metadata.file_block_start", 10)
    line_id = (split_offset_kib * 2**_ROW_BITS + row_index_in_partition()).alias(
        "line_id"
    )
    return _select_file_lines(spark.read.text(path, **_TEXT_OPTIONS), line_id)


def read_split_lines(spark: SparkSession, path: str, since_ms: int = 0) -> DataFrame:
    """Read ``(split_start, file_name, line)`` rows from files modified at or after ``since_ms``."""
    limit_listing_parallelism(spark)
    text_df = spark.read.text(path, **_TEXT_OPTIONS)
    is_modified = col("_metadata.file_modification_time") >= timestamp_millis(
        lit(since_ms)
    )
    return _select_file_lines(text_df.filter(is_modified), _split_start())


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(file_name, changed_ms)`` for all files under the path without opening them."""
    limit_listing_parallelism(spark)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    modified_ms = unix_millis("_metadata.file_modification_time")
    return files.select("_metadata.file_path", modified_ms).toDF(
        "file_name", "changed_ms"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines in the `read_lines` format, processing new files oldest first.

    Use ``files_per_batch`` only for jobs that do not depend on event order. Order-sensitive jobs
    get bounded batches from `scoreloom.streaming.backlog.OrderedBacklog`.
    """
    return _select_file_lines(
        _build_stream_reader(spark, files_per_batch).text(path, **_TEXT_OPTIONS)
    )


def stream_split_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines in the `read_split_lines` format. Each batch reads one or more whole files."""
    reader = _build_stream_reader(spark, files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _select_file_lines(reader.text(path, **_TEXT_OPTIONS), _split_start())


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the collector's ``(line_id, arrival_ms, line)`` Parquet files, like `stream_lines`."""
    return _stream_table(spark, path, "score_feed", files_per_batch)


def stream_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream the queue's Parquet event files, adding ``file_name`` and dropping incomplete rows."""
    return filter_complete_events(
        with_file_name(_stream_table(spark, path, "score_events", None))
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Add a ``file_name`` column to a DataFrame read directly from a file source."""
    return df.withColumn("file_name", col("_metadata.file_path"))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream all Parquet files under the path, oldest first."""
    reader = _build_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(path, recursiveFileLookup=True)


def _stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    return stream_parquet(spark, path, TABLE_SCHEMAS[table_name], files_per_batch)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    limit_listing_parallelism(spark)
    # By default, Spark silently skips new files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def _split_start() -> Column:
    """Return the starting byte offset of the row's input split."""
    return col("_metadata.file_block_start").alias("split_start")


def _select_file_lines(text_df: DataFrame, *leading_cols: Column) -> DataFrame:
    file_name = col("_metadata.file_path").alias("file_name")
    return text_df.select(*leading_cols, file_name, col("value").alias("line"))
