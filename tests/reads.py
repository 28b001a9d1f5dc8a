"""Test helper for counting the rows a job reads from storage."""

from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf
from pyspark.sql.streaming import DataStreamReader


@contextmanager
def counting_rows_read(spark):
    """Yield an accumulator counting rows read from files opened in the block, including rescans."""
    rows_read = spark.sparkContext.accumulator(0)
    count_row = udf(
        lambda: rows_read.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()

    def wrap_with_counter(read_method):
        return lambda *args, **options: read_method(*args, **options).filter(
            count_row()
        )

    with ExitStack() as stack:
        for reader in (DataFrameReader, DataStreamReader):
            for name in ("load", "parquet", "text"):
                stack.enter_context(
                    patch.object(reader, name, wrap_with_counter(getattr(reader, name)))
                )
        yield rows_read
