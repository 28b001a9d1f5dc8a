"""Processing-time and watermark helpers, and a heartbeat that triggers batches on idle streams."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    timestamp_millis,
    unix_millis,
)

from scoreloom.durations import SECOND, to_spark_interval, require_non_negative

# About 126,000 years: just under half of Spark's timestamp range after the Unix epoch.
_CLOCK_RANGE_MS = 4 * 10**15


def wall_clock_ms() -> int:
    return int(time.time() * SECOND)


def batch_time_ms() -> Column:
    """Return the batch start time. Spark checkpoints it, so it is stable across retries."""
    return unix_millis(current_timestamp())


def watermark_timestamp(window_ms: int) -> Column:
    """Convert event time to a timestamp suitable for Spark's watermark.

    The watermark starts at the Unix epoch and would immediately drop earlier events, so timestamps
    are shifted forward by a whole number of windows. Out-of-range values are clamped, which can
    delay a window's expiry but never makes it expire early.
    """
    offset_ms = _CLOCK_RANGE_MS // window_ms * window_ms
    clamped_ms = least(greatest("ts_ms", lit(-offset_ms)), lit(offset_ms))
    return timestamp_millis(clamped_ms + offset_ms)


def with_watermark(df: DataFrame, lateness_ms: int = 0) -> DataFrame:
    """Add a watermark that lags the maximum ``clock`` of previous batches by ``lateness_ms``."""
    require_non_negative(lateness_ms=lateness_ms)
    return df.withWatermark("clock", to_spark_interval(lateness_ms))


def with_heartbeat(df: DataFrame) -> DataFrame:
    """Force a batch on every trigger, even without new input. Adds no rows."""
    heartbeat_df = df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    empty_df = heartbeat_df.filter(col("value") < 0).select()
    return df.unionByName(empty_df, allowMissingColumns=True)
