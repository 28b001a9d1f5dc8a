"""SparkSession setup for the CLI and accessors for the library's session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams replan the same steps in every micro-batch. Cache the generated code, including across
    # restarts, where artifact isolation would otherwise give each run its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the JVM calls that record each column's call site.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_BROADCAST_BYTES = "spark.scoreloom.maxBroadcastBytes"
MAX_SINGLE_TASK_ROWS = "spark.scoreloom.maxSingleTaskRows"
MIN_BLOCK_ROWS = "spark.scoreloom.minBlockRows"
MAX_REPLAY_BATCH_ROWS = "spark.scoreloom.maxInstalmentRows"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 16

_settings_lock = RLock()


def build_session(app_name: str) -> SparkSession:
    """Build a session, leaving the master and resource sizing to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size at which a summary is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def max_single_task_rows(spark: SparkSession) -> int:
    """Return the maximum precomputed row count at which data is processed in a single task."""
    return int(spark.conf.get(MAX_SINGLE_TASK_ROWS, "250000"))


def min_block_rows(spark: SparkSession) -> int:
    """Return the minimum average number of rows per block when splitting ordered data."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, "1000"))


def max_replay_batch_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per replay batch."""
    return int(spark.conf.get(MAX_REPLAY_BATCH_ROWS, "2000000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to about one task per core, unless already configured.

    Spark would otherwise launch one task per path, with result overhead far larger than the listing.
    The setting is not restored, because a stream keeps listing with the session that created it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM_KEY, max(cores, _MIN_LISTING_PARALLELISM))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
