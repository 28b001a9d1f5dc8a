"""Aggregate tables maintained incrementally by batch loads.

Loads are idempotent by name: a resubmitted or resumed load is applied only once.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from scoreloom.durations import DAY, HOUR
from scoreloom.functions.numbers import number, integer_divide
from scoreloom.functions.time import window_start
from scoreloom.operators.history import History
from scoreloom.operators.totals import FirstEventSpec, aggregate_scores
from scoreloom.pane_spec import FRESH_HOURLY, PaneSpec
from scoreloom.schema import ARRIVAL_ORDER
from scoreloom.storage.files import write_table
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize, create_scratch_folder
from scoreloom.storage.tables import KeyedTable, key_bucket

logger = logging.getLogger(__name__)


class UserTotals:
    """All-time user totals, with the team and timestamp of each user's first event."""

    _SCHEMA = """
        user_id BIGINT, team_id INT, score BIGINT, ts_ms BIGINT, first_load STRING, last_load STRING
    """
    _OPENING = "opening"
    _FIRST_TO_ARRIVE = FirstEventSpec(order=ARRIVAL_ORDER, carry=("team_id", "ts_ms"))

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        bucket = key_bucket("user_id")
        self._table = KeyedTable(folder, self._SCHEMA, ["user_id"], part=bucket)

    def open(self, opening_totals: DataFrame) -> None:
        """Initialize the table from the opening totals, unless they were already loaded."""
        if not (self._table.is_new() or self._table.has(self._OPENING)):
            raise ValueError("opening totals must be stored before the first load")
        audit_cols = dict.fromkeys(["first_load", "last_load"], lit(self._OPENING))
        self._table.replace(opening_totals.withColumns(audit_cols), self._OPENING)

    def merge(self, events: DataFrame, load_id: str) -> None:
        """Merge a batch of complete events, updating existing users and inserting new ones."""
        if self._table.has(load_id):
            logger.warning("the load %s has been merged before and is skipped", load_id)
            return
        deltas = materialize(
            aggregate_scores(events, "user_id", first=self._FIRST_TO_ARRIVE)
        ).frame
        existing_totals = self._table.read(keys=deltas)
        joined = deltas.withColumnRenamed("score", "gain").join(
            existing_totals, "user_id", "left"
        )
        is_new = col("first_load").isNull()
        merged_cols = {
            "team_id": when(is_new, col("first_team_id")).otherwise(col("team_id")),
            "ts_ms": when(is_new, col("first_ts_ms")).otherwise(col("ts_ms")),
            "score": zeroifnull("score") + col("gain"),
            "first_load": coalesce("first_load", lit(load_id)),
            "last_load": lit(load_id),
        }
        self._table.upsert(joined.withColumns(merged_cols), load_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def outcomes(self, load_id: str) -> DataFrame:
        """Return all user totals, labeled as inserted, updated or unchanged by the latest load."""
        outcome = (
            when(col("first_load") == load_id, "inserted")
            .when(col("last_load") == load_id, "updated")
            .otherwise("unchanged")
        )
        return (
            self.read().withColumn("outcome", outcome).drop("first_load", "last_load")
        )


class DailyTeamTotals:
    """Team totals per window, updated with one load per UTC arrival day.

    Late events in a load update previously stored windows. The table is partitioned by window
    day, so partitions that a load does not affect are neither read nor rewritten.
    """

    _SCHEMA = """
        team_id INT, window_start BIGINT, score BIGINT, events BIGINT,
        loads BIGINT, last_load_start BIGINT
    """
    # Partition by day modulo this value, so forged timestamps cannot create unbounded partitions.
    _DAYS = 1024

    def __init__(self, spark: SparkSession, path: str, window_ms: int = HOUR) -> None:
        self._folder = Folder(spark, path)
        day_partition = pmod(integer_divide("window_start", DAY), self._DAYS)
        self._table = KeyedTable(
            self._folder, self._SCHEMA, ["team_id", "window_start"], part=day_partition
        )
        self._window_ms = window_ms

    def merge(self, events: DataFrame) -> None:
        """Merge events for complete arrival days, oldest first, skipping days already merged.

        The events are scanned once into totals partitioned by day, regardless of the day count.

        Raises:
            ValueError: If the table uses a different window length, or if the events of an already
                merged day have changed. Nothing is merged in either case.
        """
        self._folder.claim(f"team-totals_{self._window_ms}")
        daily_totals = aggregate_scores(
            events,
            "team_id",
            window_start("ts_ms", self._window_ms).alias("window_start"),
            window_start("arrival_ms", DAY).alias("last_load_start"),
        )
        staging_dir = create_scratch_folder(events.sparkSession, "loads") / "days"
        staged_totals = write_table(
            daily_totals.withColumn("loads", number(1)),
            staging_dir.path,
            "last_load_start",
        )
        checksums = staged_totals.groupBy("last_load_start").agg(
            bit_xor(xxhash64(*staged_totals.columns))
        )
        daily_checksums = sorted(checksums.collect())
        stored_checksums = dict(load_id.split("_") for load_id in self._table.loads())
        for day_start, checksum in daily_checksums:
            if stored_checksums.get(f"day-{day_start}", str(checksum)) != str(checksum):
                raise ValueError(
                    f"the day that starts at {day_start} was merged with other events"
                )
        for day_start, checksum in daily_checksums:
            if f"day-{day_start}" not in stored_checksums:
                deltas = staged_totals.filter(col("last_load_start") == day_start)
                self._merge_day(deltas, f"day-{day_start}_{checksum}")

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge_day(self, deltas: DataFrame, load_id: str) -> None:
        existing_totals = self._table.read(keys=deltas)
        sum_exprs = [F.sum(name).alias(name) for name in ("score", "events", "loads")]
        last_load_start = F.max("last_load_start").alias("last_load_start")
        merged = (
            deltas.unionByName(existing_totals)
            .groupBy(*self._table.key)
            .agg(*sum_exprs, last_load_start)
        )
        self._table.upsert(merged, load_id)


class PublishedTeamTotals:
    """Team totals published by a live job, with support for backfilling dropped events."""

    _SCHEMA = "team_id INT, window_start BIGINT, score BIGINT"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            Folder(spark, path), self._SCHEMA, ["team_id", "window_start"]
        )

    def publish(self, totals: DataFrame, load_id: str) -> None:
        """Upsert a live job's totals, one ``score`` per team and window."""
        self._table.upsert(totals, load_id)

    def backfill(self, events: DataFrame, spec: PaneSpec = FRESH_HOURLY) -> DataFrame:
        """Correct the totals from the full event history and return windows with recovered events.

        An empty table is first seeded with the totals that the live job published. Only rows that
        differ from their corrected total are written, so the backfill is idempotent.
        """
        published_score = when(col("kept_events") > 0, col("kept_score"))
        window_stats = History.of_events(events, spec).tallies()
        window_totals = materialize(
            window_stats.select(
                *self._table.key,
                published_score.alias("published_score"),
                (col("kept_score") + col("dropped_score")).alias("corrected_score"),
                col("dropped_events").alias("recovered_events"),
            )
        ).frame
        if self._table.is_new():
            live_totals = window_totals.withColumnRenamed("published_score", "score")
            self.publish(live_totals.filter(isnotnull("score")), "live")
        corrected_totals = window_totals.withColumnRenamed("corrected_score", "score")
        updates = corrected_totals.join(self.read(), self._table.columns, "left_anti")
        self._table.upsert(updates, f"backfill-{uuid.uuid4().hex}")
        return window_totals.filter(col("recovered_events") > 0)

    def read(self) -> DataFrame:
        return self._table.read()
