"""Batch jobs that read score lines or events and write the results to files.

With ``strict``, a job fails on an invalid line; otherwise invalid lines are skipped. With
``wrapped``, formatted totals emulate signed 32-bit integer overflow.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scoreloom.durations import HOUR
from scoreloom.functions.records import printed, format_team_total, format_user_total
from scoreloom.operators.file_checks import CheckedFiles
from scoreloom.operators.history import History
from scoreloom.operators.lateness import classify_event_timeliness
from scoreloom.operators.parsing import get_invalid_lines, parse_lines
from scoreloom.operators.screening import Screening
from scoreloom.operators.totals import (
    EARLIEST_OF_TEAM,
    EARLIEST_OF_USER,
    aggregate_scores,
    aggregate_tumbling_scores,
)
from scoreloom.pane_spec import FRESH_HOURLY, PaneSpec
from scoreloom.sources.files import read_lines
from scoreloom.storage.files import write_records, write_table
from scoreloom.storage.folders import Folder
from scoreloom.storage.scratch import materialize
from scoreloom.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

# Flag users whose score exceeds this multiple of the median player's score.
SUSPECT_FACTOR = 20

_TEAM_SCORES_SCHEMA = """
    team_id INT, window_start BIGINT, window_end BIGINT, score BIGINT, events BIGINT,
    first_user_id BIGINT, first_ts_ms BIGINT, printed STRING
"""


def run_user_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = True,
    wrapped: bool = False,
) -> DataFrame:
    """Sum scores per user, write the formatted records to a new directory, and return the totals.

    Each record includes the team and timestamp of the user's earliest event.
    """
    events = parse_lines(read_lines(spark, input_path), strict=strict)
    # Materialize first, so a run that fails on an invalid line leaves no output directory behind.
    totals = materialize(
        aggregate_scores(events, "user_id", first=EARLIEST_OF_USER)
    ).frame
    records = totals.withColumn("printed", format_user_total(wrapped=wrapped))
    write_records(records, output_path)
    return records


def run_hourly_team_scores(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window_ms: int = HOUR,
    *,
    strict: bool = True,
    wrapped: bool = False,
) -> DataFrame:
    """Sum scores per team and window, publish the totals as a table, and return it.

    A rerun replaces the rows visible to any Parquet reader. A failed run leaves the previous
    version intact.
    """
    events = parse_lines(read_lines(spark, input_path), strict=strict)
    totals = aggregate_tumbling_scores(
        events, "team_id", window_ms, first=EARLIEST_OF_TEAM
    )
    records = totals.withColumn("printed", format_team_total(wrapped=wrapped))
    return VersionedTable(Folder(spark, output_path), _TEAM_SCORES_SCHEMA).publish(
        records
    )


def read_team_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of the last successful `run_hourly_team_scores` call from ``path``."""
    return VersionedTable(Folder(spark, path), _TEAM_SCORES_SCHEMA).read()


def run_cheat_detection(
    events: DataFrame,
    output_path: str,
    window_ms: int = HOUR,
    factor: int = SUSPECT_FACTOR,
) -> DataFrame:
    """Write suspected cheaters to ``review`` and team totals excluding them to ``totals``.

    Returns the team totals. A rerun overwrites both outputs.
    """
    folder = Folder(events.sparkSession, output_path)
    screening = Screening.of(events, window_ms, factor)
    suspects = screening.suspects()
    totals = screening.team_totals()
    VersionedTable(folder / "review", suspects.schema).publish(suspects)
    return VersionedTable(folder / "totals", totals.schema).publish(totals)


def run_strict_per_file(log_lines: DataFrame, report_path: str) -> DataFrame:
    """Return user totals for each file that passes strict validation.

    Invalid files are listed in a Parquet report with the failing line and error message.
    """
    checked_files = CheckedFiles.of(log_lines)
    write_table(checked_files.failures(), report_path)
    if checked_files.failed_count:
        logger.warning(
            "%d files fail a strict run; see %s",
            checked_files.failed_count,
            report_path,
        )
    return checked_files.user_totals()


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the raw invalid lines with their validation errors and return the stored table."""
    return write_table(get_invalid_lines(lines), output_path)


def export_records(events: DataFrame, output_path: str) -> DataFrame:
    """Write all events, even incomplete ones, as text and return the lines with ``event_id``."""
    records = events.select("event_id", printed().alias("printed"))
    write_records(records, output_path)
    return records


def split_late_events(
    events: DataFrame, output_path: str, spec: PaneSpec = FRESH_HOURLY
) -> DataFrame:
    """Classify events by lateness and write them to ``output=accepted`` and ``output=dropped``.

    Both partitions are written in a single pass. Returns the stored rows from both.
    """
    classified_events = classify_event_timeliness(History.of_events(events, spec))
    output_partition = when(col("timing") == "DROPPED", "dropped").otherwise("accepted")
    return write_table(
        classified_events.withColumn("output", output_partition), output_path, "output"
    )
