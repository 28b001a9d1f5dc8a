"""Queries that parse, validate, ingest and format score lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from scoreloom.durations import HOUR
from scoreloom.functions.time import event_time, window_start
from scoreloom.jobs.batch import export_records, quarantine_lines, run_strict_per_file
from scoreloom.jobs.streams import LineInput, ingest
from scoreloom.operators.file_checks import CheckedFiles, audit_time_order
from scoreloom.operators.parsing import parse_lines
from scoreloom.schema import SCORE_FIELDS
from scoreloom.sources.replay import Replay, restore_log_files
from scoreloom.sources.tables import read_table
from scoreloom.storage.scratch import new_scratch_path


def parse_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed lines into typed events with a timestamp."""
    events = parse_lines(read_table(spark, data_dir, "score_feed"), strict=False)
    return events.select(
        "line_id", *SCORE_FIELDS, event_time("ts_ms").alias("event_time")
    )


def quarantine_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines with the rejection reason and the failing field."""
    quarantined = quarantine_lines(
        read_table(spark, data_dir, "score_feed"), new_scratch_path(spark)
    )
    return quarantined.select("line_id", "line", "reason", "field_no")


def validate_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log file would pass a strict run and, if not, the failing line."""
    return CheckedFiles.of(read_table(spark, data_dir, "score_log")).verdicts()


def user_scores_strict_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user totals from one strict run per log file, omitting files with invalid lines."""
    return run_strict_per_file(
        read_table(spark, data_dir, "score_log"), new_scratch_path(spark)
    )


def strict_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing line and error message for each log file that fails a strict run."""
    return CheckedFiles.of(read_table(spark, data_dir, "score_log")).failures()


def ascending_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each log file's deviation from the ascending event times that window jobs assume."""
    return audit_time_order(read_table(spark, data_dir, "score_log"))


def ingest_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion twice on the same log files and summarize the event table by day."""
    log_dir = restore_log_files(read_table(spark, data_dir, "score_log"))
    job = ingest(spark, LineInput(log_dir), new_scratch_path(spark))
    job.catch_up()
    job.catch_up()
    return (
        job.results()
        .groupBy("day_start")
        .agg(
            count("*").alias("events"),
            F.sum("score").alias("score"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms"),
        )
    )


def ingest_score_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion stream's stored events and quarantined lines by arrival hour."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "score_feed"))
    job = ingest(spark, LineInput(replay.inbox, feed=True), new_scratch_path(spark))
    replay.play(job.catch_up)
    job.finish()
    ingested = job.results().unionByName(job.quarantine(), allowMissingColumns=True)
    return ingested.groupBy(window_start("arrival_ms", HOUR).alias("arrival_hour")).agg(
        count("score").alias("stored_events"),
        count("reason").alias("quarantined_lines"),
        zeroifnull(F.sum("score")).alias("score"),
    )


def render_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all event rows, including incomplete ones, as formatted text records."""
    return export_records(
        read_table(spark, data_dir, "score_events"), new_scratch_path(spark)
    )
