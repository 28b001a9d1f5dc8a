"""File-level validation of logs given as ``(file_name, line_id, line)`` rows.

File sizes can be heavily skewed, so no step shuffles an entire file to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from scoreloom.functions.lines import is_valid, parse_fields
from scoreloom.functions.numbers import difference
from scoreloom.operators.ordered import MAX, compute_running_aggregates
from scoreloom.operators.parsing import parse_lines, with_parse_errors
from scoreloom.operators.summaries import KeySummary, summarize
from scoreloom.operators.totals import aggregate_scores


@dataclass(frozen=True)
class CheckedFiles:
    """Log files and their per-file strict-mode validation results."""

    log: DataFrame
    files: KeySummary

    @classmethod
    def of(cls, log: DataFrame) -> "CheckedFiles":
        invalid_id = when(~is_valid(col("line")), col("line_id")).alias("invalid_id")
        file_stats = (
            log.select("file_name", invalid_id)
            .groupBy("file_name")
            .agg(
                count("*").alias("weight"),
                count("invalid_id").alias("invalid_lines"),
                F.min("invalid_id").alias("first_invalid_id"),
            )
        )
        return cls(
            log, summarize(file_stats, ["file_name"], failed=count("first_invalid_id"))
        )

    @property
    def failed_count(self) -> int:
        return self.files.metrics["failed"]

    def verdicts(self) -> DataFrame:
        """Return each file's total and invalid line counts and 1-based first invalid line."""
        up_to_first_error = when(col("line_id") <= col("first_invalid_id"), 1)
        return (
            self._lines_with_verdict()
            .groupBy("file_name")
            .agg(
                count("*").alias("line_count"),
                F.max("invalid_lines").alias("invalid_lines"),
                F.sum(up_to_first_error).alias("first_invalid_no"),
            )
            .withColumn("passes", col("invalid_lines") == 0)
        )

    def failures(self) -> DataFrame:
        """Return each failed file's first invalid line, 1-based ``line_no`` and error message."""
        leading_lines = self._lines_with_verdict().filter(
            col("line_id") <= col("first_invalid_id")
        )
        line_numbers = leading_lines.groupBy("file_name").agg(
            count("*").alias("line_no")
        )
        first_errors = leading_lines.filter(col("line_id") == col("first_invalid_id"))
        columns = ("file_name", "invalid_lines", "line_id", "line_no", "line")
        return with_parse_errors(
            first_errors.join(line_numbers, "file_name").select(*columns)
        )

    def user_totals(self) -> DataFrame:
        """Return the total score per file and user, skipping files with invalid lines."""
        valid_file_lines = self._lines_with_verdict().filter(col("invalid_lines") == 0)
        events = valid_file_lines.withColumns(parse_fields(col("line")))
        return aggregate_scores(events, "file_name", "user_id").drop("events")

    def _lines_with_verdict(self) -> DataFrame:
        return self.files.join_to(self.log)


def audit_time_order(log: DataFrame) -> DataFrame:
    """Return each file's count of valid lines with out-of-order timestamps and the maximum lag."""
    events = parse_lines(log, strict=False)
    lines = compute_running_aggregates(
        events, ["line_id"], {"ts_ms": MAX}, by="file_name", keep=["ts_ms"], layout=log
    )
    lag_ms = greatest(difference("ts_ms_before", "ts_ms"), lit(0))
    return lines.groupBy("file_name").agg(
        count("*").alias("events"),
        count_if(lag_ms > 0).alias("out_of_order"),
        F.max(lag_ms).alias("max_behind_ms"),
    )
