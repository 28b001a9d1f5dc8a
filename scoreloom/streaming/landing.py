"""Ingest raw lines as typed events and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.durations import DAY
from scoreloom.functions.lines import validation_error, is_valid, parse_fields
from scoreloom.functions.time import window_start
from scoreloom.schema import SCORE_FIELDS
from scoreloom.streaming.job import StreamJob
from scoreloom.streaming.sinks import FileSink


class LandingJob(StreamJob):
    """Routes each line to ``landed/kind=events/day_start=...`` or ``landed/kind=quarantine``.

    Both are partitions of one file sink, so the input is read once and each batch commits to both
    atomically. Columns other than ``line`` are preserved in both. The job's results are the
    events; filtering on ``day_start``, the UTC day of ``ts_ms``, enables partition pruning.
    """

    def __init__(self, lines: DataFrame, folder: str, name: str = "landing") -> None:
        line, valid = col("line"), col("valid")
        classified_lines = (
            lines.withColumn("valid", is_valid(line))
            .withColumns(parse_fields(when(valid, line)))
            .withColumns(
                {
                    "line": when(~valid, line),
                    "fault": when(~valid, validation_error(line)),
                    "kind": when(valid, "events").otherwise("quarantine"),
                    "day_start": window_start("ts_ms", DAY),
                }
            )
        )
        super().__init__(lines, folder, name)
        self._output = FileSink(classified_lines.drop("valid"), self._folder / "landed")

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with ``reason``, ``field_no`` and ``message`` columns."""
        lines = self._output.read().filter(col("kind") == "quarantine")
        return lines.select("*", "fault.*").drop(
            "kind", "fault", "day_start", *SCORE_FIELDS
        )

    def _presented(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("kind") == "events").drop("kind", "line", "fault")

    def _writer(self) -> DataStreamWriter:
        return self._output.writer().partitionBy("kind", "day_start")
