"""Streaming jobs that read score events from an input path.

Input is either ``text`` files with one event per line, or the collector's ``feed``: Parquet files
that also record each line's arrival time. Each function returns a job that is ready to `start`,
`catch_up` or `finish`. A ``wrapped`` job prints its totals with 32-bit integer wraparound.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.durations import require_non_negative
from scoreloom.operators.parsing import parse_lines
from scoreloom.operators.totals import EARLIEST_OF_USER, FirstEventSpec
from scoreloom.pane_spec import (
    ALL_TIME_PERIOD_MS,
    FRESH_HOURLY,
    TEAM_WINDOW_MS,
    PaneSpec,
)
from scoreloom.schema import ARRIVAL_ORDER, TIME_ORDER
from scoreloom.sources.files import (
    stream_feed,
    stream_lines,
    stream_split_lines,
    with_file_name,
)
from scoreloom.streaming.backlog import build_rate_limited_job
from scoreloom.streaming.job import StreamJob
from scoreloom.streaming.landing import LandingJob
from scoreloom.streaming.live import LiveUserPanes, TextTeamPanes
from scoreloom.streaming.recorded import RecordedTeamPanes
from scoreloom.streaming.totals import PublishedUserTotals
from scoreloom.streaming.windows import TeamWindows

_FIRST_TO_ARRIVE = FirstEventSpec(
    order=("arrival_ms", "line_id"), carry=("team_id", "ts_ms")
)


@dataclass(frozen=True)
class LineInput:
    """Source location and read options for a streaming job.

    Attributes:
        path: The input directory.
        feed: Whether the files are the collector's feed rather than text.
        strict: Whether an invalid line fails the job; otherwise it is skipped.
        files_per_batch: Limits each micro-batch to this many files' worth of lines, so a backlog
            is processed incrementally. Does not affect the results.
    """

    path: str
    feed: bool = False
    strict: bool = True
    files_per_batch: int | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return an unordered stream of raw lines."""
        read_stream = stream_feed if self.feed else stream_lines
        return read_stream(spark, self.path, self.files_per_batch)

    def events(self, spark: SparkSession) -> DataFrame:
        """Return an unordered stream of parsed events."""
        return parse_lines(self.lines(spark), strict=self.strict)

    def ordered[Job: StreamJob](
        self,
        spark: SparkSession,
        job_factory: Callable[[DataFrame], Job],
        folder: str,
        order_by: Sequence[str],
    ) -> Job:
        """Build a job that processes pending events in ``order_by`` order."""
        lines = replace(self, files_per_batch=None).lines(spark)
        if self.feed:
            lines = with_file_name(lines).withColumnRenamed("line_id", "event_id")
        events = parse_lines(lines, strict=self.strict)
        return build_rate_limited_job(
            events, job_factory, folder, order_by, self.files_per_batch
        )


def team_scores(
    spark: SparkSession,
    source: LineInput,
    folder: str,
    window_ms: int = TEAM_WINDOW_MS,
    *,
    wrapped: bool = False,
) -> TeamWindows:
    """Build a job that emits each team's total once per window, when the window closes."""
    job_factory = partial(
        TeamWindows, folder=folder, window_ms=window_ms, wrapped=wrapped
    )
    return source.ordered(spark, job_factory, folder, TIME_ORDER)


def fresh_team_scores(
    spark: SparkSession,
    source: LineInput,
    folder: str,
    spec: PaneSpec = FRESH_HOURLY,
    *,
    wrapped: bool = False,
) -> RecordedTeamPanes:
    """Build a job that emits early, on-time and late team totals per window, also as text.

    Feed input uses its recorded arrival times. Text input has none, so it uses wall-clock time and
    is ordered by file name, then line. When the batch size is limited, older files are read first.
    """
    if not source.feed:
        lines = stream_split_lines(spark, source.path, source.files_per_batch)
        return TextTeamPanes(lines, folder, spec, strict=source.strict, wrapped=wrapped)
    options = {"wrapped": wrapped, "as_text": True, "store_batches": True}
    job_factory = partial(RecordedTeamPanes, folder=folder, spec=spec, **options)
    return source.ordered(spark, job_factory, folder, ARRIVAL_ORDER)


def all_time_user_scores(
    spark: SparkSession,
    source: LineInput,
    folder: str,
    period_ms: int = ALL_TIME_PERIOD_MS,
    *,
    wrapped: bool = False,
    keep: int | None = None,
) -> PublishedUserTotals:
    """Build a job that publishes a snapshot of all user totals every period and at end of input.

    Each record has the team and timestamp of the user's first event: by arrival order for feed
    input, or by event time for text input, which has no arrival order.
    """
    require_non_negative(period_ms=period_ms)
    events = source.events(spark)
    first_spec = _FIRST_TO_ARRIVE if source.feed else EARLIEST_OF_USER
    return PublishedUserTotals(
        events, folder, period_ms, first=first_spec, wrapped=wrapped, keep=keep
    )


def live_user_scores(
    spark: SparkSession,
    source: LineInput,
    folder: str,
    period_ms: int = ALL_TIME_PERIOD_MS,
    *,
    wrapped: bool = False,
) -> LiveUserPanes:
    """Build a job that publishes each user's total every period, timed from their first event."""
    return LiveUserPanes(source.events(spark), folder, period_ms, wrapped=wrapped)


def ingest(spark: SparkSession, source: LineInput, folder: str) -> LandingJob:
    """Build a job that loads each file once into a daily event table, quarantining bad lines."""
    return LandingJob(
        source.lines(spark), folder, "ingest-feed" if source.feed else "ingest-log"
    )
