"""CLI subcommands. Each returns a result DataFrame or a streaming job that has not started yet."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreloom.cli import options as opt
from scoreloom.durations import HOUR
from scoreloom.jobs import batch, merges, streams
from scoreloom.operators.file_checks import CheckedFiles
from scoreloom.operators.parsing import filter_complete_events
from scoreloom.pane_spec import (
    ALL_TIME_PERIOD_MS,
    FRESH_HOURLY,
    SESSION_GAP_MS,
    TEAM_WINDOW_MS,
    PaneSpec,
)
from scoreloom.plans.catalog import get_all_queries
from scoreloom.schema import ARRIVAL_ORDER, TIME_ORDER
from scoreloom.sources.files import read_log, read_parquet, stream_events
from scoreloom.storage.files import write_table
from scoreloom.streaming.backlog import LogBacklog, build_rate_limited_job
from scoreloom.streaming.job import StreamJob
from scoreloom.streaming.live import LiveTeamPanes
from scoreloom.streaming.recorded import FinalTeamTotals, RecordedTeamPanes
from scoreloom.streaming.sessions import PlaySessions
from scoreloom.streaming.totals import (
    DeduplicatedUserTotals,
    Leaderboards,
    resumed_user_totals,
)
from scoreloom.streaming.windows import TeamWindowUpdates

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | StreamJob]


class Command(NamedTuple):
    run: CommandHandler
    options: opt.Options
    epilog: str | None


COMMANDS: dict[str, Command] = {}


def command(
    options: opt.Options, epilog: str | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, options | opt.SHOW, epilog
        )
        return handler

    return register


@command(opt.LINES_INPUT | opt.NEW_OUTPUT_DIR | opt.LENIENT | opt.WRAP32)
def user_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum scores per user from text files and write the formatted records."""
    return batch.run_user_scores(
        spark, args.input, args.output, strict=not args.lenient, wrapped=args.wrap32
    )


@command(
    opt.LINES_INPUT | opt.JOB_OUTPUT_DIR | opt.LENIENT | opt.WRAP32 | opt.window(HOUR)
)
def hourly_team_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum scores per team and hour from text files; a rerun overwrites the results."""
    return batch.run_hourly_team_scores(
        spark,
        args.input,
        args.output,
        args.window,
        strict=not args.lenient,
        wrapped=args.wrap32,
    )


@command(opt.LINE_STREAM_OPTIONS | opt.window(TEAM_WINDOW_MS))
def team_scores(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream team totals per 20-second window, emitting each once when its window closes."""
    return streams.team_scores(
        spark, _build_line_input(args), args.output, args.window, wrapped=args.wrap32
    )


@command(
    opt.LINES_INPUT
    | opt.JOB_OUTPUT_DIR
    | {
        "step_bytes": {
            "type": int,
            "help": "most input in one step, but at least one whole file",
        }
    }
    | opt.LENIENT
    | opt.WRAP32
    | opt.window(TEAM_WINDOW_MS)
    | opt.streaming_options("finish")
)
def log_backlog(spark: SparkSession, args: Namespace) -> StreamJob:
    """Aggregate overlapping server logs into 20-second team totals, paced by the slowest file."""
    job_kwargs = {"strict": not args.lenient, "wrapped": args.wrap32}
    return LogBacklog(
        spark, args.input, args.output, args.step_bytes, args.window, **job_kwargs
    )


@command(opt.LINE_STREAM_OPTIONS | opt.PANE_OPTIONS)
def fresh_team_scores(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream hourly team totals as early, on-time and late panes."""
    spec = _build_pane_spec(args)
    return streams.fresh_team_scores(
        spark, _build_line_input(args), args.output, spec, wrapped=args.wrap32
    )


@command(
    opt.LINE_STREAM_OPTIONS
    | opt.duration_option("--period", ALL_TIME_PERIOD_MS, "time between publications")
    | opt.flag_option(
        "--own-timers", "count the period from each user's own first line"
    )
    | opt.count(
        "--keep", None, "keep only a run's last so many publications (default all)"
    )
)
def all_time_user_scores(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream every user's all-time total every 10 minutes."""
    shared_timer_factory = partial(streams.all_time_user_scores, keep=args.keep)
    job_factory = streams.live_user_scores if args.own_timers else shared_timer_factory
    return job_factory(
        spark, _build_line_input(args), args.output, args.period, wrapped=args.wrap32
    )


@command(opt.LINES_INPUT | opt.NEW_OUTPUT_DIR)
def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which text files would fail in strict mode, and at which line."""
    return write_table(
        CheckedFiles.of(read_log(spark, args.input)).verdicts(), args.output
    )


@command(opt.LINES_INPUT | opt.NEW_OUTPUT_DIR)
def strict_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum user scores per text file; files with invalid lines are reported instead."""
    totals = batch.run_strict_per_file(
        read_log(spark, args.input), f"{args.output}/failures"
    )
    return write_table(totals, f"{args.output}/totals")


@command(
    opt.LINES_INPUT
    | opt.JOB_OUTPUT_DIR
    | opt.FEED
    | opt.FILES_PER_BATCH
    | opt.streaming_options("catch-up")
)
def ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Ingest new files into an event table partitioned by day, quarantining invalid lines."""
    source = streams.LineInput(
        args.input, args.feed, files_per_batch=args.files_per_batch
    )
    return streams.ingest(spark, source, args.output)


@command(opt.EVENTS_INPUT | opt.NEW_OUTPUT_DIR)
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export events as formatted text records."""
    return batch.export_records(
        read_parquet(spark, args.input, "score_events"), args.output
    )


@command(opt.EVENTS_INPUT | opt.NEW_OUTPUT_DIR | opt.HOURLY_WITH_LATENESS)
def split_late(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write events partitioned by whether the hourly job accepts them or drops them as too late."""
    return batch.split_late_events(
        _read_events(spark, args), args.output, _build_window_spec(args)
    )


@command(
    opt.EVENTS_INPUT
    | opt.JOB_OUTPUT_DIR
    | opt.window(HOUR)
    | opt.count(
        "--factor", batch.SUSPECT_FACTOR, "suspect beyond so many times the median"
    )
)
def screen_cheats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag users with implausibly high hourly scores and compute team totals without them."""
    return batch.run_cheat_detection(
        _read_events(spark, args), args.output, args.window, args.factor
    )


@command(opt.EVENTS_INPUT | opt.JOB_OUTPUT_DIR | opt.HOURLY_WITH_LATENESS)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill stored hourly team totals with the events that were dropped as too late."""
    table = merges.PublishedTeamTotals(spark, args.output)
    return table.backfill(_read_events(spark, args), _build_window_spec(args))


@command(
    opt.EVENTS_INPUT
    | opt.JOB_OUTPUT_DIR
    | {"load": {"help": "name of this load; a name that is sent again counts once"}}
    | {
        "--opening": {
            "metavar": "PATH",
            "help": "Parquet totals that a new table starts from",
        }
    }
)
def merge_user_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of events into the stored table of all-time user totals."""
    table = merges.UserTotals(spark, args.output)
    if args.opening:
        table.open(read_parquet(spark, args.opening, "opening_totals"))
    table.merge(_read_events(spark, args), args.load)
    return table.outcomes(args.load)


@command(opt.EVENTS_INPUT | opt.JOB_OUTPUT_DIR | opt.window(HOUR))
def merge_team_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge events for complete arrival days into the stored table of hourly team totals."""
    table = merges.DailyTeamTotals(spark, args.output, args.window)
    table.merge(_read_events(spark, args))
    return table.read()


@command(opt.EVENT_STREAM_OPTIONS | opt.window(HOUR) | opt.lateness(0))
def final_team_totals(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream each hourly team total exactly once, when its window stops accepting events."""
    return _build_event_stream_job(
        spark, args, partial(FinalTeamTotals, spec=_build_window_spec(args))
    )


@command(
    opt.EVENT_STREAM_OPTIONS
    | opt.PANE_OPTIONS
    | opt.flag_option("--live", "time the panes by the wall clock")
)
def team_panes(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream early, on-time and late team totals over typed events."""
    job_cls, order_cols = (
        (LiveTeamPanes, TIME_ORDER) if args.live else (RecordedTeamPanes, ARRIVAL_ORDER)
    )
    return _build_event_stream_job(
        spark, args, partial(job_cls, spec=_build_pane_spec(args)), order_cols
    )


@command(
    opt.EVENT_STREAM_OPTIONS
    | opt.HOURLY_WITH_LATENESS
    | opt.duration_option("--period", FRESH_HOURLY.early_ms, "time between upserts")
)
def serve_team_totals(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a serving table of hourly team totals, including open windows."""
    spec = PaneSpec(args.window, early_ms=args.period, lateness_ms=args.lateness)
    return _build_event_stream_job(
        spark, args, partial(TeamWindowUpdates, spec=spec), TIME_ORDER
    )


@command(
    opt.EVENT_STREAM_OPTIONS | {"opening": {"help": "Parquet totals brought forward"}}
)
def serve_user_totals(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a serving table of all-time user totals, initialized from the opening totals."""
    opening_totals = read_parquet(spark, args.opening, "opening_totals")
    return _build_event_stream_job(
        spark, args, partial(resumed_user_totals, opening=opening_totals)
    )


@command(opt.EVENT_STREAM_OPTIONS)
def serve_deduplicated(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a serving table of all-time user totals, deduplicating events by id."""
    return _build_event_stream_job(spark, args, DeduplicatedUserTotals)


@command(
    opt.EVENT_STREAM_OPTIONS
    | opt.duration_option("--gap", SESSION_GAP_MS, "longest pause in a session")
)
def play_sessions(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a table of each user's play sessions and their scores."""
    return _build_event_stream_job(spark, args, partial(PlaySessions, gap_ms=args.gap))


@command(
    opt.EVENT_STREAM_OPTIONS
    | opt.count("--size", 100, "places on a board")
    | opt.duration_option("--period", ALL_TIME_PERIOD_MS, "time between refreshes")
)
def leaderboards(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain the all-time user and team leaderboards."""
    return _build_event_stream_job(
        spark, args, partial(Leaderboards, size=args.size, period_ms=args.period)
    )


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(query_fn).splitlines()[0]
        for name, query_fn in get_all_queries().items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


@command(
    {
        "name": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "one of those below",
        },
        "data_dir": {"help": "folder that holds the tables"},
        "--output": {
            "metavar": "PATH",
            "help": "new folder for the result, as Parquet",
        },
    },
    epilog=_format_query_list(),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query over a directory of Parquet tables."""
    results = get_all_queries()[args.name](spark, args.data_dir)
    return write_table(results, args.output) if args.output else results


def _build_line_input(args: Namespace) -> streams.LineInput:
    return streams.LineInput(
        args.input, args.feed, not args.lenient, args.files_per_batch
    )


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_complete_events(read_parquet(spark, args.input, "score_events"))


def _build_event_stream_job(
    spark: SparkSession,
    args: Namespace,
    job_factory: Callable[..., StreamJob],
    order_cols: Sequence[str] = ARRIVAL_ORDER,
) -> StreamJob:
    events = stream_events(spark, args.input)
    bound_factory = partial(job_factory, folder=args.output)
    return build_rate_limited_job(
        events, bound_factory, args.output, order_cols, args.files_per_batch
    )


def _build_window_spec(args: Namespace) -> PaneSpec:
    return PaneSpec(args.window, lateness_ms=args.lateness)


def _build_pane_spec(args: Namespace) -> PaneSpec:
    return PaneSpec(
        args.window, args.early, args.late, args.lateness, not args.discarding
    )
