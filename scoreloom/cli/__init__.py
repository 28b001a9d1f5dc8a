"""Command-line interface with one subcommand per job and one for the built-in queries."""

import argparse
import inspect
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from scoreloom.cli.commands import COMMANDS
from scoreloom.session import build_session
from scoreloom.streaming.job import StreamJob
from scoreloom.streaming.sinks import show_on_console


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job_or_df = COMMANDS[args.command].run(
        build_session(f"scoreloom {args.command}"), args
    )
    results = (
        _run_stream(job_or_df, args) if isinstance(job_or_df, StreamJob) else job_or_df
    )
    if args.show:
        _format_for_display(results).show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Score analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        help_text = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def _run_stream(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    if args.run == "finish":
        job.finish()
    elif args.run == "catch-up":
        job.catch_up()
    else:
        with job.running() as run, ExitStack() as stack:
            if args.show:
                stack.callback(
                    show_on_console(_format_for_display(job.emitted()), args.show).stop
                )
            run.follow()
    return job.results()


def _format_for_display(df: DataFrame) -> DataFrame:
    """If ``printed`` exists, select it and any ``pane_kind`` column; otherwise keep all columns."""
    display_cols = [name for name in ("pane_kind", "printed") if name in df.columns]
    return df.select(*display_cols) if "printed" in display_cols else df
