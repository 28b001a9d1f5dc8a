"""Shared CLI arguments, defined as ``{flag: argparse keyword arguments}``."""

import argparse
from typing import Any

from scoreloom.durations import format_duration, parse_duration
from scoreloom.pane_spec import FRESH_HOURLY

Options = dict[str, dict[str, Any]]


def flag_option(flag: str, help_text: str) -> Options:
    return {flag: {"action": "store_true", "help": help_text}}


def count(flag: str, default: int | None, help_text: str) -> Options:
    return {flag: {"type": int, "default": default, "metavar": "N", "help": help_text}}


def duration_option(flag: str, default_ms: int, help_text: str) -> Options:
    help_text = f"{help_text} (default {format_duration(default_ms)})"
    return {
        flag: {
            "type": _parse_duration_arg,
            "default": default_ms,
            "metavar": "TIME",
            "help": help_text,
        }
    }


def window(default_ms: int) -> Options:
    return duration_option("--window", default_ms, "length of a window")


def lateness(default_ms: int) -> Options:
    return duration_option(
        "--lateness", default_ms, "how far past its end a window takes events"
    )


def streaming_options(default_mode: str) -> Options:
    return {
        "--run": {
            "choices": ["finish", "catch-up", "follow"],
            "default": default_mode,
            "help": "take the files that are there as the whole input, take them and leave windows "
            f"open for a later run, or keep waiting for new files (default {default_mode})",
        },
    }


def _parse_duration_arg(text: str) -> int:
    try:
        return parse_duration(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


SHOW = count("--show", 20, "result rows to print")
LINES_INPUT = {"input": {"help": "file or folder of score lines"}}
EVENTS_INPUT = {"input": {"help": "folder of typed events in Parquet files"}}
NEW_OUTPUT_DIR = {"output": {"help": "folder for the results; it must not exist yet"}}
JOB_OUTPUT_DIR = {
    "output": {"help": "the job's own folder; give the same one to carry on"}
}

LENIENT = flag_option("--lenient", "skip invalid lines instead of failing")
WRAP32 = flag_option("--wrap32", "print totals as a 32-bit adder gives them")
FEED = flag_option("--feed", "the input is the collector's Parquet feed, not text")
FILES_PER_BATCH = count(
    "--files-per-batch", None, "work off a backlog by so many files' worth at a time"
)
LINE_STREAM_OPTIONS = (
    LINES_INPUT
    | JOB_OUTPUT_DIR
    | FEED
    | LENIENT
    | WRAP32
    | FILES_PER_BATCH
    | streaming_options("finish")
)
EVENT_STREAM_OPTIONS = (
    EVENTS_INPUT | JOB_OUTPUT_DIR | FILES_PER_BATCH | streaming_options("catch-up")
)

HOURLY_WITH_LATENESS = window(FRESH_HOURLY.window_ms) | lateness(
    FRESH_HOURLY.lateness_ms
)
PANE_OPTIONS = (
    HOURLY_WITH_LATENESS
    | duration_option(
        "--early", FRESH_HOURLY.early_ms, "time between early panes; 0s for none"
    )
    | duration_option(
        "--late", FRESH_HOURLY.late_ms, "time between late panes; 0s for none"
    )
    | flag_option("--discarding", "reset the total after the on-time pane")
)
