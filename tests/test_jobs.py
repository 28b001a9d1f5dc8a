"""End-to-end tests for the jobs and their CLI commands, using synthetic input."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from scoreloom.cli import main
from scoreloom.durations import HOUR, MINUTE
from scoreloom.jobs import batch
from tests.samples import (
    MAX_INT,
    Event,
    create_df,
    collect_sorted_rows,
    make_event,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

LINES = (f"1 7 {MAX_INT} 1000", "1 8 1 25000", "2 7 4 26000", "1 7 5 3600000")


def extract_records(text: str) -> list[str]:
    return sorted(re.findall("User: .*[0-9]", text))


def parse_console_table(text: str, *columns: str) -> list[str]:
    """Parse the given columns of `DataFrame.show()` output into sorted, space-separated rows."""
    header, *rows = (
        line.replace("|", " ").split() for line in text.splitlines() if "|" in line
    )
    return sorted(" ".join(row[header.index(name)] for name in columns) for row in rows)


def read_written_records(folder: str) -> list[str]:
    return extract_records(
        "".join(file.read_text() for file in Path(folder).glob("part-*"))
    )


@pytest.mark.parametrize(
    ("options", "total"), [([], 2147483653), (["--wrap32"], -2147483643)]
)
def test_user_scores_writes_and_prints_records(inbox, folder, capsys, options, total):
    inbox.add_lines(*LINES)
    main(["user-scores", inbox.path, folder, *options])
    expected = [
        f"User: 1 Team: 7 Score: {total} Timestamp: 1000",
        "User: 2 Team: 7 Score: 4 Timestamp: 26000",
    ]
    assert (
        read_written_records(folder)
        == extract_records(capsys.readouterr().out)
        == expected
    )


def test_user_scores_is_strict_by_default_and_never_overwrites(inbox, folder):
    inbox.add_lines("1 2 3 4", "1 2 3 later")
    with pytest.raises(PySparkException, match="ts_ms is not an integer"):
        main(["user-scores", inbox.path, folder])
    main(["user-scores", inbox.path, folder, "--lenient"])
    with pytest.raises(PySparkException, match="already exists"):
        main(["user-scores", inbox.path, folder, "--lenient"])
    assert read_written_records(folder) == ["User: 1 Team: 2 Score: 3 Timestamp: 4"]


def test_rerun_overwrites_hourly_totals_only_on_success(spark, inbox, folder):
    inbox.add_lines("1 7 1 0")
    batch.run_hourly_team_scores(spark, inbox.path, folder)
    inbox.add_lines("2 7 2 3599999", "2 7 -2 -1", "3 7 2 -9")
    totals = batch.run_hourly_team_scores(spark, inbox.path, folder)
    inbox.add_lines("torn")
    with pytest.raises(PySparkException, match="Unknown input format"):
        main(["hourly-team-scores", inbox.path, folder])
    assert collect_sorted_rows(totals, "window_start", "score", "first_user_id") == [
        (-HOUR, 0, 3),
        (0, 3, 1),
    ]
    assert collect_sorted_rows(
        batch.read_team_scores(spark, folder)
    ) == collect_sorted_rows(totals)
    assert collect_sorted_rows(
        spark.read.parquet(folder), *totals.columns
    ) == collect_sorted_rows(totals)


def test_rerun_overwrites_review_list_and_screened_totals(spark, inbox, folder):
    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{folder}/{name}"), *columns)

    inbox.add_rows(
        [
            make_event(1, 2),
            make_event(2, 2),
            make_event(3, 40),
            make_event(4, 21),
            make_event(4, -20),
        ]
    )
    main(["screen-cheats", inbox.path, folder])
    assert read_output("review", "user_id", "volume") == [(4, 41)]
    inbox.add_rows([make_event(3, 1, team_id=2)])
    main(["screen-cheats", inbox.path, folder])
    assert read_output("review", "user_id", "volume") == [(3, 41), (4, 41)]
    assert read_output("totals", "score", "withheld_score", "suspects") == [
        (0, 1, 1),
        (4, 41, 2),
    ]


def test_follow_mode_ingests_new_files_and_prints_records(spark, inbox, folder):
    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline and not future.done(), future.exception(
                0
            )
            time.sleep(0.2)

    def count_console_rows():
        console_queries = (
            query for query in spark.streams.active if query.name is None
        )
        return sum(
            progress.numInputRows
            for query in console_queries
            for progress in query.recentProgress
        )

    inbox.add_lines("1 7 1 0")
    with ThreadPoolExecutor() as pool:
        options = ["--run", "follow", "--files-per-batch", "1"]
        future = pool.submit(main, ["team-scores", inbox.path, folder, *options])
        try:
            wait_until(lambda: len(spark.streams.active) == 3)
            inbox.add_lines("1 7 2 1", "1 7 4 20000")
            wait_until(lambda: count_console_rows() == 1)
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    main(["team-scores", inbox.path, folder, "--files-per-batch", "1"])
    assert collect_sorted_rows(spark.read.text(f"{folder}/records"), "value") == [
        ("User: 1 Team: 7 Score: 3 Timestamp: 0",),
        ("User: 1 Team: 7 Score: 4 Timestamp: 20000",),
    ]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            ["team-scores"],
            [
                (1, 7, MAX_INT, 1000),
                (1, 7, 5, 3600000),
                (1, 8, 1, 25000),
                (2, 7, 4, 26000),
            ],
        ),
        (
            ["fresh-team-scores"],
            [(1, 7, MAX_INT + 4, 1000), (1, 7, 5, 3600000), (1, 8, 1, 25000)],
        ),
        (["all-time-user-scores"], [(1, 7, MAX_INT + 6, 1000), (2, 7, 4, 26000)]),
        (
            ["all-time-user-scores", "--own-timers", "--wrap32"],
            [(1, 7, -2147483643, 1000), (2, 7, 4, 26000)],
        ),
    ],
)
def test_streaming_jobs_process_single_file_to_completion(
    inbox, folder, capsys, command, expected
):
    inbox.add_lines(*LINES)
    main([*command, f"{inbox.path}/part-0", folder])
    records = [
        "User: {} Team: {} Score: {} Timestamp: {}".format(*row) for row in expected
    ]
    assert extract_records(capsys.readouterr().out) == records


def test_negative_durations_are_rejected_before_job_starts(inbox, folder):
    with pytest.raises(ValueError, match="lateness_ms"):
        main(["fresh-team-scores", inbox.path, folder, "--lateness=-1m"])
    assert not Path(folder).exists()


def test_strict_runs_report_every_failed_file(spark, folder):
    lines = [
        ("a", "1 2 3 4"),
        ("b", "1 2 3 4"),
        ("b", ""),
        ("b", "x"),
        ("c", "1 2 3 x"),
    ]
    log_df = create_df(spark, [(n, *line) for n, line in enumerate(lines)], "score_log")
    assert collect_sorted_rows(batch.run_strict_per_file(log_df, folder)) == [
        ("a", 1, 3)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(folder), "file_name", "line_id", "message"
    ) == [
        ("b", 2, "Unknown input format."),
        ("c", 4, "ts_ms is not an integer."),
    ]


def test_check_files_reports_validation_results_per_file(spark, inbox, folder):
    inbox.add_lines(*LINES)
    inbox.add_lines(*LINES[:2], "torn", *LINES[2:], "")
    main(["check-files", inbox.path, folder])
    validation_results = collect_sorted_rows(
        spark.read.parquet(folder).drop("file_name")
    )
    assert validation_results == [(4, 0, None, True), (6, 2, 3, False)]


def test_strict_runs_isolate_failures_per_file(spark, inbox, folder):
    inbox.add_lines("1 2 3 4", "1 2 3 4")
    inbox.add_lines("5 6 7 8", "torn", "")
    main(["strict-runs", inbox.path, folder])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/totals"), "user_id", "score"
    ) == [(1, 6)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/failures"), "line_no", "line"
    ) == [(2, "torn")]


# Event 1 is duplicated, 3 is late, 5 exceeds the allowed lateness and 6 has a null user_id.
EVENTS = [
    Event(1, 1, 7, 1, ts_ms=0, arrival_ms=0),
    Event(1, 1, 7, 1, ts_ms=0, arrival_ms=1),
    Event(2, 2, 8, 10, ts_ms=HOUR, arrival_ms=6 * MINUTE),
    Event(3, 1, 7, 100, ts_ms=5, arrival_ms=7 * MINUTE),
    Event(4, 2, 8, 20, ts_ms=3 * HOUR, arrival_ms=8 * MINUTE),
    Event(5, 1, 7, 1000, ts_ms=9, arrival_ms=9 * MINUTE),
    Event(6, None, 7, 5, ts_ms=9, arrival_ms=9 * MINUTE),
]


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        ("split-late", "output", ["accepted"] * 5 + ["dropped"]),
        ("backfill", "published_score corrected_score", ["102 1102"]),
        (
            "merge-user-totals may --opening {}",
            "score outcome",
            ["1152 updated", "30 inserted"],
        ),
        ("merge-team-totals", "team_id score", ["7 1102", "8 10", "8 20"]),
        ("final-team-totals", "team_id score", ["7 2", "8 10"]),
        (
            "serve-team-totals --lateness 3h",
            "team_id score",
            ["7 1102", "8 10", "8 20"],
        ),
        ("serve-user-totals {}", "user_id score", ["1 1152", "2 30"]),
        ("serve-deduplicated", "user_id score", ["1 1101", "2 30"]),
        ("play-sessions --gap 2h", "user_id events score", ["1 4 1102", "2 2 30"]),
        ("leaderboards --size 1", "board entry_id", ["team 7", "user 1"]),
    ],
)
def test_jobs_over_typed_events(
    inbox, folder, tmp_path, capsys, command, columns, expected
):
    inbox.add_rows(EVENTS)
    write_tables(tmp_path, opening_totals=[(1, 7, 50, 0)])
    name, *options = command.format(tmp_path / "opening_totals.parquet").split()
    main([name, inbox.path, folder, *options])
    assert parse_console_table(capsys.readouterr().out, *columns.split()) == expected


def test_team_panes_prints_only_fired_panes(inbox, folder, capsys):
    inbox.add_rows(EVENTS)
    main(["team-panes", inbox.path, folder])
    early_and_on_time = ["User: 1 Team: 7 Score: 2 Timestamp: 0"] * 2
    second_hour = f"User: 2 Team: 8 Score: 10 Timestamp: {HOUR}"
    assert extract_records(capsys.readouterr().out) == [*early_and_on_time, second_hour]


def test_every_event_is_exported(inbox, folder):
    inbox.add_rows(EVENTS[-2:])
    main(["export", inbox.path, folder])
    assert read_written_records(folder) == [
        "User: 1 Team: 7 Score: 1000 Timestamp: 9",
        "User: null Team: 7 Score: 5 Timestamp: 9",
    ]


def test_query_command_writes_parquet_output(spark, sample_dir, folder):
    main(
        [
            "query",
            "hourly_team_leaderboard",
            sample_dir,
            "--output",
            folder,
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(folder).columns == [
        "window_start",
        "place",
        "team_id",
        "score",
    ]
