"""Tests for completeness and line ordering in bounded micro-batches, using synthetic logs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom import PaneSpec
from scoreloom.cli import main
from scoreloom.durations import HOUR
from scoreloom.jobs import streams
from scoreloom.operators.positions import with_line_numbers
from scoreloom.session import MAX_REPLAY_BATCH_ROWS
from scoreloom.sources.files import list_files, read_split_lines, stream_events
from scoreloom.sources.replay import Replay, restore_log_files_as_parts
from scoreloom.streaming.backlog import LogBacklog
from scoreloom.streaming.sessions import PlaySessions
from tests.crashes import crash_at_append, delete_last_commit
from tests.reads import counting_rows_read
from tests.samples import (
    Event,
    create_df,
    line_of,
    generate_random_events,
    collect_sorted_rows,
    make_event,
)

# Log files from four servers, each sorted by time and covering the same time range.
FILES = [
    [
        Event(10 * n + server, server, 7, 1, 10 * n + server, 10 * n + server)
        for n in range(10)
    ]
    for server in range(4)
]


@pytest.mark.parametrize(
    "command",
    [
        "team-scores",
        "team-panes --lateness 0s --early 7ms",
        "final-team-totals",
        "serve-team-totals --lateness 0s",
    ],
)
def test_overlapping_file_results_are_independent_of_batch_size(
    spark, inbox, folder, capsys, command
):
    name, *options = f"{command} --window 20ms --run finish --show 99".split()
    for events in FILES:
        if name == "team-scores":
            inbox.add_lines(*map(line_of, events))
        else:
            inbox.add_rows(events)

    def run_cli(*batch_args):
        main(
            [
                name,
                inbox.path,
                f"{folder}/{'-'.join(batch_args)}job",
                *options,
                *batch_args,
            ]
        )
        return sorted(capsys.readouterr().out.splitlines())

    assert (
        run_cli()
        == run_cli("--files-per-batch", "1")
        == run_cli("--files-per-batch", "2")
    )
    assert (Path(folder) / "--files-per-batch-1job/checkpoint/commits/3").exists()


def test_large_log_restored_in_parts_is_read_as_single_log(spark, folder):
    lines = [f"1 7 1 {900 if n == 4 else 10 * n}" for n in range(100)]
    lines[20:50] = ["torn"] * 30
    rows = [(n, "only", line) for n, line in enumerate(lines)][::-1]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = session.createDataFrame(
        rows, "line_id long, file_name string, line string"
    )
    path = restore_log_files_as_parts(log_df)
    assert read_split_lines(spark, path).select("file_name").distinct().count() > 4

    def create_job():
        return LogBacklog(
            spark, path, folder, 560, window_ms=10, strict=False, in_parts=True
        )

    create_job().catch_up()
    assert (Path(folder) / "checkpoint/commits/1").exists()
    delete_last_commit(folder)
    create_job().finish()
    window_starts = [0, 10, 20, 30, *range(900, 1000, 10)]
    assert collect_sorted_rows(create_job().results(), "window_start", "score") == [
        (t, 1 + (t == 900)) for t in window_starts
    ]
    assert collect_sorted_rows(create_job().stragglers(), "line_no") == [
        (n,) for n in (*range(6, 21), *range(51, 91))
    ]


def test_slowest_log_holds_back_watermark_across_crashes(spark, inbox, folder):
    def create_job():
        return LogBacklog(
            spark, inbox.path, folder, step_bytes=1, window_ms=10, strict=False
        )

    inbox.add_lines("1 7 1 0", "1 7 1 15", "1 7 1 45")
    inbox.add_lines("torn", "2 7 2 12", "2 7 2 31", "2 7 64 -5", "2 7 2 30")
    inbox.add_lines("3 7 4 30", "3 7 4 58")
    with crash_at_append(2):
        create_job().catch_up()
    assert collect_sorted_rows(create_job().results(), "window_start", "score") == [
        (0, 1)
    ]
    create_job().catch_up()
    assert collect_sorted_rows(create_job().results(), "window_start", "score") == [
        (0, 1),
        (10, 3),
    ]

    delete_last_commit(folder)
    inbox.add_lines("4 7 8 19", "4 7 8 39")
    create_job().finish()
    totals = [(0, 1), (10, 3), (30, 16), (40, 1), (50, 4)]
    assert (
        collect_sorted_rows(create_job().results(), "window_start", "score") == totals
    )
    assert collect_sorted_rows(create_job().records()) == collect_sorted_rows(
        create_job().results(), "printed"
    )
    late_rows = collect_sorted_rows(
        create_job().stragglers(), "file_name", "line_no", "score"
    )
    assert [(Path(name).name, *rest) for name, *rest in late_rows] == [
        ("part-1", 4, 64),
        ("part-3", 1, 8),
    ]


def test_micro_batch_scans_input_at_most_three_times(spark, inbox, folder):
    for server in range(40):
        inbox.add_lines(*(f"{server} 7 1 {n}" for n in range(99)), f"{server} 7 1 0")
    with counting_rows_read(spark) as rows_read:
        job = LogBacklog(spark, inbox.path, folder, 2**20, window_ms=50)
        job.finish()
    assert 4000 <= rows_read.value < 3.5 * 4000
    assert collect_sorted_rows(job.results(), "window_start", "score") == [
        (0, 40 * 50),
        (50, 40 * 49),
    ]
    assert collect_sorted_rows(job.stragglers(), "user_id", "line_no") == [
        (n, 100) for n in range(40)
    ]


def test_duplicate_late_events_keep_line_numbers_among_invalid_lines(
    spark, inbox, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    late_line = "-3 7 2147483647 5"
    inbox.add_lines(
        *["torn"] * 20,
        "1 7 1 25",
        "",
        late_line,
        late_line,
        "1 7 1 25",
        "torn",
        late_line,
        "",
    )
    inbox.add_lines("torn", "")
    inbox.add_lines()
    inbox.add_lines("2 7 4 31", late_line)
    job = LogBacklog(session, inbox.path, folder, 2**20, window_ms=10, strict=False)
    job.catch_up()
    assert collect_sorted_rows(job.results()) == []
    job.finish()
    assert collect_sorted_rows(job.results(), "window_start", "score") == [
        (20, 2),
        (30, 4),
    ]
    positions = [("part-0", 23), ("part-0", 24), ("part-0", 27), ("part-3", 2)]
    late_rows = [
        (Path(name).name, *rest)
        for name, *rest in collect_sorted_rows(job.stragglers())
    ]
    assert late_rows == [(*position, -3, 7, 2147483647, 5, 0) for position in positions]


def test_line_order_jobs_are_strict_by_default(spark, inbox, folder):
    inbox.add_lines("1 2 3 4", "torn")
    text_job = streams.fresh_team_scores(
        spark, streams.LineInput(inbox.path), f"{folder}/text"
    )
    for job in (LogBacklog(spark, inbox.path, f"{folder}/logs", 99), text_job):
        with pytest.raises(StreamingQueryException, match="Unknown input format"):
            job.finish()


def test_line_order_determines_lateness_and_first_user(spark, inbox, folder):
    spec = PaneSpec(HOUR, lateness_ms=2 * HOUR, accumulating=True)
    job = streams.fresh_team_scores(spark, streams.LineInput(inbox.path), folder, spec)
    inbox.add_lines("9 7 1 5", "1 7 2 5", f"2 8 4 {HOUR}", "1 7 8 0")
    inbox.add_lines(f"3 8 16 {3 * HOUR}", "1 7 32 0")
    job.finish()
    assert collect_sorted_rows(job.final_totals(), "team_id", "score") == [
        (7, 11),
        (8, 4),
        (8, 16),
    ]
    assert collect_sorted_rows(job.records())[-1] == (
        "User: 9 Team: 7 Score: 3 Timestamp: 5",
    )


@pytest.mark.parametrize("per_file", [True, False])
def test_lines_are_numbered_across_file_splits(spark, inbox, per_file):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for file_index in range(3):
        inbox.add_lines(
            *(str(n + 1 + (not per_file) * 500 * file_index) for n in range(500))
        )
    numbered_df = with_line_numbers(
        read_split_lines(session, inbox.path), per_file=per_file
    )
    assert numbered_df.filter("line = string(line_no)").count() == 1500


def test_late_event_merges_stored_sessions_after_restart(spark, inbox, folder):
    def ingest_and_get_sessions(*timestamps):
        inbox.add_rows([make_event(1, 2, ts_ms=ts_ms) for ts_ms in timestamps])
        job = PlaySessions(stream_events(spark, inbox.path), folder, gap_ms=10)
        job.catch_up()
        return collect_sorted_rows(
            job.results(), "first_ts_ms", "last_ts_ms", "events", "score"
        )

    assert ingest_and_get_sessions(-10, 0, 20, 20, 31) == [
        (-10, 0, 2, 4),
        (20, 20, 2, 4),
        (31, 31, 1, 2),
    ]
    delete_last_commit(folder)
    assert ingest_and_get_sessions(10, -15) == [(-15, 20, 6, 12), (31, 31, 1, 2)]


def test_replay_batch_count_depends_on_table_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_REPLAY_BATCH_ROWS, "500")
    events = generate_random_events(3, 2000)
    callback_calls = []
    replay = Replay.by_arrival(create_df(session, events))
    replay.play(lambda: callback_calls.append(None))
    assert len(callback_calls) == 4
    assert collect_sorted_rows(
        session.read.parquet(replay.inbox, recursiveFileLookup=True)
    ) == sorted(events)


def test_file_listing_uses_fewer_tasks_than_files(spark, tmp_path, folder):
    sc = spark.sparkContext
    logs_dir = tmp_path / "logs"
    num_files = 40 + 4 * sc.defaultParallelism
    for server in range(num_files):
        (logs_dir / f"server-{server}").mkdir(parents=True)
        (logs_dir / f"server-{server}" / "part-0").write_text(f"{server} 7 1 10\n")
    sc.setJobGroup("listing", "list the logs")
    try:
        assert list_files(spark, str(logs_dir)).count() == num_files
        assert read_split_lines(spark, str(logs_dir)).count() == num_files
        query = LogBacklog(spark, str(logs_dir), folder, 2**20).start()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    query.processAllAvailable()
    query.stop()
    tracker = sc.statusTracker()
    for group in ("listing", query.runId):
        jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group)))
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        assert max(stage.numTasks for stage in stages) < num_files
