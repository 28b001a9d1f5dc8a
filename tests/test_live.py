"""Tests for processing-time panes: timer semantics on a mocked clock, jobs on the real clock."""

import time
from itertools import groupby
from pathlib import Path

import pytest

from scoreloom import PaneSpec
from scoreloom.functions.numbers import number
from scoreloom.plans.streams.queries import (
    all_time_user_panes_live,
    fresh_team_panes_live,
)
from scoreloom.plans.totals.queries import user_scores_first_event
from scoreloom.sources.files import stream_events
from scoreloom.streaming import live
from scoreloom.streaming.live import LiveTeamPanes, LiveUserPanes
from tests.crashes import crash_at_append, delete_last_commit
from tests.samples import MAX_INT, sort_rows, collect_sorted_rows, make_event


@pytest.fixture
def set_clock(monkeypatch):
    """Return a function that freezes the wall clock for live jobs created after the call."""

    def freeze_clock(now_ms):
        monkeypatch.setattr(live, "wall_clock_ms", lambda: now_ms)
        monkeypatch.setattr(live, "batch_time_ms", lambda: number(now_ms))

    return freeze_clock


@pytest.mark.parametrize(
    ("accumulating", "late_panes"),
    [
        (True, [(24, 1, 1, 3), (34, 1, 2, 7), (35, 3, 1, 50), (46, 2, 1, 10)]),
        (False, [(34, 1, 2, 4)]),
    ],
)
def test_team_timers_fire_early_on_time_and_late_panes(
    spark, inbox, folder, set_clock, accumulating, late_panes
):
    # Maps each processing time to the (team, score, event time) tuples that arrive then.
    arrivals_by_time = {
        0: [(1, 1, 10)],
        12: [],
        14: [(2, 10, 100), (1, 2, 99)],
        25: [(1, 4, 20), (3, 50, 30)],
        36: [(4, 100, 300)],
        50: [(1, 8, 40)],
    }
    spec = PaneSpec(
        100, early_ms=5, late_ms=10, lateness_ms=200, accumulating=accumulating
    )
    for now_ms, arrivals in arrivals_by_time.items():
        set_clock(now_ms)
        if arrivals:
            inbox.add_rows(
                [
                    make_event(9, score, team_id=team, ts_ms=ts)
                    for team, score, ts in arrivals
                ]
            )
        job = LiveTeamPanes(stream_events(spark, inbox.path), folder, spec)
        run = job.finish if now_ms == max(arrivals_by_time) else job.catch_up
        run()

    def collect_panes(kind):
        panes_df = job.results().filter(f"pane_kind = '{kind}'")
        return collect_sorted_rows(
            panes_df, "pane_time_ms", "team_id", "pane_index", "score"
        )

    assert collect_panes("EARLY") == [
        (10, 1, 2, 1),
        (24, 2, 2, 10),
        (34, 2, 4, 10),
        (46, 4, 2, 100),
    ]
    assert collect_panes("ON_TIME") == [
        (14, 1, 0, 3),
        (25, 3, 0, 50),
        (36, 2, 0, 10),
        (50, 4, 0, 100),
    ]
    assert collect_panes("LATE") == late_panes
    assert collect_sorted_rows(job.final_totals(), "team_id", "score") == [
        (1, 7),
        (2, 10),
        (3, 50),
        (4, 100),
    ]
    assert collect_sorted_rows(job.open_windows(), "window_start") == [(100,), (300,)]


def test_user_timers_stay_on_schedule_after_outages_and_crashes(
    spark, inbox, folder, set_clock
):
    def create_job_at(now_ms, *events):
        set_clock(now_ms)
        if events:
            inbox.add_rows(list(events))
        return LiveUserPanes(stream_events(spark, inbox.path), folder, period_ms=10)

    create_job_at(1, make_event(1, MAX_INT)).catch_up()
    create_job_at(10, make_event(2, 3)).catch_up()
    with crash_at_append(1):
        create_job_at(11, make_event(1, 1)).catch_up()
    create_job_at(12).catch_up()
    create_job_at(58).catch_up()
    delete_last_commit(folder)
    job = create_job_at(61, make_event(2, 4))
    job.finish()
    job.finish()

    large_score = MAX_INT + 1
    periodic = [
        (11, 1, 1, large_score),
        (58, 1, 5, large_score),
        (58, 2, 4, 3),
        (61, 1, 6, large_score),
        (61, 2, 5, 7),
    ]
    final = [(61, 1, 7, large_score), (61, 2, 6, 7)]
    expected = [("PERIODIC", *pane) for pane in periodic] + [
        ("FINAL", *pane) for pane in final
    ]
    columns = ("pane_kind", "pane_time_ms", "user_id", "pane_index", "score")
    assert collect_sorted_rows(job.results(), *columns) == sort_rows(expected)


@pytest.mark.parametrize(
    ("make_job", "timers"),
    [(LiveTeamPanes, PaneSpec(1000, early_ms=100)), (LiveUserPanes, 100)],
)
def test_running_job_fires_timers_without_new_input(
    spark, inbox, folder, make_job, timers
):
    inbox.add_rows([make_event(1, 5)])
    job = make_job(stream_events(spark, inbox.path), folder, timers)
    started_ms = live.wall_clock_ms()
    query = job.start()
    try:
        deadline = time.monotonic() + 120
        while job.results().count() < 2:
            assert time.monotonic() < deadline and not query.awaitTermination(0.5)
    finally:
        query.stop()
    indexes, times, scores = zip(
        *collect_sorted_rows(job.results(), "pane_index", "pane_time_ms", "score")
    )
    assert indexes == tuple(range(1, len(indexes) + 1)) and set(scores) == {5}
    assert started_ms < times[0] < times[1] <= live.wall_clock_ms()


@pytest.mark.parametrize(
    ("make_job", "timers"),
    [(LiveTeamPanes, PaneSpec(1000, early_ms=100)), (LiveUserPanes, 100)],
)
def test_idle_batch_writes_no_output(spark, inbox, folder, set_clock, make_job, timers):
    def run_and_list_outputs(now_ms):
        set_clock(now_ms)
        make_job(stream_events(spark, inbox.path), folder, timers).catch_up()
        return {
            path
            for path in Path(folder).glob("*/*")
            if path.parent.name != "checkpoint"
        }

    inbox.add_rows([make_event(1, 5)])
    assert (
        run_and_list_outputs(1) == run_and_list_outputs(99) < run_and_list_outputs(102)
    )


def assert_no_firing_is_missed(panes_df, *timer_key_cols):
    for _, firings in groupby(
        collect_sorted_rows(panes_df, *timer_key_cols, "pane_index"),
        lambda row: row[:-1],
    ):
        indexes = [row[-1] for row in firings]
        assert indexes == list(range(1, len(indexes) + 1))


def test_every_live_team_window_has_exactly_one_on_time_pane(spark, awkward_dir):
    panes_df = fresh_team_panes_live(spark, awkward_dir)
    windows = collect_sorted_rows(panes_df.select("team_id", "window_start").distinct())
    assert (
        collect_sorted_rows(
            panes_df.filter("pane_kind = 'ON_TIME'"), "team_id", "window_start"
        )
        == windows
    )
    assert collect_sorted_rows(panes_df.select("pane_kind").distinct()) == [
        ("EARLY",),
        ("LATE",),
        ("ON_TIME",),
    ]
    periodic_df = panes_df.filter("pane_index > 0")
    assert_no_firing_is_missed(periodic_df, "team_id", "window_start", "pane_kind")


def test_last_live_pane_per_user_matches_all_time_total(spark, awkward_dir):
    panes_df = all_time_user_panes_live(spark, awkward_dir)
    sorted_panes = collect_sorted_rows(
        panes_df, "user_id", "pane_index", "score", "events"
    )
    latest_by_user = {
        user_id: (user_id, score, events) for user_id, _, score, events in sorted_panes
    }
    totals_df = user_scores_first_event(spark, awkward_dir)
    assert list(latest_by_user.values()) == collect_sorted_rows(
        totals_df, "user_id", "score", "events"
    )
    assert_no_firing_is_missed(panes_df, "user_id")
