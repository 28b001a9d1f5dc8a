"""Tests for panes rebuilt from history, using hand-computed cases and the reference model."""

import logging
from dataclasses import replace
from itertools import product

import pytest

from scoreloom import FRESH_HOURLY, PaneSpec
from scoreloom.durations import HOUR, MINUTE
from scoreloom.operators.history import History
from scoreloom.operators.lateness import (
    classify_event_timeliness,
    final_scores,
    compute_watermarks,
)
from scoreloom.operators.settings import TriggerSettings, apply_per_setting
from scoreloom.operators.team_panes import (
    PANE_COLUMNS,
    TeamPanes,
    count_panes,
    find_unreported_scores,
)
from scoreloom.operators.user_panes import UserPanes
from scoreloom.session import MAX_SINGLE_TASK_ROWS
from tests.event_by_event import PANE_FIELDS, TOTAL_FIELDS, ReferencePaneModel
from tests.samples import (
    MAX_LONG,
    MIN_LONG,
    Event,
    create_df,
    sort_rows,
    generate_random_events,
    collect_sorted_rows,
)

SPECS = [
    PaneSpec(window_ms, *periods, lateness_ms, accumulating)
    for window_ms, periods, lateness_ms, accumulating in product(
        (2, 7, 20), ((0, 0), (1, 4), (5, 0), (0, 3)), (0, 9, 40), (True, False)
    )
]


def create_arrivals_df(spark, *rows):
    """Create an events DataFrame for one team from ``(arrival minute, event time, score)``."""
    events = [
        Event(n, 1, 1, score, ts, minute * MINUTE)
        for n, (minute, ts, score) in enumerate(rows)
    ]
    return create_df(spark, events)


def collect_first_window_panes(events_df, spec=FRESH_HOURLY):
    """Return ``(minute, kind, index, score)`` for each pane of the window starting at zero."""
    panes_df = (
        TeamPanes.of(History.of_events(events_df, spec))
        .every()
        .filter("window_start = 0")
    )
    with_minute_df = panes_df.withColumn("minute", panes_df.pane_time_ms / MINUTE)
    return collect_sorted_rows(
        with_minute_df, "minute", "pane_kind", "pane_index", "score"
    )


def test_unchanged_panes_repeat_until_end_of_input(spark):
    events_df = create_arrivals_df(spark, (0, 10, 5), (12, HOUR - 1, 2))
    assert collect_first_window_panes(events_df) == [
        (5, "EARLY", 1, 5),
        (10, "EARLY", 2, 5),
        (12, "ON_TIME", 0, 7),
    ]


@pytest.mark.parametrize(
    ("accumulating", "late_panes"),
    [(True, [(16, "LATE", 1, 5), (26, "LATE", 2, 12)]), (False, [(26, "LATE", 2, 7)])],
)
def test_only_on_time_pane_resets_discarding_window(spark, accumulating, late_panes):
    events_df = create_arrivals_df(
        spark, (0, 10, 5), (6, HOUR, 1), (17, 30, 7), (30, HOUR + 1, 1)
    )
    panes = collect_first_window_panes(
        events_df, replace(FRESH_HOURLY, accumulating=accumulating)
    )
    assert panes == [(5, "EARLY", 1, 5), (6, "ON_TIME", 0, 5), *late_panes]


def test_duplicated_late_first_event_counts_once_in_on_time_pane(spark):
    late_event = Event(2, 1, 1, 7, 30, 3 * MINUTE)
    events_df = create_arrivals_df(spark, (0, HOUR, 1), (14, HOUR, 1)).union(
        create_df(spark, [late_event, late_event])
    )
    assert collect_first_window_panes(events_df) == [
        (3, "ON_TIME", 0, 7),
        (13, "LATE", 1, 14),
    ]


def test_window_can_open_close_and_accept_late_event_in_same_millisecond(spark):
    events_df = create_arrivals_df(
        spark, (0, 10, 1), (0, 10, 2), (0, HOUR, 1), (0, 20, 4), (11, HOUR, 1)
    )
    assert collect_first_window_panes(events_df) == [
        (0, "ON_TIME", 0, 3),
        (10, "LATE", 1, 7),
    ]


def test_windows_close_and_expire_at_exact_boundaries(spark):
    event_times = [HOUR - 1, 0, HOUR, 0, 3 * HOUR - 1, 0, 3 * HOUR, 0]
    events_df = create_arrivals_df(spark, *((0, ts_ms, 1) for ts_ms in event_times))
    timings_df = classify_event_timeliness(
        History.of_events(events_df, FRESH_HOURLY)
    ).filter("ts_ms = 0")
    expected = [(1, "ON_TIME"), (3, "LATE"), (5, "LATE"), (7, "DROPPED")]
    assert collect_sorted_rows(timings_df, "event_id", "timing") == expected


def test_extreme_event_times_do_not_overflow(spark):
    events_df = create_arrivals_df(
        spark, (0, MIN_LONG, 1), (1, 0, 2), (2, MAX_LONG, 4), (3, MIN_LONG, 8)
    )
    history = History.of_events(events_df, FRESH_HOURLY)
    assert collect_sorted_rows(TeamPanes.of(history).every(), "score") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(compute_watermarks(events_df), "behind_ms") == [
        (0,),
        (0,),
        (0,),
        (MAX_LONG,),
    ]


@pytest.mark.parametrize(
    ("seed", "count", "ticks"), [(1, 60, 200), (2, 700, 200), (3, 900, 30)]
)
def test_all_specs_match_reference_model(spark, seed, count, ticks):
    events = generate_random_events(seed, count, ticks=ticks)
    models = [ReferencePaneModel(events, spec) for spec in SPECS]
    history = History.of_events(create_df(spark, events), *SPECS)
    panes = TeamPanes.of(history)

    def get_expected_rows(attr_name):
        return sort_rows(
            (spec_no, *row)
            for spec_no, model in enumerate(models)
            for row in getattr(model, attr_name)
        )

    assert collect_sorted_rows(
        panes.every(), "spec_no", *PANE_FIELDS
    ) == get_expected_rows("panes")
    assert collect_sorted_rows(
        panes.changed(), "spec_no", *PANE_FIELDS, "score_delta"
    ) == get_expected_rows("changes")
    assert collect_sorted_rows(
        final_scores(history), "spec_no", *TOTAL_FIELDS
    ) == get_expected_rows("totals")
    assert collect_sorted_rows(find_unreported_scores(history)) == get_expected_rows(
        "unreported"
    )
    assert collect_sorted_rows(count_panes(history)) == [
        (
            spec_no,
            *(
                sum(pane[2] == kind for pane in model.panes)
                for kind in ("EARLY", "ON_TIME", "LATE")
            ),
        )
        for spec_no, model in enumerate(models)
    ]


def test_settings_apply_defaults_and_report_invalid_rows(spark, caplog):
    rows = [
        (1, 20, None, None, None, None),
        (2, 20, 1, -1, 1, True),
        (3, None, 1, 1, 1, True),
    ]
    with caplog.at_level(logging.WARNING):
        settings = TriggerSettings.of_table(create_df(spark, rows, "trigger_settings"))
    assert settings.accepted == {1: PaneSpec(20)}
    assert settings.rejected.keys() == {2, 3}
    assert sorted(caplog.messages) == [
        "trigger setting 2 is rejected: late_ms must not be negative, got -1",
        "trigger setting 3 is rejected: window_ms must be positive, got 0",
    ]


@pytest.mark.parametrize("count", [0, 40])
def test_apply_per_setting_handles_zero_or_many_settings(spark, count):
    events = generate_random_events(seed=3, count=50)
    settings_df = create_df(
        spark, [(-n, 10, 0, 0, n, True) for n in range(count)], "trigger_settings"
    )
    accepted_specs = TriggerSettings.of_table(settings_df).accepted
    totals_df = apply_per_setting(
        create_df(spark, events), accepted_specs, final_scores
    )
    models = {
        -n: ReferencePaneModel(events, PaneSpec(10, lateness_ms=n))
        for n in range(count)
    }
    expected = [
        (setting_id, *row)
        for setting_id, model in models.items()
        for row in model.totals
    ]
    assert collect_sorted_rows(totals_df, "setting_id", *TOTAL_FIELDS) == sort_rows(
        expected
    )


def test_user_panes_fire_on_per_user_timers(spark):
    rows = [(1, 5, 3), (1, 1, 13), (1, 2, 14), (1, -2, 20), (2, 9, 35), (1, 4, 43)]
    events = [
        Event(n, user, 1, score, 0, arrival_ms)
        for n, (user, score, arrival_ms) in enumerate(rows)
    ]
    panes = UserPanes.of_events(create_df(spark, events), period_ms=10)
    assert collect_sorted_rows(panes.every()) == [
        (1, 1, 13, 6),
        (1, 2, 23, 6),
        (1, 3, 33, 6),
        (1, 4, 43, 10),
    ]
    assert collect_sorted_rows(panes.changed()) == [
        (1, 1, "PERIODIC", 13, 6, 6),
        (1, 2, "PERIODIC", 23, 6, 0),
        (1, 4, "PERIODIC", 43, 10, 4),
        (2, 1, "FINAL", 43, 9, 9),
    ]


def test_events_are_shuffled_before_replication_per_spec(spark, capsys):
    events_df = create_arrivals_df(spark, (0, 10, 5), (6, HOUR, 1), (17, 30, 7))
    TeamPanes.of(History.of_events(events_df, *SPECS[::10])).steps.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (shuffle,) = (
        line for line in plan_lines if "Exchange hash" in line and "team_id" in line
    )
    assert "spec_no" not in shuffle


def test_panes_are_unchanged_when_team_exceeds_single_task_limit(spark):
    events = [
        Event(n, n, max(n % 9, 5), n, 3 * n - n % 7 * 5, 2 * n) for n in range(90)
    ]
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(MAX_SINGLE_TASK_ROWS, "20")
    specs = SPECS[32], SPECS[59]
    multi_spec_df = TeamPanes.of(
        History.of_events(create_df(low_limit_session, events), *specs)
    ).every()
    single_spec_dfs = (
        TeamPanes.of(History.of_events(create_df(spark, events), spec)).every()
        for spec in specs
    )
    expected = [
        (n, *row)
        for n, df in enumerate(single_spec_dfs)
        for row in collect_sorted_rows(df, *PANE_COLUMNS)
    ]
    assert collect_sorted_rows(multi_spec_df, "spec_no", *PANE_COLUMNS) == sort_rows(
        expected
    )
