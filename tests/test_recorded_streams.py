"""Tests that streams using recorded arrival times are exact across batches, restarts and crashes."""

from itertools import pairwise
from pathlib import Path

import pytest

from scoreloom import PaneSpec
from scoreloom.sources.files import stream_events
from scoreloom.streaming.recorded import FinalTeamTotals, RecordedTeamPanes
from tests.crashes import crash_at_append, delete_last_commit
from tests.event_by_event import PANE_FIELDS, TOTAL_FIELDS, ReferencePaneModel
from tests.reads import counting_rows_read
from tests.samples import (
    MIN_LONG,
    Event,
    sort_rows,
    generate_random_events,
    collect_sorted_rows,
)


def get_edge_case_batch_boundaries(events, window_ms):
    """Return boundaries between duplicates, between tied arrivals, and just after a window closes."""
    positions = range(len(events) // 4, len(events))
    window_ids = [event.ts_ms // window_ms for event in events]
    duplicate_split = next(n for n in positions if events[n - 1] == events[n])
    tie_split = next(
        n
        for n in positions
        if n > duplicate_split + 2 and events[n - 1][5] == events[n][5]
    )
    window_close_split = next(
        n
        for n in positions
        if n > tie_split + 60 and window_ids[n - 1] > max(window_ids[: n - 1])
    )
    return [0, duplicate_split, tie_split, window_close_split, len(events)]


@pytest.mark.parametrize(
    ("seed", "spec"),
    [(4, PaneSpec(20, 3, 4, 40, True)), (5, PaneSpec(10, 1, 3, 27, False))],
)
def test_each_batch_emits_exactly_the_due_panes(spark, inbox, folder, seed, spec):
    events = generate_random_events(seed, 400)
    for start, end in pairwise(get_edge_case_batch_boundaries(events, spec.window_ms)):
        job = RecordedTeamPanes(stream_events(spark, inbox.path), folder, spec)
        inbox.add_rows(events[start:end][::-1])
        job.catch_up()
        expected_partial = ReferencePaneModel(events[:end], spec, input_ends=False)
        assert collect_sorted_rows(job.results(), *PANE_FIELDS) == sort_rows(
            expected_partial.panes
        )
        assert collect_sorted_rows(job.final_totals(), *TOTAL_FIELDS) == sort_rows(
            expected_partial.totals
        )

    expected_final = ReferencePaneModel(events, spec)
    open_window_totals = set(expected_final.totals) - set(expected_partial.totals)
    assert collect_sorted_rows(job.open_windows(), *TOTAL_FIELDS) == sort_rows(
        open_window_totals
    )
    job.finish()
    assert collect_sorted_rows(job.results(), *PANE_FIELDS) == sort_rows(
        expected_final.panes
    )
    assert collect_sorted_rows(job.final_totals(), *TOTAL_FIELDS) == sort_rows(
        expected_final.totals
    )


def test_panes_are_emitted_exactly_once_across_crashes(spark, inbox, folder):
    events = generate_random_events(6, 150)
    spec = PaneSpec(20, 3, 4, 30, True)
    job = RecordedTeamPanes(stream_events(spark, inbox.path), folder, spec)
    inbox.add_rows(events[:90])
    for append_no in (1, 2):
        with crash_at_append(append_no):
            job.catch_up()
    inbox.add_rows(events[90:])
    job.catch_up()
    delete_last_commit(folder)
    job.finish()
    job.finish()
    expected = ReferencePaneModel(events, spec)
    assert collect_sorted_rows(job.results(), *PANE_FIELDS) == sort_rows(expected.panes)
    assert collect_sorted_rows(job.final_totals(), *TOTAL_FIELDS) == sort_rows(
        expected.totals
    )
    with pytest.raises(RuntimeError, match="end of its input"):
        job.catch_up()


def test_out_of_order_arrival_or_empty_batch_does_not_reopen_window(
    spark, inbox, folder
):
    job = FinalTeamTotals(stream_events(spark, inbox.path), folder, PaneSpec(10))
    batches = [
        [
            Event(1, 1, 1, 1, ts_ms=5, arrival_ms=50),
            Event(2, 1, 1, 2, ts_ms=10, arrival_ms=60),
        ],
        [Event(3, None, 1, 1, ts_ms=99, arrival_ms=70)],
        [
            Event(4, 1, 1, 4, ts_ms=6, arrival_ms=40),
            Event(5, 1, 1, 8, ts_ms=11, arrival_ms=41),
        ],
    ]
    for batch in batches:
        inbox.add_rows(batch)
        job.catch_up()
        assert collect_sorted_rows(job.results(), "window_start", "score") == [(0, 1)]
    assert collect_sorted_rows(
        job.open_windows(), "window_start", "score", "first_ts_ms"
    ) == [(10, 10, 10)]
    assert collect_sorted_rows(job.stragglers()) == batches[2]


@pytest.mark.parametrize("store_batches", [False, True])
def test_panes_accept_out_of_order_arrivals_and_skip_batches_without_valid_events(
    spark, inbox, folder, store_batches
):
    spec = PaneSpec(10, lateness_ms=10, accumulating=True)
    stream = stream_events(spark, inbox.path)
    job = RecordedTeamPanes(stream, folder, spec, store_batches=store_batches)
    incomplete = [Event(3, 1, None, 1, ts_ms=99, arrival_ms=70)]
    out_of_order = [Event(4, 1, 1, 4, ts_ms=6, arrival_ms=40)] * 2
    in_order = [
        Event(1, 1, 1, 1, ts_ms=5, arrival_ms=50),
        Event(2, 1, 1, 2, ts_ms=10, arrival_ms=60),
    ]
    for batch in (
        incomplete,
        in_order,
        incomplete,
        [*out_of_order, Event(5, 1, 1, 16, 11, arrival_ms=60)],
    ):
        inbox.add_rows(batch)
        job.catch_up()
    assert len(list(Path(folder).glob("state/version=*"))) == 2
    job.finish()
    assert collect_sorted_rows(job.results(), "window_start", "score") == [
        (0, 1),
        (10, 18),
    ]
    assert collect_sorted_rows(job.final_totals(), "window_start", "score") == [
        (0, 9),
        (10, 18),
    ]
    assert collect_sorted_rows(job.stragglers()) == out_of_order


def test_event_batch_is_scanned_at_most_twice(spark, inbox, folder):
    events = [
        Event(n, n, n % 3, 1, ts_ms=n // 100, arrival_ms=n // 100) for n in range(4000)
    ]
    spec = PaneSpec(20, 7, 9, 40, True)
    inbox.add_rows(events)
    with counting_rows_read(spark) as rows_read:
        job = RecordedTeamPanes(stream_events(spark, inbox.path), folder, spec)
        job.finish()
    assert len(events) <= rows_read.value < 2.5 * len(events)
    assert collect_sorted_rows(job.results(), *PANE_FIELDS) == sort_rows(
        ReferencePaneModel(events, spec).panes
    )


def test_order_is_preserved_for_minimum_event_ids(spark, inbox, folder):
    events = [
        Event(MIN_LONG, 1, 1, 1, 5, arrival_ms=7),
        Event(MIN_LONG + 1, 2, 2, 2, 10, 7),
    ]
    job = RecordedTeamPanes(stream_events(spark, inbox.path), folder, PaneSpec(10))
    inbox.add_rows(events)
    job.finish()
    assert collect_sorted_rows(job.results(), "team_id", "score") == [(1, 1), (2, 2)]
