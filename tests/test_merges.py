"""Tests for merging incremental loads and backfills into stored totals."""

from pathlib import Path

import pytest

from scoreloom import PaneSpec
from scoreloom.durations import DAY, HOUR
from scoreloom.jobs.merges import DailyTeamTotals, PublishedTeamTotals, UserTotals
from tests.samples import MAX_INT, Event, create_df, collect_sorted_rows, make_event


def count_rows_in_last_write(spark, folder):
    return spark.read.parquet(str(max(Path(folder).iterdir()))).count()


def test_user_totals_merge_is_idempotent(spark, folder):
    totals = UserTotals(spark, folder)
    opening_df = create_df(
        spark, [(1, None, MAX_INT, None), (2, 5, 3, 9)], "opening_totals"
    )
    first_df = create_df(
        spark,
        [Event(1, 1, 7, 1, 0, 0), Event(3, 3, 8, 2, 5, 1), Event(2, 3, 9, 2, 4, 2)],
    )
    second_df = create_df(spark, [Event(4, 3, 1, 0, 0, 9), Event(5, 4, 1, 6, 7, 9)])
    for events_df, load_name in [
        (first_df, "first"),
        (second_df, "second"),
        (first_df, "first"),
    ]:
        totals.open(opening_df)
        totals.merge(events_df, load_name)
    assert collect_sorted_rows(totals.outcomes("second")) == [
        (1, None, MAX_INT + 1, None, "unchanged"),
        (2, 5, 3, 9, "unchanged"),
        (3, 8, 4, 5, "updated"),
        (4, 1, 6, 7, "inserted"),
    ]


def test_opening_totals_cannot_overwrite_merged_loads(spark, folder):
    totals = UserTotals(spark, folder)
    totals.merge(create_df(spark, [make_event(1, 5)]), "first")
    with pytest.raises(ValueError, match="before the first load"):
        totals.open(create_df(spark, [(1, 1, 1, 1)], "opening_totals"))


def test_daily_load_writes_only_affected_hours(spark, folder):
    monday_events = [Event(1, 1, 7, 1, 0, 10), Event(2, 1, 7, 2, HOUR, 20)]
    tuesday_events = [Event(3, 1, 7, 4, 5, DAY)]
    totals = DailyTeamTotals(spark, folder)
    totals.merge(create_df(spark, monday_events))
    totals.merge(create_df(spark, monday_events + tuesday_events))
    assert collect_sorted_rows(totals.read()) == [
        (7, 0, 5, 2, 2, DAY),
        (7, HOUR, 2, 1, 1, 0),
    ]
    assert count_rows_in_last_write(spark, folder) == 1


@pytest.fixture
def partly_dropped(spark):
    rows = [(7, 1, 5), (7, 2, 10), (7, 4, 6), (8, 8, 7)]
    events = [
        Event(n, 1, team, score, ts_ms, n)
        for n, (team, score, ts_ms) in enumerate(rows)
    ]
    return create_df(spark, events)


def test_backfill_adds_unpublished_windows_and_is_idempotent(
    spark, folder, partly_dropped
):
    totals = PublishedTeamTotals(spark, folder)
    for expected_rows_written in (2, 0):
        corrections_df = totals.backfill(partly_dropped, PaneSpec(10))
        assert collect_sorted_rows(corrections_df) == [
            (7, 0, 1, 5, 1),
            (8, 0, None, 8, 1),
        ]
        assert collect_sorted_rows(totals.read()) == [(7, 0, 5), (7, 10, 2), (8, 0, 8)]
        assert count_rows_in_last_write(spark, folder) == expected_rows_written
    published_df = spark.read.parquet(str(min(Path(folder).iterdir())))
    assert collect_sorted_rows(published_df) == [(7, 0, 1), (7, 10, 2)]


def test_backfill_corrects_totals_published_by_live_job(spark, folder, partly_dropped):
    totals = PublishedTeamTotals(spark, folder)
    published_rows = [(7, 0, 5), (7, 10, 0), (9, -10, 3)]
    totals.publish(
        spark.createDataFrame(
            published_rows, "team_id INT, window_start INT, score INT"
        ),
        "own",
    )
    totals.backfill(partly_dropped, PaneSpec(10))
    assert collect_sorted_rows(totals.read()) == [
        (7, 0, 5),
        (7, 10, 2),
        (8, 0, 8),
        (9, -10, 3),
    ]


def test_daily_merge_rejects_modified_day_or_window_length(spark, folder):
    first_event = Event(1, 1, 7, 1, 0, 10)
    second_event = Event(2, 1, 7, 100, 5, 20)
    totals = DailyTeamTotals(spark, folder)
    totals.merge(create_df(spark, [first_event]))
    with pytest.raises(ValueError, match="merged with other events"):
        totals.merge(
            create_df(spark, [first_event, second_event, Event(3, 1, 7, 4, 5, -1)])
        )
    with pytest.raises(ValueError, match="belongs to team-totals_3600000"):
        DailyTeamTotals(spark, folder, 20_000).merge(
            create_df(spark, [Event(3, 1, 7, 4, 5, DAY)])
        )
    assert collect_sorted_rows(totals.read(), "score") == [(1,)]
