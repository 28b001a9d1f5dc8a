"""Tests for streaming jobs that use Spark-managed state: output, emission timing and recovery."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom import PaneSpec
from scoreloom.durations import DAY
from scoreloom.jobs import streams
from scoreloom.jobs.streams import LineInput
from scoreloom.plans.catalog import load_reference_sql
from scoreloom.plans.streams.queries import fresh_team_updates_stream
from scoreloom.sources.files import stream_events
from scoreloom.streaming.totals import (
    DeduplicatedUserTotals,
    Leaderboards,
    resumed_user_totals,
)
from scoreloom.streaming.windows import TeamWindowUpdates
from tests.crashes import delete_last_commit
from tests.samples import MAX_INT, MAX_LONG, create_df, collect_sorted_rows, make_event
from tests.sql import connect


def test_team_windows_are_emitted_once_on_close(spark, inbox, folder):
    def make_job():
        return streams.team_scores(spark, LineInput(inbox.path), folder)

    inbox.add_lines("1 7 1 -5", "2 7 2 19999", "1 7 4 19999", "3 8 8 20000")
    make_job().catch_up()
    closed = [(-20_000, 7, 1), (0, 7, 6)]
    assert (
        collect_sorted_rows(make_job().results(), "window_start", "team_id", "score")
        == closed
    )

    delete_last_commit(folder)
    inbox.add_lines("4 8 16 39999", f"5 9 32 {MAX_LONG}")
    make_job().finish()
    remaining = [(20_000, 8, 24), (MAX_LONG // 20_000 * 20_000, 9, 32)]
    assert (
        collect_sorted_rows(make_job().results(), "window_start", "team_id", "score")
        == closed + remaining
    )
    assert ("User: 1 Team: 7 Score: 6 Timestamp: 19999",) in collect_sorted_rows(
        make_job().results(), "printed"
    )


def test_pre_epoch_windows_close_on_time_and_late_events_are_retained(
    spark, inbox, folder, caplog
):
    job = streams.team_scores(spark, LineInput(inbox.path), folder)
    inbox.add_lines("1 7 1 -100000", "1 7 2 -50000", "1 7 4 -5")
    job.catch_up()
    inbox.add_lines("2 7 8 -50001", "2 7 16 -6")
    job.catch_up()
    assert collect_sorted_rows(job.results(), "window_start", "score") == [
        (-100_000, 1),
        (-60_000, 2),
    ]
    assert collect_sorted_rows(job.records()) == collect_sorted_rows(
        job.results(), "printed"
    )
    assert collect_sorted_rows(job.stragglers(), "user_id", "score") == [(2, 8)]
    assert "1 events came out of order" in caplog.text


@pytest.mark.parametrize(
    "make_job",
    [streams.team_scores, streams.fresh_team_scores, streams.all_time_user_scores],
)
def test_streams_fail_on_malformed_input_by_default(spark, inbox, folder, make_job):
    # The second line is synthetic and deliberately missing a field.
    inbox.add_rows([(1, 0, "1 2 3 4"), (2, 0, "1 2 3")], "score_feed")
    job = make_job(spark, LineInput(inbox.path, feed=True), folder)
    with pytest.raises(StreamingQueryException, match="Unknown input format"):
        job.finish()
    assert job.results().count() == 0


def test_rejects_folder_reuse_with_different_job_or_window_length(spark, inbox, folder):
    source = LineInput(inbox.path)
    streams.team_scores(spark, source, folder, window_ms=10).catch_up()
    with pytest.raises(ValueError, match="belongs to team-scores_10"):
        streams.team_scores(spark, source, folder, window_ms=20).catch_up()
    with pytest.raises(ValueError, match="belongs to team-scores_10"):
        streams.ingest(spark, source, folder).catch_up()


def test_rejects_negative_period(spark, inbox, folder):
    with pytest.raises(ValueError, match="period_ms"):
        streams.all_time_user_scores(spark, LineInput(inbox.path), folder, period_ms=-1)


def test_start_rejects_zero_period(spark, inbox, folder):
    job = streams.all_time_user_scores(
        spark, LineInput(inbox.path), folder, period_ms=0
    )
    with pytest.raises(ValueError, match="period_ms must be positive"):
        job.start()


@pytest.mark.parametrize(("keep", "publications"), [(None, 4), (2, 2)])
def test_publications_are_pruned_only_if_retention_is_set(
    spark, inbox, folder, keep, publications
):
    job = streams.all_time_user_scores(spark, LineInput(inbox.path), folder, keep=keep)
    inbox.add_lines("1 2 3 4")
    for _ in range(4):
        job.catch_up()
    assert spark.read.text(f"{folder}/records").count() == publications


def test_all_time_totals_are_published_for_idle_users_and_survive_restarts(
    spark, inbox, folder
):
    job = streams.all_time_user_scores(
        spark, LineInput(inbox.path, feed=True), folder, 100
    )
    feed_rows = [(9, 1, f"1 7 {MAX_INT} 50"), (1, 2, "1 8 1 40"), (2, 2, "2 7 3 0")]
    inbox.add_rows(feed_rows, "score_feed")
    job.catch_up()
    delete_last_commit(folder)
    inbox.add_rows([(3, 3, "1 9 5 -1")], "score_feed")

    query = job.start()
    try:
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < 4:
            assert time.monotonic() < deadline and not query.awaitTermination(0.1)
    finally:
        query.stop()
    job.finish()
    assert query.name == "all-time-user-scores"
    assert collect_sorted_rows(job.records()) == [
        ("User: 1 Team: 7 Score: 2147483653 Timestamp: 50",),
        ("User: 2 Team: 7 Score: 3 Timestamp: 0",),
    ]


@pytest.mark.parametrize("origin", [0, -1000, 10**14])
def test_window_updates_are_upserted_and_expired_state_is_evicted(
    spark, inbox, folder, caplog, origin
):
    spec = PaneSpec(10, lateness_ms=20)
    job = TeamWindowUpdates(stream_events(spark, inbox.path), folder, spec)
    for batch in [(5, 29), (6, 30), (7, 11)]:
        inbox.add_rows([make_event(1, 1, ts_ms=origin + ts_ms) for ts_ms in batch])
        job.catch_up()
    expected = [
        (origin + start, count) for start, count in [(0, 2), (10, 1), (20, 1), (30, 1)]
    ]
    assert collect_sorted_rows(job.results(), "window_start", "events") == expected
    assert collect_sorted_rows(job.drops(), "team_windows") == [(1,)]
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert state_df.count() == 3
    assert caplog.text.count("team-updates dropped events") == 1


def test_window_updates_only_drop_events_beyond_allowed_lateness(spark, awkward_dir):
    connection = connect(awkward_dir)
    connection.register(
        "served", fresh_team_updates_stream(spark, awkward_dir).toArrow()
    )
    reference_sql = load_reference_sql()
    violations_sql = f"""
        WITH exact AS (
            SELECT
                team_id, window_start, count(*) AS at_most, sum(score) AS full_score,
                count(*) FILTER (timing <> 'DROPPED') AS at_least
            FROM ({reference_sql["late_event_split"]}) GROUP BY ALL
        )
        FROM exact FULL JOIN served USING (team_id, window_start)
        WHERE (coalesce(events, 0) BETWEEN at_least AND at_most) IS NOT TRUE
            OR (events = at_most AND score <> full_score)
    """
    assert connection.execute(violations_sql).fetchall() == []


def test_opening_totals_are_applied_once(spark, inbox, folder):
    opening_totals_df = create_df(
        spark, [(1, None, MAX_INT, None), (2, 5, -3, 0)], "opening_totals"
    )

    def make_job():
        return resumed_user_totals(
            stream_events(spark, inbox.path), folder, opening_totals_df
        )

    inbox.add_rows([make_event(1, 1), make_event(3, 0)])
    make_job().catch_up()
    delete_last_commit(folder)
    inbox.add_rows([make_event(1, 1)])
    make_job().catch_up()
    assert collect_sorted_rows(make_job().results()) == [
        (1, MAX_INT + 2, 2),
        (2, -3, 0),
        (3, 0, 1),
    ]


def test_deduplicates_events_within_batch_and_across_restarts(spark, inbox, folder):
    job = DeduplicatedUserTotals(stream_events(spark, inbox.path), folder)
    original = make_event(1, 5, event_id=10, arrival_ms=1)
    inbox.add_rows([make_event(2, 99, event_id=10, arrival_ms=2), original, original])
    job.catch_up()
    assert collect_sorted_rows(job.results()) == [(1, 5, 1)]

    delete_last_commit(folder)
    inbox.add_rows(
        [make_event(1, 5, event_id=id_, arrival_ms=400 * DAY) for id_ in (10, 11)]
    )
    job.catch_up()
    assert collect_sorted_rows(job.results()) == [(1, 10, 2)]


def test_idle_entry_enters_leaderboard_when_leader_loses_points(spark, inbox, folder):
    job = Leaderboards(stream_events(spark, inbox.path), folder, size=1)
    inbox.add_rows([make_event(1, 9, team_id=7), make_event(2, 5, team_id=8)])
    job.catch_up()
    assert collect_sorted_rows(job.results()) == [("team", 1, 7, 9), ("user", 1, 1, 9)]

    delete_last_commit(folder)
    inbox.add_rows([make_event(1, -6, team_id=7)])
    job.catch_up()
    assert collect_sorted_rows(job.results()) == [("team", 1, 8, 5), ("user", 1, 2, 5)]


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, inbox, folder):
    job = streams.ingest(spark, LineInput(inbox.path), folder)
    # Two of the input lines are synthetic and deliberately malformed.
    inbox.add_lines("1 2 3 -1", "1 2 3 -1", "1 2 x 4 \r")
    job.catch_up()
    delete_last_commit(folder)
    inbox.add_lines(f"5 6 7 {DAY}", "")
    job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.results(), "day_start", "user_id") == [
        (-DAY, 1),
        (-DAY, 1),
        (DAY, 5),
    ]
    quarantined = collect_sorted_rows(job.quarantine(), "line", "reason", "field_no")
    assert quarantined == [("", "field_count", None), ("1 2 x 4 \r", "not_integer", 3)]


@pytest.mark.parametrize(
    "make_job", [streams.team_scores, streams.all_time_user_scores]
)
def test_published_records_can_be_read_as_stream(
    spark, inbox, folder, tmp_path, make_job
):
    inbox.add_lines("1 2 3 4")
    job = make_job(spark, LineInput(inbox.path), folder)
    job.finish()
    received = []
    writer = job.emitted().writeStream.foreachBatch(
        lambda df, _: received.extend(df.collect())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "follower")
    )
    query.awaitTermination()
    assert {row.printed for row in received} == {
        "User: 1 Team: 2 Score: 3 Timestamp: 4"
    }
