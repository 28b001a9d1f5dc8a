"""Tests that sketches stay within their error bounds and the forecast beats naive baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from scoreloom.durations import DAY, HOUR, MINUTE
from scoreloom.operators.forecast import forecast_last_day, relative_error
from scoreloom.operators.sketches import (
    estimate_active_players,
    estimate_delay_quantiles,
    estimate_user_total_percentiles,
)
from scoreloom.plans.estimates import queries as estimates
from scoreloom.sources.tables import read_events
from tests.samples import MAX_LONG, Event, create_df, collect_sorted_rows, make_event
from tests.sql import connect


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data(request):
    """Return a data directory and its events, excluding those with null fields."""
    data_dir = request.getfixturevalue(request.param)
    rows = connect(data_dir).execute("FROM score_events").fetchall()
    return data_dir, [Event(*row) for row in rows if None not in row]


def group_events(events, key):
    groups = defaultdict(list)
    for event in events:
        groups[key(event)].append(event)
    return groups


def assert_is_quantile(value, probability, sorted_values):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_delay_quantiles(spark, data):
    data_dir, events = data
    events_by_hour = group_events(events, lambda event: event.arrival_ms // HOUR * HOUR)
    rows = collect_sorted_rows(estimates.arrival_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (hour, len(group)) for hour, group in events_by_hour.items()
    )
    for hour, _, *quantiles in rows:
        delays = sorted(
            event.arrival_ms - event.ts_ms for event in events_by_hour[hour]
        )
        assert quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_is_quantile(value, probability, delays)


def test_quantiles_preserve_precision_of_large_delays(spark):
    delays = [2**60 + 11, -(2**53) - 1, MAX_LONG - 9, 7]
    events = [
        make_event(1, 1, ts_ms=arrival_ms - delay, arrival_ms=arrival_ms)
        for arrival_ms, delay in enumerate(delays)
    ]
    quantiles = estimate_delay_quantiles(
        create_df(spark, events), 1, {"low": 0.5, "high": 0.9}
    )
    assert collect_sorted_rows(quantiles) == [
        (arrival_ms, 1, delay, delay) for arrival_ms, delay in enumerate(delays)
    ]


def test_user_total_percentiles(spark, data):
    data_dir, events = data
    user_groups = group_events(events, lambda event: event.user_id).values()
    totals = sorted(sum(event.score for event in group) for group in user_groups)
    rows = collect_sorted_rows(estimates.user_total_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [(pct, len(totals)) for pct in range(1, 100)]
    assert rows == sorted(rows, key=lambda row: row[2])
    for pct, _, score in rows:
        assert_is_quantile(score, pct / 100, totals)


def test_active_players(spark, data):
    data_dir, events = data
    windows = {}
    for size in (HOUR, DAY):
        windows |= group_events(
            events, lambda event, size=size: (size, event.ts_ms // size * size)
        )
    rows = collect_sorted_rows(estimates.active_players_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(windows)
    for size, start, count, score, approx_players in rows:
        group = windows[size, start]
        exact_players = len({event.user_id for event in group})
        assert (count, score) == (len(group), sum(event.score for event in group))
        assert abs(approx_players - exact_players) <= max(2, 0.05 * exact_players)


def test_active_player_estimates_ignore_row_order_and_duplicates(spark):
    events_df = spark.range(90_000).selectExpr(
        "id AS user_id", "1 AS score", "id % 3 AS ts_ms"
    )
    duplicated_df = events_df.union(events_df.filter("user_id % 7 = 0")).repartition(5)

    def collect_estimates(df):
        return collect_sorted_rows(
            estimate_active_players(df, [1, 3]), "window_ms", "window_start", "players"
        )

    estimated = collect_estimates(events_df.coalesce(1))
    assert collect_estimates(duplicated_df) == estimated
    assert [n / size for size, _, n in estimated] == pytest.approx(
        [30_000] * 4, rel=0.05
    )


def test_hot_keys(spark, data):
    data_dir, events = data
    counts = Counter(
        key for e in events for key in (("user", e.user_id), ("team", e.team_id))
    )
    hot_keys = [
        (*key, len(events), n) for key, n in counts.items() if 100 * n >= len(events)
    ]
    assert hot_keys
    assert collect_sorted_rows(estimates.hot_keys_approx(spark, data_dir)) == sorted(
        hot_keys
    )


def test_forecast_outperforms_naive_baselines_on_held_out_day(spark, large_dir):
    predictions = [col("forecast"), col("early_score"), 2 * col("early_score")]
    errors = [
        avg(relative_error(prediction, col("final_score")))
        for prediction in predictions
    ]
    forecasts = estimates.final_score_forecast(spark, large_dir)
    row_count, model_error, *baseline_errors = forecasts.agg(
        F.count("*"), *errors
    ).first()
    assert row_count >= 1000
    assert model_error < 0.9 * min(baseline_errors)


def test_forecast_does_not_leak_data_after_window_midpoint(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    last_day_start_ms = events_df.agg(F.max("arrival_ms")).first()[0] // DAY * DAY
    start_ms = last_day_start_ms + 18 * HOUR
    is_after_midpoint = col("arrival_ms") >= start_ms + 30 * MINUTE
    perturbed_df = events_df.withColumn(
        "score", when(is_after_midpoint, 12345).otherwise(col("score"))
    )

    def collect_forecasts(df):
        forecasts_df = forecast_last_day(df, HOUR).filter(
            col("window_start") <= start_ms
        )
        return collect_sorted_rows(forecasts_df, "team_id", "window_start", "forecast")

    expected = collect_forecasts(events_df)
    assert len(expected) > 10
    assert collect_forecasts(perturbed_df) == expected


def test_forecast_falls_back_to_early_score_without_training_data(spark):
    events = [Event(1, 1, 7, 5, 0, 30 * MINUTE - 1), Event(2, 1, 7, 4, 0, 30 * MINUTE)]
    assert collect_sorted_rows(forecast_last_day(create_df(spark, events), HOUR)) == [
        (7, 0, 5, 9, 5.0)
    ]


def test_percentiles_preserve_precision_of_large_totals(spark):
    totals = [-(2**60) - 3, 7, 2**53 + 1, 2**63 - 2]
    events_df = spark.createDataFrame(
        list(enumerate(totals)), "user_id BIGINT, score BIGINT"
    )
    percentiles = [
        row.score
        for row in sorted(estimate_user_total_percentiles(events_df).collect())
    ]
    assert len(percentiles) == 99 and percentiles == sorted(percentiles)
    assert sorted(set(percentiles)) == totals
