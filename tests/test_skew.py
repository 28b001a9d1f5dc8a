"""Tests that running aggregates, ranks and summary joins stay exact and balanced under data skew."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from scoreloom.operators import blocks
from scoreloom.operators.blocks import Blocks
from scoreloom.operators.ordered import (
    MAX,
    SUM,
    compute_running_aggregates,
    get_top_n_per_group,
    with_rank,
)
from scoreloom.operators.ranges import explode_range
from scoreloom.operators.summaries import summarize
from scoreloom.operators.totals import aggregate_tumbling_scores, with_score_to_date
from scoreloom.plans.panes.queries import all_time_user_panes, team_panes_by_setting
from scoreloom.session import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS
from tests.samples import sort_rows, collect_sorted_rows

NUM_TASKS = 16


@pytest.fixture(params=["whole", "in blocks", "with paged split points"])
def either_spark(request, spark, stretched_spark, monkeypatch):
    if request.param == "with paged split points":
        monkeypatch.setattr(blocks, "_MAX_CONSTANTS", 3)
    return spark if request.param == "whole" else stretched_spark


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session that neither coalesces shuffle partitions nor replaces shuffles with broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    return session


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    max_row_hash = F.max(F.hash(*df.columns))
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), max_row_hash
    )
    partition_sizes = [row.rows for row in partition_stats_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_rows():
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "b", 'quo"te', "", None]
    rows = [
        (rng.choice(keys), rng.randrange(-20, 20), rng.randrange(-9, 9))
        for _ in range(400)
    ]
    return rows + [("hot", 3, 1)] * 200


def test_running_aggregates_match_brute_force(either_spark):
    rows = make_skewed_rows()
    df = either_spark.createDataFrame(rows, "key STRING, at BIGINT, total INT")
    aggregates = {"total": SUM, "peak": MAX}
    actual_df = compute_running_aggregates(
        df.withColumn("peak", col("total")), ["at"], aggregates, by="key"
    )

    expected = []
    for key, position in {row[:2] for row in rows}:
        inclusive = [value for k, pos, value in rows if k == key and pos <= position]
        preceding = [value for k, pos, value in rows if k == key and pos < position]
        total_before, peak_before = (
            (sum(preceding), max(preceding)) if preceding else (None, None)
        )
        expected.append(
            (key, position, total_before, sum(inclusive), peak_before, max(inclusive))
        )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_ranks_match_brute_force(either_spark):
    rows = [
        (key, row_id, score)
        for row_id, (key, score, _) in enumerate(make_skewed_rows())
    ]
    df = either_spark.createDataFrame(rows, "key STRING, id INT, score BIGINT")

    expected = []
    for key, row_id, score in rows:
        higher_scores = [other for k, _, other in rows if k == key and other > score]
        expected.append(
            (
                key,
                row_id,
                score,
                len(higher_scores) + 1,
                min(higher_scores, default=None),
            )
        )
    assert collect_sorted_rows(with_rank(df, "score", by="key")) == sort_rows(expected)


def test_running_aggregate_is_balanced_for_hot_key_with_single_timestamp(fixed_tasks):
    df = fixed_tasks.range(200_000).selectExpr(
        "greatest(id, 100000) AS key", "0 AS at", "id"
    )
    running_totals_df = compute_running_aggregates(
        df.withColumn("n", lit(1)), ["at", "id"], {"n": SUM}, by="key"
    )
    assert max_partition_fraction(running_totals_df) < 3 / NUM_TASKS


def test_block_totals_are_reused_without_extra_scan(fixed_tasks, capsys):
    df = fixed_tasks.range(50_000).selectExpr("id", "hash(id) AS value")
    compute_running_aggregates(df, ["id"], {"value": MAX}, keep=["value"]).select(
        "value", "value_before"
    ).explain()
    assert capsys.readouterr().out.count("Range (0, 50000") == 2


def test_ranking_is_balanced_for_many_tied_scores(fixed_tasks):
    df = fixed_tasks.range(200_000).selectExpr("id", "greatest(id, 100000) AS score")
    assert max_partition_fraction(with_rank(df, "score")) < 3 / NUM_TASKS


def test_summary_join_is_balanced_for_hot_key(fixed_tasks):
    df = fixed_tasks.range(60_000, numPartitions=8).selectExpr(
        "id", "greatest(id, 30000) AS key"
    )
    per_key_df = df.groupBy("key").agg(
        F.min("id").alias("low"), count("*").alias("weight")
    )
    summary = summarize(per_key_df, ["key"])
    joined_df = summary.join_to(df)
    assert max_partition_fraction(joined_df) < 3 / NUM_TASKS
    assert collect_sorted_rows(joined_df, "id", "low") == [
        (n, n if n > 30_000 else 0) for n in range(60_000)
    ]


def test_summary_join_is_balanced_for_many_exact_duplicates(fixed_tasks):
    df = fixed_tasks.range(60_000, numPartitions=8).selectExpr(
        "greatest(id, 30000) AS key"
    )
    summary = summarize(df.groupBy("key").agg(count("*").alias("weight")), ["key"])
    assert max_partition_fraction(summary.join_to(df)) < 3 / NUM_TASKS


def test_uniform_groups_are_not_split_into_blocks(fixed_tasks):
    df = fixed_tasks.range(1_000_000).selectExpr("id % 5000 AS key", "id")
    assert Blocks.sampled(df, "key", ["id"]) is None


def test_top_n_breaks_ties_by_ascending_id(spark):
    rows = [(1, 9, 5), (1, 8, 5), (1, 7, -1), (2, 7, 0)]
    df = spark.createDataFrame(rows, "g INT, id INT, score INT")
    assert collect_sorted_rows(
        get_top_n_per_group(df, ["g"], "id", 2), "g", "place", "id"
    ) == [
        (1, 1, 8),
        (1, 2, 9),
        (2, 1, 7),
    ]


def test_explode_range_handles_empty_and_multi_chunk_ranges(spark):
    df = spark.createDataFrame([(5, 4), (-3, 10_000)], "low BIGINT, high BIGINT")
    exploded_df = explode_range(df, "n", "low", "high")
    assert collect_sorted_rows(exploded_df, "n") == [(n,) for n in range(-3, 10_001)]


def test_plan_size_does_not_scale_with_split_point_count(spark):
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS, "4")

    def get_plan_size(num_partitions):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(400_000).selectExpr("xxhash64(id) AS at", "id")
        return len(
            compute_running_aggregates(df, ["at"], {"id": MAX})
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )

    assert get_plan_size(8000) < 2 * get_plan_size(20)


def test_score_to_date_is_balanced_for_user_with_many_windows(fixed_tasks):
    events_df = fixed_tasks.range(200_000).selectExpr(
        "1 AS user_id", "id AS ts_ms", "2 AS coins"
    )
    totals_df = with_score_to_date(
        aggregate_tumbling_scores(events_df, "user_id", 1, value="coins"), "user_id"
    )
    assert max_partition_fraction(totals_df) < 3 / NUM_TASKS
    assert totals_df.filter("score_to_date <> 2 * window_end").isEmpty()


@pytest.mark.parametrize("query", [all_time_user_panes, team_panes_by_setting])
def test_panes_are_exploded_across_partitions_even_for_small_input(
    spark, sample_dir, query
):
    assert max_partition_fraction(query(spark, sample_dir)) < 3 / 8


def test_two_stage_top_n_ranks_large_leaderboards(spark):
    df = spark.range(20_000).selectExpr("0 AS g", "id", "id % 5000 AS score")
    expected = sorted(range(20_000), key=lambda id_: (-(id_ % 5000), id_))[:1500]
    assert collect_sorted_rows(
        get_top_n_per_group(df, ["g"], "id", 1500), "place", "id"
    ) == [*enumerate(expected, 1)]
