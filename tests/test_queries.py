"""Tests that every deterministic query matches its reference SQL and has a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from scoreloom.plans.catalog import get_all_queries, load_reference_sql
from tests.samples import write_tables
from tests.sql import assert_matches_sql

QUERIES = get_all_queries()
SQL = load_reference_sql()


class QueryResult(NamedTuple):
    frame: DataFrame
    rows: pa.Table


def submit_queries(spark, data_dir, query_names):
    """Return a future per query. Planning dominates small queries, so they run concurrently."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return QueryResult(df, df.toArrow())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def capture_write_plans(plans):
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    return patch.object(DataFrameWriter, "__init__", record_plan)


@pytest.fixture(scope="module")
def plans_written():
    return []


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, plans_written):
    """Run the queries on the sample data, capturing the plan of every job and stream write."""
    with capture_write_plans(plans_written):
        return submit_queries(spark, sample_dir, SQL)


@pytest.fixture(scope="module")
def on_awkward(stretched_spark, awkward_dir):
    return submit_queries(stretched_spark, awkward_dir, SQL)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), trigger_settings=[(1, 9, 1, 1, 1, True)]
    )


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return submit_queries(spark, empty_dir, QUERIES)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_data(on_sample, sample_dir, name):
    assert_matches_sql(on_sample[name].result().rows, SQL[name], sample_dir)


def test_plans_avoid_cartesian_joins_nested_loops_and_python_udfs(
    on_sample, plans_written, capsys
):
    query_plans = [
        get_query_plan(future.result().frame, capsys) for future in on_sample.values()
    ]
    assert len(plans_written) > len(query_plans)
    for plan in plans_written + query_plans:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
        ), plan


def test_totals_use_pruning_pushdown_partial_aggregation_and_one_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        QUERIES["team_scores_multi_window"](spark, sample_dir), capsys
    )
    assert (
        "ReadSchema: struct<user_id:bigint,team_id:int,score:int,ts_ms:bigint>" in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1


def test_team_panes_scan_events_twice(spark, sample_dir):
    with capture_write_plans(plans := []):
        QUERIES["team_panes_accumulating"](spark, sample_dir).write.save(
            None, "noop", "append"
        )
    assert len(re.findall("FileScan.*score_events", "".join(plans))) == 2


@pytest.mark.parametrize("name", SQL)
def test_large_data_code_paths_match_sql_on_edge_cases(on_awkward, awkward_dir, name):
    result = on_awkward[name].result().rows
    assert result.num_rows > 0
    assert_matches_sql(result, SQL[name], awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_event_tables(on_empty, empty_dir, name):
    result = on_empty[name].result().rows
    if name in SQL:
        assert_matches_sql(result, SQL[name], empty_dir)
    else:
        assert result.num_rows == 0
