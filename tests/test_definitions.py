"""Tests that every query with a reference SQL definition matches it."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from popstrata.definitions import list_sql_definitions, get_sql_definition
from popstrata.registry import queries
from tests.comparison import assert_matches_sql

# These depend on the most business rules, so they are also checked on the sample data.
CORE_RESULTS = (
    "gold_fact_table",
    "gold_dim_videos",
    "parse_stats_responses",
    "dashboard_cube",
    "daily_view_gains",
)
STREAMS = [name for name in list_sql_definitions() if name.startswith("stream_")]


@pytest.fixture(scope="module")
def batch_results(request, spark, awkward_dir) -> dict[str, Future]:
    """Run the selected tests' batch jobs concurrently, since jobs on tiny tables spend most of their time waiting."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "batch_results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, awkward_dir).toArrow(), queries()[name]
            )
            for name in names
        }


@pytest.mark.parametrize(
    "name", [name for name in list_sql_definitions() if name not in STREAMS]
)
def test_batch_jobs_match_sql_on_edge_cases(batch_results, awkward_dir, name):
    assert_matches_sql(
        batch_results[name].result(), awkward_dir, get_sql_definition(name)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_jobs_match_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        queries()[name](spark, awkward_dir), awkward_dir, get_sql_definition(name)
    )


@pytest.mark.parametrize("name", CORE_RESULTS)
def test_core_jobs_match_sql_on_sample_data_with_cluster_settings(
    spark, small_dir, cluster_like, name
):
    assert_matches_sql(
        queries()[name](spark, small_dir), small_dir, get_sql_definition(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "gold_export",
        "describe_numeric",
        "fact_drop_reasons",
        "stream_group_totals",
        "stats_log_compaction",
    ],
)
def test_jobs_match_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        queries()[name](spark, empty_dir), empty_dir, get_sql_definition(name)
    )
