"""Test the query plan properties that the jobs rely on for performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_from_unix_date, lit

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.operators.combine import MAX_FILTER_KEYS, touched_by
from popstrata.plans.incremental import LOAD_CUTOFFS
from popstrata.registry import queries
from popstrata.sources.extracts import split_by_arrival
from popstrata.sources.responses import latest_stats
from popstrata.streaming import first_stats, statistics
from tests.tables import link

pytestmark = pytest.mark.usefixtures("cluster_like")

N_STORED_ROWS = 300_000

# Reports that build a single lazy plan from the source tables to the result.
LAZY_REPORTS = (
    "yearly_engagement",
    "genre_comparison",
    "country_reach",
    "group_scorecard",
    "unmatched_artists",
    "weekly_trending",
    "first_month_views",
    "company_view_gains",
    "view_forecast",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def catalogue(spark, awkward_dir) -> TableCatalog:
    return TableCatalog(spark, awkward_dir)


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_report_uses_equi_joins_avoids_python_udfs_and_parses_responses_once(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(queries()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|Python|Arrow", plan
    )
    assert (
        plan.count("stats_responses.parquet")
        == plan.count("$1 0$2 0$3")
        == plan.count("get_json_object(")
        == 1
    )


def test_scans_prune_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(queries()["video_link_keys"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<line_no:bigint,video:string>" in plan
        and "Exchange" not in plan
    )


def test_status_and_arrival_filters_are_pushed_down(catalogue, plan_of):
    assert "EqualTo(http_status,200)" in plan_of(catalogue.readings)
    _, middle_df, _ = split_by_arrival(catalogue.responses, "landed_at", LOAD_CUTOFFS)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(landed_at.*LessThan\(landed_at",
        plan_of(middle_df),
    )


def test_partial_aggregation_runs_before_single_shuffle(catalogue, plan_of):
    for df in (catalogue.silver("music_videos"), latest_stats(catalogue.responses)):
        before_shuffle, _ = re.split(r"\(\d+\) Exchange", plan_of(df))
        assert re.search(r"partial_(min|max)", before_shuffle)


def test_current_groups_uses_partial_window_group_limit(catalogue, plan_of):
    assert "row_number(), 1, Partial" in plan_of(star.current_groups(catalogue.groups))


def test_numbered_videos_are_not_deduplicated_on_every_read(catalogue, plan_of):
    assert not re.search(
        "min_by|music_videos.parquet", plan_of(catalogue.numbered_videos)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows decoded by its file scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture
def stored_reads(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that streaming jobs read from their stored tables."""
    reads = []

    def record_read(*args) -> DataFrame:
        reads.append(touched_by(*args))
        return reads[-1]

    for module in (statistics, first_stats):
        monkeypatch.setattr(module, "touched_by", record_read)
    return reads


def test_small_batch_avoids_shuffles_and_full_table_scans(spark, lake, stored_reads):
    ids_df = spark.range(N_STORED_ROWS).withColumn("name", col("id").cast("string"))
    videos_df = ids_df.select(col("id").alias("line_no"), col("name").alias("artist"))
    videos_df = videos_df.withColumn("video", concat(lit(link("")), "artist"))
    stats_df = ids_df.selectExpr(
        "name AS video_key",
        "now() AS fetched_at",
        "id AS views",
        "1L likes",
        "1L comments",
    )
    totals = statistics.GroupTotals(
        spark, lake, videos_df, ids_df.selectExpr("name AS nom_du_groupe")
    )
    totals.store(stats_df, 1)
    stored_reads.clear()

    small_batch_df = stats_df.filter("views = 7").withColumn(
        "views", lit(9).cast("bigint")
    )
    totals.store(small_batch_df, 2)
    statistics.EnrichedVideos(spark, lake, videos_df).store(small_batch_df, 1)
    assert len(stored_reads) == 4 and all(
        0 < count_scanned_rows(df) <= N_STORED_ROWS / 2 for df in stored_reads
    )
    assert totals.result().filter("nom_du_groupe = '7'").collect() == [("7", 1, 9, 1)]


def test_late_rows_prune_day_partitions_before_and_after_compaction(
    spark, lake, stored_reads, tmp_path
):
    job = first_stats.FirstStats(spark, lake)
    day = date_from_unix_date((col("id") % 100).cast("int"))
    df = spark.range(N_STORED_ROWS, numPartitions=1).select(
        "*", day.alias("day"), day.cast("timestamp").alias("at")
    )
    df = df.selectExpr(
        "*",
        "string(id) video_key",
        "bigint(NULL) line_no",
        "id response_id",
        "id views",
    )
    job.store(df, 1)
    job.store(df.filter("views IN (2, 98)"), 2)
    assert 0 < count_scanned_rows(stored_reads[-1]) <= N_STORED_ROWS / 4
    job.compact_into(str(tmp_path / "merged"))
    job = first_stats.FirstStats(spark, replace(lake, silver=str(tmp_path / "merged")))
    job.store(df.filter("views IN (3, 97)"), 3)
    assert 0 < count_scanned_rows(stored_reads[-1]) <= N_STORED_ROWS / 4


def test_touched_by_is_consistent_at_and_above_max_filter_keys(spark):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    for n_keys in (MAX_FILTER_KEYS, MAX_FILTER_KEYS + 1):
        assert (
            touched_by(df, df.filter(f"key IS NULL OR key <= {n_keys}"), "key").count()
            == n_keys
        )
