"""Test the sink tables that streaming jobs append to."""

from dataclasses import replace
from pathlib import Path

import pytest

from popstrata.sources.extracts import literal_table
from popstrata.streaming.first_stats import EVENTS, MATCHES, FirstStats
from popstrata.streaming.sinks import DailyTable
from tests.comparison import assert_rows


@pytest.fixture
def open_log(spark, tmp_path):
    return lambda name="log": DailyTable(
        spark, str(tmp_path / name), "day bigint, batch int"
    )


def batch(spark, batch_no: int):
    return spark.range(4, numPartitions=1).selectExpr(
        "nullif(id % 2, 0) AS day", f"{batch_no} AS batch"
    )


def make_batch_rows(*batch_nos: int) -> list[tuple]:
    return [(day, batch_no) for batch_no in batch_nos for day in (None, None, 1, 1)]


def make_listing_and_reading(spark):
    df = literal_table(
        spark,
        [(1, None, None), (None, 2, 30)],
        "line_no bigint, response_id bigint, views bigint",
    )
    return df.selectExpr(
        "*",
        "'a' AS video_key",
        "timestamp_seconds(0) AS at",
        "date_from_unix_date(0) AS day",
    )


def test_compaction_merges_small_files_without_losing_or_duplicating_rows(
    spark, tmp_path, open_log
):
    assert_rows(open_log().read(), [])
    for batch_no in range(1, 12):
        open_log().append(batch(spark, batch_no), batch_no)
        open_log().append(batch(spark, batch_no), batch_no)
    assert_rows(open_log().read(), make_batch_rows(*range(1, 12)))
    open_log().compact_into(str(tmp_path / "merged"), 11)
    open_log("merged").append(batch(spark, 11), 11)
    assert_rows(open_log("merged").read(), make_batch_rows(*range(1, 12)))
    assert [len(open_log(name).read().inputFiles()) for name in ("log", "merged")] == [
        22,
        4,
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, open_log
):
    for batch_no in (1, 2, 3):
        open_log().append(batch(spark, batch_no), batch_no)
    with pytest.raises(Exception, match="stopped"):
        open_log().append(
            batch(spark, 4).filter("assert_true(day IS NULL, 'stopped') IS NULL"), 4
        )
    with pytest.raises(Exception, match="already exists"):
        open_log().compact_into(str(tmp_path / "log"), 3)
    snapshot_df = open_log().read()
    open_log().compact_into(str(tmp_path / "merged"), 3)
    open_log().append(batch(spark, 4), 4)
    assert_rows(snapshot_df, make_batch_rows(1, 2, 3))
    assert_rows(open_log().read(), make_batch_rows(1, 2, 3, 4))


def test_compacts_empty_batches_and_rejects_batch_number_gaps(spark, tmp_path, lake):
    job = FirstStats(spark, lake)
    empty_df = make_listing_and_reading(spark).filter("false")
    for batch_no in (1, 2, 3, 4):
        job.store(empty_df, batch_no)
    job.compact_into(str(tmp_path / "merged"))
    for job_under_test in (
        job,
        FirstStats(spark, replace(lake, silver=str(tmp_path / "merged"))),
    ):
        assert_rows(job_under_test.result(), [])
        with pytest.raises(ValueError, match="needs batch 5"):
            job_under_test.store(empty_df, 6)


def test_events_and_matches_are_plain_parquet_before_and_after_compaction(
    spark, tmp_path, lake
):
    job = FirstStats(spark, lake)
    events_df = make_listing_and_reading(spark)
    job.store(events_df.filter("line_no IS NOT NULL"), 1)
    job.store(events_df.filter("line_no IS NULL"), 2)
    job.compact_into(str(tmp_path / "merged"))
    for silver_path in (lake.silver, str(tmp_path / "merged")):
        job = FirstStats(spark, replace(lake, silver=silver_path))
        job.store(events_df.filter("line_no IS NULL"), 2)
        assert_rows(job.result(), [(1, "a", 2, 30, 0)])
        assert spark.read.parquet(f"{silver_path}/{EVENTS}/day=1970-01-01").count() == 2
        assert_rows(spark.read.parquet(f"{silver_path}/{MATCHES}"), [(1, 0, 2, 30, 2)])


@pytest.mark.parametrize("folder", ["_journal", "batch_no=1"])
def test_rejects_events_table_not_partitioned_by_day(spark, lake, folder):
    Path(lake.silver, EVENTS, folder).mkdir(parents=True)
    with pytest.raises(ValueError, match="isn't partitioned by day"):
        FirstStats(spark, lake)
