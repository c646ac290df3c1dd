"""Tests that the compacted response log yields the same results as the full log."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from popstrata.cli import main
from popstrata.plans import archive
from popstrata.plans.archive import ResponseArchive, stats_log_compaction
from popstrata.reports.trends import gains_per_day
from popstrata.session import session_settings
from popstrata.sources.extracts import read_source
from popstrata.sources.responses import latest_stats, usable_readings
from tests.comparison import assert_rows, collect_rows
from tests.tables import START, body, make_response, write_tables


def test_compaction_preserves_query_results_and_is_idempotent(spark, awkward_dir, lake):
    log_df = read_source(spark, awkward_dir, "stats_responses")
    store = ResponseArchive(spark, lake)
    first_run_rows = collect_rows(store.replace(log_df, archive.DEFAULT_CUT_OFF))
    assert 0 < len(first_run_rows) < log_df.distinct().count()
    compacted_df = store.replace(store.read(), archive.DEFAULT_CUT_OFF)
    assert_rows(compacted_df, first_run_rows)
    for query in (
        latest_stats,
        lambda responses_df: gains_per_day(usable_readings(responses_df)),
    ):
        assert_rows(query(compacted_df), collect_rows(query(log_df)))


def test_compaction_handles_midday_cutoff(spark, tmp_path, lake):
    valid_body = body(view=1)
    calls = [
        ("a", valid_body, 1),
        ("a", valid_body, 12),
        ("b", valid_body, 1),
        ("b", valid_body, 2),
        ("b", None, 13),
        ("c", valid_body, 3),
    ]
    calls += [
        ("c", None, 2),
        ("c", None, 3),
        ("d", valid_body, 1),
        ("d", valid_body, 30),
    ]
    responses = [
        make_response(response_id, *call) for response_id, call in enumerate(calls)
    ]
    data_dir = write_tables(tmp_path, stats_responses=responses * 2)
    compacted_df = stats_log_compaction(
        spark, data_dir, lake, START + timedelta(hours=12)
    )
    retention_reasons = {
        1: "recent",
        3: "daily",
        4: "recent",
        5: "daily",
        7: "latest",
        8: "daily",
        9: "recent",
    }
    assert_rows(
        compacted_df.select("response_id", "kept_as"), retention_reasons.items()
    )


def test_compaction_partitions_by_day_and_removes_empty_partitions(
    spark, tmp_path, lake
):
    def compact(*responses: dict) -> list[str]:
        options = [
            "--data-dir",
            write_tables(tmp_path, stats_responses=responses),
            "--keep-from",
            "2025-01-01",
        ]
        assert main(["compact", "--lake", str(Path(lake.bronze).parent), *options]) == 0
        return sorted(
            partition_dir.name for partition_dir in Path(store.path).glob("fetch_day=*")
        )

    store = ResponseArchive(spark, lake)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        partitions = compact(
            make_response(1, "a", body(view=1)), make_response(2, "a", None, hours=24)
        )
        assert partitions == ["fetch_day=2024-09-20", "fetch_day=2024-09-21"]
        assert compact(make_response(3, "a", None, hours=48)) == [
            "fetch_day=2024-09-20",
            "fetch_day=2024-09-22",
        ]
    assert_rows(
        store.read().filter(col("fetch_day") == START.date()).select("response_id"),
        [(1,)],
    )
    assert not list(Path(lake.bronze).glob("*/copy-*"))


def test_interrupted_compaction_recovers_without_data_loss(
    spark, tmp_path, lake, monkeypatch
):
    def add_response(response_id: int):
        data_dir = write_tables(
            tmp_path,
            stats_responses=[make_response(response_id, f"key {response_id}", None)],
        )
        return store.add(
            read_source(spark, data_dir, "stats_responses"), archive.DEFAULT_CUT_OFF
        )

    store = ResponseArchive(spark, lake)
    apply_retention = archive._kept
    add_response(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="Stopped by the test"
    ):
        patch.setattr(
            archive,
            "_kept",
            lambda df: apply_retention(df).filter(
                "raise_error('Stopped by the test.') IS NULL"
            ),
        )
        add_response(2)
    with pytest.raises(RuntimeError, match="compact again"):
        store.read()
    assert_rows(add_response(3).select("response_id"), [(1,), (2,), (3,)])
