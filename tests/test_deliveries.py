"""Tests that incrementally loaded layers match a full run, apart from their surrogate keys."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from popstrata import star
from popstrata.cli import main
from popstrata.plans import deliveries
from popstrata.plans.enrich import ENRICHED
from popstrata.plans.medallion import medallion_full_run
from popstrata.plans.silver import store_silver_tables
from popstrata.quality.star_checks import check_star
from popstrata.schemas import DATASETS
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.live_table import LiveTable
from tests.comparison import assert_rows, collect_rows
from tests.tables import START, body, link, records, make_response, write_tables


def video(line_no: int, artist: str, video_key: str) -> dict:
    return {
        "line_no": line_no,
        "loaded_at": START,
        "artist": artist,
        "video": link(video_key),
    }


@pytest.fixture
def deliver(spark, tmp_path, lake):
    def run_load(**tables: list[dict]) -> list[str]:
        data_dir = write_tables(tmp_path, **tables)
        return deliveries.apply_load(
            spark,
            lake,
            {table: read_source(spark, data_dir, table) for table in tables},
        )

    return run_load


def test_incremental_run_matches_full_run(spark, awkward_dir, tmp_path, lake):
    deliveries.medallion_incremental_run(spark, awkward_dir, lake)
    full_run_lake = Lake.under(str(tmp_path / "whole"))
    medallion_full_run(spark, awkward_dir, full_run_lake)
    for layer, names in {
        "silver": map(typed_name, (*DATASETS, ENRICHED)),
        "gold": star.GOLD_TABLES,
    }.items():
        for name in names:
            actual_df, expected_df = (
                source.read_table(spark, layer, name)
                for source in (lake, full_run_lake)
            )
            assert actual_df.dtypes == expected_df.dtypes
            surrogate_keys = ("id_idol", "id_group", "id_video")
            assert_rows(
                actual_df.drop(*surrogate_keys),
                collect_rows(expected_df.drop(*surrogate_keys)),
            )
    assert_rows(check_star(spark, lake).filter("n_failed > 0"), [])


def test_late_arriving_groups_and_failed_requests_update_totals_with_stable_ids(
    spark, lake, deliver
):
    deliver(
        boy_groups=records({"name": "Early"}),
        music_videos=[video(50, "Early", "a"), video(40, "Late", "b")],
        stats_responses=[
            make_response(1, "a", body(view=10)),
            make_response(2, "b", body(view=20, like=2)),
        ],
    )
    assert_rows(
        deliveries.exported_group_totals(spark, lake), [("early", 1, 1, 10, 0, 2)]
    )
    second_load = {
        "girl_groups": records({"name": "LATE"}, {"name": "late "}),
        "music_videos": [video(1, "Late", "c"), video(2, "Early", "a")],
        "stats_responses": [
            make_response(3, "a", None, 1),
            make_response(4, "b", None, -1),
            make_response(5, "c", body(view=20)),
        ],
    }
    assert deliver(**second_load) == list(second_load)
    assert_rows(
        deliveries.exported_group_totals(spark, lake), [("late", 4, 2, 40, 2, 1)]
    )
    videos_df = lake.read_table(spark, "gold", star.VIDEOS).select(
        "id_video", "lien_video"
    )
    assert_rows(videos_df, [(1, link("b")), (2, link("a")), (3, link("c"))])

    paths_before_replay = set(Path(lake.gold).parent.rglob("*"))
    assert (
        deliver(**second_load) == []
        and set(Path(lake.gold).parent.rglob("*")) == paths_before_replay
    )


def test_full_records_are_shuffled_once_on_write_and_not_on_read(
    deliver, cluster_like, monkeypatch, capsys
):
    plans = []

    def capture_plan(df: DataFrame) -> None:
        df.explain("formatted")
        plans.append(capsys.readouterr().out)

    def capture_and_write(
        table: LiveTable, df: DataFrame, original_write=LiveTable._write
    ) -> str:
        capture_plan(df)
        return original_write(table, df)

    monkeypatch.setattr(LiveTable, "_write", capture_and_write)
    monkeypatch.setattr(
        deliveries,
        "_publish",
        lambda _, tables, *args: capture_plan(tables["music_videos"]),
    )
    deliver(music_videos=[video(1, "Echo", "a")])
    deliver(music_videos=[video(1, "Echo", "a"), video(2, "Echo", "b")])
    *_, write_plan, read_plan = plans
    assert "Exchange" not in read_plan
    assert len(re.findall(r"Exchange\nInput .*(?:song_name|first)#", write_plan)) == 1


def test_earlier_duplicate_keeps_id_and_line_number_collisions_lose_no_records(
    spark, lake, deliver, cluster_like
):
    deliver(music_videos=[video(5, "Echo", "a")] * 2)
    deliver(music_videos=[video(7, "Echo", "b"), video(6, "Echo", "b")])
    deliver(
        music_videos=[
            video(1, "Echo", "b"),
            video(1, "Echo", "c"),
            video(1, "Echo", "a"),
        ]
        * 2
    )
    videos_df = lake.read_table(spark, "gold", star.VIDEOS).select(
        "id_video", "line_no", "lien_video"
    )
    assert_rows(videos_df, [(1, 1, link("a")), (2, 1, link("b")), (3, 1, link("c"))])


def test_next_load_publishes_records_merged_by_interrupted_load(
    spark, lake, deliver, monkeypatch
):
    def fail_publish(*_) -> None:
        raise OSError("Stopped by the test.")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="Stopped"):
        patch.setattr(deliveries, "publish_enriched", fail_publish)
        deliver(
            music_videos=[video(1, "Echo", "a")],
            stats_responses=[make_response(1, "a", body(view=7))],
        )
    deliver(boy_groups=records({"name": "Echo"}))
    assert_rows(
        deliveries.exported_group_totals(spark, lake), [("echo", 1, 1, 7, 0, 1)]
    )


def test_incremental_load_does_not_overwrite_full_run_tables(
    spark, awkward_dir, tmp_path, lake, capsys
):
    store_silver_tables(spark, awkward_dir, lake, ["idols"])
    for load_dir, message in (
        (awkward_dir, "wasn't built from loads"),
        (str(tmp_path), "holds none of"),
    ):
        assert (
            main(["deliver", "--lake", str(Path(lake.gold).parent), "--load", load_dir])
            == 1
        )
        assert message in capsys.readouterr().err
    assert not Path(lake.gold).exists()
