"""Incremental loads and streams match the batch result however they are split, replayed or interrupted."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from popstrata.catalogue import TableCatalog
from popstrata.cli import main
from popstrata.definitions import get_sql_definition
from popstrata.plans import gold, incremental
from popstrata.sources.extracts import split_by_arrival, read_source
from popstrata.sources.live_table import LiveTable
from popstrata.streaming import first_stats, ingest, statistics
from popstrata.streaming.job import StreamJob
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.tables import START, body, link, records, make_response, write_tables


def test_upsert_result_is_independent_of_load_cutoffs(spark, awkward_dir):
    cutoffs = [START + timedelta(days) for days in (-5, 33, 34)]
    upserted = incremental.video_stats_upsert(spark, awkward_dir, cuts=cutoffs)
    assert_matches_sql(upserted, awkward_dir, get_sql_definition("video_stats_upsert"))


def test_merge_preserves_video_ids(spark, tmp_path, lake):
    loads = {
        1: [
            {"line_no": 50, "artist": "a"},
            {"line_no": 40, "artist": "b", "director": "NA"},
        ],
        2: [
            {"line_no": 1, "artist": "a"},
            {"line_no": 2, "artist": "c"},
            {"line_no": 3, "artist": "b"},
        ],
    }
    for load_no in (1, 1, 2, 2, 1):
        load_path = f"{write_tables(tmp_path, music_videos=loads[load_no])}/music_videos.parquet"
        options = [
            "--lake",
            str(Path(lake.silver).parent),
            "--load",
            load_path,
            "--load-no",
            str(load_no),
        ]
        assert main(["merge", "music_videos", *options]) == 0
    merged = incremental.merged_videos_table(spark, lake).read()
    expected = [(1, 40, "b", 1, 2, 2), (2, 50, "a", 1, 2, 2), (3, 2, "c", 2, 2, 1)]
    assert_rows(
        merged.select(
            "id_video", "line_no", "artist", "first_load", "last_load", "times_seen"
        ),
        expected,
    )


def inject_merge_failure(monkeypatch, table_name: str, load_no: int) -> None:
    """Make the merge of ``load_no`` into ``table_name`` fail once, simulating an interrupted job."""
    original_merge = LiveTable.merge
    pending_failures = [load_no]

    def flaky_merge(table: LiveTable, rows, load_no: int, *args):
        if table.path.endswith(table_name) and load_no in pending_failures:
            pending_failures.clear()
            raise OSError("Stopped by the test.")
        original_merge(table, rows, load_no, *args)

    monkeypatch.setattr(LiveTable, "merge", flaky_merge)


def test_responses_are_deduplicated_across_loads(spark, tmp_path, lake, monkeypatch):
    table = incremental.video_stats_table(spark, lake)
    first_response = make_response(1, "a", body(view=5))

    def upsert(load_no: int, *responses: dict) -> None:
        load_df = read_source(
            spark, write_tables(tmp_path, stats_responses=responses), "stats_responses"
        )
        incremental.upsert_stats(table, load_df, load_no)

    inject_merge_failure(monkeypatch, "video_stats_calls", load_no=1)
    with pytest.raises(OSError):
        upsert(1, first_response)
    upsert(1, first_response)
    upsert(2, first_response, make_response(2, "a", None, hours=1, status=500))
    assert_rows(table.read().select("video_key", "n_calls", "views"), [("a", 2, 5)])


def test_retrying_interrupted_refresh_is_idempotent(
    spark, awkward_dir, lake, monkeypatch
):
    catalog = TableCatalog(spark, awkward_dir)
    live_facts = incremental.LiveFacts(
        lake, catalog.numbered_silver_videos, catalog.groups
    )
    initial_load, next_load = split_by_arrival(
        catalog.responses, "landed_at", incremental.LOAD_CUTOFFS[-1:]
    )
    live_facts.build(initial_load)
    inject_merge_failure(monkeypatch, "latest_calls", load_no=2)
    with pytest.raises(OSError):
        live_facts.refresh(next_load, load_no=2)
    for _ in range(2):
        assert_matches_sql(
            live_facts.refresh(next_load, load_no=2),
            awkward_dir,
            get_sql_definition("gold_fact_refresh"),
        )
    assert_matches_sql(
        live_facts.facts.read(), awkward_dir, get_sql_definition("gold_fact_table")
    )


def test_cli_refreshes_fact_table(spark, awkward_dir, tmp_path, lake):
    videos = gold.gold_dim_videos(spark, awkward_dir, lake)
    groups = gold.gold_dim_groups(spark, awkward_dir, lake)
    responses = read_source(spark, awkward_dir, "stats_responses")
    for load_no, load_df in enumerate(
        split_by_arrival(responses, "landed_at", incremental.LOAD_CUTOFFS[:1]), start=1
    ):
        load_df.write.parquet(path := str(tmp_path / f"load_{load_no}"))
        assert (
            main(
                [
                    "refresh",
                    "--lake",
                    str(Path(lake.gold).parent),
                    "--load",
                    path,
                    "--load-no",
                    str(load_no),
                ]
            )
            == 0
        )
    facts = incremental.LiveFacts(lake, videos, groups).facts.read()
    assert_matches_sql(facts, awkward_dir, get_sql_definition("gold_fact_table"))


def deliver_and_process(job: StreamJob, base_dir: Path, **tables: list[dict]) -> None:
    """Append rows to the landing directory and run the streaming job until it catches up."""
    (base_dir / "staged").mkdir(exist_ok=True)
    staging_dir = write_tables(base_dir / "staged", **tables)
    for table in tables:
        read_source(job.spark, staging_dir, table).write.mode("append").parquet(
            str(base_dir / "landing" / table)
        )
    job.catch_up(str(base_dir / "landing"), state_partitions=2)


def test_group_totals_recover_from_failure_between_table_merges(
    spark, tmp_path, lake, monkeypatch
):
    videos = records(
        {"artist": "Nova", "video": link("a")}, {"artist": "nova", "video": link("b")}
    )
    catalog = TableCatalog(
        spark,
        write_tables(
            tmp_path, music_videos=videos, boy_groups=records({"name": "NOVA"})
        ),
    )
    job = statistics.GroupTotals(
        spark, lake, catalog.silver("music_videos"), catalog.groups
    )
    deliver_and_process(
        job,
        tmp_path,
        stats_responses=[make_response(1, "a", body(view=100, like=1), hours=5)],
    )

    inject_merge_failure(monkeypatch, "counted_readings", load_no=2)
    lower_views = make_response(2, "a", body(view=60, like=2), hours=6)
    failed_response = make_response(3, "a", None, hours=7)
    with pytest.raises(Exception, match="Stopped by the test"):
        deliver_and_process(
            job,
            tmp_path,
            stats_responses=[
                lower_views,
                failed_response,
                make_response(4, "b", body(view=5)),
            ],
        )
    deliver_and_process(
        job,
        tmp_path,
        stats_responses=[lower_views, make_response(5, "a", body(view=999), hours=1)],
    )
    assert_rows(job.result(), [("nova", 2, 65, 2)])


def test_interrupted_backfill_resumes(spark, awkward_dir, lake, monkeypatch):
    inject_merge_failure(monkeypatch, "fetch_health", load_no=2)
    with pytest.raises(Exception, match="Stopped by the test"):
        statistics.stream_fetch_health(spark, awkward_dir, lake)
    hourly_health = statistics.stream_fetch_health(spark, awkward_dir, lake)
    assert_matches_sql(
        hourly_health, awkward_dir, get_sql_definition("stream_fetch_health")
    )


def test_replayed_micro_batch_does_not_duplicate_records(
    spark, tmp_path, lake, monkeypatch
):
    job = ingest.SilverVideos(spark, lake)
    deliver_and_process(
        job, tmp_path, music_videos=records({"artist": "a", "duration_s": 0.0})
    )

    def store_then_fail(batch, batch_no: int) -> None:
        ingest.SilverVideos.store(job, batch, batch_no)
        raise OSError("Stopped by the test.")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="Stopped by the test"
    ):
        patch.setattr(job, "store", store_then_fail)
        deliver_and_process(
            job,
            tmp_path,
            music_videos=records({"artist": "a", "duration_s": -0.0}, {"artist": "b"}),
        )
    deliver_and_process(
        job,
        tmp_path,
        music_videos=records({"artist": "b", "director": "NA"}, {"artist": "B"}),
    )
    assert sorted(collect_rows(job.result().select("artist"))) == [
        ("B",),
        ("a",),
        ("b",),
    ]


def test_first_stats_join_is_independent_of_arrival_order(spark, tmp_path, lake):
    job = first_stats.FirstStats(spark, lake)
    videos = records(*({"video": link(key)} for key in "abcd"))
    early_responses = [
        make_response(1, "a", body(view=1), hours=24),
        make_response(2, "b", body(view=2), hours=24.001),
    ]
    deliver_and_process(
        job,
        tmp_path,
        stats_responses=[
            *early_responses,
            make_response(3, "c", body(view=3), hours=9),
        ],
    )
    deliver_and_process(job, tmp_path, music_videos=videos)
    deliver_and_process(
        job,
        tmp_path,
        stats_responses=[
            make_response(4, "c", body(view=4)),
            make_response(5, "d", body(view=5), hours=-0.001),
        ],
    )
    expected = [
        (1, "a", 1, 1, 86_400),
        (2, "b", None, None, None),
        (3, "c", 4, 4, 0),
        (4, "d", None, None, None),
    ]
    assert_rows(job.result(), expected)


def test_csv_files_are_ingested_once_regardless_of_modification_time(
    spark, tmp_path, lake
):
    job = ingest.CsvFolderIngest(spark, lake)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "idols.1.csv").write_text("Stage Name\nMirae\nJuno\n")
    job.catch_up(str(landing))
    (landing / "idols.2.csv").write_text('Stage Name\n"never closed\n')
    (landing / "idols.3.csv").write_text("Stage Name\nHana\n")
    os.utime(landing / "idols.3.csv", (START.timestamp(), START.timestamp()))
    job.catch_up(str(landing))
    assert_rows(
        job.records.read().selectExpr("record['Stage Name']"),
        [("Mirae",), ("Juno",), ("Hana",)],
    )
    assert_rows(
        job.quarantine.read().select("file_name", "reason"),
        [("idols.2.csv", "open_quote")],
    )


def test_cli_stream_processes_available_data(spark, awkward_dir, tmp_path, lake):
    read_source(spark, awkward_dir, "stats_responses").write.parquet(
        str(tmp_path / "landing" / "stats_responses")
    )
    options = [
        "--lake",
        str(Path(lake.gold).parent),
        "--landing",
        str(tmp_path / "landing"),
    ]
    assert main(["stream", "view_milestones", *options]) == 0
    milestones = statistics.ViewMilestones(spark, lake).result()
    assert_matches_sql(
        milestones, awkward_dir, get_sql_definition("stream_view_milestones")
    )
