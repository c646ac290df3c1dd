"""End-to-end tests of the pipeline from Bronze to the exports, run through the CLI on manually maintained CSV files."""

import csv
import shutil
from collections.abc import Sequence
from pathlib import Path

import pytest

from popstrata import star
from popstrata.cli import main
from popstrata.definitions import get_sql_definition
from popstrata.plans import fetch, medallion, silver
from popstrata.plans.export import REIMPORTED
from popstrata.plans.inputs import Extracts, RawCsvFiles
from popstrata.session import DELTA_SETTINGS
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake
from tests.brute_force import load_csv_files
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    query_layer_rows,
    collect_rows,
)
from tests.tables import body, link, make_response, stored_files, write_tables

# Synthetic catalog data that mimics a manually maintained spreadsheet.
BRONZE_FILES = {
    "performers.csv": "Stage Name,Group,Height (cm)\nMirae,Nova,165.5\nMirae,Nova,165.5\nJuno,NA,\n",
    "boy_groups.csv": "Name,No. of Members,Touring?\n Nova ,5.0,True\nEcho,,false\nDuo\xa0,2,\n,1,True\n",
    "girl_groups.csv": "Name,Debut\nMoonrise,2016-08-08\necho,2020-01-01\n",
    "music_videos.csv": "\n".join(
        [
            "Artist,Video,Rating",
            f"nova,{link('a')},1",
            "ECHO ,https://tb.example/zero,2",
            "echo,https://tb.example/c?si=z,3",
            "echo,https://tb.example/c?si=z,3",
            f"Moonrise,{link('gone')},4",
            f",{link('e')},5",
            "Unknown,https://else.example/6,",
            f'duo,{link("g")},"7"',
        ]
    ),
}
COUNTS = {
    "a": (100, 5),
    "zero": (0, 0),
    "c?si=z": (200, 20),
    "e": (50, 10),
    "g": (200_000, 19),
}


def read_exported_rows(lake: Lake, table: str) -> list[dict]:
    parts = Path(lake.gold, "exports", table).glob("*.csv")
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(), delimiter=";")
    ]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Build Silver, fetch the statistics, resume the pipeline and return the lake's root path."""
    lake_dir = tmp_path_factory.mktemp("lake")
    (lake_dir / "bronze").mkdir()
    for name, text in BRONZE_FILES.items():
        (lake_dir / "bronze" / name).write_text(text)
    lake = Lake.under(str(lake_dir))
    response_bodies = {
        key: body(view=views, like=likes) for key, (views, likes) in COUNTS.items()
    }

    def fake_client(keys: Sequence[str]) -> tuple:
        return 200, response_bodies.get(keys[0], '{"items":[]}')

    assert (
        main(
            [
                "run",
                "--lake",
                str(lake_dir),
                "--table",
                "idols=performers",
                "--stage",
                "silver",
            ]
        )
        == 0
    )
    fetch.fetch_stats(
        silver.read_silver(spark, lake, "music_videos"), lake, fake_client
    )
    assert main(["run", "--lake", str(lake_dir), "--resume"]) == 0
    return str(lake_dir)


def test_fact_table_joins_videos_to_every_group_with_matching_name(spark, root):
    facts = Lake.under(root).read_table(spark, "gold", star.FACTS)
    assert facts.columns == list(star.FACT_COLUMNS)
    echo_row = (3, "echo", 200, 20, 0.1)
    expected = [
        (1, "nova", 100, 5, 0.05),
        echo_row,
        echo_row,
        (5, None, 50, 10, 0.2),
        (7, "duo", 200_000, 19, 9.5e-05),
    ]
    assert_rows(facts.drop("lien_video"), expected)


def test_null_safe_name_join_can_be_disabled(spark, root):
    videos, groups = (
        Lake.under(root).read_table(spark, "gold", name)
        for name in (star.VIDEOS, star.GROUPS)
    )
    assert_rows(
        star.build_fact_table(videos, groups, nameless_match=False).select("id_video"),
        [(1,), (3,), (3,), (7,)],
    )


def test_undeclared_columns_pass_through_with_inferred_types(spark, root):
    groups = Lake.under(root).read_table(spark, "gold", star.GROUPS)
    boy_groups = [
        (1, "nova", 5, True),
        (2, "echo", None, False),
        (3, "duo", 2, None),
        (4, None, 1, True),
    ]
    girl_groups = [(1, "moonrise", None, None), (2, "echo", None, None)]
    assert_rows(
        groups.select("id_group", "nom_du_groupe", "members", "touring"),
        boy_groups + girl_groups,
    )
    assert (
        dict(Lake.under(root).read_table(spark, "gold", star.VIDEOS).dtypes)["rating"]
        == "bigint"
    )


def test_exports_use_decimal_commas_only_for_measures(root):
    videos = {
        row["id_video"]: row
        for row in read_exported_rows(Lake.under(root), star.VIDEOS)
    }
    measure_columns = ("vues", "comments", "ratio_engagement")
    measures = {
        video_id: [row[name] for name in measure_columns]
        for video_id, row in videos.items()
    }
    assert measures["1"] == ["100,0", "0,0", "0,05"] and measures["2"] == [
        "0,0",
        "0,0",
        "nan",
    ]
    assert measures["4"] == ["nan"] * 3 and measures["7"] == [
        "200000,0",
        "0,0",
        "9,5e-05",
    ]
    idols = read_exported_rows(Lake.under(root), star.IDOLS)
    assert sorted(
        (row["id_idol"], row["nom_idol"], row["height_cm"]) for row in idols
    ) == [
        ("1", "Mirae", "165.5"),
        ("2", "Juno", ""),
    ]


def test_audit_layer_records_stages_failed_lookups_and_profiles(spark, root):
    lake = Lake.under(root)
    assert medallion.finished_stages(spark, lake) == {
        "silver": 1,
        "enrich": 2,
        "gold": 2,
        "export": 2,
    }
    assert_rows(lake.read_table(spark, "audit", "failed_lookups"), [("gone", 1)])
    duplicates = lake.read_table(spark, "audit", "profile_repeats")
    assert_rows(duplicates, [("idols", 1, 2, 1, 1), ("music_videos", 1, 4, 3, 1)])
    assert all(
        lake.read_table(spark, "audit", name).count() > 0
        for name in silver.PROFILE_REPORTS
    )


def test_reports_read_stored_layers(spark, root, tmp_path):
    assert (
        main(
            [
                "query",
                "top_groups",
                "--lake",
                root,
                "--stored",
                "--out",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    top_groups = spark.read.parquet(str(tmp_path / "top")).select(
        "place", "nom_du_groupe", "total_vues"
    )
    assert_rows(top_groups, [(1, "duo", 200_000), (2, "echo", 200), (3, "nova", 100)])
    assert main(["query", "daily_view_gains", "--lake", root, "--stored"]) == 0


def test_rerunning_stage_invalidates_downstream_stages(spark, root, tmp_path, capsys):
    root_copy = str(shutil.copytree(root, tmp_path / "copy"))
    assert main(["run", "--lake", root_copy, "--stage", "enrich"]) == 0
    assert medallion.finished_stages(spark, Lake.under(root_copy)) == {
        "silver": 1,
        "enrich": 3,
    }
    assert main(["run", "--lake", root_copy, "--stage", "export"]) == 1
    assert "needs the output of stage gold" in capsys.readouterr().err


def test_all_layers_are_converted(spark, root, tmp_path):
    root_copy = str(shutil.copytree(root, tmp_path / "copy"))
    assert main(["convert", "--lake", root_copy]) == 0
    columns = Lake.under(root_copy).read_table(spark, "audit", "converted_columns")
    tables = set(collect_rows(columns.select("container", "table_name", "n_rows")))
    assert {
        ("bronze", "performers", 3),
        ("silver", "idols", 2),
        ("gold", "exports/table_faits", 5),
    } < tables


def test_refresh_propagates_to_exports_and_stored_reports(spark, root, tmp_path):
    root_copy = str(shutil.copytree(root, tmp_path / "copy"))
    load_dir = write_tables(
        tmp_path, stats_responses=[make_response(1, "a", body(view=400, like=100))]
    )
    assert (
        main(
            [
                "refresh",
                "--lake",
                root_copy,
                "--load",
                f"{load_dir}/stats_responses.parquet",
                "--load-no",
                "1",
            ]
        )
        == 0
    )
    facts = {
        row["id_video"]: (row["vues"], row["ratio_engagement"])
        for row in read_exported_rows(Lake.under(root_copy), star.FACTS)
    }
    assert facts["1"] == ("400,0", "0,25") and facts["3"] == ("200,0", "0,1")
    assert (
        main(
            [
                "query",
                "top_groups",
                "--lake",
                root_copy,
                "--stored",
                "--out",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert (2, "nova", 1, 400) in [
        row[:4] for row in collect_rows(spark.read.parquet(str(tmp_path / "top")))
    ]
    assert (
        main(["verify", "--lake", root_copy])
        == main(["stale", "--lake", root_copy])
        == 0
    )


def test_modified_name_or_link_fails_verification(spark, root, tmp_path):
    root_copy = str(
        shutil.copytree(root, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc"))
    )
    lake = Lake.under(root_copy)
    for table, old, new in (
        (star.FACTS, "v=g", "v=G"),
        (star.GROUPS, "moonrise", "moonset"),
    ):
        for part in Path(lake.gold, "exports", table).glob("*.csv"):
            part.write_text(part.read_text().replace(old, new))
    idols = silver.read_silver(spark, Lake.under(root), "idols")
    lake.write_table(idols.replace(165.5, 156.5), "silver", "idols_delta")
    assert main(["verify", "--lake", root_copy]) == 1
    failed_checks = (
        lake.read_table(spark, "audit", "star_checks")
        .filter("n_failed > 0")
        .drop("n_checked")
    )
    export_failures = [
        (table, "matches_export", 2) for table in (star.FACTS, star.GROUPS)
    ]
    assert_rows(failed_checks, [*export_failures, (star.IDOLS, "matches_silver", 2)])


def test_exports_round_trip_through_reimport(spark, root, tmp_path):
    root_copy = str(shutil.copytree(root, tmp_path / "copy"))
    assert main(["reimport", "--lake", root_copy]) == 0
    reimported, *tables = (
        Lake.under(root_copy).read_table(spark, "gold", name)
        for name in (REIMPORTED, star.FACTS, star.VIDEOS)
    )
    reimported = reimported.drop("file_id", "record_no")
    assert_rows(
        reimported,
        [
            row
            for table in tables
            for row in collect_rows(table.select(reimported.columns))
        ],
    )


def test_delta_format_fails_fast_when_package_is_missing(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setitem(
        DELTA_SETTINGS, "spark.sql.extensions", "not.installed.Extension"
    )
    assert main(["run", "--lake", str(tmp_path), "--table-format", "delta"]) == 1
    assert "Delta Lake isn't installed" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )


def test_cli_reports_usage_errors(tmp_path, capsys):
    assert main(["run", "--gold", str(tmp_path)]) == main(["query", "top_groups"]) == 1
    assert (
        "Give --lake" in (stderr := capsys.readouterr().err)
        and "name the folder of extracts" in stderr
    )
    assert main(["list"]) == 0 and "top_groups " in capsys.readouterr().out


def test_dataset_failure_fails_run_but_other_datasets_still_load(
    spark, small_dir, lake, tmp_path
):
    data_dir = shutil.copytree(
        small_dir, tmp_path / "extracts", ignore=shutil.ignore_patterns("idols.parquet")
    )
    with pytest.raises(medallion.StageError, match="idols"):
        medallion.run_stages(spark, Extracts(spark, str(data_dir), lake), lake)
    assert medallion.finished_stages(spark, lake) == {}
    loads = lake.read_table(spark, "audit", "silver_loads")
    assert_rows(loads.filter("error IS NOT NULL").select("dataset"), [("idols",)])
    silver_videos = silver.read_silver(spark, lake, "music_videos").select("line_no")
    assert_rows(
        silver_videos,
        query_layer_rows(small_dir, "SELECT line_no FROM silver_video_records"),
    )


def test_files_with_schema_drift_are_combined_into_one_dataset(spark, lake, tmp_path):
    file_rows = stored_files(
        ("bronze/music_videos.z.csv", "Date,Artist,Line No\n2020-01-01,a,7\nNA,b,\n"),
        ("bronze/music_videos.y.csv", "nothing,known\n1,2\n"),
        (
            "bronze/music_videos.x.csv",
            "ARTIST,Length-(s) ,Artist\nc,soon,d\ne,12,0.5\n",
        ),
        ("bronze/music_videos.w.csv", 'Artist\n"open'),
    )
    inputs = RawCsvFiles(
        read_source(
            spark, write_tables(tmp_path, stored_files=file_rows), "stored_files"
        ),
        lake,
    )
    videos = inputs.records("music_videos")
    assert_rows(
        videos.select(
            "line_no", "release_date", "artist", "duration_s", "artist_1", "line_no_1"
        ),
        [
            (1, "2020-01-01", "a", None, None, 7),
            (2, None, "b", None, None, None),
            (3, None, "c", None, "d", None),
            (4, None, "e", 12.0, "0.5", None),
        ],
    )
    failed_files = lake.read_table(spark, "audit", "failed_music_videos").select(
        "file_name", "reason"
    )
    assert_rows(
        failed_files,
        [
            ("music_videos.y.csv", "unknown_header"),
            ("music_videos.w.csv", "open_quote"),
        ],
    )


def test_records_with_different_unparsed_values_are_not_duplicates(
    spark, lake, tmp_path
):
    file_rows = stored_files(
        (
            "bronze/music_videos.csv",
            "Artist,Length (s)\na,3:45\na,4:10\na,4:10\na,NA\na,\n",
        )
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "popstrata")
    checkpoints_before = set(checkpoint_dir.glob("*"))
    outcomes = silver.raw_files_to_silver(
        spark, write_tables(tmp_path, stored_files=file_rows), lake
    )
    assert_rows(
        outcomes.dropna().select("dataset", "rows_in", "repeats", "rows_out"),
        [("music_videos", 5, 2, 3)],
    )
    silver_videos = silver.read_silver(spark, lake, "music_videos").select(
        "line_no", "duration_s", "unparsed_values"
    )
    assert_rows(
        silver_videos,
        [
            (1, None, '{"duration_s":"3:45"}'),
            (2, None, '{"duration_s":"4:10"}'),
            (4, None, None),
        ],
    )
    unparsed_values = lake.read_table(spark, "audit", "unparsed_music_videos").select(
        "record_no", "column_name", "value"
    )
    assert_rows(
        unparsed_values,
        [
            (1, "duration_s", "3:45"),
            (2, "duration_s", "4:10"),
            (3, "duration_s", "4:10"),
        ],
    )
    assert set(checkpoint_dir.glob("*")) == checkpoints_before


def test_stored_duplicate_profile_matches_standalone_query(spark, awkward_dir, lake):
    silver.bronze_to_silver(spark, awkward_dir, lake)
    duplicates = lake.read_table(spark, "audit", "profile_repeats")
    assert_matches_sql(
        duplicates, awkward_dir, get_sql_definition("duplicate_examples")
    )


def test_row_counts_reconcile_with_valid_raw_files(spark, small_dir):
    valid_files = [
        file for file in load_csv_files(small_dir, ["bronze"]) if file.status == "ok"
    ]
    outcomes = collect_rows(
        silver.raw_files_to_silver(spark, small_dir).select(
            "dataset", "rows_in", "repeats", "rows_out"
        )
    )
    assert len(outcomes) == 4
    for dataset, rows_in, n_duplicates, rows_out in outcomes:
        assert (
            rows_in
            == n_duplicates + rows_out
            == sum(
                len(file.records) for file in valid_files if file.table_name == dataset
            )
        )
