"""Tests for the Delta job when Delta Lake is unavailable, and for the tables it would otherwise write."""

from dataclasses import replace
from pathlib import Path

import pytest

from popstrata.cli import main
from popstrata.plans import conversion, delta
from popstrata.session import MissingDeltaError, require_delta
from popstrata.sources.lake import Lake
from tests.comparison import assert_rows
from tests.tables import records, stored_files, write_tables

TABLES = [
    ("silver", "idols_delta", "typed", 1, 12, 0),
    ("silver", "boy_groups_delta", "typed", 0, 11, 0),
    ("silver", "girl_groups_delta", "typed", 0, 11, 0),
    ("silver", "music_videos_delta", "typed", 0, 10, 0),
    ("bronze", "idols", "all_text", 2, 3, 2),
]


@pytest.fixture
def sources(tmp_path) -> str:
    files = stored_files(
        ("bronze/idols.1.csv", "Stage Name,n\nA,1\n"),
        ("bronze/idols.2.csv", "Height (cm)\n170\n"),
    )
    return write_tables(
        tmp_path,
        idols=records({"stage_name": "A"}, {"stage_name": "A"}),
        stored_files=files,
    )


@pytest.fixture
def without_delta(spark) -> str:
    try:
        require_delta(spark)
    except MissingDeltaError as error:
        return str(error)
    pytest.skip("This session has Delta Lake.")


def test_missing_delta_skips_writes_and_reports_reason(
    spark, sources, lake, without_delta, capsys
):
    assert_rows(
        delta.delta_layers(spark, sources, lake),
        [(*table, False, without_delta) for table in TABLES],
    )
    root = Path(lake.gold).parent
    assert main(["delta", "--lake", str(root), "--data-dir", sources]) == 1
    assert "Delta Lake isn't installed" in capsys.readouterr().err and not root.exists()


def test_passes_planned_tables_to_delta_writer(spark, sources, lake, monkeypatch):
    original_write, formats = Lake.write_table, set()

    def write_as_parquet(target: Lake, *args):
        formats.add(target.table_format)
        return original_write(replace(target, table_format="parquet"), *args)

    monkeypatch.setattr(delta, "require_delta", lambda _: None)
    monkeypatch.setattr(Lake, "write_table", write_as_parquet)
    assert_rows(
        delta.delta_layers(spark, sources, lake),
        [(*table, True, None) for table in TABLES],
    )
    converted_df = lake.read_table(spark, "bronze", conversion.table_folder("idols"))
    assert formats == {"delta"} and converted_df.columns == [
        "Stage Name",
        "n",
        "Height (cm)",
    ]
