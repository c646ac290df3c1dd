"""Every CSV file in the layer directories is loaded or reported, regardless of its name or size."""

from itertools import cycle
from pathlib import Path

import pytest

from popstrata.cli import main
from popstrata.plans import inventory
from popstrata.session import session_settings
from popstrata.sources.files import DEFAULT_MAX_WHOLE_BYTES
from popstrata.sources.lake import Lake
from popstrata.sources.storage import MissingInputError
from tests.brute_force import CsvFile
from tests.comparison import assert_rows
from tests.tables import stored_files
from tests.test_large_files import max_whole_file_conf, make_fuzz_files


def outcome(file: CsvFile) -> tuple:
    counts = (
        (None, None)
        if file.problem
        else (len(file.records), sum(len("".join(row)) for row in file.records))
    )
    return (
        file.container,
        file.file_name,
        len(file.content),
        file.problem or "loaded",
        *counts,
    )


@pytest.mark.parametrize("max_whole_bytes", [DEFAULT_MAX_WHOLE_BYTES, 4, 320])
def test_inventory_matches_reference_parser_for_whole_and_split_files(
    spark, tmp_path, max_whole_bytes
):
    lake = Lake.under(str(tmp_path / "_a lake%20"))
    edge_cases = stored_files(
        ("silver/none.csv", ""),
        ("silver/mark.csv", "\ufeff"),
        ("silver/.csv", "\ufeff\ufeff\n\x00"),
    )
    prefixes = cycle(["", "_", ".", "_old/", ".tmp/a/", "folder.csv/", "é:"])
    expected = [
        CsvFile(**{**row, "file_name": next(prefixes) + row["file_name"]})
        for row in make_fuzz_files(150) + edge_cases
    ]
    for file in expected:
        path = Path(getattr(lake, file.container), file.file_name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
    for name in ("other.CSV", "_other.csv.bak"):
        Path(lake.bronze, name).write_text("x\n1\n")

    with session_settings(spark, max_whole_file_conf(max_whole_bytes)):
        assert_rows(inventory.take_inventory(spark, lake), map(outcome, expected))
    expected_records = [
        (file.container, file.file_name, record_no, file.header, fields)
        for file in expected
        for record_no, fields in enumerate(file.records, start=1)
    ]
    assert_rows(lake.read_table(spark, "audit", inventory.RECORDS), expected_records)


def test_inventory_is_empty_for_empty_lake_and_fails_for_missing_lake(spark, lake):
    with pytest.raises(MissingInputError):
        inventory.take_inventory(spark, lake)
    Path(lake.gold).mkdir(parents=True)
    assert main(["inventory", "--lake", str(Path(lake.gold).parent)]) == 0
    assert_rows(lake.read_table(spark, "audit", inventory.FILES), [])
