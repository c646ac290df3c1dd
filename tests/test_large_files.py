"""Splitting a file across many tasks gives the same result as reading it in a single task."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from popstrata.plans import conversion, file_loads
from popstrata.plans.inputs import RawCsvFiles
from popstrata.quality import file_audits
from popstrata.session import session_settings
from popstrata.sources import files
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake
from popstrata.streaming.ingest import stream_file_ingest
from tests.brute_force import CsvFile, load_csv_files
from tests.comparison import assert_rows, collect_rows
from tests.tables import stored_files, write_tables


def max_whole_file_conf(n_bytes: int) -> dict[str, str]:
    return {files.MAX_WHOLE_BYTES_SETTING: str(n_bytes)}


def split_size_conf(n_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def make_fuzz_files(n_files: int) -> list[dict]:
    """Generate CSV files with random quotes and line endings, plus fixed edge cases. Many are deliberately malformed."""
    rng = random.Random(8)
    tokens = [
        "a",
        "é",
        "🌟",
        '"',
        '""',
        ',"',
        '",',
        ",",
        ";",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\ra",
    ]
    contents = [
        "".join(rng.choices(tokens, k=rng.randrange(40))).encode()
        for _ in range(n_files)
    ]
    contents += [
        "\ufeff\n\r\n\nh,i\n1,2".encode(),
        '\ufeff"h\ni"\n\ufeff"\n'.encode(),
        b"h\n" + b'"two\nlines"\n' * 50,
        b'h\n"' + b"line\n" * 100 + b'"\nlast\n',
        b"h\n" + b"good\n" * 30 + b'"\xff\n',
        b"\n" * 20,
        b"h\nx\r",
        b'h\n"two\nlines"\r',
        b"h\n\r",
    ]
    paths = (
        f"{rng.choice(['bronze', 'gold'])}/a b+%20[{index}]*.csv"
        for index in range(len(contents))
    )
    return stored_files(*zip(paths, contents, strict=True))


def assert_matches_reference_parser(
    files_df: DataFrame, expected: list[CsvFile]
) -> None:
    parsed_df = files.open_files(files.csv_files(files_df))
    assert parsed_df.agg(F.max("piece_no")).first()[0] > 10
    assert_rows(
        files.one_per_file(files.valid_files(parsed_df)).select(
            "file_name", "header", "n_records"
        ),
        [
            (file.file_name, file.header, len(file.records))
            for file in expected
            if not file.problem
        ],
    )
    assert_rows(
        files.file_records(parsed_df).select("file_name", "record_no", "fields"),
        [
            (file.file_name, *entry)
            for file in expected
            for entry in enumerate(file.records, start=1)
        ],
    )
    assert_rows(
        files.failed_files(files.validate_files(files.csv_files(files_df))).select(
            "file_name", "reason"
        ),
        [(file.file_name, file.status) for file in expected if file.status != "ok"],
    )


def test_content_can_be_split_at_every_line_ending(spark, tmp_path, cluster_like):
    data_dir = write_tables(tmp_path, stored_files=make_fuzz_files(1500))
    with session_settings(spark, max_whole_file_conf(1)):
        assert_matches_reference_parser(
            read_source(spark, data_dir, "stored_files"), load_csv_files(data_dir)
        )


def write_files_to_lake(file_rows: list[dict], lake: Lake) -> None:
    for file in file_rows:
        layer_dir = Path(getattr(lake, file["container"]))
        layer_dir.mkdir(parents=True, exist_ok=True)
        (layer_dir / file["file_name"]).write_bytes(file["content"])


def test_files_in_storage_can_be_split_at_any_offset(spark, tmp_path, lake):
    file_rows = make_fuzz_files(20)
    write_files_to_lake(file_rows, lake)
    expected = load_csv_files(write_tables(tmp_path, stored_files=file_rows))
    with session_settings(spark, max_whole_file_conf(1) | split_size_conf(117)):
        assert_matches_reference_parser(files.scan_storage(spark, lake), expected)


@pytest.mark.parametrize("limit", [1, 1000])
def test_reported_file_size_is_independent_of_splitting(spark, lake, limit):
    write_files_to_lake(stored_files(("bronze/a.csv", "h\nx\r")), lake)
    with session_settings(spark, max_whole_file_conf(limit)):
        assert_rows(
            conversion.csv_inventory(files.scan_storage(spark, lake)).select("n_bytes"),
            [(4,)],
        )


@pytest.mark.parametrize("in_storage", [False, True])
def test_large_file_is_distributed_across_partitions(
    spark, tmp_path, lake, cluster_like, in_storage
):
    record_numbers = range(1, 20_001)
    file_rows = stored_files(
        (
            "bronze/big.csv",
            "n,text\n" + "".join(f'{n},"two\nlines"\n' for n in record_numbers),
        )
    )
    write_files_to_lake(file_rows, lake)
    data_dir = write_tables(tmp_path, stored_files=file_rows)
    with session_settings(
        spark, max_whole_file_conf(100_000) | split_size_conf(50_000)
    ):
        source = (
            files.scan_storage(spark, lake)
            if in_storage
            else read_source(spark, data_dir, "stored_files")
        )
        records = files.file_records(files.open_files(files.csv_files(source)))
        actual = collect_rows(
            records.select("record_no", "fields", spark_partition_id())
        )
    assert sorted(row[:2] for row in actual) == [
        (n, [str(n), "two\nlines"]) for n in record_numbers
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values())
        < len(actual) / 3
    )


@pytest.mark.parametrize(
    "job",
    [
        file_loads.bronze_files_load,
        file_audits.csv_infer_schema,
        file_audits.standardize_headers,
        conversion.convert_layers,
        stream_file_ingest,
    ],
)
def test_jobs_count_split_files_once(spark, awkward_dir, job):
    expected = collect_rows(job(spark, awkward_dir))
    with session_settings(spark, max_whole_file_conf(40)):
        assert_rows(job(spark, awkward_dir), expected)


def test_record_order_is_preserved_across_splits(spark, awkward_dir, lake):
    inputs = RawCsvFiles(read_source(spark, awkward_dir, "stored_files"), lake)
    expected = collect_rows(inputs.records("music_videos"))
    with session_settings(spark, max_whole_file_conf(40)):
        assert_rows(inputs.records("music_videos"), expected)
