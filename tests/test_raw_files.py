"""Test the raw CSV ingestion jobs against a character-by-character reference parser."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

from pyspark.sql.functions import coalesce, lit

from popstrata.plans import conversion, export, file_loads
from popstrata.quality import file_audits
from popstrata.session import session_settings
from popstrata.sources import files
from popstrata.sources.extracts import read_source
from popstrata.sources.storage import Location
from popstrata.streaming.ingest import stream_file_ingest
from tests.brute_force import load_csv_files
from tests.comparison import assert_rows, collect_rows
from tests.tables import stored_files, write_tables


def test_csv_parsing_matches_reference_parser_on_random_input(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        "a",
        "é",
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "a.1",
        "\u2028",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    texts.append('a\n"' + 'x""\n' * 50_000 + '"\n' + "," * 20_000)
    file_rows = stored_files(
        *((f"{rng.choice(['bronze', 'gold'])}/x.csv", text) for text in texts)
    )
    data_dir = write_tables(tmp_path, stored_files=file_rows)
    expected = load_csv_files(data_dir)
    files_df = files.csv_files(read_source(spark, data_dir, "stored_files"))

    statuses_df = files.validate_files(files_df).select(
        "file_id", coalesce("problem", lit("ok"))
    )
    assert_rows(statuses_df, [(file.file_id, file.status) for file in expected])
    parsed_files = files.open_files(files_df)
    assert_rows(
        files.valid_files(parsed_files).select("file_id", "header"),
        [(file.file_id, file.header) for file in expected if not file.problem],
    )
    assert_rows(
        files.file_records(parsed_files).select("file_id", "record_no", "fields"),
        [
            (file.file_id, *entry)
            for file in expected
            for entry in enumerate(file.records, start=1)
        ],
    )


def test_bronze_load_reports_invalid_files_and_loads_valid_files(spark, data_dir, lake):
    outcomes, expected_records = [], []
    for file in load_csv_files(data_dir, ["bronze"]):
        distinct_records = {
            tuple((name, row.get(name)) for name in file.header)
            for row in file.values()
        }
        counts = (
            (len(file.header), len(file.records), len(distinct_records))
            if file.status == "ok"
            else (None,) * 3
        )
        outcomes.append((file.file_id, file.file_name, file.status, *counts))
        expected_records += [
            (file.file_id, list(record))
            for record in distinct_records
            if file.status == "ok"
        ]

    file_loads.bronze_files_load(spark, data_dir, lake)
    assert_rows(file_loads.bronze_files_load(spark, data_dir, lake), outcomes)
    assert_rows(
        lake.read_table(spark, "silver", "file_records").select("file_id", "record"),
        expected_records,
    )
    failed_df = lake.read_table(spark, "audit", "failed_bronze_files").select(
        "file_id", "file_name", "reason"
    )
    assert_rows(failed_df, [outcome[:3] for outcome in outcomes if outcome[2] != "ok"])


def test_video_files_are_read_by_column_name(spark, data_dir, lake):
    def parse_seconds(text: str) -> int | None:
        return int(text) if re.fullmatch("[+-]?[0-9]{1,18}", text) else None

    video_files = [
        file
        for file in load_csv_files(data_dir, ["bronze"])
        if file.table_name == "music_videos"
    ]
    string_columns = ["Date", "Artist", "Song Name", "Video"]
    expected = [
        (
            file.file_id,
            record_no,
            *map(row.get, string_columns),
            parse_seconds(row.get("Length (s)", "")),
        )
        for file in video_files
        if file.status == "ok"
        for record_no, row in enumerate(file.values(), start=1)
    ]
    assert_rows(file_loads.csv_read_videos(spark, data_dir, lake), expected)
    failed_df = lake.read_table(spark, "audit", "failed_video_files").select(
        "file_id", "reason"
    )
    assert_rows(
        failed_df,
        [(file.file_id, file.status) for file in video_files if file.status != "ok"],
    )


def _infer_type(values: list[str | None]) -> str:
    def all_match(pattern: str) -> bool:
        return all(
            re.fullmatch(pattern, value, re.ASCII | re.IGNORECASE)
            for value in values
            if value is not None
        )

    if values and None not in values and all_match(r" *[+-]?\d{1,18} *"):
        return "bigint"
    if values and all_match(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *"):
        return "double"
    return (
        "boolean"
        if values and None not in values and all_match("true|false")
        else "string"
    )


def test_types_are_inferred_from_all_values(spark, data_dir):
    expected = []
    for file in load_csv_files(data_dir, ["bronze"]):
        for column_no, name in enumerate(
            file.header if file.status == "ok" else [], start=1
        ):
            values = [row.get(name) for row in file.values()]
            expected.append(
                (file.file_id, column_no, name, values.count(None), _infer_type(values))
            )
    assert_rows(file_audits.csv_infer_schema(spark, data_dir), expected)


def test_ragged_records_are_quarantined(spark, data_dir, lake):
    expected = [
        (
            file.file_id,
            row_no,
            n_cols,
            len(row),
            "too_few" if len(row) < n_cols else "too_many",
            row[0] or None,
        )
        for file in load_csv_files(data_dir)
        for row_no, row in enumerate(file.records, start=1)
        if len(row) != (n_cols := len(file.header))
    ]
    assert_rows(file_audits.csv_ragged_records(spark, data_dir, lake), expected)
    assert lake.read_table(spark, "audit", "quarantined_records").dropna(
        subset="record"
    ).count() == len(expected)


def test_headers_are_standardised(spark, data_dir):
    def standardise(name: str) -> str:
        cleaned_chars = (
            c if c.isalpha() or unicodedata.category(c) == "Nd" else " "
            for c in name.lower()
        )
        return "_".join("".join(cleaned_chars).split()) or "unnamed"

    n_files = Counter(
        (file.table_name, name)
        for file in load_csv_files(data_dir, ["bronze"])
        for name in file.header
    )
    n_variants = Counter((table, standardise(name)) for table, name in n_files)
    expected = [
        (t, name, standardise(name), n, n_variants[t, standardise(name)])
        for (t, name), n in n_files.items()
    ]
    assert_rows(file_audits.standardize_headers(spark, data_dir), expected)


def test_header_drift_uses_most_common_header_as_baseline(spark, data_dir):
    valid_files = [
        file for file in load_csv_files(data_dir, ["bronze"]) if not file.problem
    ]
    expected = []
    for file in valid_files:
        headers = [
            other.header for other in valid_files if other.table_name == file.table_name
        ]
        baseline = max(headers, key=headers.count)
        missing, extra = [n for n in baseline if n not in file.header], [
            n for n in file.header if n not in baseline
        ]
        is_reordered = [n for n in baseline if n not in missing] != [
            n for n in file.header if n not in extra
        ]
        if file.header != baseline:
            first_mismatches = (next(iter(names), None) for names in (missing, extra))
            expected.append(
                (
                    file.file_id,
                    file.table_name,
                    len(missing),
                    len(extra),
                    *first_mismatches,
                    is_reordered,
                )
            )
    assert_rows(file_audits.header_drift(spark, data_dir), expected)


def test_files_with_same_table_name_are_unioned(spark, data_dir, lake):
    columns = defaultdict(dict)
    rows = defaultdict(list)
    for file in load_csv_files(data_dir):
        columns[file.container, file.table_name] |= dict.fromkeys(file.header)
        rows[file.container, file.table_name] += file.fields()
    expected = [
        (
            *table_key,
            name,
            len(rows[table_key]),
            sum(bool(row.get(name)) for row in rows[table_key]),
            sum(len(row.get(name, "")) for row in rows[table_key]),
        )
        for table_key, names in columns.items()
        for name in names
    ]
    assert_rows(conversion.convert_layers(spark, data_dir, lake), expected)

    table_key = ("bronze", "music_videos")
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        converted_df = lake.read_table(
            spark, "bronze", conversion.table_folder("music_videos")
        )
        assert converted_df.columns == list(columns[table_key])
        assert_rows(
            converted_df,
            [
                [row.get(name) or None for name in columns[table_key]]
                for row in rows[table_key]
            ],
        )
    skipped_df = lake.read_table(spark, "audit", "unconverted_files").select(
        "file_id", "reason"
    )
    assert_rows(
        skipped_df,
        [
            (file.file_id, file.problem)
            for file in load_csv_files(data_dir)
            if file.problem
        ],
    )


def test_rerunning_conversion_overwrites_stale_data(spark, lake):
    contents = {"a b.1.csv": "x\n1\n", "a b.2.csv": "y\n2\n"}
    contents |= {"deep/t/part-0.csv": "z\n3\n", "deep/t/part-1.csv": "z\n4\n"}
    for name, content in {**contents, "notes.txt": "x\n"}.items():
        Path(lake.silver, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.silver, name).write_text(content)
    conversion.convert_files(files.scan_storage(spark, lake), lake)
    Path(lake.silver, "a b.2.csv").write_text("x\n55\n")

    summary_df = conversion.convert_files(files.scan_storage(spark, lake), lake)
    assert_rows(
        summary_df,
        [("silver", "a b", "x", 2, 2, 3), ("silver", "deep/t", "z", 2, 2, 2)],
    )
    assert sorted(
        collect_rows(lake.read_table(spark, "silver", conversion.table_folder("a b")))
    ) == [("1",), ("55",)]


def test_every_csv_file_in_storage_is_loaded_or_reported(spark, lake):
    visible_files = ["a.csv", "_day=1/e.csv"]
    hidden_files = ["_b.csv", ".c.csv", "_old/d.csv"]
    for name in (*visible_files, *hidden_files, "deep/empty.csv", "_notes.txt"):
        Path(lake.bronze, name).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.bronze, name).write_text("" if "empty" in name else "x\n1\n")
    summary_df = conversion.convert_files(files.scan_storage(spark, lake), lake)
    assert_rows(summary_df.select("table_name", "n_rows"), [("a", 1), ("_day=1/e", 1)])
    skipped_df = lake.read_table(spark, "audit", "unconverted_files").select(
        "file_name", "reason"
    )
    assert_rows(
        skipped_df,
        [
            ("deep/empty.csv", "empty"),
            *((name, "hidden_name") for name in hidden_files),
        ],
    )


def write_files_skipped_by_scan(folder: Path) -> list[tuple]:
    """Write test files to a folder and return (name, size, is_hidden) for each CSV file that Spark's scan skips."""
    skipped = [
        ("_b.csv", 2, True),
        ("a b+%/.c.csv", 2, True),
        ("_old/x/d.csv", 0, True),
        ("x/empty.csv", 0, False),
    ]
    for name, n_bytes, *_ in (
        *skipped,
        ("a.csv", 2),
        ("_day=1/e.csv", 2),
        ("_notes.txt", 0),
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("x" * n_bytes)
    return skipped


def test_hidden_and_empty_files_are_listed_on_executors(spark, tmp_path, monkeypatch):
    expected = write_files_skipped_by_scan(tmp_path)
    monkeypatch.delattr(Location, "entries")
    skipped_df = files.list_skipped_files(
        spark, "bronze", Location(spark, str(tmp_path))
    )
    assert_rows(skipped_df.select("file_name", "n_bytes", "hidden"), expected)


def test_lists_all_skipped_files_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    expected = write_files_skipped_by_scan(tmp_path)
    monkeypatch.setattr(files, "_WALKED_NAMES", 4)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.unscanned.link./bronze", tmp_path.as_uri()
    )
    skipped_df = files.list_skipped_files(
        spark, "bronze", Location(spark, "viewfs://unscanned/bronze")
    )
    assert_rows(skipped_df.select("file_name", "n_bytes", "hidden"), expected)


def test_tables_with_same_schema_share_one_write_job(
    spark, tmp_path, lake, monkeypatch
):
    names = ["", "a b+~*%é/=", *(f"table{i}" for i in range(2000))]
    contents = {name: f"{'xy'[i % 2]},z\n{i},\n" for i, name in enumerate(names)}
    contents |= {"no rows": "x,z\n", "clashing": "converted_table\n7\n"}
    file_rows = stored_files(
        *((f"bronze/{name}.csv", text) for name, text in contents.items())
    )
    original_write = conversion._write_layout
    write_calls = []
    monkeypatch.setattr(
        conversion,
        "_write_layout",
        lambda *args: write_calls.append(original_write(*args)),
    )

    summary_df = conversion.convert_layers(
        spark, write_tables(tmp_path, stored_files=file_rows), lake
    )
    assert len(write_calls) == 4 and summary_df.count() == 2 * len(contents) - 1
    folders = {
        f"tables/{folder.name}" for folder in Path(lake.bronze, "tables").glob("*=*")
    }
    assert folders == set(map(conversion.table_folder, contents))
    for name, rows in {
        "": [("0", None)],
        names[1]: [("1", None)],
        "no rows": [],
        "clashing": [("7",)],
    }.items():
        assert_rows(
            lake.read_table(spark, "bronze", conversion.table_folder(name)), rows
        )


def test_export_reimport_restores_column_types(spark, data_dir):
    def parse_decimal(text: str) -> Decimal | None:
        return (
            Decimal(text.replace(",", "."))
            if re.fullmatch(r"[+-]?\d+(,\d+)?([eE][+-]?\d+)?", text)
            else None
        )

    def parse_bigint(text: str) -> int | None:
        value = parse_decimal(text)
        return (
            int(value)
            if value is not None and value == int(value) and -(2**63) <= value < 2**63
            else None
        )

    expected = []
    for file in load_csv_files(data_dir, ["gold"]):
        for i, row in enumerate(
            file.values()
            if file.table_name in ("table_faits", "dimension_videos")
            else []
        ):
            int_values = [
                parse_bigint(row.get(name, ""))
                for name in ("id_video", "vues", "likes")
            ]
            ratio = parse_decimal(row.get("ratio_engagement", ""))
            ratio = None if ratio is None else float(ratio)
            expected.append(
                (file.file_id, i + 1, *int_values, ratio, row.get("lien_video"))
            )
    assert_rows(export.gold_export_reimport(spark, data_dir), expected)


def test_streamed_files_are_counted_by_modification_date(spark, awkward_dir, lake):
    daily_files = defaultdict(list)
    for file in load_csv_files(awkward_dir, ["bronze"]):
        daily_files[file.table_name, file.modified_at.date()].append(file)
    daily_valid_files = {
        key: [file for file in group if file.status == "ok"]
        for key, group in daily_files.items()
    }
    expected = [
        (
            *key,
            len(valid),
            len(daily_files[key]) - len(valid),
            sum(len(file.records) for file in valid),
        )
        for key, valid in daily_valid_files.items()
    ]
    assert_rows(stream_file_ingest(spark, awkward_dir, lake), expected)
    assert lake.read_table(spark, "silver", "ingested_records").count() == sum(
        row[-1] for row in expected
    )
    assert lake.read_table(spark, "audit", "quarantined_files").count() == sum(
        row[-2] for row in expected
    )
