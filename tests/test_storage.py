"""Tests for CSV I/O with a declared schema, versioned live tables, and the shared checkpoint directory."""

from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from popstrata.session import (
    checkpoint,
    scratch_folder,
    shared_folder,
    run_concurrently,
    materialize_and_count,
)
from popstrata.sources import live_table
from popstrata.sources.csv import read_csv, read_csv_text, write_csv
from popstrata.sources.extracts import literal_table
from popstrata.sources.live_table import LiveTable
from popstrata.sources.storage import Location, MissingInputError
from tests.comparison import assert_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_write_csv_doubles_quotes_and_preserves_whitespace(spark, tmp_path):
    df = literal_table(
        spark, [(" a ", "", None, 'q"x')], "a string, b string, c string, `d e` string"
    )
    write_csv(df, str(tmp_path / "out"), ";")
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes() == b'a;b;c;d e\n a ;;;"q""x"\n'


def test_csv_round_trips_quotes_delimiters_and_control_characters(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a\x00",\n\\\uffff', repeat=length)
    ]
    values += [
        "".join(chars)
        for length in range(5, 9)
        for chars in product('a",', repeat=length)
    ]
    rows = list(zip(values, reversed(values), strict=True))
    write_csv(literal_table(spark, rows, "a string, b string"), str(tmp_path / "out"))
    assert_rows(read_csv_text(spark, str(tmp_path / "out"), ["a", "b"]), rows)


def test_read_csv_pads_short_records_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "in.csv").write_text('key,value\n1,"two\nlines"\n2\nNA,null\n')
    df = read_csv(spark, str(tmp_path / "in.csv"), StructType.fromDDL(KEY_VALUE_SCHEMA))
    assert_rows(df, [(1, "two\nlines"), (2, None), (None, None)])


@pytest.mark.parametrize(
    "text", ["key,value\n1,a,b\n", "value,key\na,1\n", "key,value\none,a\n"]
)
def test_read_csv_rejects_extra_fields_and_header_or_type_mismatches(
    spark, tmp_path, text
):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(
        Exception, match="Too many fields|FAILED_READ_FILE|CAST_INVALID_INPUT"
    ):
        read_csv(
            spark, str(tmp_path / "in.csv"), StructType.fromDDL(KEY_VALUE_SCHEMA)
        ).select("key").collect()


def test_read_table_validates_existence_and_schema(spark, lake):
    with pytest.raises(MissingInputError):
        lake.read_table(spark, "gold", "pairs")
    lake.write_table(
        literal_table(spark, [(1, "a")], KEY_VALUE_SCHEMA), "gold", "pairs"
    )
    assert_rows(
        lake.read_table(spark, "gold", "pairs", StructType.fromDDL("key int")),
        [(1, "a")],
    )
    with pytest.raises(ValueError, match="key:bigint"):
        lake.read_table(spark, "gold", "pairs", StructType.fromDDL("key bigint"))


def test_reader_keeps_its_snapshot_across_a_commit(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [])
    table.publish(literal_table(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    staged = table.stage(literal_table(spark, [(2, "new")], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, "old")])
    table.commit(staged)
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(2, "new")])


def test_run_retains_two_versions_and_lists_stale_folders_from_earlier_runs(
    spark, tmp_path, monkeypatch
):
    def run_with_uncommitted_write() -> set[Path]:
        for write in (
            LiveTable.publish,
            LiveTable.publish,
            LiveTable.stage,
            LiveTable.publish,
        ):
            write(
                LiveTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA),
                literal_table(spark, [(1, "a")], KEY_VALUE_SCHEMA),
            )
        return set(tmp_path.glob("pairs/data-*"))

    first_run_dirs = run_with_uncommitted_write()
    assert len(first_run_dirs) == 2 and not list(
        live_table.stale_folders(Location(spark, str(tmp_path)))
    )
    monkeypatch.setattr(live_table, "_written", defaultdict(list))
    assert len(run_with_uncommitted_write() - first_run_dirs) == 2
    (tmp_path / "pairs" / "data-of-someone-else").mkdir()
    assert (
        set(map(Path, live_table.stale_folders(Location(spark, str(tmp_path)))))
        == first_run_dirs
    )


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    slow_writer, fast_writer = (
        LiveTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )
    staged = slow_writer.stage(literal_table(spark, [(1, "slow")], KEY_VALUE_SCHEMA))
    fast_writer.publish(literal_table(spark, [(2, "fast")], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        slow_writer.commit(staged)
    assert_rows(slow_writer.read(), [(2, "fast")])


def test_merge_upserts_and_deletes_by_key_and_compacts_change_sets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "MAX_CHANGE_SETS", 2)
    (tmp_path / "data-of-someone-else").mkdir()
    table = LiveTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    expected = {}
    loads = [([1, 2, 3], []), ([2, 2], [3]), ([3], [1]), ([4], [2]), ([], [4])]
    for load_no, (upsert_keys, delete_keys) in enumerate(loads, start=1):
        upserts_df = literal_table(
            spark, [(key, f"load {load_no}") for key in upsert_keys], KEY_VALUE_SCHEMA
        )
        table.merge(
            upserts_df,
            load_no,
            literal_table(spark, [(key,) for key in delete_keys], "key int"),
        )
        table.merge(literal_table(spark, [(9, "again")], KEY_VALUE_SCHEMA), load_no)
        expected |= {
            key: [(key, f"load {load_no}")] * upsert_keys.count(key)
            for key in (*upsert_keys, *delete_keys)
        }
        assert_rows(table.read(), sum(expected.values(), []))
    assert (
        len(list(tmp_path.glob("data-*"))) == 3
        and (tmp_path / "data-of-someone-else").exists()
    )
    with pytest.raises(ValueError, match="needs load 6"):
        table.merge(upserts_df, load_no=7)


def test_append_is_idempotent_and_rows_can_be_replaced_and_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "MAX_CHANGE_SETS", 3)
    table = LiveTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    expected = {}
    for load_no, key in enumerate([1, 2, 2, 3, 4, 5], start=1):
        write = table.merge if key in expected else table.append
        expected[key] = f"load {load_no}"
        for _ in range(2):
            write(
                literal_table(spark, [(key, expected[key])], KEY_VALUE_SCHEMA), load_no
            )
        assert_rows(table.read(), expected.items())
    table.publish(literal_table(spark, [(9, "alone")], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(9, "alone")])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df, even_count = materialize_and_count(
        spark.range(5), tally="id % 2 = 0"
    )
    assert even_count == 3 and all(
        str(checkpoint_dir) in path for path in materialized_df.inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        shared_folder(spark) == str(checkpoint_dir)
        and set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )


def test_scratch_folder_is_removed_on_job_failure(spark):
    materialized_df, _ = materialize_and_count(spark.range(3))
    with pytest.raises(OSError, match="Stopped by the test"), scratch_folder(
        spark, "test"
    ) as scratch_dir:
        materialize_and_count(spark.range(3), path=scratch_dir)
        assert Path(scratch_dir).exists()
        raise OSError("Stopped by the test.")
    assert not Path(scratch_dir).exists() and materialized_df.count() == 3


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
