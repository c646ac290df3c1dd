"""Tests for WARC record parsing and the fixity audit, using synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from popstrata.llm import fixity
from popstrata.llm.fixity import (
    TreeLevel,
    MerkleForest,
    build_merkle_tree,
    audit_replicas,
    list_replicas,
    read_replicas,
)
from popstrata.llm.warc import PagedFile, split_records
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import generate_prose, with_conflicting_columns

ARCHIVES_SCHEMA = "replica string, archive string, content binary"
FINDING_COLUMNS = [
    "replica",
    "archive",
    "offset",
    "record_id",
    "finding",
    "repair_from",
]


def record(record_id: int, block: bytes | None = None) -> bytes:
    block = generate_prose(record_id, 30).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:{record_id}>\r\nwarc-target-uri: http://a.example/{record_id}\r\n"
    header += (
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def zipped(content: bytes) -> bytes:
    return gzip.compress(content, mtime=0)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def compute_record_offsets(records: list[bytes]) -> list[int]:
    return [0, *accumulate(map(len, records))]


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_splits_records_regardless_of_block_content(pack):
    records = [
        pack(record(0, b"")),
        pack(record(1, record(7) + zipped(record(8)))),
        pack(record(2, b"x" * 3_000_000)),
    ]
    expected = [
        (
            compute_record_offsets(records)[n],
            len(records[n]),
            f"<urn:{n}>",
            f"http://a.example/{n}",
            True,
        )
        for n in range(3)
    ]
    assert list(split_records(memoryview(b"".join(records)))) == expected


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_bit_flip_changes_only_its_leaf_and_ancestors(pack):
    records = [pack(record(n)) for n in range(3)]
    content, (_, start, end, _) = b"".join(records), compute_record_offsets(records)

    def compute_node_digests(archive_bytes: bytes) -> set[tuple]:
        nodes = list(build_merkle_tree(memoryview(archive_bytes)))
        assert sum(
            node["length"] for node in nodes if node["level"] == TreeLevel.RECORD
        ) == len(archive_bytes)
        return {(node["level"], node["offset"], node["digest"]) for node in nodes}

    for offset in range(start, end):
        changed = {
            node[:2]
            for node in compute_node_digests(content)
            ^ compute_node_digests(flip_bit(content, offset))
        }
        assert changed == {
            (TreeLevel.RECORD, start),
            (TreeLevel.NARROW_RANGE, 0),
            (TreeLevel.WIDE_RANGE, 0),
            (TreeLevel.ARCHIVE, 0),
        }


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_finds_record_after_invalid_prefix_of_any_length(pack):
    valid_record = pack(
        record(1).replace(b"\r\n", b"\r\nNote: " + b"long " * 2000 + b"\r\n", 1)
    )
    bad_length_record = pack(
        record(2, b"").replace(b"Length: 0", b"Length: " + b"9" * 18)
    )
    for prefix in (
        bad_length_record,
        *(b"?" * n_bytes for n_bytes in range(4080, 4110)),
    ):
        actual = [segment[:3] for segment in split_records(prefix + valid_record)]
        assert actual == [
            (0, len(prefix), None),
            (len(prefix), len(valid_record), "<urn:1>"),
        ]


@pytest.mark.parametrize("page_bytes", [7, 1000, 1 << 20])
def test_merkle_tree_is_independent_of_page_size(page_bytes):
    content = (
        record(0)
        + b"junk"
        + zipped(record(1, generate_prose(1, 20_000).encode()))
        + record(2)
        + zipped(record(3))[:-3]
    )
    assert list(
        build_merkle_tree(PagedFile(pa.BufferReader(content), page_bytes))
    ) == list(build_merkle_tree(content))


@pytest.mark.parametrize("pack", [bytes, zipped])
def test_verifies_large_record_in_bounded_memory(pack):
    content = pack(record(1, bytes(128 << 20)))
    tracemalloc.start()
    try:
        leaf, *_ = build_merkle_tree(PagedFile(pa.BufferReader(content)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        leaf["is_sound"] and leaf["digest"] == hashlib.sha256(b"\0" + content).digest()
    )
    assert peak_bytes < 40 << 20


@pytest.mark.parametrize("find_archives", [list_replicas, read_replicas])
def test_on_disk_corruption_is_located_and_repairable(
    spark, tmp_path, cluster_like, find_archives
):
    uncompressed = [record(n, bytes([n]) * 200_000) for n in range(100)]
    compressed = [zipped(record(n)) for n in range(100, 104)]
    intact_files = {
        "2024/big one.warc": b"".join(uncompressed),
        "b.warc.gz": b"".join(compressed),
        "c.warc": record(200),
    }
    altered_archive = b"".join(
        [*uncompressed[:3], record(3, b"y" * 200_000), *uncompressed[4:]]
    )
    replicas = {
        "a": intact_files
        | {
            "b.warc.gz": flip_bit(
                intact_files["b.warc.gz"], compute_record_offsets(compressed)[1] + 50
            ),
            "notes.txt": b"no archive",
        },
        "b": intact_files
        | {
            "2024/big one.warc": flip_bit(
                intact_files["2024/big one.warc"],
                compute_record_offsets(uncompressed)[97] + 999,
            )
        },
        "c": {
            "2024/big one.warc": altered_archive,
            "b.warc.gz": b"".join(compressed[:3]),
            "stray.warc": record(300),
        },
    }
    for replica, files in replicas.items():
        for name, content in files.items():
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(content)

    findings = audit_replicas(
        find_archives(
            spark, {replica: f"{tmp_path}/{replica}/" for replica in replicas}
        )
    )
    expected = [
        (
            "a",
            "b.warc.gz",
            compute_record_offsets(compressed)[1],
            "<urn:101>",
            "damaged",
            "b",
        ),
        (
            "b",
            "2024/big one.warc",
            compute_record_offsets(uncompressed)[97],
            "<urn:97>",
            "damaged",
            "a",
        ),
        (
            "c",
            "2024/big one.warc",
            compute_record_offsets(uncompressed)[3],
            "<urn:3>",
            "altered",
            "a",
        ),
        (
            "c",
            "b.warc.gz",
            compute_record_offsets(compressed)[3],
            "<urn:103>",
            "missing",
            "a",
        ),
        ("c", "c.warc", 0, "<urn:200>", "missing", "a"),
        ("c", "stray.warc", 0, "<urn:300>", "unexpected", None),
    ]
    assert_rows(findings[FINDING_COLUMNS], expected)
    repairs = findings.dropna(subset="repair_from").select(
        "replica", "archive", "offset", "length", "repair_from"
    )
    for replica, name, offset, length, source_replica in collect_rows(repairs):
        current = replicas[replica].get(name, b"")
        patch = replicas[source_replica][name][offset : offset + length]
        replicas[replica][name] = current[:offset] + patch + current[offset + length :]
    assert all(
        files[name] == content
        for files in replicas.values()
        for name, content in intact_files.items()
    )


def test_record_checksums_break_ties_between_two_replicas(spark, monkeypatch):
    monkeypatch.setattr(fixity, "MAX_BROADCAST_NODES", 0)
    first, second = record(1), record(2, b"one")
    rows = [
        ("a", "x", flip_bit(first, len(first) - 9) + second),
        ("b", "x", first + record(2, b"two")),
    ]
    expected = [("a", "x", 0, "<urn:1>", "damaged", "b")]
    expected += [
        (replica, "x", len(first), "<urn:2>", "disputed", None) for replica in "ab"
    ]
    assert_rows(
        audit_replicas(literal_table(spark, rows, ARCHIVES_SCHEMA))[FINDING_COLUMNS],
        expected,
    )


def test_audit_skips_matching_subtrees(spark, tmp_path, monkeypatch):
    rows = [(replica, name, record(1)) for replica in "ab" for name in "xy"] + [
        ("c", "x", record(1)),
        ("c", "y", b"?"),
    ]
    MerkleForest.build(
        literal_table(spark, rows, ARCHIVES_SCHEMA), str(tmp_path / "trees")
    )
    forest = MerkleForest(spark, str(tmp_path / "trees"))
    original_level = MerkleForest.level
    roots = forest.roots()
    assert roots["a"] == roots["b"] != roots["c"]

    def with_mismatched_leaves(self, level: int):
        """Give archive x different leaf digests per replica, so the audit reports them if it compares them."""
        is_target_leaf = expr(f"archive = 'x' AND level = {TreeLevel.RECORD:d}")
        digest = when(is_target_leaf, col("replica").cast("binary")).otherwise(
            col("digest")
        )
        return original_level(self, level).withColumn("digest", digest)

    monkeypatch.setattr(MerkleForest, "level", with_mismatched_leaves)
    assert_rows(
        forest.audit()[FINDING_COLUMNS], [("c", "y", 0, "<urn:1>", "damaged", "a")]
    )


def test_audit_handles_nulls_duplicates_and_empty_replica(spark):
    rows = [(None, None, record(1))] * 2 + [
        ("b", "", record(1)),
        ("c", None, record(1)),
        ("d", None, None),
    ]
    findings = audit_replicas(
        with_conflicting_columns(literal_table(spark, rows, ARCHIVES_SCHEMA)),
        expected=["lost"],
    )
    assert_rows(
        findings[FINDING_COLUMNS],
        [(replica, "", 0, "<urn:1>", "missing", "") for replica in ("d", "lost")],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("a", "x", b"junk")], [("a", "x", record(1))] * 2 + [("b", "x", record(1))]],
)
def test_no_findings_for_zero_one_or_identical_replicas(spark, rows):
    assert_rows(audit_replicas(literal_table(spark, rows, ARCHIVES_SCHEMA)), [])


def test_deleted_bytes_mark_one_record_damaged_and_later_records_moved(spark):
    records = [record(record_id) for record_id in range(4)]
    intact = b"".join(records)
    offsets = compute_record_offsets(records)
    corrupted = intact[: offsets[2] - 20] + intact[offsets[2] - 13 :]
    archives = literal_table(
        spark,
        [("a", "x", intact), ("b", "x", intact), ("c", "x", corrupted)],
        ARCHIVES_SCHEMA,
    )
    expected = [("c", "x", offsets[1], "<urn:1>", "damaged", "a")]
    expected += [
        ("c", "x", offsets[record_id], f"<urn:{record_id}>", "moved", "a")
        for record_id in (2, 3)
    ]
    expected += [
        ("c", "x", offsets[record_id] - 7, f"<urn:{record_id}>", "moved", None)
        for record_id in (2, 3)
    ]
    assert_rows(audit_replicas(archives).select(FINDING_COLUMNS), expected)


def test_corruption_shared_by_all_replicas_is_reported_as_unsound(spark):
    content = record(0) + flip_bit(record(1), len(record(1)) - 10)
    forest = MerkleForest.build(
        literal_table(
            spark, [(replica, "x", content) for replica in "aab"], ARCHIVES_SCHEMA
        )
    )
    assert_rows(forest.audit(), [])
    corrupt_segment = (
        "x",
        len(record(0)),
        len(record(1)),
        "<urn:1>",
        "http://a.example/1",
    )
    assert_rows(forest.unsound(), [("a", *corrupt_segment), ("b", *corrupt_segment)])
