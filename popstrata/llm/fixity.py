"""Fixity audits of replicated WARC collections, using Merkle trees.

Each replica is hashed once into a persisted tree. From the leaves up, its levels are records, narrow and wide offset
ranges, archives, shelves (hash buckets of archives), and the root. An audit compares the roots and then, level by
level, only the children of mismatched nodes, so identical replicas cost one comparison and no archive is reread.

A node's address is its ``shelf``, ``archive`` and ``offset``, where these apply to its level. Ranges are defined by
byte offset rather than record count, so corruption that merges or splits records affects only its own branch.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from enum import IntEnum
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from popstrata.llm.warc import Archive, PagedFile, iter_byte_chunks, split_records
from popstrata.operators.combine import lookup_join, union_all
from popstrata.session import scratch_folder, materialize_and_count, stored, work_folder
from popstrata.sources.extracts import literal_table
from popstrata.sources.folders import connect, list_files
from popstrata.sources.storage import Location


class TreeLevel(IntEnum):
    RECORD = 0
    NARROW_RANGE = 1
    WIDE_RANGE = 2
    ARCHIVE = 3
    SHELF = 4
    ROOT = 5


# A node at one of these levels covers the records that start within a range of 2^n bytes.
SPAN_BITS = {
    TreeLevel.NARROW_RANGE: 18,
    TreeLevel.WIDE_RANGE: 24,
    TreeLevel.ARCHIVE: 63,
}
N_ARCHIVE_BUCKETS = 4096
MAX_REPLICAS = 64
# Broadcast up to this many mismatched nodes (as 64-bit hashes) to filter the next level. Above it, use a shuffle join.
MAX_BROADCAST_NODES = 1 << 20
_BYTES_PER_TASK = 1 << 30
_NODES_PER_BATCH = 1 << 13

ADDRESS_COLUMNS = ["shelf", "archive", "offset"]
FINDINGS_SCHEMA = (
    "replica string, archive string, offset bigint, length bigint, record_id string, target_uri string, "
    "finding string, repair_from string"
)
_NODES_SCHEMA = (
    "replica string, archive string, level int, offset bigint, digest binary, length bigint, record_id string, "
    "target_uri string, is_sound boolean"
)
_NODE_ARROW_TYPE = pa.struct(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "level": pa.int32(),
        "offset": pa.int64(),
        "digest": pa.binary(),
    }
    | {
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "is_sound": pa.bool_(),
    }
)


def list_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List each replica's ``*.warc`` and ``*.warc.gz`` files as ``replica``, ``archive``, ``store`` and ``path``.

    An archive's name is its path relative to the replica's folder; hidden files are included. Hashing tasks read
    these files page by page, so there is no size limit. See `popstrata.sources.folders` for the supported stores.
    """
    roots = {replica: Location(spark, folder) for replica, folder in folders.items()}
    files = list_files(spark, roots, (".warc", ".warc.gz"), stored)
    n_files, n_bytes = files.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_tasks = max(
        min(n_files, n_bytes // _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return files.selectExpr(
        "container AS replica", "object_name AS archive", "store", "path"
    ).repartition(n_tasks)


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Like `list_replicas`, but load each file's ``content``, for stores that only Spark's own readers can open.

    These readers skip hidden files and load each whole file in one task, which Spark limits to 2 GB.
    """

    def read_archives(replica: str, folder: str) -> DataFrame:
        files = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        name = substr("path", lit(len(Location(spark, folder).qualified_uri()) + 2))
        return files.select(
            lit(replica).alias("replica"), name.alias("archive"), "content"
        )

    return union_all(
        read_archives(replica, folder) for replica, folder in folders.items()
    )


def build_merkle_tree(content: Archive) -> Iterator[dict]:
    """Yield the nodes of one archive's tree, bottom-up. Each parent hashes its children's offsets and digests."""
    children = []
    for record in split_records(content):
        leaf_hash = hashlib.sha256(bytes([TreeLevel.RECORD]))
        for chunk in iter_byte_chunks(
            content, record.offset, record.offset + record.length
        ):
            leaf_hash.update(chunk)
        children.append((record.offset, leaf_hash.digest()))
        yield record._asdict() | {
            "level": TreeLevel.RECORD,
            "digest": leaf_hash.digest(),
        }
    for level, bits in SPAN_BITS.items():
        ranges = [
            (start, list(group))
            for start, group in groupby(
                children, lambda child: child[0] >> bits << bits
            )
        ]
        children = []
        for start, members in ranges or [(0, [])]:
            payload = b"".join(
                offset.to_bytes(8) + digest for offset, digest in members
            )
            children.append((start, hashlib.sha256(bytes([level]) + payload).digest()))
            yield {"level": level, "offset": start, "digest": children[-1][1]}


def _iter_tree_batches(name: dict, content: Archive) -> Iterator[pa.RecordBatch]:
    tree = build_merkle_tree(content)
    while nodes := [name | node for node in islice(tree, _NODES_PER_BATCH)]:
        yield pa.RecordBatch.from_struct_array(pa.array(nodes, _NODE_ARROW_TYPE))


def _hash_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(
            batch.select(["replica", "archive"]).to_pylist(), batch["content"]
        ):
            yield from _iter_tree_batches(
                name, memoryview(content.as_buffer()).cast("B")
            )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cached_connect = cache(connect)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with cached_connect(row["store"]).open_input_file(row["path"]) as file:
            yield from _iter_tree_batches(
                {"replica": row["replica"], "archive": row["archive"]}, PagedFile(file)
            )


def _build_parent_nodes(
    children: DataFrame, level: TreeLevel, by: list[str], sort_column: str
) -> DataFrame:
    """Build one node at ``level`` per group of ``children``, hashing them in ``sort_column`` order."""
    payload = to_json(sort_array(collect_set(struct(sort_column, "digest"))))
    return children.groupBy(by).agg(
        unhex(sha2(payload, 256)).alias("digest"), lit(int(level)).alias("level")
    )


def _ancestor_address(level: TreeLevel) -> list[Column]:
    """Return the columns that identify a node's ancestor at ``level``, or the node itself if it is at that level."""
    if level == TreeLevel.SHELF:
        return [col("shelf")]
    return [col("archive"), shiftright("offset", SPAN_BITS[level])]


class MerkleForest:
    """The persisted Merkle trees of a collection, one per replica."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def build(cls, archives: DataFrame, path: str | None = None) -> "MerkleForest":
        """Hash (``replica``, ``archive``, ``content``) rows in one pass, writing to a new ``path`` or shared folder.

        Input without a ``content`` column must come from `list_replicas`. Null names are treated as empty strings
        and null content as an empty file. Duplicate rows count once, and other columns are ignored.
        """
        forest = cls(
            archives.sparkSession, path or work_folder(archives.sparkSession, "merkle")
        )
        key_columns = [
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("replica", "archive")
        ]
        if "content" in archives.columns:
            content = coalesce("content", lit(b"")).alias("content")
            nodes = archives.select(*key_columns, content).mapInArrow(
                _hash_contents, _NODES_SCHEMA
            )
        else:
            nodes = archives.select(*key_columns, "store", "path").mapInArrow(
                _hash_files, _NODES_SCHEMA
            )
        bucketed_nodes = nodes.withColumn(
            "shelf", pmod(xxhash64("archive"), N_ARCHIVE_BUCKETS)
        )
        bucketed_nodes.write.parquet(forest._path, partitionBy="level")
        for level, by, sort_column in (
            (TreeLevel.SHELF, ["replica", "shelf"], "archive"),
            (TreeLevel.ROOT, ["replica"], "shelf"),
        ):
            _build_parent_nodes(
                forest.level(level - 1), level, by, sort_column
            ).write.parquet(forest._path, "append", "level")
        return forest

    def level(self, level: int) -> DataFrame:
        """Return the nodes at one `TreeLevel` across all replicas."""
        return (
            self._spark.read.schema(f"{_NODES_SCHEMA}, shelf bigint")
            .parquet(self._path)
            .filter(f"level = {level:d}")
        )

    def roots(self) -> dict[str, str]:
        """Return each replica's root digest. Two digests match if and only if the replicas hold the same files."""
        roots = dict(
            self.level(TreeLevel.ROOT)
            .select("replica", lower(F.hex("digest")))
            .take(MAX_REPLICAS + 1)
        )
        if len(roots) > MAX_REPLICAS:
            raise ValueError(f"An audit compares at most {MAX_REPLICAS} replicas.")
        return roots

    def unsound(self) -> DataFrame:
        """Return byte ranges that fail their own integrity checks. Unlike an audit, this scans all leaves."""
        corrupt_records = self.level(TreeLevel.RECORD).filter("NOT is_sound")
        return corrupt_records.select(
            "replica", "archive", "offset", "length", "record_id", "target_uri"
        ).distinct()

    def audit(self, expected: Sequence[str] = ()) -> DataFrame:
        """Return a `FINDINGS_SCHEMA` row for each byte range where a replica differs from the trusted version.

        The trusted version is chosen by preferring valid records to corrupt ones, then by replica count. A record
        is ``damaged`` if it fails its integrity checks, ``altered`` if it passes them but differs, ``missing`` if
        the replica has no record starting at that offset, and ``unexpected`` if most replicas have none there. In a
        tie, each version is ``disputed``. ``repair_from`` names a replica, if any, whose ``length`` bytes at
        ``offset`` are the trusted version. Deleted or inserted bytes shift all later records in an archive. Such a
        record, missing at one offset and unexpected at another, is reported as ``moved`` at both, so the remaining
        findings locate the corruption itself.

        List replicas in ``expected`` to detect any that have lost all their files. A single replica or an empty
        collection produces no findings. Neither does a zero-byte archive, nor corruption shared by all replicas;
        use `unsound` to find the latter.
        """
        roots = dict.fromkeys(expected) | self.roots()
        if len(set(roots.values())) <= 1:
            return literal_table(self._spark, [], FINDINGS_SCHEMA)
        with scratch_folder(self._spark, "descent") as scratch:
            nodes = self.level(TreeLevel.SHELF)
            for level in map(TreeLevel, range(TreeLevel.SHELF, TreeLevel.RECORD, -1)):
                branch_key = xxhash64(*_ancestor_address(level))
                branches = _find_mismatched_addresses(nodes, len(roots)).select(
                    branch_key.alias("branch")
                )
                branches, n_branches = materialize_and_count(
                    branches, path=f"{scratch}/{level.name}"
                )
                branches = (
                    broadcast(branches)
                    if n_branches <= MAX_BROADCAST_NODES
                    else branches
                )
                nodes = self.level(level - 1).join(
                    branches, branch_key == col("branch"), "left_semi"
                )
            records = nodes.distinct().join(
                _find_mismatched_addresses(nodes, len(roots)),
                ADDRESS_COLUMNS,
                "left_semi",
            )
            return _build_findings(stored(records), sorted(roots))


def _find_mismatched_addresses(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return the addresses where digests differ or a replica has no node."""
    all_match = expr(
        f"size(collect_set(digest)) = 1 AND size(collect_set(replica)) = {n_replicas} AS agree"
    )
    return (
        nodes.groupBy(ADDRESS_COLUMNS)
        .agg(all_match)
        .filter("NOT agree")
        .select(ADDRESS_COLUMNS)
    )


def _build_findings(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Select the trusted version at each address in ``records``, and report the replicas that differ from it."""
    replica_addresses = (
        records.select(ADDRESS_COLUMNS)
        .distinct()
        .withColumn("replica", explode(lit(replicas)))
    )
    # A missing record counts as a version with a null digest.
    n_votes = count("*").over(Window.partitionBy(*ADDRESS_COLUMNS, "digest"))
    priority = struct(coalesce("is_sound", lit(True)), n_votes)
    versions = replica_addresses.join(
        records, [*ADDRESS_COLUMNS, "replica"], "left"
    ).withColumn("standing", priority)
    top_versions = versions.withColumn(
        "best", F.max("standing").over(Window.partitionBy(ADDRESS_COLUMNS))
    ).filter("standing = best")
    version_struct = struct("replica", "digest", "length", "record_id", "target_uri")
    trusted_versions = top_versions.groupBy(ADDRESS_COLUMNS).agg(
        F.min(version_struct).alias("trusted"),
        expr("size(collect_set(struct(digest))) > 1 AS is_tied"),
    )
    mismatches = lookup_join(versions, trusted_versions, ADDRESS_COLUMNS).filter(
        "is_tied OR digest IS DISTINCT FROM trusted.digest"
    )
    finding = expr(
        """CASE WHEN NOT is_sound THEN 'damaged' WHEN is_tied THEN 'disputed'
        WHEN digest IS NULL THEN 'missing' WHEN trusted.digest IS NULL THEN 'unexpected' ELSE 'altered' END"""
    )
    has_trusted_record = expr("NOT is_tied AND trusted.digest IS NOT NULL")
    metadata_columns = [
        when(has_trusted_record, col(f"trusted.{name}"))
        .otherwise(col(name))
        .alias(name)
        for name in ("length", "record_id", "target_uri")
    ]
    repair_from = when(has_trusted_record, col("trusted.replica")).alias("repair_from")
    record_window = Window.partitionBy(
        "replica", "archive", coalesce("digest", "trusted.digest")
    )
    is_missing = finding == "missing"
    is_unexpected = finding == "unexpected"
    is_moved = (
        (is_missing | is_unexpected)
        & bool_or(is_missing).over(record_window)
        & bool_or(is_unexpected).over(record_window)
    )
    finding = when(is_moved, "moved").otherwise(finding)
    return mismatches.select(
        "replica",
        "archive",
        "offset",
        *metadata_columns,
        finding.alias("finding"),
        repair_from,
    )


def audit_replicas(archives: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Run `MerkleForest.audit` on temporary trees that are deleted afterwards."""
    with scratch_folder(archives.sparkSession, "merkle") as scratch:
        return MerkleForest.build(archives, scratch).audit(expected)
