"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per digest and
shuffled into the same buckets, so a sort-merge anti-join finds new texts without shuffling the index. Their digests
are appended as one segment, which becomes visible only once it is committed to the index's journal.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, sha2, unhex, when

from popstrata.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    dedup_priority,
    materialize_with_row_no,
    filter_by_verdicts,
    text_or_empty,
)
from popstrata.llm.text import ASCII_WHITESPACE
from popstrata.operators.combine import lookup_join
from popstrata.session import session_settings, stored, work_folder
from popstrata.sources.storage import Journal, Location


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to a single space."""
    return unhex(
        sha2(regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", " "), 256)
    )


def filter_unseen_digests(
    digest_groups: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Return the rows of ``digest_groups`` whose ``digest`` is not in ``index_entries``."""
    return digest_groups.join(index_entries.hint("merge"), "digest", "left_anti")


class DigestIndex:
    """An index of every text seen so far: its ``digest``, and the ``keep_id`` and ``batch`` of its first document.

    The index is stored at ``path``, or in a new shared folder, and supports one writer at a time. ``n_buckets`` is
    fixed by the first batch and defaults to the shuffle partition count; allow about ten million texts per bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, n_buckets: int | None = None
    ):
        self._spark = spark
        self._folder = Location(spark, path or work_folder(spark, "digests"))
        self._journal = Journal(self._folder / "_journal")
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = self._journal.last() or {"n_buckets": n_buckets, "segments": []}

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Yield the name of a temporary catalog table over the committed segments, which Spark needs for bucketing."""
        table = f"digest_index_{uuid.uuid4().hex}"
        self._folder.make_folder()
        location = (
            self._folder.qualified_uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(f"""
            CREATE TABLE {table} (digest BINARY, keep_id BIGINT, batch STRING, segment STRING) USING parquet
            PARTITIONED BY (segment)
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._state["n_buckets"]} BUCKETS
            LOCATION '{location}'""")
        try:
            if partition_specs := " ".join(
                f"PARTITION (segment = '{name}')" for name in self._state["segments"]
            ):
                self._spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
            yield table
        finally:
            # The table is external, so dropping it doesn't delete its files.
            self._spark.sql(f"DROP TABLE {table}")

    def add(self, documents: DataFrame, batch: str = "initial") -> DataFrame:
        """Add the new texts of a named batch to the index, and return a verdict for each input row.

        The columns are `DOCUMENT_KEY`, ``keep_id`` (the id of the retained row, possibly from an earlier batch),
        ``group_size`` (the number of rows in this batch with that text), ``kept`` and ``digest``.

        Among duplicates of a new text, exactly one row with the lowest id is kept. A row with a null id is kept
        only if no duplicate has an id. Null and empty texts are equal. Adding a batch again under the same name is
        idempotent: it appends nothing and returns the same verdicts, so an interrupted job is safe to rerun.
        """
        rows = materialize_with_row_no(
            select_with_document_key(documents, text_digest().alias("digest"))
        )
        digest_groups = rows.groupBy("digest").agg(
            F.min(dedup_priority()).alias("first"), count("*").alias("group_size")
        )
        with self.as_table() as table:
            new_digests = filter_unseen_digests(digest_groups, self._spark.table(table))
            self._commit(
                table,
                new_digests.select("digest", "first.doc_id", lit(batch)),
                beside=self._state["segments"],
            )
            is_from_batch = (col("batch") == batch) & col("keep_id").eqNullSafe(
                col("first.doc_id")
            )
            canonical_docs = stored(
                digest_groups.join(
                    self._spark.table(table).hint("merge"), "digest"
                ).select(
                    "digest",
                    "keep_id",
                    "group_size",
                    when(is_from_batch, col("first.row_no")).alias("kept_row"),
                )
            )
        is_kept = col("row_no").eqNullSafe(col("kept_row"))
        return lookup_join(rows, canonical_docs, "digest").select(
            *DOCUMENT_KEY, "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def deduplicate(self, documents: DataFrame, batch: str = "initial") -> DataFrame:
        """`add` a batch, and return its deduplicated rows with all their columns."""
        return filter_by_verdicts(documents, self.add(documents, batch))

    def compact(self) -> list[str]:
        """Merge all segments into one sorted file per bucket, and return the obsolete segment folders."""
        obsolete_folders = [
            f"{self._folder.uri}/segment={name}" for name in self._state["segments"]
        ]
        # Force a bucketed scan; Spark would otherwise ignore bucketing in a query without a join.
        bucketed_scan_conf = {
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
        }
        with self.as_table() as table, session_settings(
            self._spark, bucketed_scan_conf
        ):
            self._commit(table, self._spark.table(table).drop("segment"), beside=[])
        return obsolete_folders

    def _commit(self, table: str, entries: DataFrame, beside: list[str]) -> None:
        """Write a new segment, then commit it and the segments in ``beside`` as the index's active segments."""
        segment = f"s{uuid.uuid4().hex}"
        bucketed_entries = entries.repartition(self._state["n_buckets"], "digest")
        bucketed_entries.withColumn("segment", lit(segment)).write.insertInto(table)
        self._state = self._journal.append(
            self._state | {"segments": [*beside, segment]}, self._state
        )
