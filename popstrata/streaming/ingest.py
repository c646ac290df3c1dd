"""Streaming ingestion of raw files and video records into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from popstrata.functions.dates import utc_day
from popstrata.functions.missing import with_missing_as_null, normalize_negative_zeros
from popstrata.plans.file_loads import with_value_map
from popstrata.schemas import DATASETS, ORIGIN_COLUMNS, data_fields
from popstrata.session import run_concurrently, stored_meanwhile
from popstrata.sources import files
from popstrata.sources.lake import Lake
from popstrata.sources.storage import Location
from popstrata.streaming.backfill import backfill
from popstrata.streaming.job import StreamJob, deduplicate_stream
from popstrata.streaming.sinks import BatchTable


class FileIngest(StreamJob):
    """Appends the records of valid Bronze CSV files, quarantines invalid files and maintains a daily ledger."""

    name = "file_ingest"
    inputs = ("stored_files",)
    # Batch numbers are scoped to one stream, so each variant of this job needs its own tables.
    table_prefix = ""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self.records = BatchTable(
            spark,
            lake.path("silver", f"{self.table_prefix}ingested_records"),
            "file_id bigint, file_name string, table_name string, record_no bigint, record map<string, string>",
        )
        self.quarantine = BatchTable(
            spark,
            lake.path("audit", f"{self.table_prefix}quarantined_files"),
            "file_id bigint, container string, file_name string, reason string",
        )
        self._ledger = BatchTable(
            spark,
            lake.path("audit", f"{self.table_prefix}ingest_ledger"),
            "table_name string, landing_day date, n_accepted bigint, n_rejected bigint, n_records bigint",
        )

    def updates(self, stored_files: DataFrame) -> DataFrame:
        return files.csv_files(stored_files, ["bronze"])

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with stored_meanwhile(self.spark, "files") as materialize:
            self._store_checked(files.validate_files(batch, materialize), batch_no)

    def _store_checked(self, batch: DataFrame, batch_no: int) -> None:
        records = with_value_map(
            files.file_records(batch).withColumn("values", files.header_values())
        )
        is_accepted = col("problem").isNull()
        files_by_day = files.one_per_file(batch).groupBy(
            "table_name", utc_day("modified_at").alias("landing_day")
        )
        ledger = files_by_day.agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted).alias("n_rejected"),
            F.sum(when(is_accepted, col("n_records")).otherwise(0)).alias("n_records"),
        )
        run_concurrently(
            self.spark,
            lambda: self.records.append(records, batch_no),
            lambda: self.quarantine.append(files.failed_files(batch), batch_no),
            lambda: self._ledger.append(ledger, batch_no),
        )

    def result(self) -> DataFrame:
        """Return the counts of accepted files, rejected files and ingested records per table and day."""
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_accepted", "n_rejected", "n_records")
        )
        return self._ledger.read().groupBy("table_name", "landing_day").agg(*sum_exprs)


class CsvFolderIngest(FileIngest):
    """`FileIngest` for raw CSV files in the landing folder. Each file must be placed there atomically.

    Empty and hidden files are skipped. Each start lists them in the audit table ``csv_folder_skipped_files``.
    """

    name = "csv_folder"
    table_prefix = "csv_folder_"

    def watch(self, landing_dir: Location, table: str) -> DataFrame:
        landing_dir.make_folder()
        skipped = files.failed_files(
            files.open_files(
                files.list_skipped_files(self.spark, "bronze", landing_dir)
            )
        )
        self.lake.write_table(skipped, "audit", f"{self.table_prefix}skipped_files")
        return files.stream_csv_files(self.spark, landing_dir)


class SilverVideos(StreamJob):
    """Appends deduplicated video records, no matter how late a duplicate arrives."""

    name = "silver_videos"
    inputs = ("music_videos",)

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        schema = StructType(data_fields(DATASETS["music_videos"]))
        self._videos = BatchTable(
            spark, lake.path("silver", "music_videos_streamed"), schema
        )

    def updates(self, records: DataFrame) -> DataFrame:
        return deduplicate_stream(
            normalize_negative_zeros(
                with_missing_as_null(records.drop(*ORIGIN_COLUMNS))
            )
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self._videos.append(batch, batch_no)

    def result(self) -> DataFrame:
        return self._videos.read()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the stored files through `FileIngest`, and return its daily ledger."""
    return backfill(FileIngest(spark, lake or Lake.fresh(spark)), data_dir)


def stream_silver_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the video records through `SilverVideos`, and return the deduplicated records."""
    return backfill(SilverVideos(spark, lake or Lake.fresh(spark)), data_dir)
