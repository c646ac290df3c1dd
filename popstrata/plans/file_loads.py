"""Load raw Bronze CSV files. Invalid files are reported and skipped entirely without failing the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    regexp_extract,
    when,
)

from popstrata import session
from popstrata.functions.missing import with_missing_as_null
from popstrata.functions.value_types import INTEGER_PATTERN
from popstrata.session import run_concurrently, stored_meanwhile
from popstrata.sources import files
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake

# Maps each column name to its header in the raw video files.
VIDEO_HEADERS = {
    "release_date": "Date",
    "artist": "Artist",
    "song_name": "Song Name",
    "video": "Video",
    "duration_s": "Length (s)",
}


def with_value_map(records: DataFrame) -> DataFrame:
    """Select the lineage columns and convert ``values`` to a map keyed by column name, since headers vary."""
    value_map = map_from_arrays("header", "values").alias("record")
    return records.select("file_id", "file_name", "table_name", "record_no", value_map)


def load_files(stored_files: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the Silver ``file_records`` table with the deduplicated records of each valid Bronze file.

    Returns one row per file with its status, plus column and row counts if the status is ``ok``.
    """
    with stored_meanwhile(stored_files.sparkSession, "files") as materialize:
        outcomes = _load_validated_files(
            files.validate_files(
                files.csv_files(stored_files, ["bronze"]), materialize
            ),
            lake,
        )
        return lake.write_table(outcomes, "audit", "bronze_file_loads")


def _load_validated_files(validated_files: DataFrame, lake: Lake) -> DataFrame:
    deduplicated = (
        files.file_records(validated_files)
        .groupBy(
            "file_id",
            "file_name",
            "table_name",
            "header",
            files.header_values().alias("values"),
        )
        .agg(F.min("record_no").alias("record_no"))
    )
    loaded, _ = run_concurrently(
        validated_files.sparkSession,
        lambda: lake.write_table(
            with_value_map(deduplicated), "silver", "file_records"
        ),
        lambda: lake.write_table(
            files.failed_files(validated_files), "audit", "failed_bronze_files"
        ),
    )
    output_counts = loaded.groupBy("file_id").agg(count("*").alias("rows_out"))
    is_valid = col("problem").isNull()
    outcomes = files.one_per_file(validated_files).select(
        "file_id",
        "file_name",
        coalesce("problem", lit("ok")).alias("status"),
        when(is_valid, array_size("header")).alias("n_columns"),
        when(is_valid, col("n_records")).alias("rows_in"),
    )
    return outcomes.join(output_counts, "file_id", "left").withColumn(
        "rows_out", coalesce("rows_out", "rows_in")
    )


def read_video_files(stored_files: DataFrame, lake: Lake) -> DataFrame:
    """Read the valid Bronze video files into a common schema, and list invalid files in an audit table."""
    video_files = files.csv_files(stored_files, ["bronze"]).filter(
        col("table_name") == "music_videos"
    )
    validated_files = files.validate_files(video_files, session.stored)
    lake.write_table(files.failed_files(validated_files), "audit", "failed_video_files")
    lineage = ("file_id", "record_no")
    records = files.extract_named_fields(
        validated_files, list(VIDEO_HEADERS.values()), *lineage
    ).toDF(*lineage, *VIDEO_HEADERS)
    duration_seconds = regexp_extract(
        "duration_s", rf"\A{INTEGER_PATTERN}\z", 0
    ).try_cast("bigint")
    return with_missing_as_null(records).withColumn("duration_s", duration_seconds)


def bronze_files_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate all raw Bronze files, load the valid ones into Silver, and return each file's load status."""
    return load_files(
        read_source(spark, data_dir, "stored_files"), lake or Lake.fresh(spark)
    )


def csv_read_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Read all raw video files, matching columns by name rather than position and preserving record lineage."""
    return read_video_files(
        read_source(spark, data_dir, "stored_files"), lake or Lake.fresh(spark)
    )
