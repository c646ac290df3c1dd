"""CSV audits: inferred types, ragged records and headers of raw files, and a round-trip check of our CSV output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    when,
)

from popstrata.catalogue import TableCatalog
from popstrata.functions.csv_text import GOLD_SEPARATOR, SEPARATOR
from popstrata.functions.missing import null_if_empty
from popstrata.functions.names import standard_column_name
from popstrata.functions.value_types import all_match_type
from popstrata.operators.combine import lookup_join, union_all
from popstrata.operators.ranking import top_per_group
from popstrata.session import checkpoint, run_concurrently
from popstrata.sources import files
from popstrata.sources.csv import read_csv, write_csv
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake


def infer_column_types(stored_files: DataFrame) -> DataFrame:
    """Infer the type each column of each valid Bronze file would have without an explicit schema.

    A single missing value widens integers to doubles and booleans to strings, so two deliveries of
    the same dataset can end up with different schemas.
    """
    cells = files.file_cells(
        files.validate_files(files.csv_files(stored_files, ["bronze"]))
    )
    value = col("value")
    n_records = count("record_no")
    n_missing = n_records - count(value)
    inferred_type = (
        when(n_records == 0, "string")
        .when((n_missing == 0) & all_match_type(value, "bigint"), "bigint")
        .when(all_match_type(value, "double"), "double")
        .when((n_missing == 0) & all_match_type(value, "boolean"), "boolean")
        .otherwise("string")
    )
    cells_by_column = cells.groupBy("file_id", "column_no", "column_name")
    return cells_by_column.agg(
        n_missing.alias("n_missing"), inferred_type.alias("inferred_type")
    )


def find_ragged_records(stored_files: DataFrame) -> DataFrame:
    """Return records whose field count differs from their file's header, including the full record text."""
    n_expected = array_size("header")
    n_found = array_size("fields")
    records = files.file_records(files.open_files(files.csv_files(stored_files)))
    return records.filter(n_found != n_expected).select(
        "file_id",
        "container",
        "file_name",
        "record_no",
        "record",
        n_expected.alias("n_expected"),
        n_found.alias("n_found"),
        when(n_found < n_expected, "too_few").otherwise("too_many").alias("problem"),
        null_if_empty(get("fields", 0)).alias("first_field"),
    )


def _bronze_headers(stored_files: DataFrame) -> DataFrame:
    """Return the headers of readable Bronze files, checkpointed to avoid opening any file twice."""
    readable_files = files.valid_files(
        files.open_files(files.csv_files(stored_files, ["bronze"]))
    )
    return checkpoint(
        files.one_per_file(readable_files).select("file_id", "table_name", "header")
    )


def header_spellings(stored_files: DataFrame) -> DataFrame:
    """Map each table's raw column names to standard names and count the spellings of each standard name."""
    name_mapping = (
        _bronze_headers(stored_files)
        .select("table_name", explode("header").alias("column_name"))
        .groupBy("table_name", "column_name")
        .agg(
            standard_column_name("column_name").alias("standard_name"),
            count("*").alias("n_files"),
        )
    )
    key_cols = ["table_name", "standard_name"]
    return lookup_join(
        name_mapping,
        name_mapping.groupBy(key_cols).agg(count("*").alias("n_spellings")),
        key_cols,
    )


def find_header_drift(stored_files: DataFrame) -> DataFrame:
    """Find files whose header differs from their table's most common header, and report the differences."""
    headers = _bronze_headers(stored_files)
    variants = headers.groupBy("table_name", col("header").alias("usual")).agg(
        count("*").alias("n_files"), F.min("file_id").alias("first_file")
    )
    baseline_headers = top_per_group(
        variants, 1, ["table_name"], [desc("n_files"), "first_file"]
    )
    missing_cols = array_except("usual", "header")
    extra_cols = array_except("header", "usual")
    return (
        lookup_join(headers, baseline_headers, "table_name")
        .filter(col("header") != col("usual"))
        .select(
            "file_id",
            "table_name",
            array_size(missing_cols).alias("n_lacking"),
            array_size(extra_cols).alias("n_extra"),
            get(missing_cols, 0).alias("first_lacking"),
            get(extra_cols, 0).alias("first_extra"),
            (
                array_intersect("header", "usual") != array_intersect("usual", "header")
            ).alias("reordered"),
        )
    )


def write_and_read_csv(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Round-trip ``df`` through comma- and semicolon-delimited CSV and union the results, tagged by ``separator``."""
    spark, df = df.sparkSession, checkpoint(df)

    def round_trip(separator: str, dialect: str) -> DataFrame:
        path = lake.path("audit", f"{name}_{dialect}")
        write_csv(df, path, separator)
        return read_csv(spark, path, df.schema, separator).select(
            lit(separator).alias("separator"), "*"
        )

    dialects = {SEPARATOR: "comma", GOLD_SEPARATOR: "semicolon"}
    return union_all(
        run_concurrently(
            spark, *(partial(round_trip, *entry) for entry in dialects.items())
        )
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each Bronze file's column types from all of its values."""
    return infer_column_types(read_source(spark, data_dir, "stored_files"))


def csv_ragged_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine and list records with the wrong field count across all layers."""
    ragged_records = find_ragged_records(read_source(spark, data_dir, "stored_files"))
    quarantined_records = (lake or Lake.fresh(spark)).write_table(
        ragged_records, "audit", "quarantined_records"
    )
    return quarantined_records.drop("container", "file_name", "record")


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw column names of the Bronze files to standard Silver names."""
    return header_spellings(read_source(spark, data_dir, "stored_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze files with missing, extra or reordered columns relative to their dataset."""
    return find_header_drift(read_source(spark, data_dir, "stored_files"))


def csv_roundtrip(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the Silver videos in both CSV dialects and read them back. The round trip must be lossless."""
    videos = TableCatalog(spark, data_dir).silver("music_videos").drop("loaded_at")
    return write_and_read_csv(videos, lake or Lake.fresh(spark), "music_videos")
