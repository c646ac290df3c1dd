"""Convert each layer's CSV files into string-typed tables in the same layer."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    pmod,
    posexplode,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    translate,
    url_encode,
    when,
)

from popstrata.functions.missing import null_if_empty, with_empty_as_null
from popstrata.operators.combine import lookup_join
from popstrata.session import session_settings, run_concurrently, stored_meanwhile
from popstrata.sources import files
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake

_TABLE_KEY = ["container", "table_name"]
# The staged files are partitioned into this many hash buckets, so that a job scans little beyond its own tables.
_N_BUCKETS = 64
_JOBS_PER_BATCH = 256
# The partition column that lets a single job write rows to several table folders.
_PARTITION_COLUMN = "converted_table"


def table_folder(table_name: str) -> str:
    """Return a converted table's folder, relative to its layer.

    Table names come from file names, so they are escaped and placed under a separate prefix. Whatever the name,
    writing the table can't overwrite source files or another table.
    """
    escaped = quote_plus(table_name).replace("~", "%7E").replace("%", "~")
    return f"tables/{_PARTITION_COLUMN}={escaped}.table"


def _partition_value() -> Column:
    """Return the `_PARTITION_COLUMN` value that routes a row to its `table_folder`."""
    escaped = replace(url_encode("table_name"), lit("*"), lit("%2A"))
    return concat(translate(escaped, "%", "~"), lit(".table"))


def csv_inventory(stored: DataFrame) -> DataFrame:
    """List the layers' CSV files with their target table names and the number of files per table."""
    inventory = files.with_size(files.csv_files(stored)).select(
        "file_id",
        "container",
        "file_name",
        "n_bytes",
        "table_name",
        replace("file_name", lit(files.CSV_SUFFIX), lit("_delta")).alias("delta_name"),
    )
    return lookup_join(
        inventory,
        inventory.groupBy(*_TABLE_KEY).agg(count("*").alias("n_sharing")),
        _TABLE_KEY,
    )


def _describe_tables(opened: DataFrame) -> DataFrame:
    """Return the tables to write, each with its ``columns`` in order of first appearance and its ``n_rows``."""
    headers = (
        files.one_per_file(files.valid_files(opened))
        .groupBy(*_TABLE_KEY, "shelf", "header")
        .agg(F.min("file_id").alias("file_id"), F.sum("n_records").alias("n_rows"))
    )
    sorted_headers = sort_array(collect_list(struct("file_id", "header")))["header"]
    return headers.groupBy(*_TABLE_KEY, "shelf").agg(
        array_distinct(flatten(sorted_headers)).alias("columns"),
        F.sum("n_rows").alias("n_rows"),
    )


def _bucketed_files(stored: DataFrame) -> DataFrame:
    return files.csv_files(stored).withColumn(
        "shelf", pmod(F.hash(*_TABLE_KEY), lit(_N_BUCKETS))
    )


def plan_tables(stored: DataFrame) -> DataFrame:
    """Return the tables that `convert_files` would write, each with its ``columns`` and ``n_rows``."""
    return _describe_tables(files.open_files(_bucketed_files(stored))).drop("shelf")


def _write_layout(opened: DataFrame, tables: DataFrame, lake: Lake, job: Row) -> None:
    """Write the tables of one layer that share a schema, or the single table that the job specifies."""
    job_tables = tables.filter(col("job_id") == job.job_id)
    chunks = opened.filter(col("shelf").isin(job.shelves)).join(
        job_tables, _TABLE_KEY, "left_semi"
    )
    if job.only_table is not None:
        fields = with_empty_as_null(files.extract_named_fields(chunks, job.columns))
        lake.write_table(fields, job.container, table_folder(job.only_table))
        return
    fields = with_empty_as_null(
        files.extract_named_fields(
            chunks.withColumn(_PARTITION_COLUMN, _partition_value()),
            job.columns,
            _PARTITION_COLUMN,
        )
    )
    writer = fields.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        lake.path(job.container, "tables"), "overwrite", partitionBy=_PARTITION_COLUMN
    )


def _build_write_jobs(
    opened: DataFrame, tables: DataFrame, lake: Lake
) -> Iterator[Callable[[], None]]:
    """Build one write job per layer and schema, regardless of how many tables share that schema.

    A table gets its own job only if it can't be written as a Parquet partition: it is empty, has a column with the
    same name as the partition column, or is a Delta table.
    """
    needs_own_job = (
        (col("n_rows") == 0)
        | array_contains("columns", _PARTITION_COLUMN)
        | lit(lake.table_format != "parquet")
    )
    job_key = ["container", "columns", "only_table"]
    tables = tables.withColumn("only_table", when(needs_own_job, col("table_name")))
    tables = tables.withColumn("job_id", sha2(to_json(struct(*job_key)), 256))
    jobs = tables.groupBy(*job_key, "job_id").agg(collect_set("shelf").alias("shelves"))
    return (
        partial(_write_layout, opened, tables, lake, job)
        for job in jobs.toLocalIterator()
    )


def _column_summary(opened: DataFrame, tables: DataFrame) -> DataFrame:
    cells = files.file_records(opened).select(
        *_TABLE_KEY, "fields", posexplode("header").alias("place", "column_name")
    )
    value = null_if_empty(get("fields", col("place")))
    column_stats = cells.groupBy(*_TABLE_KEY, "column_name").agg(
        count(value).alias("n_filled"), F.sum(length(value)).alias("n_chars")
    )
    columns = tables.select(
        *_TABLE_KEY, explode("columns").alias("column_name"), "n_rows"
    )
    return columns.join(column_stats, [*_TABLE_KEY, "column_name"], "left").fillna(0)


def convert_files(stored: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite one table per layer and table name with the union of its files, matching columns by exact name.

    Values are preserved, except that empty fields become null. Unreadable files are skipped and reported.
    Returns the row, non-null value and character counts for each column of each table.
    """
    spark = stored.sparkSession
    # Enable case sensitivity because a table may have both an "Artist" and an "ARTIST" column.
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}), stored_meanwhile(
        spark, "conversion"
    ) as materialize:
        opened = files.open_files(
            _bucketed_files(stored), partial(materialize, partition_by="shelf")
        )
        tables = materialize(_describe_tables(opened))

        def write_tables() -> None:
            jobs = _build_write_jobs(opened, tables, lake)
            while batch := list(islice(jobs, _JOBS_PER_BATCH)):
                run_concurrently(spark, *batch)

        summary, *_ = run_concurrently(
            spark,
            lambda: lake.write_table(
                _column_summary(opened, tables), "audit", "converted_columns"
            ),
            lambda: lake.write_table(
                files.failed_files(opened), "audit", "unconverted_files"
            ),
            write_tables,
        )
    return summary


def list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files that a conversion would read, and which of them share a table."""
    return csv_inventory(read_source(spark, data_dir, "stored_files"))


def convert_layers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Convert all stored CSV files into string-typed tables, and return statistics for each written column."""
    return convert_files(
        read_source(spark, data_dir, "stored_files"), lake or Lake.fresh(spark)
    )
