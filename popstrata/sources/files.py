"""Load raw files from the lake's layers, one row per file, and parse them as CSV with arbitrary headers.

Most files are small and are parsed by the task that scans them. Files large enough to cause straggler tasks
are handled by `popstrata.sources.large_files`. Both code paths produce the same rows.
"""

import codecs
import logging
from collections.abc import Callable, Sequence
from functools import cache
from itertools import islice

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from popstrata import session
from popstrata.functions import csv_text
from popstrata.functions.csv_text import apply_with_layer_separator
from popstrata.functions.evaluation import expand_struct_once, evaluate_once
from popstrata.functions.missing import null_if_missing
from popstrata.functions.names import quoted
from popstrata.operators.combine import union_all
from popstrata.sources import folders, large_files
from popstrata.sources.extracts import literal_table, read_or_empty
from popstrata.sources.lake import LAYERS, Lake
from popstrata.sources.storage import Location, MissingInputError, stream_reader

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"

_SCAN_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{CSV_SUFFIX}",
}

# Session setting for the maximum size, in bytes, of a file parsed by a single task.
MAX_WHOLE_BYTES_SETTING = "spark.popstrata.files.maxWholeBytes"
DEFAULT_MAX_WHOLE_BYTES = 64 << 20
# Block size for larger files, as a fraction of that limit.
_BLOCK_SIZE_FRACTION = 1 / 64

# Matches directory and file names that Spark's readers treat as hidden and skip.
_HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_(?!(?:common_)?metadata[^/]*/)[^/=]*(?:/|\z))"
# Maximum number of file names held in memory while walking a directory.
_WALKED_NAMES = 100_000

# Materializes a DataFrame and returns the result, e.g. `popstrata.session.stored`.
Materializer = Callable[[DataFrame], DataFrame]


def _max_whole_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_WHOLE_BYTES_SETTING, str(DEFAULT_MAX_WHOLE_BYTES)))


def _block_bytes(max_whole_bytes: int) -> int:
    return max(int(max_whole_bytes * _BLOCK_SIZE_FRACTION), 1)


def _as_stored_files(files: DataFrame, layer: str, folder: Location) -> DataFrame:
    """Map a scan to ``stored_files`` rows. ``x/part-0.csv`` becomes ``x.part-0.csv`` so it belongs to table ``x``."""
    # Derive the name from scan metadata so that filters on it prune files before they are read.
    uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_start = len(folder.absolute_path().rstrip("/")) + 2
    relative_path = substr(
        regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", ""), lit(relative_start)
    )
    metadata_cols = (
        large_files.scanned_file_id().alias("file_id"),
        lit(layer).alias("container"),
        regexp_replace(relative_path, r"/(?=part-[^/]*\z)", ".").alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("n_bytes"),
    )
    is_small = col("length") <= _max_whole_bytes(files.sparkSession)
    return union_all(
        [
            files.filter(is_small).select(*metadata_cols, "content"),
            files.filter(~is_small).select(*metadata_cols, "path"),
        ]
    )


def _walk_files(spark: SparkSession, folder: Location) -> DataFrame:
    """List a directory's CSV files sequentially through Hadoop, writing the listing in batches."""
    path = session.work_folder(spark, "listing")
    schema = "object_name string, n_bytes bigint"
    csv_entries = (entry for entry in folder.walk() if entry[0].endswith(CSV_SUFFIX))
    while batch := list(islice(csv_entries, _WALKED_NAMES)):
        literal_table(spark, batch, schema).write.parquet(path, mode="append")
    return read_or_empty(spark, path, schema)


def list_skipped_files(spark: SparkSession, layer: str, folder: Location) -> DataFrame:
    """List the empty and ``hidden`` CSV files that Spark's scan silently skips.

    They are returned with empty content so that downstream parsing reports them. The listing runs on executors,
    falling back to the driver if the file system or its credentials are only available through Hadoop.
    """
    try:
        listing = folders.list_files(spark, {layer: folder}, CSV_SUFFIX, session.stored)
    except PythonException as error:
        log.warning(
            "Tasks can't list %s, so it is walked file by file: %s", folder.uri, error
        )
        listing = _walk_files(spark, folder)
    return listing.select(
        lit(layer).alias("container"),
        col("object_name").alias("file_name"),
        "n_bytes",
        lit(b"").alias("content"),
        col("object_name").rlike(_HIDDEN_PATH_PATTERN).alias("hidden"),
        xxhash64(lit(folder.uri), "object_name").alias("file_id"),
    ).filter("hidden OR n_bytes = 0")


def scan_storage(
    spark: SparkSession, lake: Lake, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Recursively scan the lake's layers for CSV files and return them as ``stored_files`` rows.

    A file too large for one task has a ``path`` instead of its ``content``.
    """
    layer_folders = {layer: Location(spark, getattr(lake, layer)) for layer in layers}
    scans = []
    for layer, folder in layer_folders.items():
        if folder.exists():
            scans.append(
                _as_stored_files(
                    spark.read.load(folder.uri, **_SCAN_OPTIONS), layer, folder
                )
            )
            scans.append(list_skipped_files(spark, layer, folder))
    if not scans:
        raise MissingInputError(
            "Nothing lies at "
            + " or ".join(folder.uri for folder in layer_folders.values())
            + "."
        )
    return union_all(scans)


def stream_csv_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Stream the CSV files arriving in a directory, in the format `scan_storage` returns for Bronze."""
    return _as_stored_files(
        stream_reader(spark).load(folder.uri, **_SCAN_OPTIONS), "bronze", folder
    )


def csv_files(stored: DataFrame, containers: Sequence[str] = LAYERS) -> DataFrame:
    """Filter to CSV files in ``containers`` and add ``table_name``, the file name up to its first dot."""
    predicate = col("container").isin(*containers) & col("file_name").endswith(
        CSV_SUFFIX
    )
    return stored.filter(predicate).withColumn(
        "table_name", substring_index("file_name", ".", 1)
    )


def with_size(files: DataFrame) -> DataFrame:
    """Add ``n_bytes`` unless the file listing already provides it."""
    return (
        files
        if "n_bytes" in files.columns
        else files.withColumn("n_bytes", length("content").cast("bigint"))
    )


def _strip_bom(files: DataFrame) -> DataFrame:
    content, bom = col("content"), codecs.BOM_UTF8
    without_bom = when(
        startswith(content, lit(bom)), substr(content, lit(len(bom) + 1))
    ).otherwise(content)
    return files.withColumn("content", without_bom)


@cache
def _problem_and_header() -> Column:
    text = col("content").cast("string")
    header = apply_with_layer_separator(csv_text.first_record, text)
    problem = (
        when(~is_valid_utf8(text), "bad_encoding")
        .when(header == "", "empty")
        .when(apply_with_layer_separator(csv_text.ends_in_quotes, text), "open_quote")
    )
    return struct(
        problem.alias("problem"), csv_text.parse_column_names(header).alias("header")
    )


def _open_small_files(files: DataFrame) -> DataFrame:
    raw_records = apply_with_layer_separator(
        csv_text.split_records, col("content").cast("string")
    )
    chunk_metadata = {
        "piece_no": lit(1),
        "records_before": lit(0).cast("bigint"),
        "n_records": array_size("records").cast("bigint"),
        "most_fields": apply_with_layer_separator(csv_text.most_fields, col("records")),
    }
    return (
        files.select("*", expand_struct_once(_problem_and_header()))
        .withColumn("records", F.filter(raw_records, lambda _, index: index > 0))
        .withColumns(chunk_metadata)
        .drop("content")
    )


def _open_large_files(files: DataFrame, block_bytes: int) -> DataFrame | None:
    """Parse large files into chunks, or return None if there are none. All must have a ``path``, or all ``content``."""
    if "path" not in files.columns:
        if not files.count():
            return None
        return large_files.open_blocks(
            large_files.split_into_blocks(_strip_bom(files), block_bytes)
        )
    # Planning a scan needs the paths on the driver. They are a subset of those the initial scan already holds.
    paths = [path for (path,) in files.select("path").collect()]
    if not paths:
        return None
    blocks = large_files.read_blocks(files.sparkSession, paths, block_bytes)
    return large_files.open_blocks(
        blocks.join(files.drop("content", "path"), "file_id", "left")
    )


def _open(files: DataFrame, materialize: Materializer | None) -> DataFrame:
    """Return the `open_files` chunks plus ``most_fields``, the maximum field count of any record in the file."""
    max_bytes = _max_whole_bytes(files.sparkSession)
    content = col("content")
    is_large = (
        col("path").isNotNull()
        if "path" in files.columns
        else length(content) > max_bytes
    )
    if materialize:
        # Pass large files through unparsed so that one source scan covers both small and large files.
        routing_cols = {
            "is_large": is_large,
            "unopened": when(is_large, content),
            "content": when(~is_large, content),
        }
        materialized = materialize(
            _open_small_files(_strip_bom(files.withColumns(routing_cols)))
        )
        small_file_chunks = materialized.filter("NOT is_large").drop(
            "is_large", "unopened"
        )
        large_df = (
            materialized.filter("is_large")
            .withColumnRenamed("unopened", "content")
            .select(files.columns)
        )
    else:
        small_file_chunks = _open_small_files(_strip_bom(files.filter(~is_large)))
        large_df = files.filter(is_large)

    large_file_chunks = _open_large_files(large_df, _block_bytes(max_bytes))
    chunks = (
        small_file_chunks
        if large_file_chunks is None
        else union_all([small_file_chunks, large_file_chunks])
    )
    if "hidden" in files.columns:
        chunks = chunks.withColumn(
            "problem", when(col("hidden"), "hidden_name").otherwise(col("problem"))
        )
    return chunks.drop("path", "hidden", "n_bytes")


def open_files(files: DataFrame, materialize: Materializer | None = None) -> DataFrame:
    """Parse files into *chunks*, one row for a small file and several for a large one, dropping ``content``.

    Each chunk has a 1-based ``piece_no``, its raw ``records`` and their offset, ``records_before``. All chunks
    carry their file's ``header``, ``n_records`` and ``problem``. The ``problem`` is null for a readable file,
    otherwise ``hidden_name``, ``bad_encoding``, ``empty`` or ``open_quote``.

    Pass ``materialize`` when reusing the chunks so that the files are read only once.
    """
    return _open(files, materialize).drop("most_fields")


def open_listed(listing: DataFrame, materialize: Materializer) -> DataFrame:
    """Parse a `popstrata.sources.folders.list_files` listing like `open_files`, reading hidden files too."""
    max_bytes = _max_whole_bytes(listing.sparkSession)
    small_df = listing.filter(col("n_bytes") <= max_bytes)
    large_df = listing.filter(col("n_bytes") > max_bytes)
    chunk_dfs = [
        materialize(
            _open_small_files(folders.read_blocks(small_df, max_bytes)).drop(
                "position", "most_fields"
            )
        )
    ]
    if not large_df.isEmpty():
        chunk_dfs.append(
            large_files.open_blocks(
                folders.read_blocks(large_df, _block_bytes(max_bytes))
            ).drop("most_fields")
        )
    return union_all(chunk_dfs)


def validate_files(
    files: DataFrame, materialize: Materializer | None = None
) -> DataFrame:
    """Parse like `open_files`, also flagging ``too_many_fields`` if any record has more fields than the header."""
    chunks = _open(files, materialize)
    problem = coalesce(
        "problem", when(col("most_fields") > array_size("header"), "too_many_fields")
    )
    return chunks.select(
        *chunks.drop("problem", "most_fields").columns,
        evaluate_once(problem).alias("problem"),
    )


def one_per_file(chunks: DataFrame) -> DataFrame:
    """Return one row per file, with only the file-level columns."""
    return chunks.filter(col("piece_no") == 1).drop(
        "piece_no", "records", "records_before"
    )


def valid_files(chunks: DataFrame) -> DataFrame:
    """Filter to files whose ``problem`` is null."""
    return chunks.filter(col("problem").isNull()).drop("problem")


def failed_files(chunks: DataFrame) -> DataFrame:
    """Return one row per invalid file, with the failure ``reason``."""
    failed = one_per_file(chunks).filter(col("problem").isNotNull())
    return failed.select(
        "file_id", "container", "file_name", col("problem").alias("reason")
    )


@cache
def _fields() -> Column:
    return apply_with_layer_separator(csv_text.split_fields, col("record"))


def file_records(chunks: DataFrame, keep_empty_pieces: bool = False) -> DataFrame:
    """Explode valid files into one row per record, with a 1-based ``record_no``, the raw ``record`` and its ``fields``.

    With ``keep_empty_pieces``, an empty chunk produces one row in which all three are null.
    """
    # With an inner explode, the optimizer would split every file a second time to check that it has records.
    return (
        valid_files(chunks)
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .filter(col("record").isNotNull() | lit(keep_empty_pieces))
        .withColumn("record_no", col("records_before") + col("record_no") + 1)
        .drop("records", "records_before")
        .select("*", evaluate_once(_fields()).alias("fields"))
    )


def extract_named_fields(
    chunks: DataFrame, names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return the records of valid files with ``passthrough_cols`` and one string column per name.

    Values are left as written, and are null if the file or record lacks the field. Header positions are
    resolved once per chunk.
    """
    field_indices = transform(
        lit(list(names)), lambda name: array_position("header", name).cast("int") - 1
    )
    records = file_records(chunks.withColumn("places", field_indices))
    field_exprs = (
        f"get(fields, places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    return records.selectExpr(*passthrough_cols, *field_exprs)


def header_values() -> Column:
    """Return one value per header column of a `file_records` row, with null for absent fields and missing values."""
    return transform("header", lambda _, index: null_if_missing(get("fields", index)))


def file_cells(chunks: DataFrame) -> DataFrame:
    """Unpivot valid files to one row per record and header column, with ``column_no``, ``column_name`` and ``value``.

    An empty chunk produces one row per column with a null ``record_no``, so every column appears in the output.
    """
    cells = file_records(chunks, keep_empty_pieces=True).select(
        "file_id",
        "record_no",
        "fields",
        posexplode("header").alias("place", "column_name"),
    )
    value = null_if_missing(get("fields", col("place")))
    return cells.select(
        "file_id",
        "record_no",
        (col("place") + 1).alias("column_no"),
        "column_name",
        value.alias("value"),
    )
