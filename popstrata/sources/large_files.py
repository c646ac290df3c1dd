"""Distributed parsing of raw CSV files that are too large for a single task.

Each file is distributed across the cluster as *blocks* of complete lines: rows with the file's columns, a sortable
``position`` and the block's ``content``. Quoted fields may contain newlines, so a block's content alone doesn't
show whether it starts mid-record. Each block is therefore parsed speculatively for both cases, a prefix scan over
the results determines which applies, and record continuations are appended to the block where the record starts
(based on Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019).

The window functions in this module process one narrow row per block, and a block is about a megabyte.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from popstrata.functions import csv_text
from popstrata.functions.csv_text import apply_with_layer_separator
from popstrata.functions.evaluation import let
from popstrata.operators.combine import union_all
from popstrata.session import checkpoint
from popstrata.sources.storage import Location

_BLOCK_KEY = ["file_id", "position"]
_TYPICAL_LINE_BYTES = 128


def scanned_file_id() -> Column:
    """Return the ID of a scanned row's source file."""
    return xxhash64("_metadata.file_path")


def read_blocks(
    spark: SparkSession, paths: Sequence[str], block_bytes: int
) -> DataFrame:
    """Read files from storage in parallel as blocks with ``file_id``, ``position`` and ``content``.

    Spark strips line terminators, so an LF is appended to each line. This is harmless on a file's last line,
    unless it would turn a trailing CR into a CRLF terminator.
    """
    trailing_cr_paths = {
        path for path in paths if Location(spark, path).last_byte() == b"\r"
    }
    block_dfs = (
        [_read_line_blocks(spark, other_paths, block_bytes)]
        if (other_paths := set(paths) - trailing_cr_paths)
        else []
    )
    if trailing_cr_paths:
        block_dfs.append(
            _drop_last_byte(
                checkpoint(_read_line_blocks(spark, trailing_cr_paths, block_bytes))
            )
        )
    return union_all(block_dfs)


def _drop_last_byte(blocks_df: DataFrame) -> DataFrame:
    last_blocks_df = blocks_df.groupBy("file_id").agg(
        F.max("position").alias("position"), lit(1).alias("n_surplus")
    )
    content = substring("content", 1, length("content") - zeroifnull("n_surplus"))
    return blocks_df.join(last_blocks_df, _BLOCK_KEY, "left").select(
        *_BLOCK_KEY, content.alias("content")
    )


def _read_line_blocks(
    spark: SparkSession, paths: Iterable[str], block_bytes: int
) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(escaped_paths, lineSep="\n").select(
        scanned_file_id().alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        concat("value", lit("\n")).alias("line"),
    )
    position = array(
        "split", expr(f"place div {max(block_bytes // _TYPICAL_LINE_BYTES, 1)}")
    )
    lines_by_block = lines_df.groupBy("file_id", position.alias("position"))
    return lines_by_block.agg(
        _concat_in_order("line", "place").cast("binary").alias("content")
    )


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split files whose ``content`` is already loaded into blocks. The task holding a file only copies bytes."""

    def split_content(content: Column) -> Column:
        def find_next_line_start(offset: Column) -> Column:
            chunk = substring(content, offset + 1, block_bytes).cast("string")
            return when(
                chunk.contains("\n"),
                offset + octet_length(substring_index(chunk, "\n", 1)) + 1,
            )

        def split_at(boundaries: Column) -> Column:
            starts = array_prepend(boundaries, 0)
            ends = array_append(boundaries, length(content))
            return zip_with(
                starts,
                ends,
                lambda start, end: substring(content, start + 1, end - start),
            )

        offsets = sequence(lit(0), length(content), lit(block_bytes))
        return let(array_compact(transform(offsets, find_next_line_start)), split_at)

    blocks = posexplode(let(col("content"), split_content)).alias("position", "content")
    return files_df.select(*files_df.drop("content").columns, blocks).withColumn(
        "position", array("position")
    )


def _concat_in_order(text_col: str, order_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id")


def _preceding_blocks_window() -> WindowSpec:
    return _file_window().orderBy("position").rowsBetween(Window.unboundedPreceding, -1)


def _record_continuations(blocks_df: DataFrame) -> DataFrame:
    """Return, per block, how many leading characters continue a record from block ``owner``, and the file's ``problem``."""
    text = col("text")
    resumed_text = concat(lit('"'), text)
    quote_states_df = blocks_df.select(
        *_BLOCK_KEY,
        length(text).alias("length"),
        apply_with_layer_separator(csv_text.ends_in_quotes, text).alias(
            "open_if_fresh"
        ),
        apply_with_layer_separator(csv_text.ends_in_quotes, resumed_text).alias(
            "open_if_resumed"
        ),
        (
            length(apply_with_layer_separator(csv_text.first_record, resumed_text)) - 1
        ).alias("overhang_if_resumed"),
    )
    # The quote state is known after a block where both parses agree. From there, each `open_if_fresh` toggles it.
    is_sync_point = col("open_if_fresh") == col("open_if_resumed")
    flips_at_last_sync = coalesce(
        F.max(when(is_sync_point, col("flips"))).over(_preceding_blocks_window()),
        lit(0),
    )
    is_resumed = col("is_resumed")
    ends_in_quotes = when(is_resumed, col("open_if_resumed")).otherwise(
        col("open_if_fresh")
    )
    parse_error = when(
        bool_or(col("length").isNull()).over(_file_window()), "bad_encoding"
    ).when(max_by(ends_in_quotes, "position").over(_file_window()), "open_quote")
    owner = F.max(when(col("overhang") < col("length"), col("position"))).over(
        _preceding_blocks_window()
    )
    return (
        quote_states_df.withColumn(
            "flips", count_if("open_if_fresh").over(_preceding_blocks_window())
        )
        .withColumn("is_resumed", (col("flips") - flips_at_last_sync) % 2 == 1)
        .withColumn(
            "overhang", when(is_resumed, col("overhang_if_resumed")).otherwise(0)
        )
        .select(
            *_BLOCK_KEY, "overhang", owner.alias("owner"), parse_error.alias("problem")
        )
    )


def _reassemble_records(blocks_df: DataFrame) -> DataFrame:
    """Replace each block's ``text`` with ``lines``, the raw records that start in it. Malformed files yield no records."""
    valid_text = when(col("problem").isNull(), col("text")).otherwise("")
    annotated_df = blocks_df.join(
        _record_continuations(blocks_df), _BLOCK_KEY, "left"
    ).withColumn("text", valid_text)
    continuations_df = (
        annotated_df.filter(col("overhang") > 0)
        .withColumn("text", left("text", "overhang"))
        .groupBy("file_id", "owner")
        .agg(_concat_in_order("text", "position"))
        .toDF(*_BLOCK_KEY, "ending")
    )
    reassembled_text = concat_ws("", substr("text", col("overhang") + 1), "ending")
    return (
        annotated_df.join(continuations_df, _BLOCK_KEY, "left")
        .withColumn(
            "lines",
            apply_with_layer_separator(csv_text.split_records, reassembled_text),
        )
        .drop("text", "overhang", "owner", "ending")
    )


def open_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse each block into a file chunk, in the format described by `popstrata.sources.files.open_files`."""
    decoded_df = blocks_df.repartition(*_BLOCK_KEY).withColumn(
        "text", try_validate_utf8(col("content").cast("string"))
    )
    chunks_df = checkpoint(_reassemble_records(checkpoint(decoded_df.drop("content"))))

    n_lines = col("n_lines")
    lines_before = col("lines_before")
    metadata_df = chunks_df.select(
        *_BLOCK_KEY,
        array_size("lines").alias("n_lines"),
        get("lines", 0).alias("first_line"),
        apply_with_layer_separator(csv_text.most_fields, col("lines")).alias(
            "most_fields"
        ),
    ).select(
        *_BLOCK_KEY,
        row_number().over(_file_window().orderBy("position")).alias("piece_no"),
        coalesce(F.sum(n_lines).over(_preceding_blocks_window()), lit(0)).alias(
            "lines_before"
        ),
        (F.sum(n_lines).over(_file_window()) - 1).alias("n_records"),
        min_by("first_line", when(n_lines > 0, col("position")))
        .over(_file_window())
        .alias("header"),
        F.max("most_fields").over(_file_window()).alias("most_fields"),
    )
    derived_cols = {
        "problem": coalesce("problem", when(col("header").isNull(), "empty")),
        "header": csv_text.parse_column_names(col("header")),
        "records": F.slice(
            "lines", when(lines_before == 0, 2).otherwise(1), array_size("lines")
        ),
        "records_before": greatest(lines_before - 1, lit(0)),
    }
    return (
        chunks_df.join(metadata_df, _BLOCK_KEY, "left")
        .withColumns(derived_cols)
        .drop("position", "lines", "lines_before")
    )
