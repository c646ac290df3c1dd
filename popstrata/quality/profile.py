"""Profile raw datasets before cleaning: row previews, completeness, summary statistics and duplicates.

The functions take datasets keyed by name, with missing values already null, and profile them in one query plan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType

from popstrata.functions.names import column, quoted
from popstrata.operators.combine import lookup_join, union_all
from popstrata.operators.dedup import fingerprints
from popstrata.operators.quantiles import describe_values
from popstrata.operators.ranking import top, top_per_group
from popstrata.schemas import data_columns, data_fields
from popstrata.session import checkpoint, stored
from popstrata.sources.extracts import literal_table, read_dataset, read_datasets

Datasets = Mapping[str, DataFrame]

N_EXAMPLES = 5
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# 2^16 registers give a HyperLogLog sketch a standard error of 0.4%.
SKETCH_BITS = 16

_DUPLICATE_REPORT_COLUMNS = (
    "dataset",
    "example_no",
    "line_no",
    "first_line_no",
    "total_repeats",
)


def _columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [
        field.name
        for field in data_fields(df.schema)
        if isinstance(field.dataType, data_type)
    ]


def _unpivot_cells(
    datasets: Datasets, data_type: type[DataType], value_type: str
) -> DataFrame:
    """Unpivot columns of ``data_type`` into non-null ``value`` rows, with a ``column_id`` unique across datasets."""
    dfs, id_offset = [], 0
    for df in datasets.values():
        cast_exprs = [
            f"CAST({quoted(name)} AS {value_type})"
            for name in _columns_of_type(df, data_type)
        ]
        cells = df.selectExpr(
            f"posexplode(array({', '.join(cast_exprs)})) AS (place, value)"
        )
        dfs.append(cells.selectExpr(f"{id_offset} + place AS column_id", "value"))
        id_offset += len(cast_exprs)
    return union_all(dfs).filter("value IS NOT NULL")


def _complete_column_summary(
    summary: DataFrame, datasets: Datasets, data_type: type[DataType], *count_cols: str
) -> DataFrame:
    """Add column names to a summary of `_unpivot_cells`, including empty columns with ``count_cols`` set to 0."""
    names = [
        (dataset, name)
        for dataset, df in datasets.items()
        for name in _columns_of_type(df, data_type)
    ]
    column_rows = [(column_id, *name) for column_id, name in enumerate(names)]
    columns = literal_table(
        summary.sparkSession,
        column_rows,
        "column_id int, dataset string, column_name string",
    )
    return (
        columns.join(summary, "column_id", "left")
        .drop("column_id")
        .fillna(0, list(count_cols))
    )


def first_rows(df: DataFrame, n: int = N_EXAMPLES) -> DataFrame:
    """Return the first ``n`` records in source order, numbered by ``row_no``."""
    preview = df.drop("loaded_at")
    return top(preview, n, ["line_no"], "row_no").select(
        "row_no", *map(column, preview.columns)
    )


def column_completeness(datasets: Datasets) -> DataFrame:
    """Return the position, data type, non-null count and null count of every data column."""

    def count_non_nulls(dataset: str, df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(
            f"count({quoted(name)})" for name in data_columns(df.schema)
        )
        column_counts = df.selectExpr(
            "count(*) AS n_rows",
            f"posexplode(array({count_exprs})) AS (place, n_filled)",
        )
        return column_counts.withColumn("dataset", lit(dataset))

    counts = union_all(count_non_nulls(*entry) for entry in datasets.items())
    column_rows = [
        (dataset, position, field.name, field.dataType.simpleString())
        for dataset, df in datasets.items()
        for position, field in enumerate(data_fields(df.schema))
    ]
    columns = literal_table(
        counts.sparkSession,
        column_rows,
        "dataset string, place int, name string, data_type string",
    )
    return counts.join(columns, ["dataset", "place"]).selectExpr(
        "dataset",
        "name AS column_name",
        "place + 1 AS column_no",
        "data_type",
        "n_filled",
        "n_rows - n_filled AS n_missing",
    )


def numeric_summary(datasets: Datasets) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    cells = _unpivot_cells(datasets, NumericType, "double").filter(
        F.abs("value") < float("inf")
    )
    summary = describe_values(
        cells, ["column_id"], "value", {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    )
    return _complete_column_summary(summary, datasets, NumericType, "n_values")


def text_summary(datasets: Datasets) -> DataFrame:
    """Compute the count, distinct count and mode of each string column, breaking ties by the greatest value."""
    frequencies = (
        _unpivot_cells(datasets, StringType, "string")
        .groupBy("column_id", "value")
        .count()
    )
    most_frequent = F.max(struct("count", "value"))
    summary = frequencies.groupBy("column_id").agg(
        F.sum("count").alias("n_values"),
        count("*").alias("n_unique"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )
    return _complete_column_summary(
        summary, datasets, StringType, "n_values", "n_unique"
    )


def estimate_cardinality(datasets: Datasets) -> DataFrame:
    """Estimate each string column's distinct count, shuffling HyperLogLog sketches instead of the values."""
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), SKETCH_BITS)
    )
    summary = (
        _unpivot_cells(datasets, StringType, "string")
        .groupBy("column_id")
        .agg(count("*").alias("n_values"), approx_distinct.alias("approx_unique"))
    )
    return _complete_column_summary(
        summary, datasets, StringType, "n_values", "approx_unique"
    )


def first_duplicates(datasets: Datasets, n: int = N_EXAMPLES) -> DataFrame:
    """Return each dataset's first ``n`` duplicates, their first occurrences and the total duplicate count."""
    fingerprinted = checkpoint(
        union_all(
            fingerprints(df).withColumn("dataset", lit(name))
            for name, df in datasets.items()
        )
    )
    duplicate_groups = stored(
        fingerprinted.groupBy("dataset", "fingerprint")
        .agg(
            F.min("line_no").alias("first_line_no"), (count("*") - 1).alias("n_repeats")
        )
        .filter(col("n_repeats") > 0)
    )
    totals = duplicate_groups.groupBy("dataset").agg(
        F.sum("n_repeats").alias("total_repeats")
    )
    occurrences = lookup_join(
        fingerprinted, duplicate_groups, ["dataset", "fingerprint"], "inner"
    )
    examples = top_per_group(
        occurrences.filter("line_no > first_line_no"),
        n,
        ["dataset"],
        ["line_no"],
        "example_no",
    )
    return examples.join(totals, "dataset").select(*_DUPLICATE_REPORT_COLUMNS)


def first_dropped(
    datasets: Datasets,
    kept: Datasets,
    n_repeats: Mapping[str, int],
    n: int = N_EXAMPLES,
) -> DataFrame:
    """Build the `first_duplicates` report for already deduplicated datasets without regrouping their records.

    Duplicates are the lines missing from ``kept``. Only the first ``n`` per dataset are matched to their originals.
    """

    def union_line_numbers(tables: Datasets) -> DataFrame:
        return union_all(
            df.select(lit(name).alias("dataset"), "line_no")
            for name, df in tables.items()
        )

    dropped = union_line_numbers(datasets).join(
        union_line_numbers(kept), ["dataset", "line_no"], "left_anti"
    )
    examples = top_per_group(dropped, n, ["dataset"], ["line_no"]).collect()

    def join_originals(name: str) -> DataFrame:
        line_nos = sorted(
            example.line_no for example in examples if example.dataset == name
        )
        content = struct(*map(column, data_columns(kept[name].schema))).alias("content")
        duplicates = (
            datasets[name]
            .filter(col("line_no").isin(line_nos))
            .select("line_no", content)
        )
        originals = kept[name].select(col("line_no").alias("first_line_no"), content)
        pairs = originals.join(broadcast(duplicates), "content")
        example_no = array_position(
            lit(line_nos).cast("array<bigint>"), col("line_no")
        ).cast("int")
        total = lit(n_repeats[name]).cast("bigint")
        return pairs.select(
            lit(name), example_no, "line_no", "first_line_no", total
        ).toDF(*_DUPLICATE_REPORT_COLUMNS)

    return union_all(map(join_originals, datasets))


def preview_rows(
    spark: SparkSession, data_dir: str, dataset: str = "music_videos"
) -> DataFrame:
    """Return the first five records of a Bronze dataset."""
    return first_rows(read_dataset(spark, data_dir, dataset))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of every Bronze column."""
    return column_completeness(read_datasets(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, standard deviation, min, max and quartiles of every numeric Bronze column."""
    return numeric_summary(read_datasets(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct count and most frequent value of every Bronze string column."""
    return text_summary(read_datasets(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every Bronze string column, for when exact counts are too expensive."""
    return estimate_cardinality(read_datasets(spark, data_dir))


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five duplicate records of each Bronze dataset."""
    return first_duplicates(read_datasets(spark, data_dir))
