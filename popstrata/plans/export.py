"""Export and reimport Gold tables as French-locale CSV (semicolons, decimal commas) for a reporting tool."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from popstrata import star
from popstrata.functions.csv_text import GOLD_SEPARATOR
from popstrata.functions.missing import with_missing_as_null
from popstrata.functions.numbers import (
    format_decimal_comma,
    parse_decimal_comma,
    parse_whole_decimal_comma,
)
from popstrata.operators.combine import union_all
from popstrata.plans.gold import gold_from_extracts, read_gold
from popstrata.session import run_concurrently
from popstrata.sources.csv import read_csv_text, write_csv
from popstrata.sources.extracts import read_source
from popstrata.sources.files import (
    csv_files,
    extract_named_fields,
    open_files,
    scan_storage,
)
from popstrata.sources.lake import Lake

COUNT_COLUMNS = ("vues", "likes", "comments")
RATIO_COLUMN = "ratio_engagement"
MISSING_NUMBER = "nan"
EXPORT_FOLDER = "exports/"
REIMPORTED = "reimported_exports"


def export_path(lake: Lake, table_name: str) -> str:
    """Return the path of a Gold table's CSV export."""
    return lake.path("gold", EXPORT_FOLDER + table_name)


def read_export(gold_df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Read a Gold table's CSV export as strings. Its columns must match ``gold_df``, excluding ``line_no``."""
    return read_csv_text(
        gold_df.sparkSession,
        export_path(lake, name),
        gold_df.drop("line_no").columns,
        GOLD_SEPARATOR,
    )


def with_localized_numbers(
    df: DataFrame, counts_as_decimals: bool, null_value: str = MISSING_NUMBER
) -> DataFrame:
    """Format any count and ratio columns in ``df`` as decimal-comma strings."""
    suffix = lit(",0" if counts_as_decimals else "")
    formatted = {
        name: concat(col(name).cast("string"), suffix)
        for name in COUNT_COLUMNS
        if name in df.columns
    }
    if RATIO_COLUMN in df.columns:
        formatted[RATIO_COLUMN] = format_decimal_comma(col(RATIO_COLUMN))
    return df.withColumns(
        {name: coalesce(expr, lit(null_value)) for name, expr in formatted.items()}
    )


def export_tables(tables: Mapping[str, DataFrame], lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the CSV exports of the given Gold tables and return each one read back as strings.

    The dashboards treat counts as decimals if any video is missing them, so in that case all counts end in ``,0``.
    """
    spark = tables[star.VIDEOS].sparkSession
    counts_as_decimals = not tables[star.VIDEOS].filter(col("vues").isNull()).isEmpty()

    def export_table(name: str) -> DataFrame:
        localized = with_localized_numbers(
            tables[name].drop("line_no"), counts_as_decimals
        )
        write_csv(localized, export_path(lake, name), GOLD_SEPARATOR)
        return read_export(tables[name], lake, name)

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(export_table, name) for name in tables)),
            strict=True,
        )
    )


def export_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Run `export_tables` on the Gold tables stored in the lake."""
    return export_tables(read_gold(spark, lake), lake)


def parse_export_records(stored_files: DataFrame, folder: str = "") -> DataFrame:
    """Parse the measures from the fact and video exports in a Gold folder. Invalid numbers become null."""
    exports = csv_files(stored_files, ["gold"]).filter(
        col("table_name").isin(folder + star.FACTS, folder + star.VIDEOS)
    )
    integer_columns = ("id_video", "vues", "likes")
    columns = (*integer_columns, RATIO_COLUMN, "lien_video")
    records = with_missing_as_null(
        extract_named_fields(open_files(exports), columns, "file_id", "record_no")
    )
    parsed_integers = {
        name: parse_whole_decimal_comma(col(name)) for name in integer_columns
    }
    return records.withColumns(
        {**parsed_integers, RATIO_COLUMN: parse_decimal_comma(col(RATIO_COLUMN))}
    )


def reimport_own_exports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reimport the exports that `export_tables` wrote to the lake into a single typed table."""
    records = parse_export_records(scan_storage(spark, lake, ["gold"]), EXPORT_FOLDER)
    return lake.write_table(records, "gold", REIMPORTED)


def gold_export(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and export the Gold tables, and return the measures as formatted in the CSV files."""
    lake = lake or Lake.fresh(spark)
    exports = export_tables(gold_from_extracts(spark, data_dir, lake), lake)
    combined = union_all(
        exports[name].withColumn("table_name", lit(name))
        for name in (star.VIDEOS, star.FACTS)
    )
    return combined.select(
        "table_name", col("id_video").cast("bigint"), *COUNT_COLUMNS, RATIO_COLUMN
    )


def gold_export_reimport(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reimport previous Gold exports into a single typed table."""
    records = parse_export_records(read_source(spark, data_dir, "stored_files"))
    return (lake or Lake.fresh(spark)).write_table(records, "gold", REIMPORTED)
