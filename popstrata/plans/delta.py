"""Write Delta tables for the typed Silver datasets, and string-typed Delta tables for each layer's CSV files.

Column mapping by name (see `popstrata.sources.lake`) preserves headers such as ``Height (cm)``.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from popstrata.operators.combine import union_all
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.plans.conversion import convert_files, plan_tables
from popstrata.session import MissingDeltaError, require_delta, run_concurrently
from popstrata.sources.extracts import read_datasets, read_source
from popstrata.sources.lake import Lake, typed_name

log = logging.getLogger(__name__)

# Characters that Delta allows in column names only when column mapping is enabled.
_SPECIAL_CHARS_PATTERN = r"[ ,;{}()\n\t=]"


def _summarize_tables(
    typed_tables: Mapping[str, DataFrame], text_columns: DataFrame
) -> DataFrame:
    """Return one summary row per table, given the typed Silver tables by name and one row per converted CSV column."""
    typed_columns = [
        df.agg(count("*").alias("n_rows")).select(
            lit("silver").alias("container"),
            lit(name).alias("table_name"),
            lit("typed").alias("kind"),
            explode(lit(df.columns)).alias("column_name"),
            "n_rows",
        )
        for name, df in typed_tables.items()
    ]
    columns = union_all(
        [*typed_columns, text_columns.withColumn("kind", lit("all_text"))]
    )
    return columns.groupBy(
        col("container").alias("layer"), "table_name", "kind", "n_rows"
    ).agg(
        count("*").alias("n_columns"),
        count_if(col("column_name").rlike(_SPECIAL_CHARS_PATTERN)).alias(
            "n_special_names"
        ),
    )


def _silver_tables(datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        typed_name(dataset): deduplicate_keep_first(df)
        for dataset, df in datasets.items()
    }


def plan_delta_layers(
    datasets: Mapping[str, DataFrame], stored: DataFrame
) -> DataFrame:
    """Return the `write_delta_layers` summary as a dry run, without requiring Delta Lake or touching any layer."""
    return _summarize_tables(
        _silver_tables(datasets),
        plan_tables(stored).withColumn("column_name", explode("columns")),
    )


def write_delta_layers(
    datasets: Mapping[str, DataFrame], stored: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite the Delta tables built from the Bronze ``datasets`` and the ``stored`` files, and return their sizes.

    Raises `MissingDeltaError` before reading or writing anything if Delta Lake is unavailable.
    """
    require_delta(stored.sparkSession)
    lake, silver = replace(lake, table_format="delta"), _silver_tables(datasets)
    write_jobs = (
        partial(lake.write_table, df, "silver", name) for name, df in silver.items()
    )
    written = dict(
        zip(silver, run_concurrently(stored.sparkSession, *write_jobs), strict=True)
    )
    return _summarize_tables(written, convert_files(stored, lake))


def delta_layers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the layers' tables as Delta. Without Delta Lake, do a dry run and list each table with the skip reason."""
    datasets = read_datasets(spark, data_dir)
    stored = read_source(spark, data_dir, "stored_files")
    try:
        tables, reason = (
            write_delta_layers(datasets, stored, lake or Lake.fresh(spark)),
            None,
        )
    except MissingDeltaError as error:
        log.warning("No table is written. %s", error)
        tables, reason = plan_delta_layers(datasets, stored), str(error)
    return tables.withColumns(
        {"written": lit(reason is None), "reason": lit(reason).cast("string")}
    )
