"""Reconcile a lake's stored Silver tables, star schema and exports.

They are written sequentially, so an interrupted run, a single-table rebuild or a manually edited export can
leave them inconsistent. The dashboard would then silently show wrong numbers.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from popstrata import star
from popstrata.functions.missing import null_if_empty
from popstrata.functions.names import column
from popstrata.functions.numbers import (
    parse_decimal_comma,
    parse_whole_decimal_comma,
    safe_ratio,
)
from popstrata.operators.combine import union_all
from popstrata.plans.enrich import read_enriched
from popstrata.plans.export import (
    COUNT_COLUMNS,
    RATIO_COLUMN,
    export_tables,
    read_export,
)
from popstrata.plans.gold import gold_from_extracts, read_gold
from popstrata.plans.silver import read_silver
from popstrata.sources.lake import Lake


def _sum_check_counts(df: DataFrame, n_checked: Column, n_failed: Column) -> DataFrame:
    return df.agg(
        zeroifnull(F.sum(n_checked)).alias("n_checked"),
        zeroifnull(F.sum(n_failed)).alias("n_failed"),
    )


def _count_mismatches(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count missing and extra rows, including duplicates, as failures. Only row hashes are shuffled."""
    row_hash = unhex(sha2(to_json(struct(*map(column, actual.columns))), 256)).alias(
        "digest"
    )
    hashed_dfs = (
        df.select(row_hash, lit(df is actual).alias("is_found"))
        for df in (actual, expected)
    )
    by_hash = union_all(hashed_dfs).groupBy("digest")
    counts = by_hash.agg(
        count_if("is_found").alias("found"),
        count_if(~col("is_found")).alias("expected"),
    )
    return _sum_check_counts(
        counts, greatest("found", "expected"), F.abs(col("found") - col("expected"))
    )


def _check_dense_ids(
    dimension: DataFrame, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count null, non-positive and duplicate IDs as failures, along with gaps in the sequence starting at 1."""
    valid_id = when(col(id_col) > 0, col(id_col))
    id_stats = dimension.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_distinct(valid_id).alias("n_ids"),
        F.max(valid_id).alias("last_id"),
    )
    n_gaps = zeroifnull("last_id") - col("n_ids")
    return _sum_check_counts(
        id_stats, col("n_rows") + n_gaps, col("n_rows") - col("n_ids") + n_gaps
    )


def _count_export_mismatches(table: DataFrame, export: DataFrame) -> DataFrame:
    """Compare a table with its export, treating measures as numbers and all other columns as strings."""
    parsers = dict.fromkeys(COUNT_COLUMNS, parse_whole_decimal_comma) | {
        RATIO_COLUMN: parse_decimal_comma
    }
    actual = export.withColumns(
        {
            name: parse(col(name))
            for name, parse in parsers.items()
            if name in export.columns
        }
    )
    string_cols = {
        name: null_if_empty(column(name).cast("string"))
        for name in export.columns
        if name not in parsers
    }
    return _count_mismatches(actual, table.withColumns(string_cols))


def _build_checks(
    spark: SparkSession, lake: Lake
) -> Mapping[tuple[str, str], DataFrame]:
    gold = read_gold(spark, lake)
    idols, groups, videos, facts = (gold[name] for name in star.GOLD_TABLES)
    silver_idols = read_silver(spark, lake, "idols").withColumnRenamed(
        "stage_name", "nom_idol"
    )
    silver_groups = star.prepare_group_dimension(
        star.union_group_datasets(partial(read_silver, spark, lake))
    )
    silver_videos = star.prepare_video_dimension(read_enriched(spark, lake))

    ratio_mismatch = ~col("ratio_engagement").eqNullSafe(safe_ratio("likes", "vues"))
    return {
        (star.IDOLS, "ids_dense"): _check_dense_ids(idols, "id_idol"),
        (star.GROUPS, "ids_dense"): _check_dense_ids(groups, "id_group", by=["genre"]),
        (star.VIDEOS, "ids_dense"): _check_dense_ids(videos, "id_video"),
        (star.IDOLS, "matches_silver"): _count_mismatches(
            idols.drop("id_idol"), silver_idols
        ),
        (star.GROUPS, "matches_silver"): _count_mismatches(
            groups.drop("id_group"), silver_groups
        ),
        (star.VIDEOS, "matches_silver"): _count_mismatches(
            videos.drop("id_video", RATIO_COLUMN), silver_videos
        ),
        (star.VIDEOS, "ratio_matches_counts"): _sum_check_counts(
            videos, lit(1), ratio_mismatch.cast("int")
        ),
        (star.FACTS, "matches_dimensions"): _count_mismatches(
            facts, star.build_fact_table(videos, groups)
        ),
        **{
            (name, "matches_export"): _count_export_mismatches(
                table, read_export(table, lake, name)
            )
            for name, table in gold.items()
        },
    }


def check_star(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count checked and failed rows per table and check, and write the results to the ``audit`` layer."""
    results = union_all(
        counts.select(
            lit(table).alias("table_name"), lit(check).alias("check_name"), "*"
        )
        for (table, check), counts in _build_checks(spark, lake).items()
    )
    return lake.write_table(results, "audit", "star_checks")


def gold_integrity_checks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and export the star schema, then validate its IDs and reconcile it with Silver and with its exports."""
    lake = lake or Lake.fresh(spark)
    export_tables(gold_from_extracts(spark, data_dir, lake), lake)
    return check_star(spark, lake)
