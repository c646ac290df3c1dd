"""Data quality checks for the Silver values that the Gold joins and yearly reports depend on."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import parse_iso_date, parse_iso_year
from popstrata.functions.links import extract_link_key, strip_url_parameters
from popstrata.functions.missing import null_if_empty
from popstrata.functions.names import normal_form
from popstrata.operators.combine import union_all
from popstrata.schemas import DATASETS
from popstrata.session import checkpoint
from popstrata.sources.extracts import literal_table
from popstrata.sources.lake import Lake


def _build_checks() -> dict[str, dict[str, Column]]:
    """Build each dataset's check expressions: true if a row passes, false if it fails, null if not applicable."""

    def build_common_checks(name_col: str, date_col: str) -> dict[str, Column]:
        return {
            "name_present": null_if_empty(normal_form(name_col)).isNotNull(),
            "date_valid": when(
                col(date_col).isNotNull(), parse_iso_date(date_col).isNotNull()
            ),
        }

    group_checks = {
        **build_common_checks("name", "debut"),
        "end_after_debut": col("end_year") >= parse_iso_year("debut"),
    }
    return {
        "idols": build_common_checks("stage_name", "birth_date"),
        "boy_groups": group_checks,
        "girl_groups": group_checks,
        "music_videos": {
            **build_common_checks("artist", "release_date"),
            "link_has_key": extract_link_key("video").isNotNull(),
        },
    }


def run_checks(silver_dfs: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write failures to the ``value_findings`` audit table and return checked and failed row counts per check."""
    checks = _build_checks()

    def evaluate_checks(dataset: str) -> DataFrame:
        result_map = map_from_arrays(
            lit(list(checks[dataset])), array(*checks[dataset].values())
        )
        return silver_dfs[dataset].select(
            lit(dataset).alias("dataset"), "line_no", result_map.alias("verdicts")
        )

    row_results = checkpoint(union_all(map(evaluate_checks, silver_dfs)))
    check_results = row_results.select(
        "dataset", "line_no", explode("verdicts").alias("check_name", "passed")
    )
    lake.write_table(
        check_results.filter(~col("passed")).drop("passed"), "audit", "value_findings"
    )

    key_cols = ["dataset", "check_name"]
    counts = check_results.groupBy(key_cols).agg(
        count("passed").alias("n_checked"), count_if(~col("passed")).alias("n_failed")
    )
    check_keys = [(dataset, name) for dataset in silver_dfs for name in checks[dataset]]
    all_checks = literal_table(
        counts.sparkSession, check_keys, "dataset string, check_name string"
    )
    return all_checks.join(counts, key_cols, "left").fillna(0)


def find_duplicate_links(videos: DataFrame) -> DataFrame:
    """Find video keys that appear in multiple Silver rows after stripping URL parameters."""
    keyed_videos = videos.withColumn(
        "clean_key", strip_url_parameters(extract_link_key("video"))
    )
    return (
        keyed_videos.filter(col("clean_key").isNotNull())
        .groupBy("clean_key")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("video").alias("n_links"),
            count_distinct(normal_form("artist")).alias("n_artists"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(col("n_rows") > 1)
    )


def compare_rosters(groups: DataFrame, idols: DataFrame) -> DataFrame:
    """Reconcile the total stated member count with the number of listed performers for each group name."""
    group_sizes = star.current_groups(groups).select("nom_du_groupe", "members")
    memberships = idols.select(
        normal_form("group_name").alias("nom_du_groupe"), "line_no"
    )
    n_stated = col("stated_members")
    n_listed = col("listed_idols")
    finding = (
        when(col("n_rows") == n_listed, "unknown_group")
        .when(n_listed == 0, "no_idols")
        .when(n_stated.isNull(), "size_missing")
        .when(n_listed < n_stated, "too_few")
        .when(n_listed > n_stated, "too_many")
        .otherwise("agrees")
    )
    return (
        union_all([group_sizes, memberships])
        .filter(col("nom_du_groupe").isNotNull())
        .groupBy("nom_du_groupe")
        .agg(
            F.sum("members").alias("stated_members"),
            count("line_no").alias("listed_idols"),
            count("*").alias("n_rows"),
        )
        .select("nom_du_groupe", n_stated, n_listed, finding.alias("finding"))
    )


def silver_value_checks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate names, dates, end years and links in Silver, and write failures to an audit table."""
    catalog = TableCatalog(spark, data_dir)
    return run_checks(
        {dataset: catalog.silver(dataset) for dataset in DATASETS},
        lake or Lake.fresh(spark),
    )


def same_video_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate videos that remain in Silver under different links or spellings."""
    return find_duplicate_links(TableCatalog(spark, data_dir).silver("music_videos"))


def roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's stated size with the number of performers listed for it."""
    catalog = TableCatalog(spark, data_dir)
    return compare_rosters(catalog.groups, catalog.silver("idols"))
