"""Audit the fact table's join on group name for dropped and double-counted videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import CREDIT_SEPARATOR, normal_form
from popstrata.operators.combine import lookup_join
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.schemas import BOY_GROUP, GIRL_GROUP
from popstrata.session import checkpoint
from popstrata.sources.extracts import literal_table
from popstrata.sources.lake import Lake
from popstrata.sources.responses import is_usable, latest_stats

OUTCOMES = (
    "repeat",
    "no_key",
    "no_response",
    "unusable_response",
    "zero_views",
    "no_group",
    "kept",
)


def classify_records(
    records: DataFrame, responses: DataFrame, groups: DataFrame
) -> DataFrame:
    """Label each Bronze video record with its first drop reason (or ``kept``) and the number of fact rows it yields."""
    videos = star.with_video_key(deduplicate_keep_first(records))
    videos = videos.select(
        "line_no", "video_key", normal_form("artist").alias("nom_du_groupe")
    )
    group_counts = groups.groupBy("nom_du_groupe").agg(count("*").alias("n_group_rows"))
    outcome = (
        when(col("video_key").isNull(), "no_key")
        .when(col("response_id").isNull(), "no_response")
        .when(~is_usable(), "unusable_response")
        .when(col("views") == 0, "zero_views")
        .when(col("n_group_rows").isNull(), "no_group")
        .otherwise("kept")
    )
    classified_df = lookup_join(
        lookup_join(videos, latest_stats(responses), "video_key"),
        group_counts,
        "nom_du_groupe",
    )
    classified_df = classified_df.select(
        "line_no", outcome.alias("outcome"), "n_group_rows"
    )
    return records.join(classified_df, "line_no", "left").select(
        "line_no",
        coalesce("outcome", lit("repeat")).alias("outcome"),
        when(classified_df["outcome"] == "kept", col("n_group_rows"))
        .otherwise(0)
        .alias("n_fact_rows"),
    )


def report_record_outcomes(outcomes: DataFrame, lake: Lake) -> DataFrame:
    """Write the dropped records from `classify_records` to an audit table and return totals per outcome."""
    outcomes = checkpoint(outcomes)
    lake.write_table(
        outcomes.filter(col("outcome") != "kept").drop("n_fact_rows"),
        "audit",
        "dropped_videos",
    )
    totals = outcomes.groupBy("outcome").agg(
        count("*").alias("n_records"), F.sum("n_fact_rows").alias("n_fact_rows")
    )
    all_outcomes = literal_table(
        outcomes.sparkSession, [(name,) for name in OUTCOMES], "outcome string"
    )
    return all_outcomes.join(totals, "outcome", "left").fillna(0)


def find_overcounted_names(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Find duplicate group names, with the extra fact rows and views caused by the join fan-out."""
    group_counts = groups.groupBy("nom_du_groupe").agg(
        count_if(col("genre") == BOY_GROUP).alias("n_boy_rows"),
        count_if(col("genre") == GIRL_GROUP).alias("n_girl_rows"),
    )
    n_extra = col("n_boy_rows") + col("n_girl_rows") - 1
    duplicate_names = lookup_join(
        group_counts.filter(n_extra > 0),
        star.aggregate_fact_totals(videos),
        "nom_du_groupe",
    ).fillna(0)
    return duplicate_names.select(
        *group_counts.columns,
        "n_videos",
        (col("n_videos") * n_extra).alias("extra_fact_rows"),
        (col("total_vues") * n_extra).alias("extra_vues"),
    )


def find_unmatched_artists(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Return non-null artists that match no group name, with ``n_videos`` and ``total_vues``."""
    artist_totals = (
        videos.filter(col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            count("*").alias("n_videos"),
            coalesce(F.sum("vues"), lit(0)).alias("total_vues"),
        )
    )
    # Avoid an anti join: the optimizer would push it below the aggregation, where one artist can be a hot key.
    joined_df = artist_totals.join(
        star.get_distinct_group_names(groups),
        col("artist") == col("nom_du_groupe"),
        "left",
    )
    return joined_df.filter(col("nom_du_groupe").isNull()).drop("nom_du_groupe")


def with_likely_cause(artists: DataFrame, idols: DataFrame) -> DataFrame:
    """Add the likely reason each artist has no matching group: ``soloist``, ``joint_credit`` or ``unknown``."""
    idol_counts = idols.groupBy(normal_form("stage_name").alias("artist")).agg(
        count("*").alias("n_idols")
    )
    cause = (
        when(col("n_idols") > 0, "soloist")
        .when(col("artist").contains(CREDIT_SEPARATOR), "joint_credit")
        .otherwise("unknown")
    )
    return (
        artists.join(idol_counts, "artist", "left")
        .fillna(0)
        .withColumn("likely_cause", cause)
    )


def fact_drop_reasons(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report how many Bronze video records reach the fact table and why the rest are dropped."""
    catalog = TableCatalog(spark, data_dir)
    outcomes = classify_records(
        catalog.bronze("music_videos"), catalog.responses, catalog.groups
    )
    return report_record_outcomes(outcomes, lake or Lake.fresh(spark))


def ambiguous_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group names that cause duplicate fact rows, and the resulting overcount of views."""
    catalog = TableCatalog(spark, data_dir)
    return find_overcounted_names(catalog.videos, catalog.groups)


def unmatched_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artists whose videos are dropped from the fact table because no group matches."""
    catalog = TableCatalog(spark, data_dir)
    return with_likely_cause(
        find_unmatched_artists(catalog.videos, catalog.groups), catalog.silver("idols")
    )
