"""Recover videos excluded from the fact table by a failed API call, extra URL parameters or a misspelled artist.

The fact table itself keeps its strict rules. Recovered rows are flagged with the repairs applied, so that
reports can choose which ones to trust.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.links import extract_link_key, strip_url_parameters
from popstrata.functions.numbers import safe_ratio
from popstrata.operators.combine import lookup_join, union_all
from popstrata.operators.ranking import last_per_group
from popstrata.quality.spellings import suggest_groups
from popstrata.session import checkpoint
from popstrata.sources.lake import Lake
from popstrata.sources.responses import CALL_ORDER


def _match_artists_to_groups(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each ``artist`` to a ``nom_du_groupe`` by exact match or an unambiguous match at edit distance 1."""
    exact = star.get_distinct_group_names(groups).selectExpr(
        "nom_du_groupe AS artist", "nom_du_groupe"
    )
    return union_all(
        [
            exact,
            suggest_groups(videos, groups)
            .filter("n_candidates = 1")
            .select(exact.columns),
        ]
    )


def _latest_usable_counts(readings: DataFrame) -> DataFrame:
    """Return the latest usable reading for each video, ignoring URL parameters in its key."""
    keyed = readings.select(
        strip_url_parameters("video_key").alias("clean_key"),
        *CALL_ORDER,
        "views",
        "likes"
    )
    latest = last_per_group(keyed.dropna(subset="clean_key"), ["clean_key"], CALL_ORDER)
    return latest.select(
        "clean_key", struct(col("views").alias("vues"), "likes").alias("last_good")
    )


def recover_facts(
    videos: DataFrame, groups: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per excluded video that has a group and views after repairing its counts, artist name or both."""
    videos = checkpoint(
        videos.select("id_video", "artist", "lien_video", "vues", "likes")
    )
    counts_repaired = col("vues").isNull()
    name_repaired = col("artist") != col("nom_du_groupe")
    candidates = lookup_join(
        videos, _match_artists_to_groups(videos, groups), "artist", "inner"
    ).filter(counts_repaired | name_repaired)
    candidates = candidates.withColumn(
        "clean_key", strip_url_parameters(extract_link_key("lien_video"))
    )
    counts = when(counts_repaired, col("last_good")).otherwise(struct("vues", "likes"))
    recovered = lookup_join(
        candidates, _latest_usable_counts(readings), "clean_key"
    ).select(
        "id_video",
        "nom_du_groupe",
        counts["vues"].alias("vues"),
        counts["likes"].alias("likes"),
        "lien_video",
        counts_repaired.alias("counts_repaired"),
        name_repaired.alias("name_repaired"),
    )
    facts = recovered.filter(col("vues") > 0).withColumn(
        "ratio_engagement", safe_ratio("likes", "vues")
    )
    return facts.select(*star.FACT_COLUMNS, "counts_repaired", "name_repaired")


def recovered_facts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the fact rows recovered using last known good counts and corrected artist names."""
    catalog = TableCatalog(spark, data_dir)
    facts = recover_facts(catalog.numbered_videos, catalog.groups, catalog.readings)
    return (lake or Lake.fresh(spark)).write_table(facts, "gold", "recovered_facts")
