"""Detect artist name variants that differ by case, whitespace or typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import normal_form
from popstrata.operators.combine import lookup_join
from popstrata.operators.graph import connected_components
from popstrata.operators.ranking import argmax
from popstrata.operators.typos import one_edit_links, one_edit_matches
from popstrata.session import checkpoint


def _videos_per_name(videos: DataFrame) -> DataFrame:
    with_artist = videos.filter(col("artist").isNotNull())
    return with_artist.groupBy(normal_form("artist").alias("name")).agg(
        count("*").alias("n_videos")
    )


def spellings_per_artist(videos: DataFrame) -> DataFrame:
    """Return the video count, raw spelling count and most frequent spelling for each normalized artist name."""
    spellings = (
        videos.filter(col("artist").isNotNull())
        .groupBy(col("artist").alias("spelling"))
        .count()
    )
    return spellings.groupBy(normal_form("spelling").alias("artist")).agg(
        F.sum("count").alias("n_videos"),
        count("*").alias("n_spellings"),
        argmax("spelling", "count").alias("usual_spelling"),
    )


def suggest_groups(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched artists to groups at edit distance 1, returning the first match and the candidate count."""
    names = checkpoint(
        _videos_per_name(videos).join(
            star.get_distinct_group_names(groups),
            col("name") == col("nom_du_groupe"),
            "full",
        )
    )
    unmatched = names.filter(col("nom_du_groupe").isNull()).select("name", "n_videos")
    targets = names.select(col("nom_du_groupe").alias("name"))
    matches = one_edit_matches(unmatched, targets).join(unmatched, "name")
    return matches.toDF("artist", "nom_du_groupe", "n_candidates", "n_videos")


def cluster_artists(videos: DataFrame) -> DataFrame:
    """Cluster artist names linked transitively by single edits. The name with the most videos is canonical."""
    artists = checkpoint(_videos_per_name(videos))
    components = checkpoint(
        connected_components(artists, one_edit_links(artists), "name")
    )
    clusters = components.groupBy("component").agg(
        argmax("name", "n_videos").alias("canonical"),
        count("*").alias("cluster_size"),
        F.sum("n_videos").alias("cluster_videos"),
    )
    return (
        lookup_join(components, clusters, "component")
        .drop("component")
        .withColumnRenamed("name", "artist")
    )


def artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings that map to each normalized artist name."""
    return spellings_per_artist(TableCatalog(spark, data_dir).silver("music_videos"))


def fuzzy_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended group for artist names that fail to join because of a single typo."""
    catalog = TableCatalog(spark, data_dir)
    return suggest_groups(catalog.silver("music_videos"), catalog.groups)


def artist_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of every artist, including soloists, to one canonical name."""
    return cluster_artists(TableCatalog(spark, data_dir).silver("music_videos"))
