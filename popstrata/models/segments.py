"""Cluster groups into audience profiles by video count, average views and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    log1p,
    stddev_pop,
    try_divide,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.models.features import with_feature_vector
from popstrata.session import checkpoint

N_SEGMENTS = 5
FEATURES = ("log_videos", "log_vues", "log_engagement")

_SEED = 1


def segment_groups(
    videos: DataFrame, groups: DataFrame, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return the features and k-means ``segment`` for each group name, with segments numbered by descending views."""
    profiles = checkpoint(
        star.group_totals(videos, groups).select(
            "nom_du_groupe",
            log1p("n_videos").alias("log_videos"),
            log1p(col("total_vues") / col("n_videos")).alias("log_vues"),
            log((col("total_likes") + 1) / col("total_vues")).alias("log_engagement"),
        )
    )
    means, stddevs = profiles.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(1))

    standardised = {
        f"standard_{name}": try_divide(col(name) - mean, lit(stddev))
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    }
    points = with_feature_vector(profiles.withColumns(standardised), list(standardised))
    model = KMeans(k=n_segments, seed=_SEED, maxIter=30, tol=0.01).fit(points)

    centroid_views = [
        centroid[FEATURES.index("log_vues")] for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_views)), key=centroid_views.__getitem__, reverse=True
    )
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(points).select(*profiles.columns, segment.alias("segment"))


def group_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment groups into five audience profiles by video count, average views and engagement."""
    catalog = TableCatalog(spark, data_dir)
    return segment_groups(catalog.videos, catalog.groups)
