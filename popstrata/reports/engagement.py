"""Views and engagement by release year, genre and release kind."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import normal_form
from popstrata.functions.numbers import safe_ratio
from popstrata.operators.combine import lookup_join
from popstrata.operators.quantiles import lower_median
from popstrata.session import checkpoint
from popstrata.sources.lake import Lake

# Below this many views a ratio is too noisy to evaluate; beyond this factor from the median it is an outlier.
OUTLIER_MIN_VUES = 1_000
OUTLIER_FACTOR = 5

PERCENTS = (25, 50, 75, 90, 99)
# A quantile sketch's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2_000


def _pooled_ratio() -> Column:
    return safe_ratio("total_likes", "total_vues")


def _genres_per_name(groups: DataFrame) -> DataFrame:
    """Collect the one or two distinct ``genres`` for each group name, including the null name."""
    return groups.groupBy("nom_du_groupe").agg(collect_set("genre").alias("genres"))


def engagement_by_year(videos: DataFrame) -> DataFrame:
    """Aggregate totals per release year. The pooled ratio is weighted by views; the mean ratio is unweighted."""
    by_year = star.with_release_year(videos).groupBy("release_year")
    totals = by_year.agg(
        count("*").alias("n_videos"),
        count("vues").alias("n_with_stats"),
        F.sum("vues").alias("total_vues"),
        F.sum("likes").alias("total_likes"),
        avg("ratio_engagement").alias("mean_ratio"),
    )
    return totals.select(
        *totals.columns[:-1], _pooled_ratio().alias("pooled_ratio"), "mean_ratio"
    )


def output_by_year(videos: DataFrame) -> DataFrame:
    """Count videos and artists for every year from first to last release, with yearly change and a running total."""
    counts = checkpoint(
        star.filter_dated_videos(videos)
        .groupBy("release_year")
        .agg(
            count("*").alias("n_videos"),
            count_distinct(normal_form("artist")).alias("n_artists"),
        )
    )
    years = counts.select(
        explode(sequence(F.min("release_year"), F.max("release_year"))).alias(
            "release_year"
        )
    )
    # An unpartitioned window is safe here: there is at most one row per four-digit year.
    year_window = Window.orderBy("release_year")
    return (
        years.join(counts, "release_year", "left")
        .fillna(0)
        .withColumn(
            "change_videos", col("n_videos") - lag("n_videos").over(year_window)
        )
        .withColumn("running_videos", F.sum("n_videos").over(year_window))
    )


def compare_genres(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute totals and means per genre. A video counts once in each genre with a group matching its artist."""
    group_totals = lookup_join(
        star.aggregate_fact_totals(videos),
        _genres_per_name(groups),
        "nom_du_groupe",
        "inner",
    )
    genre_totals = (
        group_totals.withColumn("genre", explode("genres"))
        .groupBy("genre")
        .agg(count("nom_du_groupe").alias("n_groups"), *star.build_rollup_aggregates())
    )
    return genre_totals.withColumns(
        {
            "mean_vues": safe_ratio("total_vues", "n_videos"),
            "mean_likes": safe_ratio("total_likes", "n_videos"),
            "pooled_ratio": _pooled_ratio(),
        }
    )


def totals_cube(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a cube of totals by year, genre and release kind, counting each video at most once per row.

    A group name can appear in both genres, so summing the genres would double count it. The all-genres total is
    aggregated as a third, null genre, which keeps every measure additive and avoids a distinct count.
    """
    totals = star.aggregate_fact_totals(
        star.with_release_year(videos), "release_year", "release_kind"
    )
    exploded = lookup_join(
        totals, _genres_per_name(groups), "nom_du_groupe", "inner"
    ).withColumn("genre", explode(array_append("genres", lit(None).cast("string"))))
    year = "release_year"
    genre = "genre"
    kind = "release_kind"
    cube = exploded.groupingSets(
        [[year, genre, kind], [year, genre], [genre, kind], [genre]], year, genre, kind
    ).agg(
        (grouping(year) == 1).alias("all_years"),
        (grouping(kind) == 1).alias("all_kinds"),
        *star.build_rollup_aggregates(),
    )
    flags = ["all_years", col(genre).isNull().alias("all_genres"), "all_kinds"]
    return cube.select(
        *flags, year, genre, kind, *star.TOTALS, _pooled_ratio().alias("pooled_ratio")
    )


def find_ratio_outliers(
    videos: DataFrame, min_views: int = OUTLIER_MIN_VUES, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return videos whose engagement ratio is more than ``factor`` times above or below their release year's median.

    Videos with 0 likes are excluded because hidden like counts are reported as 0 and don't reflect engagement.
    """
    eligible = star.filter_dated_videos(videos).filter(
        (col("vues") >= min_views) & (col("likes") > 0)
    )
    eligible = checkpoint(
        eligible.select("id_video", "release_year", "ratio_engagement")
    )
    medians = lower_median(
        eligible, ["release_year"], "ratio_engagement", "median_ratio"
    )
    ratio = col("ratio_engagement")
    median = col("median_ratio")
    direction = when(ratio > median * factor, "high").when(
        ratio < median / factor, "low"
    )
    # The medians are small enough to broadcast: at most one row per four-digit year.
    outliers = eligible.join(broadcast(medians), "release_year").filter(
        direction.isNotNull()
    )
    return outliers.select(*eligible.columns, median, direction.alias("direction"))


def estimate_quantiles(
    videos: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of views, likes and engagement per release year using mergeable sketches."""
    measures = ["vues", "likes", "ratio_engagement"]
    unpivoted = star.with_release_year(videos).unpivot(
        "release_year", measures, "measure", "value"
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("release_year", "measure")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percent", "estimate"))
        .select("release_year", "measure", "percent", "n_values", "estimate")
    )


def yearly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views and engagement ratios by release year."""
    return engagement_by_year(TableCatalog(spark, data_dir).videos)


def videos_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos published each year, with year-over-year change and a running total."""
    return output_by_year(TableCatalog(spark, data_dir).silver("music_videos"))


def genre_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boy groups with girl groups by views, likes and engagement."""
    catalog = TableCatalog(spark, data_dir)
    return compare_genres(catalog.videos, catalog.groups)


def dashboard_cube(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the dashboard's totals for every combination of its three filters."""
    catalog = TableCatalog(spark, data_dir)
    cube = totals_cube(catalog.videos, catalog.groups)
    return (lake or Lake.fresh(spark)).write_table(cube, "gold", "dashboard_cube")


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose engagement ratio is far from the median for their release year."""
    return find_ratio_outliers(TableCatalog(spark, data_dir).numbered_videos)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how views, likes and engagement are distributed in each release year."""
    return estimate_quantiles(TableCatalog(spark, data_dir).videos)
