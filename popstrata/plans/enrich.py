"""Silver enrichment: join each video to the counts from the latest response for its link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from popstrata import star
from popstrata.functions.links import link_form, strip_url_parameters
from popstrata.functions.responses import COUNTS
from popstrata.plans.silver import read_silver, store_silver_tables
from popstrata.schemas import BIGINT, DATASETS
from popstrata.session import run_concurrently
from popstrata.sources.csv import write_csv
from popstrata.sources.extracts import read_dataset, read_source
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.responses import is_usable, latest_stats, with_counts

ENRICHED = "music_videos_enriched"
ENRICHED_SCHEMA = StructType(
    [*DATASETS["music_videos"], *(StructField(name, BIGINT) for name in COUNTS)]
)


def read_enriched(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the enriched videos from the Silver layer."""
    return lake.read_table(spark, "silver", typed_name(ENRICHED), ENRICHED_SCHEMA)


def failed_lookups(enriched: DataFrame) -> DataFrame:
    """Return the video keys for which no counts were found, with the number of affected videos per key."""
    missing_stats = star.with_video_key(enriched.filter(col("views").isNull()))
    keyed_videos = missing_stats.filter(col("video_key").isNotNull())
    return keyed_videos.groupBy("video_key").agg(count("*").alias("n_videos"))


def enrich_silver(lake: Lake, responses: DataFrame) -> DataFrame:
    """Join the stored Silver videos to their latest response counts and write them with `publish_enriched`."""
    videos = read_silver(responses.sparkSession, lake, "music_videos")
    return publish_enriched(
        lake, star.join_video_stats(videos, latest_stats(responses))
    )


def publish_enriched(lake: Lake, enriched: DataFrame) -> DataFrame:
    """Write the enriched videos as a table and as CSV, and record failed lookups in an audit table."""
    written = lake.write_table(enriched, "silver", typed_name(ENRICHED))
    run_concurrently(
        written.sparkSession,
        lambda: write_csv(written, lake.path("silver", ENRICHED)),
        lambda: lake.write_table(failed_lookups(written), "audit", "failed_lookups"),
    )
    return written


def enrich_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the Silver videos with views, likes and comments; a failed lookup leaves all three null."""
    lake = lake or Lake.fresh(spark)
    store_silver_tables(spark, data_dir, lake, ["music_videos"])
    enriched = enrich_silver(lake, read_source(spark, data_dir, "stats_responses"))
    return star.with_video_key(enriched).select(
        "line_no", "artist", "video", "video_key", *COUNTS
    )


def video_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video record's link format and enrichment join key, both as is and without URL parameters."""
    return star.with_video_key(read_dataset(spark, data_dir, "music_videos")).select(
        "line_no",
        link_form("video").alias("link_form"),
        "video_key",
        strip_url_parameters("video_key").alias("clean_key"),
    )


def parse_stats_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated calls to the statistics service, with typed counts for usable responses."""
    parsed = with_counts(read_source(spark, data_dir, "stats_responses"))
    return parsed.select(
        "response_id", "video_key", "fetched_at", is_usable().alias("usable"), *COUNTS
    ).distinct()
