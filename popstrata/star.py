"""Gold layer star schema: performer, group and video dimensions, and a fact table linking groups to videos.

The column names are in French because the dashboards depend on them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from popstrata.functions.dates import parse_iso_year
from popstrata.functions.links import extract_link_key
from popstrata.functions.names import normal_form
from popstrata.functions.numbers import safe_ratio
from popstrata.functions.responses import COUNTS
from popstrata.operators.combine import lookup_join, union_all
from popstrata.operators.ids import with_dense_id
from popstrata.operators.ranking import top_per_group
from popstrata.schemas import BOY_GROUP, GENRES

IDOLS = "dimension_idols"
GROUPS = "dimension_groupes"
VIDEOS = "dimension_videos"
FACTS = "table_faits"
GOLD_TABLES = (IDOLS, GROUPS, VIDEOS, FACTS)
FACT_COLUMNS = (
    "id_video",
    "nom_du_groupe",
    "vues",
    "likes",
    "ratio_engagement",
    "lien_video",
)
TOTALS = ("n_videos", "total_vues", "total_likes")


def with_video_key(videos_df: DataFrame) -> DataFrame:
    """Add ``video_key``, the video's identifier in the statistics service."""
    return videos_df.withColumn("video_key", extract_link_key("video"))


def listed_keys(videos_df: DataFrame) -> DataFrame:
    """Return the distinct non-null video keys."""
    return (
        with_video_key(videos_df)
        .select("video_key")
        .filter(col("video_key").isNotNull())
        .distinct()
    )


def join_video_stats(videos_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left join videos to the views, likes and comments in ``stats_df``, which has one row per key."""
    return lookup_join(
        with_video_key(videos_df), stats_df.select("video_key", *COUNTS), "video_key"
    ).drop("video_key")


def prepare_idol_dimension(idols_df: DataFrame) -> DataFrame:
    """Prepare the performer dimension without IDs. All dimensions retain ``line_no`` for lineage."""
    return idols_df.drop("loaded_at").withColumnRenamed("stage_name", "nom_idol")


def build_idol_dimension(idols_df: DataFrame) -> DataFrame:
    """Build the performer dimension from Silver rows, assigning IDs in source order."""
    return with_dense_id(prepare_idol_dimension(idols_df), "id_idol")


def union_group_datasets(read_dataset: Callable[[str], DataFrame]) -> DataFrame:
    """Load both group datasets by name with ``read_dataset`` and union them, adding a ``genre`` column."""
    return union_all(
        read_dataset(dataset).withColumn("genre", lit(genre))
        for dataset, genre in GENRES.items()
    )


def prepare_group_dimension(groups_df: DataFrame) -> DataFrame:
    """Prepare the group dimension without IDs by normalizing names in the Silver rows from `union_group_datasets`."""
    return groups_df.select(normal_form("name").alias("nom_du_groupe"), "*").drop(
        "name", "loaded_at"
    )


def with_group_id(groups_df: DataFrame) -> DataFrame:
    """Assign IDs to `prepare_group_dimension` rows in source order. IDs are unique only within a genre."""
    return with_dense_id(groups_df, "id_group", by=["genre"])


def prepare_video_dimension(enriched_df: DataFrame) -> DataFrame:
    """Prepare the video dimension without IDs, normalizing the artist name and adding the engagement ratio."""
    derived_df = enriched_df.withColumns(
        {
            "artist": normal_form("artist"),
            "ratio_engagement": safe_ratio("likes", "views"),
        }
    )
    return derived_df.withColumnsRenamed({"views": "vues", "video": "lien_video"})


def with_video_id(videos_df: DataFrame) -> DataFrame:
    """Assign IDs to Silver videos in source order, either before or after enrichment with statistics."""
    return with_dense_id(videos_df.drop("loaded_at"), "id_video")


def select_fact_videos(videos_df: DataFrame) -> DataFrame:
    """Select video dimension rows with positive views and non-null likes, renaming ``artist`` to ``nom_du_groupe``."""
    has_metrics = (col("vues") > 0) & col("likes").isNotNull()
    return videos_df.filter(has_metrics).withColumnRenamed("artist", "nom_du_groupe")


def build_fact_table(
    videos_df: DataFrame, groups_df: DataFrame, nameless_match: bool = True
) -> DataFrame:
    """Build the fact table by joining each video from `select_fact_videos` to every group row with its artist's name.

    Null artists match null group names unless ``nameless_match`` is false.
    """
    names_df = groups_df.select("nom_du_groupe")
    if not nameless_match:
        names_df = names_df.filter(col("nom_du_groupe").isNotNull())
    return lookup_join(
        select_fact_videos(videos_df), names_df, "nom_du_groupe", "inner"
    ).select(*FACT_COLUMNS)


def get_distinct_group_names(groups_df: DataFrame) -> DataFrame:
    """Return the distinct non-null names in the group dimension."""
    return (
        groups_df.select("nom_du_groupe")
        .filter(col("nom_du_groupe").isNotNull())
        .distinct()
    )


def current_groups(groups_df: DataFrame) -> DataFrame:
    """Deduplicate named groups by genre and name, keeping the last record in source order."""
    named_df = groups_df.filter(col("nom_du_groupe").isNotNull())
    return top_per_group(
        named_df, 1, ["genre", "nom_du_groupe"], [desc("line_no")]
    ).drop("place")


def join_performers_to_groups(
    performers_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Join performers (``nom_du_groupe``, ``gender``) to their groups from `current_groups`.

    If a boy group and a girl group share a name, the performer's gender breaks the tie; if unknown, both matches are kept.
    """
    lookup_df = groups_df.withColumn(
        "n_namesakes", count("*").over(Window.partitionBy("nom_du_groupe"))
    )
    other_gender = when(col("genre") == BOY_GROUP, "F").otherwise("M")
    return (
        lookup_join(
            performers_df.dropna(subset="nom_du_groupe"),
            lookup_df,
            "nom_du_groupe",
            "inner",
        )
        .filter((col("n_namesakes") == 1) | ~col("gender").eqNullSafe(other_gender))
        .drop("n_namesakes")
    )


def with_release_year(videos_df: DataFrame) -> DataFrame:
    """Add ``release_year``, which is null unless the release date is valid."""
    return videos_df.withColumn("release_year", parse_iso_year("release_date"))


def filter_dated_videos(videos_df: DataFrame) -> DataFrame:
    """Return the videos with a valid release date, adding ``release_year``."""
    return with_release_year(videos_df).filter(col("release_year").isNotNull())


def aggregate_fact_totals(videos_df: DataFrame, *grouping_cols: str) -> DataFrame:
    """Aggregate `select_fact_videos` into ``n_videos``, ``total_vues`` and ``total_likes`` by name and ``grouping_cols``.

    Reports join these totals to the groups instead of reading the fact table. This counts each video once even if
    several group rows share a name, and reduces an artist with many videos to one row before the join.
    """
    return (
        select_fact_videos(videos_df)
        .groupBy("nom_du_groupe", *grouping_cols)
        .agg(
            count("*").alias("n_videos"),
            F.sum("vues").alias("total_vues"),
            F.sum("likes").alias("total_likes"),
        )
    )


def build_rollup_aggregates() -> list[Column]:
    """Build the sum expressions that roll up rows from `aggregate_fact_totals`."""
    return [F.sum(name).alias(name) for name in TOTALS]


def group_totals(
    videos_df: DataFrame, groups_df: DataFrame, *grouping_cols: str
) -> DataFrame:
    """Return `aggregate_fact_totals` for the non-null names present in the group dimension."""
    return aggregate_fact_totals(videos_df, *grouping_cols).join(
        get_distinct_group_names(groups_df), "nom_du_groupe"
    )
