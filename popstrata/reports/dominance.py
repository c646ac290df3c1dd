"""View rankings and audience concentration for groups, videos and companies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    when,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import parse_iso_date
from popstrata.functions.names import normal_form
from popstrata.functions.numbers import safe_ratio
from popstrata.operators.combine import lookup_join
from popstrata.operators.ordered import OrderedGroups, count_before, sum_before
from popstrata.operators.ranking import (
    argmax,
    top,
    top_per_group,
    with_row_number,
    with_share,
)
from popstrata.reports.longevity import is_active
from popstrata.session import checkpoint

# A frequent-items sketch with this many counters has an error below 0.1% of the record count. A 0.75%
# threshold therefore includes every artist with at least 1% of the records and none with under 0.5%.
TRACKED_ARTISTS = 10_000
FREQUENT_SHARE = 0.0075


def leading_groups(videos: DataFrame, groups: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` group names by views, with each one's share of all groups' views."""
    totals = with_share(star.group_totals(videos, groups), "total_vues", "vues_share")
    return top(totals, n, [desc("total_vues"), "nom_du_groupe"]).select(
        "place", *totals.columns
    )


def top_groups_by_year(videos: DataFrame, groups: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most viewed group names per release year and genre, with their uncapped prior-year rank."""
    totals = star.aggregate_fact_totals(
        star.filter_dated_videos(videos), "release_year"
    )
    group_names = star.current_groups(groups).select("genre", "nom_du_groupe")
    group_views = lookup_join(
        totals.drop("n_videos", "total_likes"), group_names, "nom_du_groupe", "inner"
    )
    ranked = with_row_number(
        group_views, ["release_year", "genre"], ["-total_vues", "nom_du_groupe"]
    )
    rank = col("place").cast("int")
    prior_year_window = (
        Window.partitionBy("genre", "nom_du_groupe")
        .orderBy("release_year")
        .rangeBetween(-1, -1)
    )
    return (
        ranked.withColumn("previous_place", F.max(rank).over(prior_year_window))
        .filter(rank <= n)
        .select(
            "release_year",
            "genre",
            rank,
            "nom_du_groupe",
            "total_vues",
            "previous_place",
        )
    )


def leading_videos(videos: DataFrame, groups: DataFrame, n: int = 3) -> DataFrame:
    """Return each group's ``n`` most viewed videos, with each video's share of the group's views."""
    videos = checkpoint(
        videos.select(
            "artist", "id_video", "lien_video", "vues", "likes", "ratio_engagement"
        )
    )
    top_videos = top_per_group(
        star.select_fact_videos(videos),
        n,
        ["nom_du_groupe"],
        [desc("vues"), "id_video"],
    )
    return top_videos.join(star.group_totals(videos, groups), "nom_du_groupe").select(
        "nom_du_groupe",
        "place",
        "id_video",
        "lien_video",
        "vues",
        "ratio_engagement",
        safe_ratio("vues", "total_vues").alias("vues_share"),
    )


def concentration_by_year(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each release year's top-ten view share, Herfindahl index and fewest groups covering half the views."""
    totals = star.group_totals(star.filter_dated_videos(videos), groups, "release_year")
    group_views = totals.select(
        "release_year", "nom_du_groupe", col("total_vues").alias("vues")
    )
    ordered = OrderedGroups(group_views, ["release_year"], ["-vues", "nom_du_groupe"])
    yearly_totals = ordered.rows.groupBy("release_year").agg(
        F.sum("vues").alias("year_vues")
    )
    ranked = ordered.scan(n_ahead=count_before(), vues_ahead=sum_before(col("vues")))
    share = safe_ratio("vues", "year_vues")
    preceding_views = col("vues_ahead")
    return (
        lookup_join(ranked, yearly_totals, "release_year")
        .groupBy("release_year")
        .agg(
            count("*").alias("n_groups"),
            F.sum("vues").alias("total_vues"),
            (F.sum(when(col("n_ahead") < 10, col("vues"))) / F.sum("vues")).alias(
                "top_ten_share"
            ),
            F.sum(share * share).alias("squared_shares"),
            count_if(preceding_views < col("year_vues") - preceding_views).alias(
                "groups_for_half"
            ),
        )
    )


def rank_companies(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank companies by total views across their distinct group names. Ties share a rank."""
    company_groups = (
        star.current_groups(groups)
        .filter(col("company").isNotNull())
        .groupBy(normal_form("company").alias("company"), "nom_du_groupe")
        .agg(count("*").alias("n_groups"), count_if(is_active()).alias("n_active"))
    )
    companies = (
        company_groups.join(star.aggregate_fact_totals(videos), "nom_du_groupe", "left")
        .fillna(0)
        .groupBy("company")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_groups", "n_active", "n_videos", "total_vues")
            )
        )
    )
    numbered = with_row_number(companies, [], ["-total_vues", "company"])
    ranks = numbered.groupBy("total_vues").agg(F.min("place").alias("place"))
    return lookup_join(numbered.drop("place"), ranks, "total_vues")


def build_group_scorecards(
    videos: DataFrame, groups: DataFrame, idols: DataFrame
) -> DataFrame:
    """Build one row per group with its attributes, plus member and video metrics aggregated before the join."""
    member_stats = idols.groupBy(normal_form("group_name").alias("nom_du_groupe")).agg(
        count("*").alias("n_idols"),
        count_distinct(normal_form("country")).alias("n_countries"),
    )
    with_release_date = videos.withColumn("released", parse_iso_date("release_date"))
    video_stats = with_release_date.groupBy(col("artist").alias("nom_du_groupe")).agg(
        count("*").alias("n_videos"),
        F.sum("vues").alias("total_vues"),
        F.sum("likes").alias("total_likes"),
        F.min("released").alias("first_release"),
        F.max("released").alias("last_release"),
        argmax("id_video", "vues").alias("top_id_video"),
    )
    scorecards = star.current_groups(groups).select(
        "nom_du_groupe", "genre", "id_group", "company"
    )
    scorecards = scorecards.join(member_stats, "nom_du_groupe", "left").join(
        video_stats, "nom_du_groupe", "left"
    )
    return scorecards.select("genre", *scorecards.drop("genre").columns).fillna(
        0, ["n_idols", "n_countries", *star.TOTALS]
    )


def frequent_artists(df: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return artists with an estimated record share of at least ``min_share``, shuffling only fixed-size sketches."""
    artists = df.filter(col("artist").isNotNull()).select(
        normal_form("artist").alias("artist")
    )
    max_candidates = lit(int(1 / min_share) * 2)
    sketch = call_function(
        "approx_top_k", "artist", max_candidates, lit(TRACKED_ARTISTS)
    )
    return (
        artists.agg(sketch.alias("items"), count("*").alias("total_records"))
        .select(inline("items").alias("artist", "approx_records"), "total_records")
        .filter(col("approx_records") >= col("total_records") * min_share)
    )


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten groups by total views."""
    catalog = TableCatalog(spark, data_dir)
    return leading_groups(catalog.videos, catalog.groups)


def top_groups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three groups per release year and genre, with their prior-year rank."""
    catalog = TableCatalog(spark, data_dir)
    return top_groups_by_year(catalog.videos, catalog.groups)


def top_videos_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's three most viewed videos and their shares of its views."""
    catalog = TableCatalog(spark, data_dir)
    return leading_videos(catalog.numbered_videos, catalog.groups)


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each release year's views are among the top groups."""
    catalog = TableCatalog(spark, data_dir)
    return concentration_by_year(catalog.videos, catalog.groups)


def company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by their groups' views, with a count of active groups."""
    catalog = TableCatalog(spark, data_dir)
    return rank_companies(catalog.videos, catalog.groups)


def group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group with its attributes, member counts and video metrics."""
    catalog = TableCatalog(spark, data_dir)
    return build_group_scorecards(
        catalog.numbered_videos, catalog.numbered_groups, catalog.silver("idols")
    )


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists with a large share of the raw video records. These are the hot keys in every join on name."""
    return frequent_artists(TableCatalog(spark, data_dir).bronze("music_videos"))
