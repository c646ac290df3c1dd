"""Artist network reports based on joint videos, shared members and sub-unit hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    struct,
    unhex,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import (
    CREDIT_SEPARATOR,
    parse_credited_artists,
    normal_form,
)
from popstrata.operators.combine import lookup_join
from popstrata.operators.graph import (
    connected_components,
    deduplicate_edges,
    find_tree_roots,
)
from popstrata.operators.partners import count_partners, page_rank
from popstrata.quality.fact_audit import find_unmatched_artists
from popstrata.session import checkpoint, materialize_and_count

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def _filter_joint_videos(videos: DataFrame) -> DataFrame:
    return videos.filter(col("artist").contains(CREDIT_SEPARATOR))


def _credit_members(credits: DataFrame) -> DataFrame:
    """Explode each distinct ``artist`` credit into one row per member, with the credit's hash as the ``team`` key."""
    teams = credits.withColumns(
        {
            "team": unhex(sha2("artist", 256)),
            "members": parse_credited_artists(col("artist")),
        }
    )
    teams_with_size = teams.withColumn("size", array_size("members"))
    return teams_with_size.withColumn("member", explode("members")).drop(
        "artist", "members"
    )


def credit_joint_videos(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate joint videos, views and distinct partners per group. Each group gets a video's full view count."""
    members, _ = materialize_and_count(
        _credit_members(find_unmatched_artists(_filter_joint_videos(videos), groups))
    )
    totals = members.groupBy("member").agg(
        *(F.sum(name).alias(name) for name in ("n_videos", "total_vues"))
    )
    member_stats = totals.join(count_partners(members), "member").withColumnRenamed(
        "member", "nom_du_groupe"
    )
    return member_stats.join(star.get_distinct_group_names(groups), "nom_du_groupe")


def rank_collaborators(videos: DataFrame) -> DataFrame:
    """Compute PageRank for co-credited artists, weighting each edge by the number of joint videos."""
    credits = (
        _filter_joint_videos(videos)
        .groupBy(normal_form("artist").alias("artist"))
        .agg(count("*").alias("weight"))
    )
    members, _ = materialize_and_count(_credit_members(credits).filter(col("size") > 1))
    ranked = count_partners(members).join(
        page_rank(members, RANK_ITERATIONS, RANK_DAMPING), "member"
    )
    return ranked.withColumnRenamed("member", "artist")


def find_families(idols: DataFrame) -> DataFrame:
    """Assign each group in ``idols`` to a family: its connected component in the shared-member graph."""
    edges = idols.select(
        normal_form("group_name").alias("node"),
        normal_form("other_group").alias("neighbour"),
    )
    edges = checkpoint(edges.distinct())
    endpoint = explode(array("node", "neighbour")).alias("nom_du_groupe")
    nodes = edges.select(endpoint).dropna().distinct()
    components = checkpoint(connected_components(nodes, edges, "nom_du_groupe"))
    families = components.groupBy("component").agg(
        F.min("nom_du_groupe").alias("family"), count("*").alias("family_size")
    )
    degrees = (
        deduplicate_edges(edges)
        .select(endpoint)
        .groupBy("nom_du_groupe")
        .agg(count("*").alias("n_links"))
    )
    return (
        lookup_join(components, families, "component")
        .join(degrees, "nom_du_groupe", "left")
        .drop("component")
        .fillna(0)
    )


def trace_subunits(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group's root within its genre and the tree's video count, or nulls if its ancestry has a cycle."""
    video_counts = videos.groupBy(normal_form("artist").alias("nom_du_groupe")).agg(
        count("*").alias("own_videos")
    )
    nodes = checkpoint(
        star.current_groups(groups)
        .join(video_counts, "nom_du_groupe", "left")
        .select(
            struct("genre", "nom_du_groupe").alias("node"),
            struct("genre", normal_form("parent_group").alias("nom_du_groupe")).alias(
                "named_parent"
            ),
            coalesce("own_videos", lit(0)).alias("own_videos"),
        )
    )
    parent_lookup = nodes.selectExpr("node AS named_parent", "node AS parent")
    nodes_with_root = nodes.join(
        find_tree_roots(lookup_join(nodes, parent_lookup, "named_parent")), "node"
    )
    tree_totals = (
        nodes_with_root.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.sum("own_videos").alias("tree_videos"))
    )
    return lookup_join(nodes_with_root, tree_totals, "root").select(
        "node.*",
        col("root.nom_du_groupe").alias("root_name"),
        col("depth").cast("int"),
        "own_videos",
        "tree_videos",
    )


def joint_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit groups with the joint videos that an exact join on name leaves unmatched."""
    catalog = TableCatalog(spark, data_dir)
    return credit_joint_videos(catalog.videos, catalog.groups)


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's centrality in the collaboration graph."""
    return rank_collaborators(TableCatalog(spark, data_dir).silver("music_videos"))


def group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families of groups that are connected through shared members."""
    return find_families(TableCatalog(spark, data_dir).bronze("idols"))


def subunit_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sub-unit to its root group and count the videos in each hierarchy."""
    catalog = TableCatalog(spark, data_dir)
    return trace_subunits(catalog.silver("music_videos"), catalog.groups)
