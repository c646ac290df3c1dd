"""Silver to Gold: build and write the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit, nullif

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import parse_iso_year
from popstrata.functions.names import normal_form
from popstrata.operators.combine import lookup_join, suffix_shared_columns
from popstrata.plans.enrich import ENRICHED, read_enriched
from popstrata.plans.silver import read_silver, store_silver_tables
from popstrata.schemas import GENRES
from popstrata.session import run_concurrently
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.responses import latest_stats


def build_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the four Gold tables from the stored Silver layer, and return them keyed by name."""
    idols = read_silver(spark, lake, "idols")
    videos = read_enriched(spark, lake)
    groups = star.union_group_datasets(partial(read_silver, spark, lake))
    dim_idols, dim_groups, dim_videos = run_concurrently(
        spark,
        lambda: lake.write_table(star.build_idol_dimension(idols), "gold", star.IDOLS),
        lambda: lake.write_table(
            star.with_group_id(star.prepare_group_dimension(groups)),
            "gold",
            star.GROUPS,
        ),
        lambda: lake.write_table(
            star.prepare_video_dimension(star.with_video_id(videos)),
            "gold",
            star.VIDEOS,
        ),
    )
    facts = lake.write_table(
        star.build_fact_table(dim_videos, dim_groups), "gold", star.FACTS
    )
    return {
        star.IDOLS: dim_idols,
        star.GROUPS: dim_groups,
        star.VIDEOS: dim_videos,
        star.FACTS: facts,
    }


def read_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Read the four Gold tables, keyed by name."""
    return {name: lake.read_table(spark, "gold", name) for name in star.GOLD_TABLES}


def gold_from_extracts(
    spark: SparkSession, data_dir: str, lake: Lake
) -> dict[str, DataFrame]:
    """Write only the typed Silver tables that `build_gold` depends on, then run it."""

    def write_enriched() -> None:
        catalog = TableCatalog(spark, data_dir)
        enriched = star.join_video_stats(
            catalog.silver("music_videos"), latest_stats(catalog.responses)
        )
        lake.write_table(enriched, "silver", typed_name(ENRICHED))

    run_concurrently(
        spark,
        write_enriched,
        lambda: store_silver_tables(spark, data_dir, lake, ["idols", *GENRES]),
    )
    return build_gold(spark, lake)


def denormalize_facts(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the fact table's video-group pairs with keys and attributes from both dimensions."""
    videos, groups = suffix_shared_columns(videos, groups)
    joined = lookup_join(
        star.select_fact_videos(videos), groups, "nom_du_groupe", "inner"
    )
    return joined.select(
        "id_video",
        "genre",
        "id_group",
        joined["nom_du_groupe"].alias("artist"),
        "nom_du_groupe",
        "native_name_x",
        "native_name_y",
        "company",
        parse_iso_year("release_date").alias("release_year"),
        "release_kind",
        "vues",
        "likes",
        "comments",
        "ratio_engagement",
    )


def group_memberships(idols: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each performer dimension row to its current groups, with one row per ``main`` or ``second`` membership."""
    main_group = normal_form("group_name")
    second_group = normal_form("other_group")
    group_names = create_map(
        lit("main"), main_group, lit("second"), nullif(second_group, main_group)
    )
    memberships = idols.select(
        "id_idol", "gender", explode(group_names).alias("membership", "nom_du_groupe")
    )
    current_groups = star.current_groups(groups).select(
        "nom_du_groupe", "genre", "id_group"
    )
    return star.join_performers_to_groups(memberships, current_groups).select(
        "id_idol", "membership", "genre", "id_group", "nom_du_groupe"
    )


def _publish_dimension(
    dimension: DataFrame, lake: Lake | None, name: str, *key_columns: str
) -> DataFrame:
    """Write a dimension to Gold and return it with the key columns first and the lineage column dropped."""
    published = (lake or Lake.fresh(dimension.sparkSession)).write_table(
        dimension, "gold", name
    )
    return published.select(
        *key_columns, *published.drop("line_no", *key_columns).columns
    )


def gold_fact_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the full star schema and return the fact table of engagement metrics for each group's videos."""
    return gold_from_extracts(spark, data_dir, lake or Lake.fresh(spark))[star.FACTS]


def gold_dim_idols(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild only the performer dimension."""
    idols = star.build_idol_dimension(TableCatalog(spark, data_dir).silver("idols"))
    return _publish_dimension(idols, lake, star.IDOLS, "id_idol")


def gold_dim_groups(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild only the group dimension."""
    groups = TableCatalog(spark, data_dir).derive_groups(numbered=True)
    return _publish_dimension(groups, lake, star.GROUPS, "genre", "id_group")


def gold_dim_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild only the video dimension."""
    videos = TableCatalog(spark, data_dir).derive_videos(numbered=True)
    return _publish_dimension(videos, lake, star.VIDEOS, "id_video")


def wide_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish denormalized facts with the group key, since joining back on name would fan out the rows again."""
    catalog = TableCatalog(spark, data_dir)
    facts = denormalize_facts(catalog.numbered_videos, catalog.numbered_groups)
    return (lake or Lake.fresh(spark)).write_table(facts, "gold", "wide_fact")


def idol_group_bridge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the performer-to-group bridge table, so that performer filters propagate to the fact table."""
    catalog = TableCatalog(spark, data_dir)
    bridge = group_memberships(
        star.build_idol_dimension(catalog.silver("idols")), catalog.numbered_groups
    )
    return (lake or Lake.fresh(spark)).write_table(bridge, "gold", "idol_group_bridge")
