"""Performer counts and attributed views by country of origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import normal_form
from popstrata.operators.combine import lookup_join
from popstrata.operators.ranking import with_share


def _member_counts(idols: DataFrame) -> DataFrame:
    """Count performers by normalized country and normalized primary group name."""
    return idols.groupBy(
        normal_form("country").alias("country"),
        normal_form("group_name").alias("nom_du_groupe"),
    ).agg(
        count("*").alias("n_idols"),
        count_if(col("gender") == "F").alias("n_female"),
        count_if(col("gender") == "M").alias("n_male"),
    )


def performers_per_country(idols: DataFrame) -> DataFrame:
    """Return each country's performer, gender and group counts and performer share. A null country means unknown."""
    sums = (F.sum(name).alias(name) for name in ("n_idols", "n_female", "n_male"))
    countries = (
        _member_counts(idols)
        .groupBy("country")
        .agg(*sums, count("nom_du_groupe").alias("n_groups"))
    )
    return with_share(countries, "n_idols", "idol_share")


def views_per_country(
    videos: DataFrame, groups: DataFrame, idols: DataFrame
) -> DataFrame:
    """Split each group's views equally among its members and sum them by member country."""
    member_counts = _member_counts(idols)
    group_sizes = member_counts.groupBy("nom_du_groupe").agg(
        F.sum("n_idols").alias("n_members")
    )
    group_totals = star.group_totals(videos, groups).join(group_sizes, "nom_du_groupe")
    attributed_views = col("total_vues") / col("n_members") * col("n_idols")
    return (
        lookup_join(member_counts, group_totals, "nom_du_groupe", "inner")
        .groupBy("country")
        .agg(
            F.sum("n_idols").alias("n_idols"),
            count("*").alias("n_groups"),
            F.sum(attributed_views).alias("attributed_vues"),
        )
    )


def idols_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count performers per country for the map."""
    return performers_per_country(TableCatalog(spark, data_dir).silver("idols"))


def country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each group's views to the home countries of its members."""
    catalog = TableCatalog(spark, data_dir)
    return views_per_country(catalog.videos, catalog.groups, catalog.silver("idols"))
