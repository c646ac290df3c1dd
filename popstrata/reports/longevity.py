"""Group survival analysis and audience trends by career year.

Window functions here run over counts per year or age, so four-digit years bound the partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    product,
    sequence,
    stack,
    try_divide,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import parse_iso_date, parse_iso_year, years_between
from popstrata.functions.names import normal_form
from popstrata.operators.combine import lookup_join
from popstrata.operators.quantiles import exact_quantiles
from popstrata.session import checkpoint

# The last year covered by the catalog.
AS_OF_YEAR = 2024
ADULT_AGE = 18


def is_active(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return a predicate for groups whose end year is null or no earlier than ``as_of_year``."""
    return col("end_year").isNull() | (col("end_year") >= as_of_year)


def groups_with_debut_year(groups: DataFrame) -> DataFrame:
    """Return each group's current record with ``debut_year``, which is null unless the debut is a valid date."""
    return star.current_groups(groups).withColumn("debut_year", parse_iso_year("debut"))


def _groups_with_valid_years(groups: DataFrame, as_of_year: int) -> DataFrame:
    debut = col("debut_year")
    return groups_with_debut_year(groups).filter(
        (debut <= as_of_year) & (coalesce("end_year", debut) >= debut)
    )


def survival_by_cohort(groups: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Compute the share of groups still active in each debut-year cohort."""
    n_groups = count("*")
    n_active = count_if(is_active(as_of_year))
    cohorts = groups_with_debut_year(groups).groupBy("debut_year")
    return cohorts.agg(
        n_groups.alias("n_groups"),
        n_active.alias("n_active"),
        (n_active / n_groups).alias("survival_rate"),
    )


def kaplan_meier(groups: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per genre. Active groups are right-censored at ``as_of_year``."""
    age = (least("end_year", lit(as_of_year)) - col("debut_year")).cast("int")
    counts_by_age = (
        _groups_with_valid_years(groups, as_of_year)
        .groupBy("genre", age.alias("age_years"))
        .agg(
            count_if(~is_active(as_of_year)).alias("n_ended"),
            count_if(is_active(as_of_year)).alias("n_censored"),
        )
    )
    genre_window = Window.partitionBy("genre")
    at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        genre_window.orderBy(desc("age_years"))
    )
    survival = product(1 - col("n_ended") / col("n_at_risk")).over(
        genre_window.orderBy("age_years")
    )
    return counts_by_age.withColumn("n_at_risk", at_risk).select(
        "genre",
        "age_years",
        "n_at_risk",
        "n_ended",
        "n_censored",
        survival.alias("survival"),
    )


def activity_by_year(groups: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Count debuts and disbandments per genre and year, deriving active groups from their running totals."""
    events = _groups_with_valid_years(groups, as_of_year).select(
        "genre",
        stack(
            lit(2), "debut_year", lit(True), col("end_year").try_cast("int"), lit(False)
        ).alias("calendar_year", "is_debut"),
    )
    counts = checkpoint(
        events.filter(col("calendar_year") <= as_of_year)
        .groupBy("genre", "calendar_year")
        .agg(
            count_if("is_debut").alias("n_debuts"),
            count_if(~col("is_debut")).alias("n_ending"),
        )
    )
    years = counts.groupBy("genre").agg(
        explode(sequence(F.min("calendar_year"), lit(as_of_year))).alias(
            "calendar_year"
        )
    )
    cumulative_window = Window.partitionBy("genre").orderBy("calendar_year")
    n_surviving = F.sum(col("n_debuts") - col("n_ending")).over(cumulative_window)
    n_active = n_surviving + col("n_ending")
    return (
        years.join(counts, ["genre", "calendar_year"], "left")
        .fillna(0)
        .select(
            "genre",
            "calendar_year",
            "n_debuts",
            n_active.alias("n_active"),
            "n_ending",
            try_divide(n_surviving, n_active).alias("carry_on_rate"),
        )
    )


def audience_by_career_year(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute median views and pooled engagement by genre and years from group debut to video release."""
    dated_videos = star.select_fact_videos(star.filter_dated_videos(videos))
    debuts = groups_with_debut_year(groups).select(
        "genre", "nom_du_groupe", "debut_year"
    )
    career_year = col("release_year") - col("debut_year")
    group_videos = checkpoint(
        lookup_join(dated_videos, debuts, "nom_du_groupe", "inner")
        .filter(career_year >= 0)
        .select(
            "genre", career_year.alias("career_year"), "nom_du_groupe", "vues", "likes"
        )
    )
    key_cols = ["genre", "career_year"]
    totals = group_videos.groupBy(key_cols).agg(
        count_distinct("nom_du_groupe").alias("n_groups"),
        count("*").alias("n_videos"),
        (F.sum("likes") / F.sum("vues")).alias("pooled_ratio"),
    )
    medians = exact_quantiles(group_videos, key_cols, "vues", {"median_vues": 0.5})
    return totals.join(medians, key_cols).select(
        *key_cols, "n_groups", "n_videos", "median_vues", "pooled_ratio"
    )


def ages_at_debut(idols: DataFrame, groups: DataFrame) -> DataFrame:
    """Summarize members' ages at their primary group's debut, by genre and debut year.

    Members without a valid birth date or born after the debut are excluded. If two groups share a name,
    a member is counted only in their own group.
    """
    members = idols.select(
        normal_form("group_name").alias("nom_du_groupe"),
        "gender",
        parse_iso_date("birth_date").alias("born"),
    )
    debuts = groups_with_debut_year(groups).select(
        "nom_du_groupe", "genre", "debut_year", parse_iso_date("debut").alias("debut")
    )
    age = col("age")
    return (
        star.join_performers_to_groups(members, debuts)
        .withColumn("age", years_between("born", "debut"))
        .filter(age >= 0)
        .groupBy("genre", "debut_year")
        .agg(
            count("*").alias("n_idols"),
            F.min(age).alias("youngest_age"),
            avg(age).alias("mean_age"),
            (count_if(age < ADULT_AGE) / count("*")).alias("minor_share"),
        )
    )


def survival_by_debut_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of groups still active for each debut year."""
    return survival_by_cohort(TableCatalog(spark, data_dir).groups)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for boy and girl groups, treating active groups as right-censored."""
    return kaplan_meier(TableCatalog(spark, data_dir).groups)


def active_groups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debuting, active and disbanding groups in each calendar year."""
    return activity_by_year(TableCatalog(spark, data_dir).groups)


def career_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views and engagement by years since a group's debut."""
    catalog = TableCatalog(spark, data_dir)
    return audience_by_career_year(catalog.videos, catalog.groups)


def debut_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performers' ages at their group's debut, by genre and debut year."""
    catalog = TableCatalog(spark, data_dir)
    return ages_at_debut(catalog.silver("idols"), catalog.groups)
