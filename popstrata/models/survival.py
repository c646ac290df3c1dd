"""Predict a group's survival from the data available by the end of its debut year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.names import normal_form
from popstrata.models.features import (
    linear_score,
    with_target_encoding,
    with_feature_vector,
    with_fold,
)
from popstrata.operators.combine import lookup_join
from popstrata.reports.longevity import AS_OF_YEAR, groups_with_debut_year
from popstrata.schemas import GIRL_GROUP
from popstrata.session import checkpoint

SURVIVAL_YEARS = 5
# Hold out every fourth group for evaluation.
HOLD_OUT_EVERY = 4

_FEATURES = (
    "girl_group",
    "company_effect",
    "company_size",
    "early_output",
    "early_reach",
)
_COMPANY_SMOOTHING = 5.0
_RIDGE_PENALTY = 0.01


def _build_examples(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Build early-video features for groups old enough to have a known outcome. Only training rows get a label."""
    is_training = col("id_group") % HOLD_OUT_EVERY != 0
    survived = coalesce(
        col("end_year") >= col("debut_year") + SURVIVAL_YEARS, lit(True)
    )
    # Same-named groups in the two genres share videos, so cap both at the held-out debut year to avoid leakage.
    held_out_debut = F.min(when(~is_training, col("debut_year"))).over(
        Window.partitionBy("nom_du_groupe")
    )
    eligible_groups = groups_with_debut_year(groups).filter(
        col("debut_year") <= AS_OF_YEAR - SURVIVAL_YEARS
    )
    eligible_groups = eligible_groups.select(
        "genre",
        "id_group",
        "nom_du_groupe",
        normal_form("company").alias("company"),
        least("debut_year", held_out_debut).alias("horizon"),
        survived.alias("lasted"),
        when(is_training, survived.cast("double")).alias("label"),
    )
    yearly_stats = (
        star.filter_dated_videos(videos)
        .groupBy(col("artist"), "release_year")
        .agg(
            count("*").alias("n"),
            count("vues").alias("n_counted"),
            F.sum(log1p("vues")).alias("log_vues"),
        )
    )
    join_condition = (col("artist") == col("nom_du_groupe")) & (
        col("release_year") <= col("horizon")
    )
    return (
        eligible_groups.join(yearly_stats, join_condition, "left")
        .groupBy(eligible_groups.columns)
        .agg(
            log1p(F.sum("n")).alias("early_output"),
            try_divide(F.sum("log_vues"), F.sum("n_counted")).alias("early_reach"),
        )
    )


def predict_survival(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Predict the five-year survival probability of each held-out group.

    Fits a logistic regression on genre, company size, the survival rate of the company's other groups,
    and the count and views of videos released up to and including the debut year.
    """
    examples = checkpoint(
        with_fold(_build_examples(videos, groups), "genre", "id_group")
    )
    is_training = col("label").isNotNull()
    output_cols = ("genre", "id_group", "nom_du_groupe", "lasted")

    base_rate, mean_reach = (
        examples.filter(is_training).agg(avg("label"), avg("early_reach")).first()
    )
    if base_rate in (None, 0.0, 1.0):
        fallback_probability = lit(0.5 if base_rate is None else base_rate)
        return examples.filter(~is_training).select(
            *output_cols, fallback_probability.alias("probability")
        )

    company_sizes = (
        examples.dropna(subset="company")
        .groupBy("company")
        .agg(log(count("*")).alias("company_size"))
    )
    group_features = lookup_join(
        with_target_encoding(examples, {"company": _COMPANY_SMOOTHING}, base_rate),
        company_sizes,
        "company",
    ).withColumns(
        {
            "girl_group": col("genre") == GIRL_GROUP,
            "early_reach": col("early_reach") - lit(mean_reach),
        }
    )
    encoded = with_feature_vector(checkpoint(group_features), _FEATURES)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
        encoded.filter(is_training)
    )
    log_odds = linear_score(_FEATURES, model.coefficients, model.intercept)
    return encoded.filter(~is_training).select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def longevity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a group's five-year survival from its company and early videos."""
    catalog = TableCatalog(spark, data_dir)
    return predict_survival(catalog.videos, catalog.numbered_groups)
