"""Regression models that explain and predict video views. Views are modelled on a log scale."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, log, when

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
from popstrata.operators.ranking import last_per_group
from popstrata.reports.longevity import groups_with_debut_year
from popstrata.schemas import GIRL_GROUP
from popstrata.session import checkpoint
from popstrata.sources.extracts import literal_table

CENTRE_YEAR = 2015
# Hold out every fifth video for evaluation.
HOLD_OUT_EVERY = 5

_SMOOTHING = {
    "artist": 1.0,
    "company": 5.0,
    "release_kind": 20.0,
    "release_year": 20.0,
    "career_year": 20.0,
}
_RIDGE_PENALTY = 1e-3
# Features are treated as collinear if their correlation matrix has an eigenvalue at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Return the OLS ``coefficient`` of the intercept and each feature, one per row; all null if the fit isn't unique.

    Means and covariances are aggregated in one pass and are sufficient to solve the normal equations locally.
    """
    columns = [*feature_cols, target_col]
    moments = df.agg(
        count("*").alias("n"),
        array(*(avg(name) for name in columns)).alias("means"),
        array(
            *(
                array(*(covar_pop(feature, name) for name in columns))
                for feature in feature_cols
            )
        ).alias("covariances"),
        array(*(F.min(feature) < F.max(feature) for feature in feature_cols)).alias(
            "varies"
        ),
    ).first()

    coefficients = [None] * len(columns)
    if all(moments.varies):
        covariances = np.array(moments.covariances)
        means = np.array(moments.means)
        stddevs = np.sqrt(np.diag(covariances))
        correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlations).min() > _COLLINEARITY_TOLERANCE:
            slopes = (
                np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
            )
            coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    result_rows = [
        (*entry, moments.n)
        for entry in zip(["intercept", *feature_cols], coefficients, strict=True)
    ]
    return literal_table(
        df.sparkSession,
        result_rows,
        "term string, coefficient double, n_observations bigint",
    )


def fit_views_regression(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Regress log views on genre, group size, log company size, release year and whether the release is a single."""
    group_attrs = star.current_groups(groups).select(
        "nom_du_groupe", "genre", "members", normal_form("company").alias("company")
    )
    company_sizes = (
        group_attrs.dropna(subset="company")
        .groupBy("company")
        .agg(log(count("*")).alias("company_size"))
    )
    group_features = lookup_join(
        group_attrs.dropna(subset="members"), company_sizes, "company"
    ).fillna({"company_size": 0.0})
    feature_exprs = {
        "girl_group": col("genre") == GIRL_GROUP,
        "members": col("members"),
        "company_size": col("company_size"),
        "release_year": col("release_year") - CENTRE_YEAR,
        "single": col("release_kind").eqNullSafe("Single"),
    }
    observations = lookup_join(
        star.select_fact_videos(star.filter_dated_videos(videos)),
        group_features,
        "nom_du_groupe",
        "inner",
    ).select(
        *(expr.cast("double").alias(name) for name, expr in feature_exprs.items()),
        log("vues").alias("log_vues"),
    )
    return fit_least_squares(observations, list(feature_exprs), "log_vues")


def predict_views(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Predict log views for held-out videos and videos without view counts.

    Fits a ridge regression on target-encoded artist, company, release kind, release year and career
    year. The encodings exclude the view counts of the videos being predicted.
    """
    artists = groups_with_debut_year(groups).select(
        col("nom_du_groupe").alias("artist"),
        "genre",
        normal_form("company").alias("company"),
        "debut_year",
    )
    log_views = when(col("vues") > 0, log("vues"))
    enriched = lookup_join(
        star.with_release_year(videos),
        last_per_group(artists, ["artist"], ["genre"]),
        "artist",
    )
    examples = enriched.withColumn(
        "career_year", col("release_year") - col("debut_year")
    ).select(
        "id_video",
        *_SMOOTHING,
        log_views.alias("log_vues"),
        when(col("id_video") % HOLD_OUT_EVERY != 0, log_views).alias("label"),
    )
    examples = checkpoint(with_fold(examples, "id_video"))
    is_training = col("label").isNotNull()

    mean_label = examples.agg(avg("label")).first()[0]
    if mean_label is None:
        return examples.select(
            "id_video", "log_vues", lit(0.0).alias("predicted_log_vues")
        )
    encoded = checkpoint(
        with_target_encoding(examples, _SMOOTHING, mean_label).drop(*_SMOOTHING)
    )
    feature_cols = [f"{category}_effect" for category in _SMOOTHING]
    training = with_feature_vector(encoded.filter(is_training), feature_cols)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
    prediction = linear_score(feature_cols, model.coefficients, model.intercept)
    return encoded.filter(~is_training).select(
        "id_video", "log_vues", prediction.alias("predicted_log_vues")
    )


def popularity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how genre, group size, company size, year and release kind are associated with video views."""
    catalog = TableCatalog(spark, data_dir)
    return fit_views_regression(catalog.videos, catalog.groups)


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views from catalog attributes, including for videos with missing statistics."""
    catalog = TableCatalog(spark, data_dir)
    return predict_views(catalog.numbered_videos, catalog.groups)
