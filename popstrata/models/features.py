"""Feature engineering helpers shared by the models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, pmod, when, xxhash64

from popstrata.operators.combine import lookup_join

N_FOLDS = 10


def with_fold(df: DataFrame, *key_cols: str) -> DataFrame:
    """Assign each row a ``fold`` by hashing ``key_cols``. Rows without a ``label`` go in a separate null fold."""
    return df.withColumn(
        "fold", when(col("label").isNotNull(), pmod(xxhash64(*key_cols), lit(N_FOLDS)))
    )


def with_target_encoding(
    df: DataFrame, smoothing: dict[str, float], mean_label: float
) -> DataFrame:
    """Target-encode each categorical column as ``<category>_effect``, the mean deviation from ``mean_label``.

    This reduces a high-cardinality column, such as artist or company, to one feature. Effects are computed
    out of fold to prevent target leakage. ``smoothing`` gives each column a pseudo-count of rows at the
    mean, which shrinks the effects of rare values towards 0.
    """
    encoded = df
    for category, prior_weight in smoothing.items():
        fold_stats = df.groupBy(category, "fold").agg(
            count("label").alias("n"),
            F.sum(coalesce(col("label") - mean_label, lit(0))).alias("excess"),
        )
        n, residual_sum = (
            F.sum(name).over(Window.partitionBy(category)) - col(name)
            for name in ("n", "excess")
        )
        effects = fold_stats.select(
            category,
            "fold",
            (residual_sum / (n + prior_weight)).alias(f"{category}_effect"),
        )
        encoded = lookup_join(encoded, effects, [category, "fold"])
    return encoded


def _feature_or_zero(name: str) -> Column:
    """Cast a feature to double and fill nulls with 0, which must be the feature's neutral value."""
    return coalesce(col(name).cast("double"), lit(0.0))


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators expect."""
    return df.withColumn(
        "features", array_to_vector(array(*map(_feature_or_zero, feature_cols)))
    )


def linear_score(
    feature_cols: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, to avoid shipping the model to the executors."""
    terms = (
        _feature_or_zero(name) * float(weight)
        for name, weight in zip(feature_cols, weights, strict=True)
    )
    return sum(terms, lit(intercept))
