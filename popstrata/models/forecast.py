"""Forecast view counts from historical readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    coalesce,
    col,
    count_if,
    get,
    lit,
    struct,
    when,
)

from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import MICROS_PER_DAY, micros_between
from popstrata.sources.responses import daily_readings

FORECAST_FROM = date(2024, 12, 1)
MIN_HISTORY_DAYS = 3
# Number of lagged readings used to compute slopes to the last known reading.
N_SLOPES = 3


def backtest_forecast(
    readings: DataFrame, cutoff_date: date = FORECAST_FROM
) -> DataFrame:
    """Predict each key's latest reading from those before ``cutoff_date`` (UTC), alongside the actual value.

    The last known count is extrapolated using the median of its slopes to the preceding few daily readings.
    Using recent slopes accounts for the slowdown after a launch, and excluding negative slopes prevents a
    purge of views from being extrapolated.
    """
    daily_views = daily_readings(readings.drop("likes", "comments"))
    day_window = Window.partitionBy("video_key").orderBy("fetch_day")

    def compute_slope(lag: int) -> Column:
        elapsed_days = (
            micros_between(F.lag("fetched_at", lag).over(day_window), "fetched_at")
            / MICROS_PER_DAY
        )
        return (col("views") - F.lag("views", lag).over(day_window)) / elapsed_days

    daily_slopes = daily_views.withColumn(
        "slopes", array(*(compute_slope(lag) for lag in range(1, N_SLOPES + 1)))
    )
    is_history = col("fetch_day") < cutoff_date
    video_stats = daily_slopes.groupBy("video_key").agg(
        count_if(is_history).alias("n_days"),
        F.max(when(is_history, struct("fetched_at", "views", "slopes"))).alias("known"),
        F.max(when(~is_history, struct("fetched_at", "views"))).alias("target"),
    )
    valid_slopes = array_sort(F.filter("known.slopes", lambda slope: slope >= 0))
    median_slope = coalesce(
        get(valid_slopes, ((array_size(valid_slopes) - 1) / 2).cast("int")), lit(0.0)
    )
    horizon_days = (
        micros_between("known.fetched_at", "target.fetched_at") / MICROS_PER_DAY
    )
    return video_stats.filter(
        (col("n_days") >= MIN_HISTORY_DAYS) & col("target").isNotNull()
    ).select(
        "video_key",
        col("target.fetched_at").alias("target_at"),
        col("known.views").alias("last_known_views"),
        col("target.views").alias("actual_views"),
        (col("known.views") + median_slope * horizon_days).alias("predicted_views"),
    )


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tracked video's view count from its historical readings."""
    return backtest_forecast(TableCatalog(spark, data_dir).readings)
