"""Monitor the inputs for statistics service outages and weekly drift in column null rates.

Both checks aggregate by hour or week before applying window functions, so window sizes are bounded by the time range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import utc_hour, utc_week
from popstrata.functions.names import quoted
from popstrata.functions.responses import HTTP_OK
from popstrata.operators.combine import union_all
from popstrata.quality.profile import Datasets
from popstrata.schemas import data_columns
from popstrata.session import checkpoint
from popstrata.sources.extracts import read_datasets

# Drift threshold in standard errors, set high because hundreds of columns and weeks are tested at once.
DRIFT_Z_SCORE = 4.0


def _outage_hours(calls: DataFrame) -> DataFrame:
    """Return the hours in which most calls failed, each with the first hour of its outage as ``started_at``."""
    hourly_status = calls.groupBy("hour").agg(
        (F.sum("n_failed") * 2 > F.sum("n_calls")).alias("is_down")
    )
    hour_window = Window.orderBy("hour")
    is_outage_start = col("is_down") & ~lag("is_down", default=False).over(hour_window)
    return (
        hourly_status.withColumn("begins", is_outage_start)
        .withColumn(
            "started_at", F.max(when(col("begins"), col("hour"))).over(hour_window)
        )
        .filter("is_down")
        .select("hour", "started_at")
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Return one row per outage, defined as consecutive UTC hours in which most calls failed.

    An hour without calls does not end an outage. A call fails unless its status is 200. ``n_keys`` counts the keys
    with failed calls during the outage, and ``n_keys_waiting`` counts those with no later successful call.
    """
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    hourly_calls = checkpoint(
        responses.select("response_id", "video_key", "fetched_at", "http_status")
        .distinct()
        .groupBy("video_key", utc_hour("fetched_at").alias("hour"))
        .agg(
            count("*").alias("n_calls"),
            count_if(~is_success).alias("n_failed"),
            F.max(when(~is_success, col("fetched_at"))).alias("last_failure"),
            F.max(when(is_success, col("fetched_at"))).alias("last_answer"),
        )
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_calls", "n_failed")]
    # The outage hours are small enough to broadcast: fewer than 9,000 rows per year.
    key_stats = (
        hourly_calls.join(broadcast(_outage_hours(hourly_calls)), "hour", "left")
        .groupBy("video_key", "started_at")
        .agg(
            *count_aggs,
            F.max("last_failure").alias("last_failure"),
            F.max("last_answer").alias("last_answer"),
        )
        .withColumn(
            "last_answer", F.max("last_answer").over(Window.partitionBy("video_key"))
        )
    )
    n_keys = count("last_failure")
    n_recovered = count_if(col("last_answer") > col("last_failure"))
    return (
        key_stats.filter(col("started_at").isNotNull())
        .groupBy("started_at")
        .agg(
            F.max("last_failure").alias("last_failure_at"),
            *count_aggs,
            n_keys.alias("n_keys"),
            (n_keys - n_recovered).alias("n_keys_waiting"),
        )
    )


def _weekly_missing_counts(dataset: str, records: DataFrame) -> DataFrame:
    columns = data_columns(records.schema)
    null_counts = expr(
        "array({})".format(
            ", ".join(f"count_if({quoted(name)} IS NULL)" for name in columns)
        )
    )
    weekly_counts = records.groupBy(
        lit(dataset).alias("dataset"), utc_week("loaded_at").alias("week_start")
    ).agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(columns), null_counts).alias("gaps"),
    )
    return weekly_counts.select("*", explode("gaps").alias("column_name", "n_missing"))


def detect_missing_value_drift(
    datasets: Datasets, z_threshold: float = DRIFT_Z_SCORE
) -> DataFrame:
    """Compare each column's null rate per ingestion week with its null rate over all prior weeks.

    ``z_score`` comes from a two-proportion z-test. It is null in a dataset's first week, and for a column whose
    values so far are all null or all non-null.
    """
    weekly_counts = union_all(
        _weekly_missing_counts(*entry) for entry in datasets.items()
    )
    cumulative_window = Window.partitionBy("dataset", "column_name").orderBy(
        "week_start"
    )
    n_rows = col("n_rows")
    n_missing = col("n_missing")
    cum_rows = F.sum(n_rows).over(cumulative_window)
    cum_missing = F.sum(n_missing).over(cumulative_window)
    null_rate = n_missing / n_rows
    pooled_rate = cum_missing / cum_rows
    prior_null_rate = try_divide(cum_missing - n_missing, cum_rows - n_rows)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(cum_rows / n_rows, cum_rows - n_rows)
    )
    drift_scores = weekly_counts.select(
        "dataset",
        "column_name",
        "week_start",
        n_rows,
        null_rate.alias("missing_share"),
        prior_null_rate.alias("earlier_share"),
        try_divide(null_rate - prior_null_rate, sqrt(variance)).alias("z_score"),
    )
    return drift_scores.withColumn(
        "drifted", coalesce(F.abs("z_score") > z_threshold, lit(False))
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statistics service outages, each with the number of affected videos still awaiting a successful call."""
    return find_outages(TableCatalog(spark, data_dir).responses)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a Bronze column's null rate was significantly higher or lower than in prior weeks."""
    return detect_missing_value_drift(read_datasets(spark, data_dir))
