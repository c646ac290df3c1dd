"""Views over the responses ingested from the statistics service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from popstrata.functions.dates import utc_day
from popstrata.functions.evaluation import evaluate_once
from popstrata.functions.responses import COUNTS, HTTP_OK, response_counts
from popstrata.operators.ranking import last_per_group
from popstrata.sources.extracts import read_or_empty
from popstrata.sources.lake import Lake

# Retries can share a timestamp, so the response ID is the tiebreaker.
CALL_ORDER = ("fetched_at", "response_id")

# The Bronze table that stores responses to this library's own API calls. Its name and columns match the source
# table, so Bronze can serve as the landing directory for the streaming jobs.
RESPONSES_TABLE = "stats_responses"
_RESPONSE_SCHEMA = (
    "response_id bigint, video_key string, fetched_at timestamp, landed_at timestamp, http_status int, "
    "body string, error string, call_id string, allowance_day date"
)


def read_landed_responses(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all raw responses and errors ingested so far."""
    return read_or_empty(spark, lake.path("bronze", RESPONSES_TABLE), _RESPONSE_SCHEMA)


def is_usable() -> Column:
    """Return a predicate matching `with_counts` rows that came from a usable response."""
    return col("views").isNotNull()


def with_counts(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``views``, ``likes`` and ``comments``, all null if the response is unusable."""
    parsed_df = responses.select(
        "*", evaluate_once(response_counts("http_status", "body")).alias("counts")
    )
    count_cols = {name: col("counts")[index] for index, name in enumerate(COUNTS)}
    return parsed_df.withColumns(count_cols).drop("body", "counts")


def usable_readings(responses: DataFrame) -> DataFrame:
    """Return the usable responses with their counts. Redelivered responses are not deduplicated."""
    successful_df = responses.filter(col("http_status") == HTTP_OK)
    return (
        with_counts(successful_df).filter(is_usable()).drop("http_status", "landed_at")
    )


def daily_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading per key and UTC ``fetch_day``, which limits even hot keys to one row per day."""
    dated_df = readings_df.withColumn("fetch_day", utc_day("fetched_at"))
    return last_per_group(dated_df, ["video_key", "fetch_day"], CALL_ORDER)


def latest_stats(responses: DataFrame) -> DataFrame:
    """Return the latest response for each key, usable or not, with its counts.

    Parsing is the expensive step, so the latest response is selected first and only its body is parsed.
    """
    raw_df = responses.select("video_key", *CALL_ORDER, "http_status", "body")
    return with_counts(last_per_group(raw_df, ["video_key"], CALL_ORDER)).drop(
        "http_status"
    )
