"""Distinguish unavailable videos from videos whose statistics API calls failed.

Enrichment produces null counts for both, but unavailable videos need a new link while failed calls only need a retry.
Only two kinds of response indicate availability: a usable response, and a *miss*, which is a successful response
reporting that the item does not exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when, zeroifnull

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.responses import is_miss
from popstrata.operators.ordered import OrderedGroups, max_before, min_after
from popstrata.sources.responses import CALL_ORDER, is_usable, with_counts


def _call_histories(responses: DataFrame) -> DataFrame:
    """Summarize the call history of each requested key. Hot keys are scanned in slices, without response bodies."""
    parsed_responses = with_counts(
        responses.withColumn("is_miss", is_miss("http_status", "body"))
    )
    calls = parsed_responses.select(
        "video_key", *CALL_ORDER, "views", "is_miss"
    ).distinct()
    sort_key = struct(*CALL_ORDER)
    is_not_found = col("is_miss")
    call_history = OrderedGroups(calls, ["video_key"], CALL_ORDER).scan(
        seen_before=max_before(when(is_usable(), sort_key)),
        missed_before=max_before(when(is_not_found, sort_key)),
        seen_next_at=min_after(when(is_usable(), col("fetched_at"))),
    )
    has_no_later_usable = col("seen_next_at").isNull()
    is_latest_usable = has_no_later_usable & is_usable()
    return call_history.groupBy("video_key").agg(
        F.max(when(is_latest_usable, col("fetched_at"))).alias("last_seen_at"),
        F.max(when(is_latest_usable, col("views"))).alias("last_views"),
        count_if(has_no_later_usable & ~is_usable()).alias("n_failed_since"),
        F.min(when(has_no_later_usable & is_not_found, col("fetched_at"))).alias(
            "missing_since"
        ),
        count_if(is_usable() & (col("missed_before") > col("seen_before"))).alias(
            "n_returns"
        ),
    )


def availability_per_key(videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per link key in ``videos``, with its ``state``, last-seen time and subsequent failures.

    The state is ``never_asked`` if the key has no calls; ``unanswered`` if all calls failed; ``never_found`` if it
    has misses but no usable response; ``vanished`` if a miss follows the latest usable response; and ``available``
    otherwise. ``n_returns`` counts how often a previously seen video reappeared after a miss.
    """
    is_seen = col("last_seen_at").isNotNull()
    is_missing = col("missing_since").isNotNull()
    state = (
        when(col("n_failed_since").isNull(), "never_asked")
        .when(~is_seen & ~is_missing, "unanswered")
        .when(~is_seen, "never_found")
        .when(is_missing, "vanished")
        .otherwise("available")
    )
    keys_with_history = star.listed_keys(videos).join(
        _call_histories(responses), "video_key", "left"
    )
    return keys_with_history.select(
        "video_key",
        state.alias("state"),
        "last_seen_at",
        "last_views",
        zeroifnull("n_failed_since").alias("n_failed_since"),
        "missing_since",
        zeroifnull("n_returns").alias("n_returns"),
    )


def video_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability state of every video key in Silver."""
    catalog = TableCatalog(spark, data_dir)
    return availability_per_key(catalog.silver("music_videos"), catalog.responses)
