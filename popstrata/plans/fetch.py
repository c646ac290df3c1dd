"""Fetch video statistics: select the videos to request, call the service and land the responses.

Landed responses have the ``stats_responses`` columns, so any job that reads responses can consume them.
They are also the only progress state, so all of these jobs are safe to restart.
"""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    get_json_object,
    json_array_length,
    lit,
    pmod,
    when,
    xxhash64,
)

from popstrata import star
from popstrata.functions.dates import MICROS_PER_DAY, micros_between
from popstrata.functions.responses import COUNTS, HTTP_OK
from popstrata.operators.ranking import last_per_group, with_row_number
from popstrata.session import scratch_folder, materialize_and_count
from popstrata.sources.extracts import read_dataset, read_source
from popstrata.sources.lake import Lake
from popstrata.sources.responses import (
    RESPONSES_TABLE,
    CALL_ORDER,
    is_usable,
    read_landed_responses,
    latest_stats,
    with_counts,
)
from popstrata.sources.stats_service import HTTP_REFUSED, StatsClient, call_service

KEYS_PER_CALL = 50
STALE_AFTER_DAYS = 30
# Reasons to fetch a key, highest priority first.
REASONS = ("never", "failed", "stale")

# Audit table for keys that have exhausted their retries.
ABANDONED = "abandoned_keys"

_N_HASH_VALUES = 1 << 32


@dataclass(frozen=True)
class ServiceLimits:
    """Per-account quota and rate limits for the statistics service, plus the maximum attempts per key."""

    calls_per_day: int = 10_000
    calls_per_second: float = 10.0
    keys_per_call: int = KEYS_PER_CALL
    connections: int = 4
    attempts_per_key: int = 3


def _fetch_and_append(calls: DataFrame, lake: Lake, quota_date: date) -> int:
    """Execute the calls, append the responses to Bronze and return the number of keys requested."""
    observation = Observation()
    responses = calls.observe(observation, count("*").alias("n_keys")).withColumns(
        {
            "response_id": xxhash64("call_id", "video_key"),
            "landed_at": col("fetched_at"),
            "allowance_day": lit(quota_date),
        }
    )
    responses.write.partitionBy("allowance_day").parquet(
        lake.path("bronze", RESPONSES_TABLE), mode="append"
    )
    return observation.get["n_keys"]


def _n_items() -> Column:
    """Return the number of videos in a response, or null if the call failed or the body can't be parsed."""
    return when(
        col("http_status") == HTTP_OK,
        json_array_length(get_json_object("body", "$.items")),
    )


def _batch_no(row_number_column: str, batch_size: int) -> Column:
    return ceil(col(row_number_column) / batch_size)


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return the ``outcome`` (``ok``, ``not_found`` or ``error``) and counts of each key's latest call."""
    raw = responses.select("video_key", *CALL_ORDER, "http_status", "body")
    latest = with_counts(
        last_per_group(raw, ["video_key"], CALL_ORDER).withColumn("n_items", _n_items())
    )
    outcome = (
        when(is_usable(), "ok")
        .when(col("n_items") == 0, "not_found")
        .otherwise("error")
    )
    return latest.select("video_key", outcome.alias("outcome"), *COUNTS)


def fetch_stats(
    videos: DataFrame,
    lake: Lake,
    client: StatsClient,
    connections: int | None = None,
    keys_per_wave: int = 1_000_000,
) -> DataFrame:
    """Make one request for each video key with no landed response, and return the `fetch_outcomes`.

    Each key gets its own call to isolate failures. Responses are landed in batches (waves),
    which limits the number of calls an interrupted job has to repeat.
    """
    spark = videos.sparkSession
    unfetched_keys = star.listed_keys(videos).join(
        read_landed_responses(spark, lake), "video_key", "left_anti"
    )
    key_hash = pmod(xxhash64("video_key"), lit(_N_HASH_VALUES))
    requests = unfetched_keys.select(
        array("video_key").alias("video_keys"), key_hash.alias("draw")
    )
    connections = connections or spark.sparkContext.defaultParallelism
    with scratch_folder(spark, "requests") as scratch_path:
        # Each wave is a hash range, so sorting lets predicate pushdown skip the pages of other waves.
        requests, n_keys = materialize_and_count(
            requests.sortWithinPartitions("draw"), path=scratch_path
        )
        n_waves = math.ceil(n_keys / keys_per_wave)
        for wave in range(n_waves):
            in_wave = col("draw").between(
                wave * _N_HASH_VALUES // n_waves,
                (wave + 1) * _N_HASH_VALUES // n_waves - 1,
            )
            _fetch_and_append(
                call_service(requests.filter(in_wave), client, connections),
                lake,
                datetime.now(UTC).date(),
            )
    return fetch_outcomes(read_landed_responses(spark, lake))


def _remaining_quota(
    responses: DataFrame, quota_date: date, limits: ServiceLimits
) -> int:
    daily_responses = responses.filter(col("allowance_day") == quota_date)
    n_calls, was_refused = daily_responses.agg(
        count_distinct("call_id"), bool_or(col("http_status") == HTTP_REFUSED)
    ).first()
    return 0 if was_refused else limits.calls_per_day - n_calls


def find_pending_keys(videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the video keys with no successful response, with their ``n_failures`` and ``last_tried`` date.

    A not-found response resolves a key. A refused call doesn't count as a failure.
    """
    history = responses.groupBy("video_key").agg(
        count(_n_items()).alias("n_answers"),
        count_if(~col("http_status").eqNullSafe(HTTP_REFUSED)).alias("n_failures"),
        F.max("allowance_day").alias("last_tried"),
    )
    keys = star.listed_keys(videos).join(history, "video_key", "left").fillna(0)
    return keys.filter(col("n_answers") == 0).drop("n_answers")


def _daily_requests(
    keys: DataFrame, max_calls: int, limits: ServiceLimits, quota_date: date
) -> DataFrame:
    eligible = keys.filter(
        (col("n_failures") < limits.attempts_per_key)
        & ~col("last_tried").eqNullSafe(quota_date)
    )
    return (
        with_row_number(
            eligible.withColumn("draw", xxhash64(lit(quota_date), "video_key")),
            [],
            ["n_failures", "draw", "video_key"],
        )
        .withColumn("call_no", _batch_no("place", limits.keys_per_call))
        .filter(col("call_no") <= max_calls)
        .groupBy("call_no")
        .agg(array_sort(collect_list("video_key")).alias("video_keys"))
    )


def run_daily_fetch(
    videos: DataFrame,
    lake: Lake,
    client: StatsClient,
    limits: ServiceLimits,
    start_date: date,
    quota_date: date,
) -> int:
    """Use the remaining daily quota to fetch keys with no successful response since ``start_date``.

    When scheduled daily, this eventually covers a catalogue of any size. Unattempted keys go first. A failed
    key is retried on a later day, batched with different keys. Keys that have exhausted their retries
    are written to the `ABANDONED` audit table. Returns the number of keys requested.
    """
    spark, n_requested = videos.sparkSession, 0

    def read_pending_keys() -> DataFrame:
        return find_pending_keys(
            videos,
            read_landed_responses(spark, lake).filter(
                col("allowance_day") >= start_date
            ),
        )

    if (
        remaining_calls := _remaining_quota(
            read_landed_responses(spark, lake), quota_date, limits
        )
    ) > 0:
        requests = _daily_requests(
            read_pending_keys(), remaining_calls, limits, quota_date
        )
        calls = call_service(
            requests,
            client,
            limits.connections,
            limits.calls_per_second,
            stop_at_refusal=True,
        )
        n_requested = _fetch_and_append(calls, lake, quota_date)
    lake.write_table(
        read_pending_keys().filter(col("n_failures") >= limits.attempts_per_key),
        "audit",
        ABANDONED,
    )
    return n_requested


def build_call_queue(
    videos: DataFrame,
    responses: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
    keys_per_call: int = KEYS_PER_CALL,
) -> DataFrame:
    """Assign the keys that need fetching to request batches, ordered by reason and then by oldest last attempt.

    Staleness is measured from the latest response rather than the current time, so the queue is reproducible.
    """
    max_fetched_at = responses.agg(F.max("fetched_at")).scalar()
    is_stale = (
        micros_between("last_tried_at", max_fetched_at)
        > stale_after_days * MICROS_PER_DAY
    )
    priority = (
        when(col("last_tried_at").isNull(), 0).when(~is_usable(), 1).when(is_stale, 2)
    )
    latest = latest_stats(responses).withColumnRenamed("fetched_at", "last_tried_at")
    keys_to_fetch = (
        star.listed_keys(videos)
        .join(latest, "video_key", "left")
        .select("video_key", "last_tried_at", priority.alias("urgency"))
        .filter(col("urgency").isNotNull())
    )
    return with_row_number(
        keys_to_fetch, [], ["urgency", "last_tried_at", "video_key"], "queue_no"
    ).select(
        "video_key",
        get(lit(list(REASONS)), col("urgency")).alias("reason"),
        "last_tried_at",
        "queue_no",
        _batch_no("queue_no", keys_per_call).alias("batch_no"),
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prioritised, batched queue of videos whose statistics need fetching."""
    return build_call_queue(
        read_dataset(spark, data_dir, "music_videos"),
        read_source(spark, data_dir, "stats_responses"),
    )
