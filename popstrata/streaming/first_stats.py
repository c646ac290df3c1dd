"""Match each newly listed video with its first usable statistics reading, regardless of arrival order.

A stream-stream join would emit every pair of a key's listings and readings, and keep a hot key's state
in one task. Instead both sides are appended to one event log, and each batch finds the next reading after
a listing with a sorted scan of its own rows and the join candidates from earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, floor, struct, when

from popstrata import star
from popstrata.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from popstrata.operators.combine import lookup_join, touched_by, union_all
from popstrata.operators.ordered import OrderedGroups, min_after
from popstrata.operators.ranking import first_per_group
from popstrata.session import stored_meanwhile
from popstrata.sources.lake import Lake
from popstrata.sources.responses import usable_readings
from popstrata.sources.storage import Location
from popstrata.streaming.backfill import backfill
from popstrata.streaming.job import StreamJob
from popstrata.streaming.sinks import BatchTable, DailyTable

EVENTS = "listings_and_readings"
MATCHES = "first_stats"


def match_next_readings(events: DataFrame) -> DataFrame:
    """Match each listing in ``events`` with the next reading for its key within 24 hours."""
    # A listing has a null response_id, so it sorts before readings with the same timestamp.
    ordered = OrderedGroups(
        events.distinct(), ["video_key"], ["at", "response_id", "line_no"]
    )
    reading = when(col("response_id").isNotNull(), struct("at", "response_id", "views"))
    wait_micros = micros_between("at", "next.at")
    return (
        ordered.scan(next=min_after(reading))
        .filter(col("line_no").isNotNull() & (wait_micros <= MICROS_PER_DAY))
        .select(
            "line_no",
            wait_micros.alias("wait_micros"),
            "next.response_id",
            "next.views",
        )
    )


def _filter_join_candidates(events: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the events that could match a row of ``batch``, by key and day.

    These are a new listing's same-day or next-day readings, and a new reading's same-day or previous-day listings.
    """
    is_listing = col("line_no").isNotNull()
    days = array("day", date_add("day", when(is_listing, 1).otherwise(-1)))
    join_keys = batch.select(
        "video_key", (~is_listing).alias("is_listing"), explode(days).alias("day")
    ).distinct()
    pruned_events = touched_by(events, join_keys, "day").withColumn(
        "is_listing", is_listing
    )
    return lookup_join(pruned_events, join_keys, join_keys.columns, "left_semi").drop(
        "is_listing"
    )


class FirstStats(StreamJob):
    """Appends matches as they are found. A late-arriving reading with an earlier timestamp supersedes the old match."""

    name = "first_stats"
    inputs = ("music_videos", "stats_responses")

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        events_dir = Location(spark, lake.path("silver", EVENTS))
        if events_dir.last_match("{_journal,batch_no=*}"):
            raise ValueError(
                f"{events_dir.uri} isn't partitioned by day; start the stream anew in another lake."
            )
        self._events = DailyTable(
            spark,
            events_dir.uri,
            "video_key string, at timestamp, day date, line_no bigint, response_id bigint, views bigint",
        )
        self._matches = BatchTable(
            spark,
            lake.path("silver", MATCHES),
            "line_no bigint, wait_micros bigint, response_id bigint, views bigint",
        )

    def updates(self, records: DataFrame, responses: DataFrame) -> DataFrame:
        listings = star.with_video_key(records).selectExpr(
            "video_key", "loaded_at AS at", "line_no"
        )
        readings = usable_readings(responses).selectExpr(
            "video_key", "fetched_at AS at", "response_id", "views"
        )
        return union_all([listings.dropna(), readings]).withColumn("day", utc_day("at"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        if batch_no > 1 and not (
            self._matches.has(batch_no - 1) or self._matches.has(batch_no)
        ):
            raise ValueError(
                f"{self.name} needs batch {self._matches.last_batch() + 1} before batch {batch_no}."
            )
        with stored_meanwhile(self.spark, "events") as materialize:
            new_events = materialize(batch)
            self._events.append(new_events, batch_no)
            candidates = _filter_join_candidates(self._events.read(), new_events)
            self._matches.append(
                match_next_readings(union_all([new_events, candidates])), batch_no
            )

    def compact_into(self, folder: str) -> None:
        """Write compacted copies of the events and matches tables to ``folder``. The stream must be stopped.

        The copies can replace the Silver tables. The latest batch is kept separate because it may be replayed.
        """
        latest_batch_no = self._matches.last_batch()
        self._events.compact_into(f"{folder}/{EVENTS}", latest_batch_no)
        self._matches.compact_into(f"{folder}/{MATCHES}", latest_batch_no)

    def result(self) -> DataFrame:
        """Return every listing with its earliest match, or nulls if no usable reading followed within 24 hours."""
        listings = (
            self._events.read()
            .filter(col("line_no").isNotNull())
            .select("line_no", "video_key")
        )
        earliest_matches = first_per_group(
            self._matches.read(), ["line_no"], ["wait_micros", "response_id"]
        )
        wait_seconds = floor(col("wait_micros") / MICROS_PER_SECOND)
        return listings.join(earliest_matches, "line_no", "left").select(
            "line_no",
            "video_key",
            "response_id",
            "views",
            wait_seconds.alias("wait_seconds"),
        )


def stream_first_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream videos and responses through `FirstStats`, and return each video's time to its first reading."""
    return backfill(FirstStats(spark, lake or Lake.fresh(spark)), data_dir)
