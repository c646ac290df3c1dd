"""Streaming jobs that maintain tables from statistics service responses, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import utc_hour
from popstrata.functions.names import normal_form
from popstrata.functions.responses import COUNTS, HTTP_OK
from popstrata.operators.combine import lookup_join, touched_by, union_all
from popstrata.operators.ranking import first_per_group, last_per_group
from popstrata.session import checkpoint, stored
from popstrata.sources.lake import Lake
from popstrata.sources.live_table import LiveTable
from popstrata.sources.responses import (
    CALL_ORDER,
    is_usable,
    usable_readings,
    with_counts,
)
from popstrata.streaming.backfill import backfill
from popstrata.streaming.job import StreamJob, deduplicate_stream

MILESTONES = (1_000_000, 10_000_000, 100_000_000, 1_000_000_000)


def _increment_totals(
    table: LiveTable, key: str, deltas: DataFrame, load_no: int
) -> None:
    """Add ``deltas`` to the table's non-key columns, exactly once per load."""
    sum_exprs = [F.sum(name).alias(name) for name in table.schema.names if name != key]
    increments = checkpoint(deltas.groupBy(key).agg(*sum_exprs))
    table.merge(
        union_all([touched_by(table.read(), increments, key), increments])
        .groupBy(key)
        .agg(*sum_exprs),
        load_no,
    )


def _cluster_by_video_key(listings: DataFrame) -> DataFrame:
    """Materialize static rows clustered by ``video_key``, so that a batch reads only the pages containing its keys."""
    # Partitioning by the other columns too spreads a hot key across several files.
    other_cols = listings.drop("video_key").columns
    return stored(
        listings.repartitionByRange("video_key", *other_cols).sortWithinPartitions(
            "video_key"
        )
    )


class EnrichedVideos(StreamJob):
    """Enriches the static Silver ``videos`` with the counts from each key's latest response, usable or not."""

    name = "enriched_videos"
    inputs = ("stats_responses",)

    def __init__(self, spark: SparkSession, lake: Lake, videos: DataFrame):
        super().__init__(spark, lake)
        self._table = LiveTable(
            spark,
            lake.path("silver", "music_videos_enriched_live"),
            "line_no bigint, video_key string, fetched_at timestamp, views bigint, likes bigint, comments bigint",
            key=["line_no"],
        )
        self._videos = _cluster_by_video_key(
            star.with_video_key(videos).select("line_no", "video_key")
        )
        # Load 1 seeds the videos with null counts, so streaming batches start at load 2.
        null_columns = dict.fromkeys(("fetched_at", *COUNTS), lit(None))
        self._table.merge(self._videos.withColumns(null_columns), load_no=1)

    def updates(self, responses: DataFrame) -> DataFrame:
        calls = with_counts(responses).select("video_key", *CALL_ORDER, *COUNTS)
        return last_per_group(calls, ["video_key"], CALL_ORDER)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch = checkpoint(batch)
        videos = touched_by(self._videos, batch, "video_key")
        self._table.merge(
            lookup_join(videos, batch, "video_key", "inner"), load_no=batch_no + 1
        )

    def result(self) -> DataFrame:
        return self._table.read()


class GroupTotals(StreamJob):
    """Sums the latest usable readings of the static Silver ``videos`` by group.

    Counters are cumulative, so a batch adds each key's new reading and retracts the previous one.
    """

    name = "group_totals"
    inputs = ("stats_responses",)

    def __init__(
        self, spark: SparkSession, lake: Lake, videos: DataFrame, groups: DataFrame
    ):
        super().__init__(spark, lake)
        self._totals = LiveTable(
            spark,
            lake.path("gold", "group_totals_live"),
            "nom_du_groupe string, n_videos bigint, total_vues bigint, total_likes bigint",
            key=["nom_du_groupe"],
        )
        self._counted = LiveTable(
            spark,
            lake.path("silver", "counted_readings"),
            "video_key string, views bigint, likes bigint",
            key=["video_key"],
        )
        listings = star.with_video_key(videos).groupBy(
            "video_key", normal_form("artist").alias("nom_du_groupe")
        )
        listings = listings.agg(count("*").alias("n_listings"))
        self._listings = _cluster_by_video_key(
            lookup_join(
                listings,
                star.get_distinct_group_names(groups),
                "nom_du_groupe",
                "inner",
            )
        )

    def updates(self, responses: DataFrame) -> DataFrame:
        latest = last_per_group(
            usable_readings(responses).drop("comments"), ["video_key"], CALL_ORDER
        )
        return latest.drop(*CALL_ORDER)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch = checkpoint(batch)
        previous, listings = (
            touched_by(table, batch, "video_key")
            for table in (self._counted.read(), self._listings)
        )
        changes = union_all(
            [previous.withColumn("sign", lit(-1)), batch.withColumn("sign", lit(1))]
        )
        weight = col("sign") * col("n_listings")
        deltas = lookup_join(listings, changes, "video_key", "inner").withColumns(
            {
                "n_videos": weight,
                "total_vues": weight * col("views"),
                "total_likes": weight * col("likes"),
            }
        )
        # Write the totals first: until they are committed, a replayed batch must still see the previous readings.
        _increment_totals(self._totals, "nom_du_groupe", deltas, batch_no)
        self._counted.merge(batch, batch_no)

    def result(self) -> DataFrame:
        return self._totals.read()


class FetchHealth(StreamJob):
    """Counts calls by hour and outcome. An hour is degraded if fewer than half of its calls are usable."""

    name = "fetch_health"
    inputs = ("stats_responses",)

    _ENDINGS = ("timeouts", "http_errors", "bad_bodies", "usable")

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        schema = "hour_start timestamp, n_calls bigint, " + ", ".join(
            f"n_{name} bigint" for name in self._ENDINGS
        )
        self._hours = LiveTable(
            spark, lake.path("audit", "fetch_health"), schema, key=["hour_start"]
        )

    def updates(self, responses: DataFrame) -> DataFrame:
        outcome = (
            when(col("http_status").isNull(), "timeouts")
            .when(col("http_status") != HTTP_OK, "http_errors")
            .when(~is_usable(), "bad_bodies")
            .otherwise("usable")
        )
        calls = with_counts(responses).withColumns(
            {"hour_start": utc_hour("fetched_at"), "ending": outcome}
        )
        return deduplicate_stream(calls.select("response_id", "hour_start", "ending"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        indicators = {
            f"n_{name}": (col("ending") == name).cast("int") for name in self._ENDINGS
        }
        _increment_totals(
            self._hours,
            "hour_start",
            batch.withColumns({"n_calls": lit(1), **indicators}),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self._hours.read().withColumn(
            "degraded", col("n_usable") * 2 < col("n_calls")
        )


class ViewMilestones(StreamJob):
    """Records each key's earliest reading at or above each milestone, correcting it for late-arriving data."""

    name = "view_milestones"
    inputs = ("stats_responses",)

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self._table = LiveTable(
            spark,
            lake.path("gold", "view_milestones"),
            "video_key string, milestone bigint, reached_at timestamp, views bigint",
            key=["video_key", "milestone"],
        )

    def updates(self, responses: DataFrame) -> DataFrame:
        milestone_readings = (
            usable_readings(responses)
            .select(
                "video_key",
                *CALL_ORDER,
                "views",
                explode(lit(list(MILESTONES))).alias("milestone"),
            )
            .filter(col("views") >= col("milestone"))
        )
        earliest = first_per_group(
            milestone_readings, ["video_key", "milestone"], CALL_ORDER
        )
        return earliest.withColumnRenamed("fetched_at", "reached_at")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self._table.merge(checkpoint(batch), batch_no)

    def result(self) -> DataFrame:
        return self._table.read()


def stream_enrich_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the responses through `EnrichedVideos`, and return the videos with their current counts."""
    videos = TableCatalog(spark, data_dir).silver("music_videos")
    return backfill(EnrichedVideos(spark, lake or Lake.fresh(spark), videos), data_dir)


def stream_group_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the responses through `GroupTotals`, and return each group's views and likes."""
    catalog = TableCatalog(spark, data_dir)
    job = GroupTotals(
        spark, lake or Lake.fresh(spark), catalog.silver("music_videos"), catalog.groups
    )
    return backfill(job, data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the responses through `FetchHealth`, and return hourly call counts for detecting outages."""
    return backfill(FetchHealth(spark, lake or Lake.fresh(spark)), data_dir)


def stream_view_milestones(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream the responses through `ViewMilestones`, and return when each video reached each milestone."""
    return backfill(ViewMilestones(spark, lake or Lake.fresh(spark)), data_dir)
