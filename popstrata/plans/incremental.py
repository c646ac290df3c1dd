"""Update stored tables incrementally, without a full rebuild.

Each merge reads one load and the target table, and writes only the changed rows. Loads are numbered
from 1, and merges are idempotent: replaying an already applied load number is a no-op.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.responses import COUNTS
from popstrata.operators.combine import lookup_join
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.operators.ids import with_dense_id
from popstrata.plans.enrich import ENRICHED, publish_enriched, read_enriched
from popstrata.plans.export import export_tables
from popstrata.schemas import DATASETS, data_columns, data_fields
from popstrata.session import checkpoint, run_concurrently, stored_meanwhile
from popstrata.sources.extracts import split_by_arrival, read_dataset, read_source
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.live_table import LiveTable
from popstrata.sources.responses import CALL_ORDER, is_usable, latest_stats, with_counts
from popstrata.sources.storage import Location

# Default cutoff timestamps for splitting a backfill into loads.
LOAD_CUTOFFS = (datetime(2024, 10, 1, tzinfo=UTC), datetime(2024, 12, 1, tzinfo=UTC))

_COUNTS_DDL = "views bigint, likes bigint, comments bigint"


def _as_struct(
    df: DataFrame, key_columns: Sequence[str], struct_name: str
) -> DataFrame:
    """Pack all non-key columns into a struct, so that two versions can be joined without name collisions."""
    return df.select(
        *key_columns, struct(*df.drop(*key_columns).columns).alias(struct_name)
    )


def merged_videos_table(spark: SparkSession, lake: Lake) -> LiveTable:
    """Return the Silver videos table with stable ids, first and last load numbers, and occurrence counts."""
    tracking_ddl = "id_video bigint, line_no bigint, first_load int, last_load int, times_seen bigint"
    schema = StructType(
        [*StructType.fromDDL(tracking_ddl), *data_fields(DATASETS["music_videos"])]
    )
    return LiveTable(
        spark, lake.path("silver", "music_videos_merged"), schema, key=["id_video"]
    )


def merge_videos(table: LiveTable, records: DataFrame, load_no: int) -> None:
    """Merge a load of videos: insert new records with the next ids and update only tracking columns for the rest."""
    if not table.needs_load(load_no):
        return
    existing = table.read()
    join_keys = data_columns(records.schema)
    incoming = deduplicate_keep_first(records.drop("loaded_at"), count_as="n_copies")
    joined = checkpoint(
        lookup_join(incoming, _as_struct(existing, join_keys, "known"), join_keys)
    )

    updates = joined.filter(col("known").isNotNull()).select(
        "known.id_video",
        "known.line_no",
        "known.first_load",
        (col("known.times_seen") + col("n_copies")).alias("times_seen"),
        *join_keys,
    )
    max_id = coalesce(existing.agg(F.max("id_video")).scalar(), lit(0))
    inserts = with_dense_id(joined.filter(col("known").isNull()), "place").select(
        (max_id + col("place")).alias("id_video"),
        "line_no",
        lit(load_no).alias("first_load"),
        col("n_copies").alias("times_seen"),
        *join_keys,
    )
    table.merge(
        updates.unionByName(inserts).withColumn("last_load", lit(load_no)), load_no
    )


def video_stats_table(spark: SparkSession, lake: Lake) -> LiveTable:
    """Return the table of each video key's number of calls, last attempt time and latest valid counts."""
    schema = (
        "video_key string, n_calls bigint, last_tried_at timestamp, "
        f"counts_at timestamp, counts_response_id bigint, {_COUNTS_DDL}"
    )
    return LiveTable(
        spark, lake.path("silver", "video_stats"), schema, key=["video_key"]
    )


def upsert_stats(table: LiveTable, responses: DataFrame, load_no: int) -> None:
    """Upsert a load of responses. Failed calls and late-arriving older responses never overwrite valid counts.

    Processed response ids are tracked in a separate table, so a response redelivered in a later load counts once.
    """
    processed_ids = LiveTable(
        responses.sparkSession,
        f"{table.path}_calls",
        "response_id bigint",
        key=["response_id"],
    )
    if not processed_ids.needs_load(load_no):
        return
    calls = with_counts(responses).select("video_key", *CALL_ORDER, *COUNTS).distinct()
    with stored_meanwhile(responses.sparkSession, "calls") as materialize:
        calls = materialize(
            calls.join(processed_ids.read(), "response_id", "left_anti")
        )
        # Commit the ids last: until the counts are written, a retried load must treat its calls as unprocessed.
        table.merge(_build_stats_updates(table, calls), load_no)
        processed_ids.merge(calls, load_no)


def _build_stats_updates(table: LiveTable, new_calls: DataFrame) -> DataFrame:
    """Build the rows to upsert into `video_stats_table` from calls that haven't been processed yet."""
    snapshot = struct(
        col("fetched_at").alias("counts_at"),
        col("response_id").alias("counts_response_id"),
        *COUNTS,
    )
    incoming = new_calls.groupBy("video_key").agg(
        count("*").alias("n_calls"),
        F.max("fetched_at").alias("last_tried_at"),
        F.max(when(is_usable(), snapshot)).alias("reading"),
    )
    existing = table.read().select(
        "video_key",
        col("n_calls").alias("stored_calls"),
        col("last_tried_at").alias("stored_try"),
        when(is_usable(), struct("counts_at", "counts_response_id", *COUNTS)).alias(
            "stored_reading"
        ),
    )
    merged = incoming.join(existing, "video_key", "left").select(
        "video_key",
        (col("n_calls") + coalesce("stored_calls", lit(0))).alias("n_calls"),
        greatest("last_tried_at", "stored_try").alias("last_tried_at"),
        greatest("reading", "stored_reading").alias("reading"),
    )
    return merged.select("*", "reading.*")


def latest_calls_table(spark: SparkSession, path: str) -> LiveTable:
    """Return the table of each video key's latest call and its counts, which are null if the call failed."""
    schema = (
        f"video_key string, fetched_at timestamp, response_id bigint, {_COUNTS_DDL}"
    )
    return LiveTable(spark, path, schema, key=["video_key"])


def superseding_calls(responses: DataFrame, latest_calls: DataFrame) -> DataFrame:
    """Return the rows to upsert into `latest_calls_table` from newly landed responses."""
    existing = _as_struct(latest_calls.drop(*COUNTS), ["video_key"], "known")
    is_newer = col("known").isNull() | (struct(*CALL_ORDER) > col("known"))
    return (
        latest_stats(responses)
        .join(existing, "video_key", "left")
        .filter(is_newer)
        .drop("known")
    )


class LiveFacts:
    """A fact table updated incrementally from newly landed statistics, for a fixed set of videos and groups.

    ``videos`` are Silver videos with their ``id_video``, and ``groups`` is the group dimension.
    """

    def __init__(self, lake: Lake, videos: DataFrame, groups: DataFrame):
        self._spark = videos.sparkSession
        self._lake = lake
        self._videos = videos
        self._groups = groups
        self.facts = LiveTable(
            self._spark,
            lake.path("gold", f"{star.FACTS}_live"),
            "id_video bigint, nom_du_groupe string, vues bigint, likes bigint, ratio_engagement double, "
            "lien_video string",
            key=["id_video"],
        )
        self._latest_calls = latest_calls_table(
            self._spark, lake.path("silver", "latest_calls")
        )

    def build(self, responses: DataFrame) -> None:
        """Write the facts for the initial load (load 1)."""
        if self._latest_calls.needs_load(1):
            stats = checkpoint(latest_stats(responses))
            self.facts.merge(self._facts_of(self._videos_with(stats)), load_no=1)
            self._latest_calls.merge(stats, load_no=1)

    def refresh(self, responses: DataFrame, load_no: int) -> DataFrame:
        """Apply an incremental load and return the videos whose facts were inserted, updated or deleted.

        The change log is written first and the calls last, so an interrupted refresh is safe to retry.
        """
        audit_table = f"fact_changes/load_{load_no}"
        if self._latest_calls.needs_load(load_no):
            stats = checkpoint(superseding_calls(responses, self._latest_calls.read()))
            if self.facts.needs_load(load_no):
                affected_videos = checkpoint(self._videos_with(stats))
                old_facts = self.facts.read().join(
                    affected_videos, "id_video", "left_semi"
                )
                new_facts = self._facts_of(affected_videos)
                changes = self._lake.write_table(
                    fact_changes(old_facts, new_facts), "audit", audit_table
                )
                deletes = changes.filter(col("change_kind") == "delete")
                self.facts.merge(
                    new_facts.join(changes, "id_video", "left_semi"), load_no, deletes
                )
            self._latest_calls.merge(stats, load_no)
        return self._lake.read_table(self._spark, "audit", audit_table)

    def publish(self) -> None:
        """Propagate the counts from all applied loads to the video dimension, the fact table and their exports.

        Keys absent from every load keep their counts. The Silver enriched videos table is also updated if it exists.
        This fully rewrites those tables, but reads no responses and is idempotent.
        """
        with stored_meanwhile(self._spark, "publication") as materialize:
            if Location(
                self._spark, self._lake.path("silver", typed_name(ENRICHED))
            ).exists():
                publish_enriched(
                    self._lake,
                    materialize(
                        self._recounted(read_enriched(self._spark, self._lake))
                    ),
                )
            dimension = self._lake.read_table(self._spark, "gold", star.VIDEOS)
            updated = self._recounted(
                dimension.withColumnsRenamed({"vues": "views", "lien_video": "video"})
            )
            videos = self._lake.write_table(
                materialize(star.prepare_video_dimension(updated)), "gold", star.VIDEOS
            )
        self._videos = videos.withColumnRenamed("lien_video", "video")
        facts = self._lake.write_table(
            star.build_fact_table(videos, self._groups), "gold", star.FACTS
        )
        export_tables({star.VIDEOS: videos, star.FACTS: facts}, self._lake)

    def _recounted(self, videos: DataFrame) -> DataFrame:
        latest = _as_struct(self._latest_calls.read(), ["video_key"], "live")
        counts = {
            name: expr(f"IF(live IS NULL, {name}, live.{name})") for name in COUNTS
        }
        return (
            lookup_join(star.with_video_key(videos), latest, "video_key")
            .withColumns(counts)
            .drop("video_key", "live")
        )

    def _videos_with(self, stats: DataFrame) -> DataFrame:
        videos = star.with_video_key(self._videos.select("id_video", "artist", "video"))
        return lookup_join(
            videos, stats.select("video_key", "views", "likes"), "video_key", "inner"
        )

    def _facts_of(self, videos: DataFrame) -> DataFrame:
        return star.build_fact_table(star.prepare_video_dimension(videos), self._groups)


def fact_changes(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Compare two versions of the fact table and return one row per changed video."""

    def aggregate_by_video(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.groupBy("id_video").agg(
            F.max("vues").alias(f"{prefix}_vues"),
            F.max("likes").alias(f"{prefix}_likes"),
            count("*").alias(f"{prefix}_rows"),
        )

    def has_changed(measure: str) -> Column:
        return col(f"old_{measure}") != col(f"new_{measure}")

    change_kind = (
        when(col("old_rows").isNull(), "insert")
        .when(col("new_rows").isNull(), "delete")
        .when(has_changed("vues") | has_changed("likes"), "update")
    )
    joined = aggregate_by_video(old_facts, "old").join(
        aggregate_by_video(new_facts, "new"), "id_video", "full"
    )
    return joined.filter(change_kind.isNotNull()).select(
        "id_video",
        change_kind.alias("change_kind"),
        "old_vues",
        "old_likes",
        "new_vues",
        "new_likes",
        coalesce("new_rows", "old_rows").alias("n_fact_rows"),
    )


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge video records into Silver, deduplicating them and keeping ids stable."""
    table = merged_videos_table(spark, lake or Lake.fresh(spark))
    loads = split_by_arrival(
        read_dataset(spark, data_dir, "music_videos"), "loaded_at", cuts
    )
    for load_no, load in enumerate(loads, start=1):
        merge_videos(table, load, load_no)
    return table.read().select(
        "id_video",
        "line_no",
        "artist",
        "video",
        "first_load",
        "last_load",
        "times_seen",
    )


def video_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert responses into the table of each video's latest valid counts."""
    table = video_stats_table(spark, lake or Lake.fresh(spark))
    loads = split_by_arrival(
        read_source(spark, data_dir, "stats_responses"), "landed_at", cuts
    )
    for load_no, load in enumerate(loads, start=1):
        upsert_stats(table, load, load_no)
    return table.read().drop("counts_response_id")


def gold_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = LOAD_CUTOFFS[-1],
) -> DataFrame:
    """Build the facts as of ``cutoff``, refresh them with the responses landed since, and return the changes."""
    catalog = TableCatalog(spark, data_dir)
    videos, groups = run_concurrently(
        spark,
        lambda: checkpoint(
            catalog.numbered_silver_videos.select("id_video", "artist", "video")
        ),
        lambda: checkpoint(catalog.groups.select("nom_du_groupe")),
    )
    live_facts = LiveFacts(lake or Lake.fresh(spark), videos, groups)
    initial_load, incremental_load = split_by_arrival(
        catalog.responses, "landed_at", [cutoff]
    )
    live_facts.build(initial_load)
    return live_facts.refresh(incremental_load, load_no=2)
