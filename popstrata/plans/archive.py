"""Compact the ever-growing response log into an archive partitioned by day.

Each call is retained at most once, with the first retention reason (``kept_as``) that applies:

- ``recent``: the call was made at or after the cut-off.
- ``latest``: it is the latest call for its key, usable or not. The enrichment reads these.
- ``daily``: it is the latest usable call for its key and UTC day. The daily history reads these.

Both consumers therefore produce the same rows from the archive as from the full log.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, when
from pyspark.sql.types import StructType

from popstrata.functions.dates import utc_day
from popstrata.functions.responses import response_counts
from popstrata.operators.combine import lookup_join
from popstrata.operators.ranking import last_per_group
from popstrata.schemas import SOURCE_TABLES
from popstrata.session import stored
from popstrata.sources.extracts import read_or_empty, read_source
from popstrata.sources.lake import Lake
from popstrata.sources.responses import CALL_ORDER
from popstrata.sources.storage import Journal, Location, TempFolder

ARCHIVE = "stats_archive"
DEFAULT_CUT_OFF = datetime(2024, 12, 1, tzinfo=UTC)


def _compaction_candidates(responses: DataFrame, cut_off: datetime) -> DataFrame:
    """Deduplicate recent calls, and reduce older ones to the latest usable and latest unusable per key and day.

    Partial aggregation drops duplicate and superseded calls in each task, so most discarded bodies aren't shuffled.
    """
    day = utc_day("fetched_at")
    # A call after the cut-off day can't supersede a daily record, so its body isn't parsed.
    counts = when(day <= utc_day(lit(cut_off)), response_counts("http_status", "body"))
    dedup_keys = {
        "fetch_day": day,
        "is_reading": counts.isNotNull(),
        "recent_id": when(col("fetched_at") >= cut_off, col("response_id")),
    }
    return last_per_group(
        responses.withColumns(dedup_keys), ["video_key", *dedup_keys], CALL_ORDER
    )


def _kept(candidates: DataFrame) -> DataFrame:
    """Return the `_compaction_candidates` that match a retention rule, with the reason in ``kept_as``."""
    sort_key = struct(*CALL_ORDER)
    is_recent = col("recent_id").isNotNull()
    is_usable = col("is_reading")
    latest_per_key = candidates.groupBy("video_key").agg(
        F.max(sort_key).alias("latest_call"),
        F.max(when(is_recent & is_usable, col("fetch_day"))).alias("recently_read_day"),
    )
    is_daily = is_usable & ~col("fetch_day").eqNullSafe(col("recently_read_day"))
    reason = when(sort_key == col("latest_call"), "latest").when(is_daily, "daily")
    older = lookup_join(
        candidates.filter(~is_recent), latest_per_key, "video_key"
    ).withColumn("kept_as", reason)
    recent = candidates.filter(is_recent).withColumn("kept_as", lit("recent"))
    return recent.union(older.dropna(subset="kept_as").select(recent.columns))


class ResponseArchive:
    """A lake's archive of responses with the columns of ``log_schema``, stored as Parquet partitioned by ``fetch_day``.

    The archive may hold the only copy of old calls. During an overwrite, a journal therefore points to a complete
    staging copy, from which the next `add` recovers if the write is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        log_schema: StructType = SOURCE_TABLES["stats_responses"],
    ):
        self.path = lake.path("bronze", ARCHIVE)
        self._spark = spark
        self._log_columns = log_schema.names
        self._schema = StructType(
            [*log_schema, *StructType.fromDDL("kept_as string, fetch_day date")]
        )
        self._staging = Location(spark, f"{self.path}_staging")
        self._journal = Journal(self._staging / "_journal")

    def read(self) -> DataFrame:
        """Read the archived responses, with ``kept_as`` and ``fetch_day``. Filtering on the day prunes partitions."""
        if self._journal.last().get("copy"):
            raise RuntimeError(
                f"The last compaction of {self.path} hasn't finished; if it was stopped, compact again."
            )
        return read_or_empty(self._spark, self.path, self._schema)

    def add(self, responses: DataFrame, cut_off: datetime) -> DataFrame:
        """Compact ``responses`` together with the existing archive, so that the log can be pruned afterwards."""
        staging_name = self._journal.last().get("copy")
        archived = (
            self._spark.read.parquet((self._staging / staging_name).uri)
            if staging_name
            else self.read()
        )
        return self.replace(
            responses.select(self._log_columns).union(
                archived.select(self._log_columns)
            ),
            cut_off,
        )

    def replace(self, responses: DataFrame, cut_off: datetime) -> DataFrame:
        """Overwrite the archive with the compacted ``responses``, which may be read from the archive itself."""
        staging_dir = TempFolder(self._staging, "copy")
        candidates = stored(
            _compaction_candidates(responses.select(self._log_columns), cut_off),
            staging_dir.uri,
        )
        start_entry = self._journal.append(
            {"copy": staging_dir.name}, self._journal.last()
        )
        # Rebalancing keeps the file count per day low while still spreading a skewed day over many tasks.
        rebalanced = (
            _kept(candidates).select(self._schema.names).hint("rebalance", "fetch_day")
        )
        writer = rebalanced.sortWithinPartitions("fetch_day", "video_key").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path, "overwrite", partitionBy="fetch_day")
        self._journal.append({"cut_off": cut_off.isoformat()}, start_entry)
        staging_dir.remove()
        return self.read()


def stats_log_compaction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Compact the response log into an archive partitioned by day, and list each retained call with its reason."""
    archive = ResponseArchive(spark, lake or Lake.fresh(spark))
    retained = archive.replace(read_source(spark, data_dir, "stats_responses"), cut_off)
    body_chars = length("body").cast("bigint").alias("body_chars")
    return retained.select(
        "response_id",
        "video_key",
        "fetch_day",
        "fetched_at",
        "http_status",
        body_chars,
        "kept_as",
    )
