"""Base class for streaming jobs: landing folder sources, exactly-once writes and checkpoints in the lake.

No job uses a watermark. Records and responses arrive up to weeks late and none may be dropped, so state
is retained indefinitely, in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from popstrata.schemas import SOURCE_TABLES
from popstrata.session import session_settings
from popstrata.sources.lake import Lake
from popstrata.sources.storage import Location, stream_reader

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Incrementally updates lake tables from the Parquet files that arrive under ``<landing_path>/<table>``."""

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake

    @abstractmethod
    def updates(self, *streams: DataFrame) -> DataFrame:
        """Return a stream of new or possibly changed rows, given one stream per input table."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of `updates`. Batches are numbered from 1 and may be replayed after a failure.

        State is committed as the batch is evaluated, so it must be evaluated exactly once, even if it was
        already written: write it unconditionally, or truncate its lineage first.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, landing_path: str, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``state_partitions`` is fixed by the first start."""
        writer = (
            self.updates(
                *(
                    self.watch(Location(self.spark, landing_path), table)
                    for table in self.inputs
                )
            )
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.lake.path("audit", f"stream_progress/{self.name}"),
            )
            .foreachBatch(lambda batch, batch_id: self.store(batch, batch_id + 1))
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_path: str, state_partitions: int | None = None) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(landing_path, state_partitions, availableNow=True).awaitTermination()

    def watch(self, landing_dir: Location, table: str) -> DataFrame:
        """Return a streaming DataFrame for one input table."""
        table_dir = landing_dir / table
        table_dir.make_folder()
        return (
            stream_reader(self.spark)
            .schema(SOURCE_TABLES[table])
            .parquet(table_dir.uri, recursiveFileLookup=True)
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregation combines them map-side.
    In a stream, ``current_timestamp`` is the batch timestamp, which stays the same if the batch is replayed.
    """
    distinct_df = (
        stream.withColumn("_batch_at", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_at") == F.max("_batch_at")).alias("_is_new"))
    )
    return distinct_df.filter("_is_new").drop("_is_new")
