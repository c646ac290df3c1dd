"""Append-only sink tables for streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from popstrata.sources.extracts import read_or_empty
from popstrata.sources.storage import Location


def _write_compacted(
    df: DataFrame, path: str, before_batch: int, *partition_cols: str
) -> None:
    """Write a table to a new folder, merging batches numbered below ``before_batch`` into batch 0."""
    merged_df = df.withColumn(
        "batch_no", when(col("batch_no") >= before_batch, col("batch_no")).otherwise(0)
    )
    merged_df.hint("rebalance", *partition_cols).write.parquet(
        path, partitionBy=list(partition_cols)
    )


class BatchTable:
    """A Parquet table partitioned by batch, so that a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch, and return its rows read back from storage."""
        path = f"{self._path}/batch_no={batch_no}"
        df.select(self._schema.names).write.parquet(path, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if no batch has been written."""
        return read_or_empty(self._spark, self._path, self._schema).drop("batch_no")

    def has(self, batch_no: int) -> bool:
        """Return whether a batch has been written, even if it was empty."""
        return Location(self._spark, f"{self._path}/batch_no={batch_no}").exists()

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if no batch has been written."""
        root = Location(self._spark, self._path)
        names = (name for name, _ in root.entries()) if root.exists() else ()
        return max(
            (
                int(name.partition("=")[2])
                for name in names
                if name.startswith("batch_no=")
            ),
            default=0,
        )

    def compact_into(self, path: str, before_batch: int) -> None:
        """Copy the table to a new folder, compacting batches numbered below ``before_batch``."""
        schema = StructType(list(self._schema)).add("batch_no", "long")
        _write_compacted(
            read_or_empty(self._spark, self._path, schema),
            path,
            before_batch,
            "batch_no",
        )
        if self.has(before_batch):
            Location(self._spark, f"{path}/batch_no={before_batch}").make_folder()


class DailyTable:
    """A Parquet table partitioned by ``day`` and batch, so that filters on the day prune partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(f"{schema}, batch_no bigint")

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch idempotently: a replayed batch overwrites its own partitions."""
        batch_df = df.withColumn("batch_no", lit(batch_no)).to(self._schema)
        # Rebalancing keeps the file count per day low, and still splits a skewed day across many tasks.
        writer = batch_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, "overwrite", partitionBy=["day", "batch_no"])

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if no batch has been written."""
        return read_or_empty(self._spark, self._path, self._schema).select(
            self._schema.names[:-1]
        )

    def compact_into(self, path: str, before_batch: int) -> None:
        """Copy the table to a new folder, compacting each day's batches numbered below ``before_batch``."""
        _write_compacted(
            read_or_empty(self._spark, self._path, self._schema),
            path,
            before_batch,
            "day",
            "batch_no",
        )
