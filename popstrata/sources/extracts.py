"""Readers for the source tables, stored as Parquet extracts in one directory."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from popstrata.functions.missing import with_missing_as_null
from popstrata.schemas import DATASETS, SOURCE_TABLES
from popstrata.sources.storage import Location, MissingInputError


def source_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Return the location of the file or directory ``<data_dir>/<table>.parquet``."""
    if not data_dir:
        raise MissingInputError(
            f"The source table {table} is needed; name the folder of extracts."
        )
    return Location(spark, f"{data_dir}/{table}.parquet")


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw source table with its declared schema."""
    location = source_location(spark, data_dir, table)
    location.require()
    return spark.read.schema(SOURCE_TABLES[table]).parquet(location.uri)


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a manually maintained dataset, replacing missing-value markers with null."""
    return with_missing_as_null(read_source(spark, data_dir, dataset))


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four datasets with `read_dataset`, keyed by name."""
    return {dataset: read_dataset(spark, data_dir, dataset) for dataset in DATASETS}


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield batches by arrival time: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    for start, end in pairwise([None, *cutoffs, None]):
        batch = df if start is None else df.filter(col(arrival_col) >= start)
        yield batch if end is None else batch.filter(col(arrival_col) < end)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of check names) via Arrow, so reading it needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read an append-only Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    if not Location(spark, path).exists():
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
