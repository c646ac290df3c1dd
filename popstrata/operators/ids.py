"""Generate consecutive surrogate IDs in source order without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

# A 64-bit position is split into region (26 bits), block (24 bits) and offset within the block (14 bits).
_POSITION_BITS = 14
_BLOCK_BITS = 24


def _count_preceding_rows(
    n_rows: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    return (
        F.sum(n_rows).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - n_rows
    )


def with_dense_id(
    df: DataFrame, id_col: str, by: Sequence[str] = (), position: str = "line_no"
) -> DataFrame:
    """Add ``id_col``, a 1-based row number within each group, ordered by the unique, non-null integer ``position``.

    Rows are numbered within blocks of adjacent positions, then offset by the row counts of preceding
    blocks. Since positions are unique, no window exceeds 2^14 rows or 2^26 counts, regardless of their
    distribution. IDs depend only on column values, so they are deterministic across task retries.
    """
    block_keys = [*by, "_block"]
    region_keys = [*by, "_region"]
    df = df.withColumn("_block", shiftright(position, _POSITION_BITS))
    block_counts = df.groupBy(block_keys).agg(
        shiftright("_block", _BLOCK_BITS).alias("_region"), count("*").alias("n")
    )
    region_offsets = block_counts.groupBy(region_keys).agg(
        _count_preceding_rows(F.sum("n"), by, "_region").alias("before_region")
    )
    offset = col("before_region") + _count_preceding_rows(
        col("n"), region_keys, "_block"
    )
    block_offsets = block_counts.join(region_offsets, region_keys, "left").select(
        *block_keys, offset.alias("_offset")
    )
    row_number = F.row_number().over(Window.partitionBy(block_keys).orderBy(position))
    return (
        df.join(block_offsets, block_keys, "left")
        .withColumn(id_col, col("_offset") + row_number)
        .drop("_block", "_offset")
    )
