"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module first counts the occurrences
of each value, then uses a distributed cumulative count to find the values at the required ranks.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from popstrata.operators.combine import lookup_join
from popstrata.operators.ordered import OrderedGroups, sum_before


def _rank_distinct_values(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``n_smaller`` and the group's ``n_values`` and ``mean_value``."""
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("n_equal"))
    )
    ordered = OrderedGroups(value_counts, by, [value_col])
    mean = F.sum(col(value_col).cast("double") * col("n_equal")) / F.sum("n_equal")
    group_stats = ordered.rows.groupBy(*by).agg(
        F.sum("n_equal").alias("n_values"), mean.alias("mean_value")
    )
    return lookup_join(
        ordered.scan(n_smaller=sum_before(col("n_equal"))), group_stats, by
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based rank in the sorted group."""
    return F.max(when(col("n_smaller") <= rank, col(value_col)))


def _interpolate_quantiles(
    value_col: str, quantiles: Mapping[str, float]
) -> Iterator[Column]:
    for name, quantile in quantiles.items():
        rank = (col("n_values") - 1) * quantile
        lower = _value_at_rank(value_col, floor(rank))
        upper = _value_at_rank(value_col, ceil(rank))
        yield (lower + (upper - lower) * F.max(rank - floor(rank))).alias(name)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column each, for every group that has non-null values."""
    return (
        _rank_distinct_values(df, by, value_col)
        .groupBy(*by)
        .agg(*_interpolate_quantiles(value_col, quantiles))
    )


def describe_values(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count, mean, sample standard deviation and `exact_quantiles` from one set of value counts."""
    n_values = F.sum("n_equal")
    sum_squares = F.sum(col("n_equal") * (col(value_col) - col("mean_value")) ** 2)
    stats = {"n_values": n_values, "mean_value": F.max("mean_value")}
    stats["std_value"] = sqrt(try_divide(sum_squares, n_values - 1))
    groups = _rank_distinct_values(df, by, value_col).groupBy(*by)
    return groups.agg(
        *(stat.alias(name) for name, stat in stats.items()),
        *_interpolate_quantiles(value_col, quantiles)
    )


def lower_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the middle value, or the lower of the middle two, for every group that has non-null values."""
    median = _value_at_rank(value_col, floor((col("n_values") - 1) / 2))
    return (
        _rank_distinct_values(df, by, value_col)
        .groupBy(*by)
        .agg(median.alias(output_col))
    )
