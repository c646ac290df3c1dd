"""First, last and top-N row selection, row numbering and shares of a total."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, try_divide, when

from popstrata.operators.ordered import OrderedGroups, count_before
from popstrata.session import checkpoint


def _select_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*by, *order_by)]
    return (
        df.groupBy(*by)
        .agg(agg_func(struct(*order_by, *other_cols)).alias("_row"))
        .select(*by, "_row.*")
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row by ``order_by``. Uses an aggregation, so it also works on a stream."""
    return _select_row_per_group(df, by, order_by, F.min)


def last_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order_by``. Uses an aggregation, so it also works on a stream."""
    return _select_row_per_group(df, by, order_by, F.max)


def argmax(value_col: str, score_col: str) -> Column:
    """Return an aggregate expression for the value with the highest non-null score; ties go to the smallest value."""
    sort_key = struct((-col(score_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(score_col).isNotNull(), sort_key))["value"]


def top(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task before
    the shuffle, so a skewed group is not shuffled in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], rank_col: str = "place"
) -> DataFrame:
    """Number the rows of each group from 1. See `OrderedGroups` for how ``order_by`` is interpreted."""
    return (
        OrderedGroups(df, by, order_by)
        .scan(**{rank_col: count_before()})
        .withColumn(rank_col, col(rank_col) + 1)
    )


def with_share(df: DataFrame, value_col: str, share_col: str) -> DataFrame:
    """Add each row's share of the total of the integer column ``value_col``. ``df`` is evaluated only once."""
    df = checkpoint(df)
    # The total may overflow 64 bits even if no individual value does.
    total = df.agg(F.sum(col(value_col).cast("decimal(28,0)")).cast("double")).scalar()
    return df.withColumn(share_col, try_divide(value_col, total))
