"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maximum number of keys to push down to a table scan as an IN filter.
MAX_FILTER_KEYS = 1000


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_table`` using null-safe equality.

    Spark broadcasts ``lookup_table`` if it is small enough. Otherwise adaptive query execution splits the
    skewed partitions of ``df``, but only if both sides come directly from a shuffle. With plain equality,
    a ``lookup_table`` just aggregated by the join key does not. Null-safe equality hashes on derived
    keys, so each side gets its own shuffle and skew join optimisation can always apply.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_table.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def touched_by(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose non-null ``key`` occurs in ``batch``. Both inputs should be materialized.

    For a small batch, the keys are pushed down as a filter, avoiding a shuffle and a full scan of a table sorted
    by the key. A larger batch would touch most pages anyway, so it uses a semi join.
    """
    keys = batch.select(key).dropna().distinct()
    key_values = keys.limit(MAX_FILTER_KEYS + 1).toArrow()[key].to_pylist()
    return (
        table.filter(col(key).isin(key_values))
        if len(key_values) <= MAX_FILTER_KEYS
        else lookup_join(table, keys, key, "left_semi")
    )


def suffix_shared_columns(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Disambiguate shared column names before a join by appending ``_x`` on the left and ``_y`` on the right."""
    shared_cols = [name for name in left.columns if name in right.columns]
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in shared_cols}),
        right.withColumnsRenamed({name: f"{name}_y" for name in shared_cols}),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
