"""Fuzzy matching of names at edit distance 1: one code point inserted, deleted or substituted.

Names are joined on their deletion variants (the name with one code point removed), so the cost is linear in the
number of names and no pairwise comparison is needed. Two names differ by a substitution if they have the same
variant at the same position, and by an insertion if one is a variant of the other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from popstrata.operators.combine import lookup_join, union_all
from popstrata.session import checkpoint

# Shorter names are one edit apart too often for that to suggest a typo.
MIN_LENGTH = 5

# Positions are 1-based, so 0 and -1 are free to use as sentinels for insertion and deletion probes.
_TARGET_IS_LONGER, _TARGET_IS_SHORTER = 0, -1


def _deletion_variant() -> Column:
    """Return ``name`` without the code point at ``position``; position 0 returns it unchanged."""
    return when(col("position") == 0, col("name")).otherwise(
        overlay("name", lit(""), "position", 1)
    )


def _candidate_positions(names: DataFrame) -> DataFrame:
    """Return one row per name and ``position`` whose deletion variant may be shared with another name.

    Nearly all variants are unique, so they are prefiltered by hash to avoid shuffling their text. Names that
    share a variant differ from it by one code point, so the alphabet size bounds the window partition.
    """
    names = names.filter(length("name") >= MIN_LENGTH).withColumn(
        "name_hash", xxhash64("name")
    )
    positions = names.withColumn("position", explode(sequence(lit(0), length("name"))))
    variant_window = Window.partitionBy(xxhash64(_deletion_variant()))
    is_shared = F.min("name_hash").over(variant_window) < F.max("name_hash").over(
        variant_window
    )
    shared = positions.select(
        "name_hash", "position", is_shared.alias("is_shared")
    ).filter("is_shared")
    return checkpoint(
        names.join(shared, "name_hash").filter(col("position") <= length("name"))
    )


def _blocking_keys(positions: DataFrame, as_shorter: int, as_longer: int) -> DataFrame:
    """Return each ``name`` with the blocking keys (``rest``, ``role``) that join it to names one edit away."""
    name, position = col("name"), col("position")
    # Deleting any code point in a run of identical ones gives the same variant, which must be counted only once.
    starts_run = (position == 1) | (
        substring(name, position, 1) != substring(name, position - 1, 1)
    )
    roles = (
        when(position == 0, array(lit(as_shorter)))
        .when(starts_run, array(position, lit(as_longer)))
        .otherwise(array(position))
    )
    return positions.select(
        name, _deletion_variant().alias("rest"), explode(roles).alias("role")
    )


def _matches_by_key(positions: DataFrame, target_positions: DataFrame) -> DataFrame:
    """Return the smallest ``target`` and ``n_targets`` for each blocking key that a name shares with targets."""
    index = (
        _blocking_keys(
            target_positions, as_shorter=_TARGET_IS_SHORTER, as_longer=_TARGET_IS_LONGER
        )
        .groupBy("rest", "role")
        .agg(F.min("name").alias("target"), count("*").alias("n_targets"))
    )
    probes = _blocking_keys(
        positions, as_shorter=_TARGET_IS_LONGER, as_longer=_TARGET_IS_SHORTER
    )
    return lookup_join(probes, index, ["rest", "role"], "inner")


def one_edit_matches(names: DataFrame, targets: DataFrame) -> DataFrame:
    """Match names to targets at edit distance 1, returning the smallest ``target`` and ``n_targets`` per matched name.

    Both inputs must have a unique ``name`` column, and no name may appear in both.
    """
    tagged_dfs = [
        names.selectExpr("name", "false AS is_target"),
        targets.selectExpr("name", "true AS is_target"),
    ]
    positions = _candidate_positions(union_all(tagged_dfs))
    return (
        _matches_by_key(
            positions.filter("NOT is_target"), positions.filter("is_target")
        )
        .groupBy("name")
        .agg(F.min("target").alias("target"), F.sum("n_targets").alias("n_targets"))
    )


def one_edit_links(names: DataFrame) -> DataFrame:
    """Return edges (``node``, ``neighbour``) that connect exactly the names reachable by chains of single edits.

    Each name is linked to the smallest name per blocking key, which gives the same connected components as all pairs.
    """
    positions = _candidate_positions(names.select("name"))
    edges = _matches_by_key(positions, positions).filter(col("name") != col("target"))
    return edges.select(col("name").alias("node"), col("target").alias("neighbour"))
