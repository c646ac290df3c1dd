"""Track group attributes as a Type 2 slowly changing dimension (SCD2) with validity intervals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from popstrata import star
from popstrata.functions.names import normal_form
from popstrata.operators.ordered import (
    OrderedGroups,
    count_before,
    max_before,
    min_after,
)
from popstrata.operators.ranking import last_per_group
from popstrata.sources.extracts import read_dataset
from popstrata.sources.lake import Lake

TRACKED_COLUMNS = ("company", "members", "end_year")

_GROUP_KEY = ("genre", "nom_du_groupe")


def build_group_versions(records: DataFrame) -> DataFrame:
    """Create an SCD2 version for each group's first record and every record that changes a tracked attribute.

    Ties on load timestamp are resolved by keeping the last record in source order. Each version is valid
    until the next one starts, and reverting to earlier values creates a new version.
    """
    named_records = records.filter(col("name").isNotNull()).select(
        "genre",
        normal_form("name").alias("nom_du_groupe"),
        col("loaded_at").alias("valid_from"),
        "line_no",
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    deduplicated = last_per_group(
        named_records, [*_GROUP_KEY, "valid_from"], ["line_no"]
    )
    with_previous = OrderedGroups(deduplicated, _GROUP_KEY, ["valid_from"]).scan(
        previous=max_before(struct("valid_from", "state"))
    )
    changes = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    versions = OrderedGroups(changes, _GROUP_KEY, ["valid_from"]).scan(
        n_earlier=count_before(), valid_to=min_after(col("valid_from"))
    )
    version_no = (col("n_earlier") + 1).cast("int")
    return versions.select(
        *_GROUP_KEY, version_no.alias("version_no"), "state.*", "valid_from", "valid_to"
    )


def group_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the history of each group's company, member count and end year."""
    versions = build_group_versions(
        star.union_group_datasets(partial(read_dataset, spark, data_dir))
    )
    return (lake or Lake.fresh(spark)).write_table(versions, "gold", "group_history")
