"""Recovery drills: inject a failure into a job and report the state seen by a restart or a reader.

Run them in an empty location on a new storage backend before using it for the production layers.
Both resumability and atomic publishing depend on how the backend lists and renames files.
"""

from contextlib import suppress
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.operators.combine import union_all
from popstrata.plans.incremental import LOAD_CUTOFFS
from popstrata.plans.inputs import Extracts
from popstrata.plans.medallion import layer_contents, run_stages
from popstrata.schemas import DATASETS
from popstrata.session import checkpoint
from popstrata.sources.lake import Lake
from popstrata.sources.live_table import LiveTable


class SimulatedOutageError(OSError):
    """The failure injected by a recovery drill."""


class _LakeWithOutage(Lake):
    """A lake that fails on the fact table write, after the dimension tables have been written."""

    def write_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        if name == star.FACTS:
            raise SimulatedOutageError(
                f"Drill: {self.path(layer, name)} is not written."
            )
        return super().write_table(df, layer, name)


def medallion_resume(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Interrupt a medallion run during its Gold stage, resume it, and report which attempt wrote each dataset."""
    lake = lake or Lake.fresh(spark)
    inputs = Extracts(spark, data_dir, lake)
    with suppress(SimulatedOutageError):
        run_stages(spark, inputs, _LakeWithOutage(**asdict(lake)))
    run_stages(spark, inputs, lake, resume=True)
    return layer_contents(spark, lake)


def atomic_table_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = LOAD_CUTOFFS[0],
) -> DataFrame:
    """Write the idols table four times, leaving the third write uncommitted, and report what a reader sees after each.

    The first write has the rows loaded before ``cutoff``, the second those loaded since, and the last two all rows.
    """
    path = (lake or Lake.fresh(spark)).path("silver", "idols_published")
    table = LiveTable(spark, path, DATASETS["idols"])
    idols = checkpoint(TableCatalog(spark, data_dir).silver("idols"))
    is_before_cutoff = col("loaded_at") < cutoff
    writes = [
        (table.publish, idols.filter(is_before_cutoff)),
        (table.publish, idols.filter(~is_before_cutoff)),
        (table.stage, idols),
        (table.publish, idols),
    ]
    summaries = []
    for write_no, (write, df) in enumerate(writes, start=1):
        write(df)
        snapshot = LiveTable(spark, path, table.schema).read()
        summary = snapshot.select(
            lit(write_no).alias("publication"),
            count("*").alias("n_rows"),
            count_distinct("stage_name").alias("n_names"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        summaries.append(checkpoint(summary))
    return union_all(summaries)
