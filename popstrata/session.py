"""Spark session setup and helpers for materializing intermediate results.

Executors can be lost at any time, so results with truncated lineage are always written to the shared
directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from popstrata.sources.storage import Location, TempFolder

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run through all layers compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


class MissingDeltaError(RuntimeError):
    """Raised when Delta tables are requested but Delta Lake is unavailable."""


def _require_delta_package(sc: SparkContext) -> None:
    if not sc._jvm.org.apache.spark.util.Utils.classIsLoadable(
        DELTA_SETTINGS["spark.sql.extensions"]
    ):
        raise MissingDeltaError(
            "Delta Lake isn't installed. Give Spark the package io.delta:delta-spark."
        )


def require_delta(spark: SparkSession) -> None:
    """Raise `MissingDeltaError` unless the session can write Delta tables."""
    _require_delta_package(spark.sparkContext)
    if any(
        value not in (spark.conf.get(key, None) or "")
        for key, value in DELTA_SETTINGS.items()
    ):
        raise MissingDeltaError(
            "The session was started without Delta Lake. Start it with build_session(delta=True)."
        )


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    delta: bool = False,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    If ``delta`` is true, configure Delta Lake, or raise `MissingDeltaError` if it isn't installed.
    """
    settings = {"spark.app.name": "popstrata", **DEFAULT_SETTINGS, **(settings or {})}
    if master:
        settings["spark.master"] = master
    if delta:
        settings = DELTA_SETTINGS | settings
        _require_delta_package(
            SparkContext.getOrCreate(SparkConf().setAll(list(settings.items())))
        )
    return SparkSession.builder.config(map=settings).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="popstrata-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/popstrata/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path like `work_folder`, and delete it when the ``with`` block exits."""
    folder = TempFolder(Location(spark, f"{shared_folder(spark)}/popstrata"), purpose)
    try:
        yield folder.uri
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stored(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write an intermediate result to Parquet and read it back.

    Prefer this to `checkpoint` when downstream joins depend on size statistics: a checkpoint inherits its
    plan's size estimate, which grows with every self-join, whereas a written table reports its actual size.
    Pass a ``path`` inside a `scratch_folder` unless the caller's result still reads from the table.
    """
    path = path or work_folder(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_meanwhile(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `stored` whose tables are all deleted when the ``with`` block exits."""
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda rows, **options: stored(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", **options
        )


def materialize_and_count(
    rows: DataFrame, tally: str = "true", path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with `stored` and count the rows matching the SQL predicate ``tally``."""
    observation = Observation()
    table = stored(rows.observe(observation, count_if(expr(tally)).alias("n")), path)
    return table, observation.get["n"]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
