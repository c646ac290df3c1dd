"""Backfill a new streaming job from the historical data in its source tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from popstrata.session import run_concurrently
from popstrata.sources.extracts import read_source, source_location
from popstrata.sources.storage import Location
from popstrata.streaming.job import StreamJob

_BYTES_PER_STATE_PARTITION = 1 << 30


def backfill(
    job: StreamJob, data_dir: str, n_chunks: int = 3, chunks_per_run: int = 2
) -> DataFrame:
    """Stream the job's full input tables in chunks, and return its result.

    Rows are hash-partitioned, which balances the chunks and is safe because no job depends on arrival order.
    The stream is stopped and resumed between runs to verify checkpoint recovery before it goes live.
    An interrupted backfill resumes where it stopped.
    """
    spark = job.spark
    landing_path = job.lake.path("bronze", f"landing/{job.name}")
    staging_dir = Location(spark, job.lake.path("bronze", f"backfill/{job.name}"))

    def stage_table(table: str) -> None:
        if (staging_dir / table / "_SUCCESS").exists():
            return
        source_df = read_source(spark, data_dir, table)
        chunked_df = source_df.withColumn(
            "delivery", pmod(xxhash64(source_df.columns[0]), lit(n_chunks))
        )
        chunked_df.write.parquet(
            (staging_dir / table).uri, mode="overwrite", partitionBy="delivery"
        )

    def move_to_landing(chunk_no: int) -> None:
        for table in job.inputs:
            chunk_dir = staging_dir / table / f"delivery={chunk_no}"
            if chunk_dir.exists():
                chunk_dir.move_to(
                    Location(spark, f"{landing_path}/{table}/backfill-{chunk_no}")
                )

    run_concurrently(spark, *(partial(stage_table, table) for table in job.inputs))
    n_bytes = sum(
        source_location(spark, data_dir, table).n_bytes() for table in job.inputs
    )
    state_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_STATE_PARTITION
    )
    for first_chunk in range(0, n_chunks, chunks_per_run):
        query = job.start(landing_path, state_partitions)
        try:
            for chunk_no in range(
                first_chunk, min(first_chunk + chunks_per_run, n_chunks)
            ):
                move_to_landing(chunk_no)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()
