"""Bronze to Silver: load, profile, deduplicate and publish each CSV dataset."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, struct, to_json

from popstrata.operators.combine import union_all
from popstrata.operators.dedup import deduplicate_keep_first
from popstrata.plans.inputs import Extracts, RawCsvFiles, Inputs
from popstrata.quality import profile
from popstrata.schemas import DATASETS, data_columns
from popstrata.session import run_concurrently, stored_meanwhile
from popstrata.sources.csv import write_csv
from popstrata.sources.extracts import literal_table, read_dataset, read_source
from popstrata.sources.files import Materializer
from popstrata.sources.lake import Lake, typed_name

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "dataset string, rows_in bigint, repeats bigint, rows_out bigint, filled_cells bigint, n_columns int, "
    "error string"
)


@dataclass(frozen=True)
class LoadOutcome:
    """Load metrics for one dataset, or the ``error`` if the load failed."""

    dataset: str
    rows_in: int | None = None
    repeats: int | None = None
    rows_out: int | None = None
    filled_cells: int | None = None
    n_columns: int | None = None
    error: str | None = None


def read_silver(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Read a dataset's Silver table."""
    return lake.read_table(spark, "silver", typed_name(dataset), DATASETS[dataset])


def store_silver_tables(
    spark: SparkSession, data_dir: str, lake: Lake, datasets: Iterable[str]
) -> None:
    """Write typed Silver tables directly from the extracts, for jobs that need no CSV output or profiling."""

    def write_dataset(dataset: str) -> None:
        lake.write_table(
            deduplicate_keep_first(read_dataset(spark, data_dir, dataset)),
            "silver",
            typed_name(dataset),
        )

    run_concurrently(spark, *(partial(write_dataset, dataset) for dataset in datasets))


@dataclass(frozen=True)
class _LoadResult:
    """A load outcome with its Bronze ``records`` and deduplicated Silver rows (``kept``), both None on failure."""

    outcome: LoadOutcome
    records: DataFrame | None = None
    kept: DataFrame | None = None


def _publish(
    source_df: DataFrame, keep: Materializer, lake: Lake, dataset: str
) -> _LoadResult:
    """Write the Silver table and export it to CSV, collecting counts as observed metrics during the writes."""
    input_metrics = Observation()
    output_metrics = Observation()
    # Parse the CSV only once; deduplication and profiling read a materialized columnar copy.
    records = keep(source_df.observe(input_metrics, count("*").alias("rows")))
    silver_df = lake.write_table(
        deduplicate_keep_first(records), "silver", typed_name(dataset)
    )
    columns = data_columns(silver_df.schema)
    observed_df = silver_df.observe(
        output_metrics,
        count("*").alias("rows"),
        sum(map(count, columns)).alias("cells"),
    )
    write_csv(observed_df, lake.path("silver", dataset))
    n_in = input_metrics.get["rows"]
    n_out = output_metrics.get["rows"]
    return _LoadResult(
        LoadOutcome(
            dataset,
            n_in,
            n_in - n_out,
            n_out,
            output_metrics.get["cells"],
            len(columns),
        ),
        records,
        silver_df,
    )


def _previews(datasets: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        profile.first_rows(records).select(
            lit(dataset).alias("dataset"),
            "row_no",
            "line_no",
            to_json(struct(*data_columns(records.schema))).alias("record"),
        )
        for dataset, records in datasets.items()
    )


PROFILE_REPORTS = {
    "profile_first_rows": _previews,
    "profile_columns": profile.column_completeness,
    "profile_numbers": profile.numeric_summary,
    "profile_texts": profile.text_summary,
}


def _load(inputs: Inputs, lake: Lake, keep: Materializer, dataset: str) -> _LoadResult:
    try:
        return _publish(inputs.records(dataset, keep), keep, lake, dataset)
    except Exception as error:
        log.exception("Dataset %s was not loaded.", dataset)
        return _LoadResult(
            LoadOutcome(dataset, error=f"{type(error).__name__}: {error}")
        )


def _write_profile_reports(
    spark: SparkSession, lake: Lake, results: list[_LoadResult]
) -> None:
    reports = {
        "silver_loads": partial(
            outcome_table, spark, [result.outcome for result in results]
        )
    }
    if succeeded := {
        result.outcome.dataset: result for result in results if not result.outcome.error
    }:
        bronze_dfs = {dataset: result.records for dataset, result in succeeded.items()}
        silver_dfs = {dataset: result.kept for dataset, result in succeeded.items()}
        duplicate_counts = {
            dataset: result.outcome.repeats for dataset, result in succeeded.items()
        }
        reports["profile_repeats"] = partial(
            profile.first_dropped, bronze_dfs, silver_dfs, duplicate_counts
        )
        reports |= {
            name: partial(build_report, bronze_dfs)
            for name, build_report in PROFILE_REPORTS.items()
        }

    def write_report(name: str) -> None:
        lake.write_table(reports[name](), "audit", name)

    run_concurrently(spark, *(partial(write_report, name) for name in reports))


def load_silver(spark: SparkSession, inputs: Inputs, lake: Lake) -> list[LoadOutcome]:
    """Publish each Bronze dataset as a Silver CSV and a typed table, and write profile reports to ``audit``.

    A failure is logged and reported in that dataset's outcome without stopping the other loads.
    """
    with stored_meanwhile(spark, "bronze") as materialize:
        results = run_concurrently(
            spark,
            *(
                partial(_load, inputs, lake, materialize, dataset)
                for dataset in DATASETS
            ),
        )
        _write_profile_reports(spark, lake, results)
    return [result.outcome for result in results]


def outcome_table(spark: SparkSession, outcomes: Iterable[LoadOutcome]) -> DataFrame:
    """Convert the outcomes of `load_silver` to a DataFrame with one row per dataset."""
    return literal_table(
        spark, [astuple(outcome) for outcome in outcomes], _OUTCOME_SCHEMA
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the Bronze and Silver layers and return load metrics per dataset, with null counts for failed loads."""
    lake = lake or Lake.fresh(spark)
    return outcome_table(
        spark, load_silver(spark, Extracts(spark, data_dir, lake), lake)
    ).drop("error")


def raw_files_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build Silver from the raw Bronze files, allowing for header variations, and return load metrics per dataset."""
    lake = lake or Lake.fresh(spark)
    inputs = RawCsvFiles(read_source(spark, data_dir, "stored_files"), lake)
    return outcome_table(spark, load_silver(spark, inputs, lake)).drop("error")


def silver_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate video records, keeping the first occurrence of each with its occurrence count."""
    return deduplicate_keep_first(
        read_dataset(spark, data_dir, "music_videos"), count_as="n_copies"
    ).drop("loaded_at")
