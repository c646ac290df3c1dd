"""Run the medallion pipeline from Bronze to the Gold exports, with a persistent journal for resuming runs."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from popstrata import star
from popstrata.operators.combine import union_all
from popstrata.plans.enrich import ENRICHED, enrich_silver
from popstrata.plans.export import export_gold
from popstrata.plans.gold import build_gold
from popstrata.plans.inputs import Extracts, Inputs
from popstrata.plans.silver import load_silver
from popstrata.schemas import DATASETS
from popstrata.session import run_concurrently
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.storage import Journal, Location, MissingInputError

log = logging.getLogger(__name__)

STAGES = ("silver", "enrich", "gold", "export")

# The target layer and the datasets that each stage writes as tables.
_STAGE_OUTPUTS = {
    "silver": ("silver", tuple(DATASETS)),
    "enrich": ("silver", (ENRICHED,)),
    "gold": ("gold", star.GOLD_TABLES),
}


class StageError(RuntimeError):
    """Raised when a stage ends without writing all of its output."""


def _run_journal(spark: SparkSession, lake: Lake) -> Journal:
    return Journal(Location(spark, lake.path("audit", "runs")))


def finished_stages(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Map each stage with complete, up-to-date output to the attempt that wrote it."""
    return _run_journal(spark, lake).last().get("finished", {})


def _stage_jobs(
    spark: SparkSession, inputs: Inputs, lake: Lake
) -> dict[str, Callable[[], object]]:
    def run_silver() -> None:
        failures = [
            f"{outcome.dataset}: {outcome.error}"
            for outcome in load_silver(spark, inputs, lake)
            if outcome.error
        ]
        if failures:
            raise StageError("Some datasets were not loaded. " + " ".join(failures))

    return {
        "silver": run_silver,
        "enrich": lambda: enrich_silver(lake, inputs.responses()),
        "gold": lambda: build_gold(spark, lake),
        "export": lambda: export_gold(spark, lake),
    }


def run_stages(
    spark: SparkSession,
    inputs: Inputs,
    lake: Lake,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
) -> None:
    """Run the given stages in pipeline order as one attempt. With ``resume``, skip finished stages.

    Before a stage writes any output, it and all downstream stages are marked unfinished. This ensures that
    partial or stale output is never treated as finished, wherever the run is interrupted.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
        )
    journal = _run_journal(spark, lake)
    jobs = _stage_jobs(spark, inputs, lake)
    attempt = journal.last().get("attempt", 0) + 1
    finished = finished_stages(spark, lake)

    def record_event(stage: str, outcome: str, error: str | None = None) -> None:
        log.info("Attempt %d: stage %s %s.", attempt, stage, outcome)
        event = {"attempt": attempt, "stage": stage, "outcome": outcome, "error": error}
        journal.append(
            {**event, "at": datetime.now(UTC).isoformat(), "finished": finished},
            journal.last(),
        )

    for index, stage in enumerate(STAGES):
        if stage not in stages or (resume and stage in finished):
            continue
        if unfinished := [
            upstream for upstream in STAGES[:index] if upstream not in finished
        ]:
            raise MissingInputError(
                f"Stage {stage} needs the output of stage {unfinished[0]}; run that first."
            )
        finished = {upstream: finished[upstream] for upstream in STAGES[:index]}
        record_event(stage, "started")
        try:
            jobs[stage]()
        except Exception as error:
            record_event(stage, "failed", f"{type(error).__name__}: {error}")
            raise
        finished[stage] = attempt
        record_event(stage, "finished")


def layer_contents(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read each finished stage's tables and return their row counts, total views and the attempt that wrote them."""
    finished = finished_stages(spark, lake)

    def summarize_table(stage: str, layer: str, dataset: str) -> DataFrame:
        df = lake.read_table(
            spark, layer, typed_name(dataset) if layer == "silver" else dataset
        )
        views = next(
            (col(name) for name in ("views", "vues") if name in df.columns), lit(None)
        )
        return df.select(
            lit(layer).alias("layer"),
            lit(dataset).alias("table_name"),
            count("*").alias("n_rows"),
            F.sum(views.cast("bigint")).alias("total_views"),
            lit(finished[stage]).alias("attempt"),
        )

    tables = [
        (stage, layer, name)
        for stage, (layer, names) in _STAGE_OUTPUTS.items()
        if stage in finished
        for name in names
    ]
    if not tables:
        raise MissingInputError(f"No stage has finished in {lake}.")
    return union_all(
        run_concurrently(spark, *(partial(summarize_table, *table) for table in tables))
    )


def medallion_full_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run every stage and summarize the resulting Silver and Gold tables."""
    lake = lake or Lake.fresh(spark)
    run_stages(spark, Extracts(spark, data_dir, lake), lake)
    return layer_contents(spark, lake).drop("attempt")
