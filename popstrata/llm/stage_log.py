"""Checkpoint each stage of a corpus pipeline so that a long run can resume after an interruption."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from popstrata.session import stored
from popstrata.sources.storage import Journal, Location, TempFolder

log = logging.getLogger(__name__)

# A (name, function) pair. The function takes the session, the previous stage's output and the corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageLog:
    """Manages the checkpoints in ``work_dir`` for stages completed on the tables in ``data_dir``.

    Each attempt writes to a new directory, which is committed only once it is recorded in the journal. Stages are
    identified by name and the corpus by path, so use a new ``work_dir`` after changing stage logic or input data.
    """

    def __init__(self, spark: SparkSession, work_dir: str, data_dir: str):
        self._spark = spark
        self._folder = Location(spark, work_dir)
        self._data_dir = data_dir
        self._journal = Journal(self._folder / "_journal")
        corpus_uri = Location(spark, data_dir).qualified_uri()
        self._state = self._journal.last() or {"corpus": corpus_uri, "stages": []}
        if self._state["corpus"] != corpus_uri:
            raise ValueError(
                f"{work_dir} holds the results for {self._state['corpus']}, not for {corpus_uri}."
            )

    def row_counts(self) -> list[tuple[str, int]]:
        """Return the name and output row count of each completed stage, in pipeline order."""
        return [(stage["name"], stage["n_rows"]) for stage in self._state["stages"]]

    def complete(self, stages: Sequence[Stage], documents: DataFrame) -> DataFrame:
        """Resume from the first stage with no checkpoint for its name and position, and return the final output."""
        for stage_index, (name, stage_fn) in enumerate(stages):
            completed = self._state["stages"]
            if stage_index >= len(completed) or completed[stage_index]["name"] != name:
                self._record(
                    stage_index, name, stage_fn(self._spark, documents, self._data_dir)
                )
            checkpoint = self._state["stages"][stage_index]
            log.info("Stage %s gave %d rows.", name, checkpoint["n_rows"])
            documents = self._spark.read.parquet(
                (self._folder / checkpoint["folder"]).uri
            )
        return documents

    def _record(self, stage_index: int, name: str, output: DataFrame) -> None:
        output_dir = TempFolder(self._folder, f"stage-{stage_index + 1}")
        checkpoint = {
            "name": name,
            "folder": output_dir.name,
            "n_rows": stored(output, output_dir.uri).count(),
        }
        stages = [*self._state["stages"][:stage_index], checkpoint]
        self._state = self._journal.append(
            self._state | {"stages": stages}, self._state
        )
