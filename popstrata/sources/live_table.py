"""A Parquet table that supports atomic writes with concurrent readers.

Spark's overwrite mode clears a directory before writing to it. Here, each write goes to a new directory and is
committed by a single journal entry listing the table's directories. Readers see either the old or the new
snapshot in full, and partial writes are never visible.

A run deletes the directories it wrote once they are superseded. It never deletes those from earlier runs, because
only stored metadata shows that they belong to the table; `stale_folders` lists them for the lake's maintainer.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, rank
from pyspark.sql.types import StructType

from popstrata.operators.combine import union_all
from popstrata.sources.extracts import literal_table
from popstrata.sources.storage import Journal, Location, TempFolder

# The table is compacted once change sets and appends exceed this count, which bounds the merge-on-read cost.
MAX_CHANGE_SETS = 16

_JOURNAL, _DATA = "_journal", "data"
# Directories written by this run and not yet deleted, keyed by table and shared across `LiveTable` instances.
_written: dict[str, list[TempFolder]] = defaultdict(list)


def _referenced_folders(state: dict) -> list[str]:
    return (
        [state["base"], *state.get("additions", ()), *state["changes"]] if state else []
    )


def stale_folders(layer: Location) -> Iterator[str]:
    """Yield the data directories of a layer's live tables that neither the current nor the previous snapshot references.

    Call this only while nothing is writing to the layer, because staged but uncommitted data also appears stale.
    """
    for name, n_bytes in layer.entries():
        if n_bytes is None and (state := Journal(layer / name / _JOURNAL).last()):
            in_use = {*_referenced_folders(state), *state.get("previous", ())}
            data_folders = (
                entry
                for entry, _ in (layer / name).entries()
                if TempFolder.could_be_named(entry, _DATA)
            )
            yield from (
                f"{layer.uri}/{name}/{folder}"
                for folder in data_folders
                if folder not in in_use
            )


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write and the journal entry that its commit must follow."""

    folder: str
    after: dict


class LiveTable:
    """A single-writer, multi-reader table at ``path``. Merges require a non-null ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = path
        self._spark = spark
        self._key = list(key)
        self._root = Location(spark, path)
        self._journal = Journal(self._root / _JOURNAL)
        self._own_folders = _written[self._root.qualified_uri()]

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame before the first commit."""
        return self._content(self._journal.last())

    def publish(self, rows: DataFrame) -> None:
        """Atomically overwrite the table."""
        self.commit(self.stage(rows))

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write the data without committing it (the first phase of `publish`)."""
        last_entry = self._journal.last()
        return StagedWrite(self._write(self._conform(rows)), last_entry)

    def commit(self, staged: StagedWrite) -> None:
        """Make staged data visible (the second phase of `publish`). Fails if the table has changed since `stage`."""
        self._advance(staged.after, base=staged.folder, additions=[], changes=[])

    def last_load(self) -> int:
        """Return the number of the last merged load, or 0 if there is none."""
        return self._journal.last().get("load_no", 0)

    def needs_load(self, load_no: int) -> bool:
        """Return whether a load has yet to be merged. Load numbers start at 1 and must be consecutive."""
        last_load_no = self.last_load()
        if load_no > last_load_no + 1:
            raise ValueError(
                f"{self.path} needs load {last_load_no + 1} before load {load_no}."
            )
        return load_no > last_load_no

    def merge(
        self, rows: DataFrame, load_no: int, deleted_keys_df: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys, and delete the keys in ``deleted_keys_df``.

        Only the changes are written. Merging the same load again is a no-op.
        """
        if not self.needs_load(load_no):
            return
        state = self._journal.last()
        if not state:
            self._advance(
                state,
                base=self._write(self._conform(rows)),
                changes=[],
                load_no=load_no,
            )
            return
        changes_df = self._conform(rows).withColumn("_deleted", lit(False))
        if deleted_keys_df is not None:
            changes_df = union_all(
                [
                    changes_df,
                    deleted_keys_df.select(*self._key, lit(True).alias("_deleted")),
                ]
            )
        self._extend(state, "changes", changes_df, load_no)

    def append(self, rows: DataFrame, load_no: int) -> None:
        """Like `merge`, but for rows whose keys have never been in the table. Reading them back requires no join."""
        if not (state := self._journal.last()):
            self.merge(rows, load_no)
        elif self.needs_load(load_no):
            self._extend(state, "additions", self._conform(rows), load_no)

    def _extend(self, state: dict, part: str, rows: DataFrame, load_no: int) -> None:
        manifest = {
            "base": state["base"],
            "additions": state.get("additions", []),
            "changes": state["changes"],
        }
        manifest[part] = [*manifest[part], self._write(rows)]
        if len(manifest["additions"]) + len(manifest["changes"]) > MAX_CHANGE_SETS:
            manifest = {
                "base": self._write(self._content(manifest)),
                "additions": [],
                "changes": [],
            }
        self._advance(state, **manifest, load_no=load_no)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _write(self, rows: DataFrame) -> str:
        folder = TempFolder(self._root, _DATA)
        self._own_folders.append(folder)
        # Sort by key so that selective reads can skip irrelevant Parquet pages.
        (rows.sortWithinPartitions(self._key) if self._key else rows).write.parquet(
            folder.uri
        )
        return folder.name

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def _content(self, manifest: dict) -> DataFrame:
        if not manifest:
            return literal_table(self._spark, [], self.schema)
        base_df = union_all(
            self._scan(folder, self.schema)
            for folder in (manifest["base"], *manifest.get("additions", ()))
        )
        if not manifest["changes"]:
            return base_df
        change_schema = StructType(list(self.schema)).add("_deleted", "boolean")
        changes_df = union_all(
            self._scan(folder, change_schema).withColumn("_age", lit(age))
            for age, folder in enumerate(reversed(manifest["changes"]))
        )
        ranked_df = changes_df.withColumn(
            "_rank", rank().over(Window.partitionBy(*self._key).orderBy("_age"))
        )
        upserts_df = ranked_df.filter("_rank = 1 AND NOT _deleted")
        unchanged_df = base_df.join(changes_df, self._key, "left_anti")
        return unchanged_df.select(self.schema.names).union(
            upserts_df.select(self.schema.names)
        )

    def _advance(self, old_state: dict, **updates) -> None:
        """Commit, then delete this run's directories that neither the new nor the previous snapshot references."""
        new_state = self._journal.append(
            {**old_state, **updates, "previous": _referenced_folders(old_state)},
            old_state,
        )
        in_use = {*_referenced_folders(old_state), *_referenced_folders(new_state)}
        for folder in [
            folder for folder in self._own_folders if folder.name not in in_use
        ]:
            folder.remove()
            self._own_folders.remove(folder)
