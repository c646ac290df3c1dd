"""Data lake layer locations and typed table I/O."""

import logging
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from popstrata.session import work_folder
from popstrata.sources.storage import Location

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
LOCATIONS = (*LAYERS, "audit")
SETTINGS_PREFIX = "spark.popstrata.lake."

# Delta requires column mapping by name to allow spaces and punctuation in column names.
_WRITE_OPTIONS = {
    "delta": {"delta.columnMapping.mode": "name", "overwriteSchema": "true"}
}


def typed_name(dataset: str) -> str:
    """Return the name of the typed table stored alongside a Silver dataset's CSV."""
    return f"{dataset}_delta"


@dataclass(frozen=True)
class Lake:
    """The locations of the three layers and of ``audit``, which holds profiles, findings and run records.

    Each location can be any URI that Spark can write to. ``table_format`` may be ``delta`` if Delta Lake is installed.
    """

    bronze: str
    silver: str
    gold: str
    audit: str
    table_format: str = "parquet"

    @classmethod
    def under(cls, root: str, table_format: str = "parquet") -> Self:
        """Return a lake whose locations are subdirectories of ``root``."""
        return cls(*(f"{root.rstrip('/')}/{name}" for name in LOCATIONS), table_format)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Return an empty lake in the shared working directory, for jobs that aren't given a lake."""
        return cls.under(work_folder(spark, "lake"))

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the lake defined by `settings` in the session configuration, if any."""
        if spark.conf.get(f"{SETTINGS_PREFIX}gold", None) is None:
            return None
        return cls(
            *(spark.conf.get(SETTINGS_PREFIX + field.name) for field in fields(cls))
        )

    def settings(self) -> dict[str, str]:
        """Return the session configuration that points reports at this lake's stored tables."""
        return {SETTINGS_PREFIX + name: value for name, value in asdict(self).items()}

    def path(self, layer: str, name: str) -> str:
        return f"{getattr(self, layer)}/{name}"

    def write_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        path = self.path(layer, name)
        options = _WRITE_OPTIONS.get(self.table_format, {})
        df.write.format(self.table_format).options(**options).mode("overwrite").save(
            path
        )
        log.info("Wrote %s.", path)
        return self._load(df.sparkSession, path, df.schema)

    def read_table(
        self,
        spark: SparkSession,
        layer: str,
        name: str,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table; raise `MissingInputError` if it was never written.

        If ``schema`` is given, the table must contain its columns with matching types. Extra columns pass through.
        """
        path = self.path(layer, name)
        Location(spark, path).require()
        df = self._load(spark, path, None)
        actual_types = {field.name: field.dataType for field in df.schema}
        if mismatches := [
            field.simpleString()
            for field in schema or ()
            if actual_types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"{path} lacks the declared columns {', '.join(mismatches)}."
            )
        return df

    def _load(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        # Delta stores the schema in its transaction log and rejects a user-specified schema.
        return spark.read.load(
            path, self.table_format, None if self.table_format == "delta" else schema
        )
