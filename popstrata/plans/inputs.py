"""Input sources for the medallion pipeline: Parquet extracts or manually maintained CSV files."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from popstrata.functions.csv_text import distinct_names
from popstrata.functions.evaluation import evaluate_once
from popstrata.functions.missing import with_missing_as_null
from popstrata.functions.names import column, standard_column_name
from popstrata.functions.value_types import infer_narrowest_type, try_parse_as
from popstrata.operators.combine import lookup_join
from popstrata.operators.ordered import OrderedGroups, sum_before
from popstrata.schemas import DATASETS, ORIGIN_COLUMNS, data_columns, data_fields
from popstrata.session import stored
from popstrata.sources import files
from popstrata.sources.csv import read_csv, write_csv
from popstrata.sources.extracts import read_source
from popstrata.sources.lake import Lake
from popstrata.sources.responses import read_landed_responses
from popstrata.sources.storage import MissingInputError

# Maps standardised headers in the manually maintained files to their declared column names.
HEADER_ALIASES = {
    "born_date": "birth_date",
    "date": "release_date",
    "date_of_birth": "birth_date",
    "fan_club": "fanclub_name",
    "first_line_up": "orig_members",
    "group": "group_name",
    "height": "height_cm",
    "length_s": "duration_s",
    "no_of_members": "members",
}

# JSON column holding a record's raw values that failed to parse as their column's type.
UNPARSED = "unparsed_values"
_RESERVED_COLUMNS = (*ORIGIN_COLUMNS, UNPARSED)
# Exceeding this many undeclared columns means the files mix datasets or are missing headers.
MAX_EXTRA_COLUMNS = 1000


class Inputs(Protocol):
    """Input source interface for a pipeline run."""

    def records(
        self, dataset: str, materialize: files.Materializer = stored
    ) -> DataFrame:
        """Return a dataset's Bronze records: declared columns first, then any extras, with missing values as null.

        ``materialize`` persists any intermediate table that the records are read from.
        """

    def responses(self) -> DataFrame:
        """Return the landed responses from the statistics service."""


class Extracts:
    """Input source for the Parquet extracts in ``data_dir``. Each dataset is written to Bronze as CSV and read back."""

    def __init__(self, spark: SparkSession, data_dir: str, lake: Lake):
        self._spark = spark
        self._data_dir = data_dir
        self._lake = lake

    def records(
        self, dataset: str, materialize: files.Materializer = stored
    ) -> DataFrame:
        path = self._lake.path("bronze", dataset)
        write_csv(read_source(self._spark, self._data_dir, dataset), path)
        return read_csv(self._spark, path, DATASETS[dataset])

    def responses(self) -> DataFrame:
        return read_source(self._spark, self._data_dir, "stats_responses")


def _column_names(dataset: str) -> Column:
    """Map a file's header to unique Silver column names that don't collide with reserved columns."""
    declared_columns = DATASETS[dataset].names
    aliases = {
        header: name
        for header, name in HEADER_ALIASES.items()
        if name in declared_columns
    }
    alias_map = map_from_arrays(lit(list(aliases)), lit(list(aliases.values())))
    standard_names = transform("header", standard_column_name)
    names = concat(
        lit(list(_RESERVED_COLUMNS)),
        transform(standard_names, lambda name: coalesce(alias_map[name], name)),
    )
    return F.slice(
        distinct_names(names, "_"), len(_RESERVED_COLUMNS) + 1, array_size("header")
    )


def _infer_extra_fields(
    valid_files: DataFrame, schema: StructType
) -> list[StructField]:
    """Return fields for the columns not in ``schema``, sorted by name, with types inferred from all their values."""
    files_with_extras = valid_files.filter(
        array_size(array_except("header", lit(schema.names))) > 0
    )
    cells = files.file_cells(files_with_extras).filter(
        ~col("column_name").isin(schema.names)
    )
    inferred_types = (
        cells.groupBy("column_name")
        .agg(infer_narrowest_type(col("value")))
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(inferred_types) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_EXTRA_COLUMNS} undeclared columns; check their headers."
        )
    return [
        StructField(name, DataType.fromDDL(type_name))
        for name, type_name in sorted(inferred_types)
    ]


def _cast_fields(raw_records: DataFrame, fields: list[StructField]) -> DataFrame:
    """Cast each field to its type, collecting the raw values that fail to parse in the `UNPARSED` map column."""
    parsed = {
        field.name: try_parse_as(column(field.name), field.dataType) for field in fields
    }
    map_args = (
        arg
        for name, value in parsed.items()
        for arg in (lit(name), when(value.isNull(), column(name)))
    )
    unparsed = map_filter(
        create_map(*map_args), lambda _, raw_value: raw_value.isNotNull()
    )
    typed_columns = (value.alias(name) for name, value in parsed.items())
    return with_missing_as_null(
        raw_records.select(
            *ORIGIN_COLUMNS, "_place", *typed_columns, unparsed.alias(UNPARSED)
        )
    )


def _with_line_offset(valid_files: DataFrame) -> DataFrame:
    """Add ``lines_before``, the cumulative record count of all files that landed earlier."""
    order_by = ["modified_at", "file_name", "file_id"]
    record_counts = files.one_per_file(valid_files).select(*order_by, "n_records")
    offsets = OrderedGroups(record_counts, [], order_by).scan(
        lines_before=sum_before(col("n_records"))
    )
    return lookup_join(
        valid_files, offsets.select("file_id", "lines_before"), "file_id"
    )


class RawCsvFiles:
    """Input source for the raw Bronze CSV files in ``source_files`` and the responses landed in the lake.

    A dataset consists of the files with its table name, or its override in ``table_names``, in arrival order.
    Headers may vary between files: they are standardised so that spelling variants match, and undeclared
    columns are preserved. Invalid files are listed in the audit table ``failed_<dataset>``.

    A value that fails to parse as its column's type, such as a duration of ``3:45``, becomes null and is listed in the
    audit table ``unparsed_<dataset>``. The dataset then gets an additional `UNPARSED` column, so that no raw value
    is lost and records that differ only in such values aren't treated as duplicates.
    """

    def __init__(
        self,
        source_files: DataFrame,
        lake: Lake,
        table_names: Mapping[str, str] | None = None,
    ):
        self._delivered = source_files
        self._lake = lake
        self._table_names = table_names or {}

    def records(
        self, dataset: str, materialize: files.Materializer = stored
    ) -> DataFrame:
        schema = DATASETS[dataset]
        valid_files = self._sound_files(dataset, materialize)
        fields = [*data_fields(schema), *_infer_extra_fields(valid_files, schema)]
        lineage = (
            "lines_before + record_no AS line_no",
            "modified_at AS loaded_at",
            "(file_name, record_no) AS _place",
        )
        raw_records = files.extract_named_fields(
            _with_line_offset(valid_files), [field.name for field in fields], *lineage
        )
        records = materialize(_cast_fields(with_missing_as_null(raw_records), fields))
        parse_failures = records.select(
            "line_no", "_place.*", explode(UNPARSED).alias("column_name", "value")
        )
        if self._lake.write_table(
            parse_failures, "audit", f"unparsed_{dataset}"
        ).isEmpty():
            return records.drop("_place", UNPARSED)
        return records.drop("_place").withColumn(
            UNPARSED, when(size(UNPARSED) > 0, to_json(UNPARSED))
        )

    def responses(self) -> DataFrame:
        return read_landed_responses(self._delivered.sparkSession, self._lake)

    def _sound_files(self, dataset: str, materialize: files.Materializer) -> DataFrame:
        table_name = self._table_names.get(dataset, dataset)
        dataset_files = files.csv_files(self._delivered, ["bronze"]).filter(
            col("table_name") == table_name
        )
        has_unknown_header = ~arrays_overlap(
            "header", lit(data_columns(DATASETS[dataset]))
        )
        validated_files = (
            files.validate_files(dataset_files, materialize)
            .withColumn("header", evaluate_once(_column_names(dataset)))
            .withColumn(
                "problem",
                coalesce("problem", when(has_unknown_header, "unknown_header")),
            )
        )
        self._lake.write_table(
            files.failed_files(validated_files), "audit", f"failed_{dataset}"
        )
        valid_files = validated_files.filter(col("problem").isNull())
        if valid_files.isEmpty():
            raise MissingInputError(
                f"Bronze holds no sound CSV file with the table name {table_name}."
            )
        return valid_files
