"""CSV I/O with an explicit schema: UTF-8, one header row, quotes escaped by doubling and no whitespace trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from popstrata.functions.csv_text import count_fields
from popstrata.functions.missing import with_missing_as_null
from popstrata.functions.names import column
from popstrata.schemas import TEXT
from popstrata.sources.storage import Location

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_ragged_record"


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Nulls are written as empty fields."""
    df.write.options(**_DIALECT).csv(
        path,
        mode="overwrite",
        sep=separator,
        lineSep="\n",
        emptyValue="",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: list[str],
    separator: str = ",",
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read a CSV file or directory with every column as a raw string. Only empty fields become null.

    The read fails if a header differs from ``columns`` or a record has too many fields; short records are
    padded with nulls. With ``line_sep=None``, line endings are detected per file and normalized to LF inside quotes.
    """
    Location(spark, path).require()
    string_schema = StructType(
        [StructField(name, TEXT) for name in (*columns, _CORRUPT_RECORD_COLUMN)]
    )
    records = spark.read.options(**_DIALECT).csv(
        path,
        schema=string_schema,
        sep=separator,
        lineSep=line_sep,
        multiLine=True,
        enforceSchema=False,
        # The default is NUL, which makes the parser drop NUL characters adjacent to a quote.
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    # Validate in a filter rather than a projection so that column pruning can't remove the check.
    has_extra_fields = count_fields(col(_CORRUPT_RECORD_COLUMN), separator) > len(
        columns
    )
    message = concat_ws(
        " ", lit(f"Too many fields in {path}, in the record of"), column(columns[0])
    )
    return records.filter(
        when(has_extra_fields, raise_error(message)).otherwise(True)
    ).drop(_CORRUPT_RECORD_COLUMN)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read with `read_csv_text`, replace missing-value markers with null and cast columns to ``schema``."""
    records = with_missing_as_null(
        read_csv_text(spark, path, schema.names, separator, line_sep)
    )
    return records.select(
        *(column(field.name).cast(field.dataType) for field in schema)
    )
