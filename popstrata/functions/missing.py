"""Missing-value normalization for the manually maintained datasets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, expr, octet_length, when
from pyspark.sql.types import DataType

from popstrata.functions.names import quoted
from popstrata.schemas import DOUBLE, TEXT

# Strings treated as null in a CSV field: the empty string and the default pandas NA values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_MAX_NULL_MARKER_LENGTH = max(map(len, NULL_MARKERS))


def null_if_missing(text: Column) -> Column:
    """Replace null markers with null. Input isn't trimmed, so padded markers and whitespace-only strings are kept."""
    exceeds_marker_length = octet_length(text) > _MAX_NULL_MARKER_LENGTH
    return when(
        exceeds_marker_length
        | ~array_contains(expr(f"array({_NULL_MARKERS_SQL})"), text),
        text,
    )


def null_if_empty(text: Column) -> Column:
    """Replace only the empty string with null."""
    return when(text != "", text)


def _transform_columns_by_type(
    df: DataFrame, templates: Mapping[DataType, str]
) -> DataFrame:
    """Transform each column with the SQL template for its data type, where ``{0}`` is the column placeholder."""
    columns = (
        (quoted(field.name), templates.get(field.dataType, "{0}"))
        for field in df.schema
    )
    return df.selectExpr(
        [f"{template.format(name)} AS {name}" for name, template in columns]
    )


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Replace null markers in string columns and NaN in double columns with null."""
    is_null_marker = f"octet_length({{0}}) <= {_MAX_NULL_MARKER_LENGTH} AND {{0}} IN ({_NULL_MARKERS_SQL})"
    return _transform_columns_by_type(
        df, {TEXT: f"IF({is_null_marker}, NULL, {{0}})", DOUBLE: "nanvl({0}, NULL)"}
    )


def with_empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, leaving other null markers unchanged."""
    return _transform_columns_by_type(df, {TEXT: "nullif({0}, '')"})


def normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0 so that equal records are also byte-identical."""
    return _transform_columns_by_type(df, {DOUBLE: "{0} + 0D"})
