"""Type inference and casting for CSV field values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, count_if, lit, regexp_replace, when
from pyspark.sql.types import DataType

from popstrata.schemas import BIGINT, TEXT

# Eighteen digits always fit in a bigint.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Regex for the values of each type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": rf"\A *{INTEGER_PATTERN} *\z",
    "double": rf"\A *{DECIMAL_PATTERN} *\z",
    "boolean": r"\A(?i:true|false)\z",
}


def all_match_type(text: Column, type_name: str) -> Column:
    """Aggregate: check whether every non-null value matches the type's pattern."""
    return count_if(~text.rlike(TYPE_PATTERNS[type_name])) == 0


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate: return the name of the narrowest type matching all non-null values; ``string`` if there are none."""
    candidates = (
        when((count(text) > 0) & all_match_type(text, name), name)
        for name in TYPE_PATTERNS
    )
    return coalesce(*candidates, lit("string"))


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null on failure. Accepts spreadsheet-style integers such as ``7.0``."""
    if data_type == TEXT:
        return text
    return (
        regexp_replace(text, r"\.0* *\z", "") if data_type == BIGINT else text
    ).try_cast(data_type)
