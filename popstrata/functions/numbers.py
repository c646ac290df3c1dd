"""Safe division, and parsing and formatting of decimal-comma numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    substring_index,
    try_divide,
    when,
)

from popstrata.functions.evaluation import let

_DECIMAL_COMMA_PATTERN = r"\A([+-]?)([0-9]+)(?:,([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]+(?:,0+)?\z"
_BIGINT_DIGITS = 19


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(col(denominator) > 0, try_divide(numerator, denominator))


def _format_shortest_scientific(value: Column) -> Column:
    """Format ``value`` in the shortest scientific notation that round-trips. A cast may emit one extra digit."""
    candidates = [
        let(
            format_string(fmt, value),
            lambda text: when(text.try_cast("double") == value, text),
        )
        for fmt in ("%.14e", "%.15e")
    ]
    return regexp_replace(
        coalesce(*candidates, format_string("%.16e", value)), r"\.?0*e", "e"
    )


def format_decimal_comma(value: Column) -> Column:
    """Format a double as the shortest decimal-comma string that round-trips: ``0,05``, ``12345678,0``, ``9,5e-05``.

    Scientific notation is used for nonzero magnitudes below 0.0001 or at least 1e16. Nulls are preserved.
    """
    magnitude = F.abs(value)
    scientific = _format_shortest_scientific(value)
    positional = regexp_replace(
        scientific.try_cast("decimal(38,21)").cast("string"), r"(?<!\.)0+\z", ""
    )
    cast_is_positional = (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7))
    text = (
        when(cast_is_positional, value.cast("string"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), positional)
        .when(value.isNotNull(), scientific)
    )
    return replace(text, lit("."), lit(","))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a string such as ``120``, ``0,05`` or ``9,5e-05`` as a double; return null for any other format."""
    return when(
        text.rlike(_DECIMAL_COMMA_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )


def parse_whole_decimal_comma(text: Column) -> Column:
    """Like `parse_decimal_comma`, but return a bigint, or null if the number is fractional or out of range.

    The digits are shifted with string operations, because a double loses precision beyond 53 bits.
    """
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_COMMA_PATTERN, idx) for idx in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_zeros = shift + length(int_part) - length(digits)
    shifted = concat(sign, digits, repeat(lit("0"), n_zeros.cast("int")))
    integer_text = (
        when(text.rlike(_PLAIN_INTEGER_PATTERN), substring_index(text, ",", 1))
        .when(int_part == "", None)
        .when(digits == "", "0")
        .when(n_zeros.between(0, _BIGINT_DIGITS), shifted)
    )
    return integer_text.try_cast("bigint")
