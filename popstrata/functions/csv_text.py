"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader requires one schema for all files, provides no record numbers and ignores malformed quoting.
Raw files each have their own header and must be validated individually, so they are parsed with
regular expressions instead. None of the patterns backtrack: matching takes linear time and doesn't grow the stack.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    transform,
    when,
)

from popstrata.functions.evaluation import let

SEPARATOR, GOLD_SEPARATOR = ",", ";"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'


def apply_with_layer_separator(
    func: Callable[[Column, str], Column], text: Column
) -> Column:
    """Apply ``func(text, separator)`` using the separator of the layer in the ``container`` column."""
    return when(col("container") == "gold", func(text, GOLD_SEPARATOR)).otherwise(
        func(text, SEPARATOR)
    )


def _quoted_field_pattern(separator: str) -> str:
    """Build a regex for a quoted field up to its closing quote. Only a quote at the start of a field opens one."""
    return rf'"(?<![^{separator}\n]"){_QUOTED_CONTENT_PATTERN}'


def _record_pattern(separator: str) -> str:
    return rf'(?:[^"\r\n]+|{_quoted_field_pattern(separator)}"?|"|\r(?!\n))++'


def split_records(text: Column, separator: str) -> Column:
    """Split CSV text into raw records, including the header and skipping empty lines.

    A record ends at LF or CRLF outside quotes. An unterminated quote consumes the rest of the text.
    """
    return regexp_extract_all(text, lit(_record_pattern(separator)), 0)


def first_record(text: Column, separator: str) -> Column:
    """Return the first record as defined by `split_records`, or an empty string if there is none."""
    return regexp_extract(text, _record_pattern(separator), 0)


def ends_in_quotes(text: Column, separator: str) -> Column:
    """Check whether the text ends inside an unterminated quoted field."""
    return ~text.rlike(
        rf'\A(?:[^"]+|{_quoted_field_pattern(separator)}"|(?<=[^{separator}\n])")*+\z'
    )


def count_fields(record: Column, separator: str) -> Column:
    """Count the fields in a raw record."""
    return (
        octet_length(
            regexp_replace(
                record,
                rf'"{_QUOTED_CONTENT_PATTERN}[^{separator}]*|[^{separator}]+',
                "",
            )
        )
        + 1
    )


def most_fields(records: Column, separator: str) -> Column:
    """Return the maximum field count in an array of raw records, or null if the array is empty."""
    return array_max(transform(records, lambda record: count_fields(record, separator)))


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    trailing_text = regexp_replace(field, quoted_pattern, "")
    return when(field.startswith('"'), concat(unescaped, trailing_text)).otherwise(
        field
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a raw record into unquoted fields, without trimming whitespace."""
    field = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{separator}]*+){separator}'
    raw_fields = regexp_extract_all(concat(record, lit(separator)), lit(field), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, separator)
    )


def _suffix_duplicate_names(header: Column, joint: str) -> Column:
    """Suffix each duplicate name with its number of previous occurrences."""

    def add_suffix(name: Column, index: Column) -> Column:
        n_previous = index - array_size(array_remove(F.slice(header, 1, index), name))
        return concat_ws(
            joint, name, array_remove(array(n_previous), 0).cast("array<string>")
        )

    return transform(header, add_suffix)


def distinct_names(header: Column, joint: str = ".") -> Column:
    """Build unique column names from header fields by appending ``.1``, ``.2`` and so on to duplicates.

    Falls back to searching for the first unused suffix only if that causes a collision, as in ``a, a.1, a``.
    """

    def append_unique_name(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), array_size(acc))
        candidates = transform(
            suffixes, lambda n: concat(name, lit(joint), n.cast("string"))
        )
        unique_name = when(
            array_contains(acc, name), array_except(candidates, acc)[0]
        ).otherwise(name)
        return concat(acc, array(unique_name))

    def null_if_duplicates(names: Column) -> Column:
        return when(array_distinct(names) == names, names)

    fallback = aggregate(header, array().cast("array<string>"), append_unique_name)
    return coalesce(
        null_if_duplicates(header),
        let(_suffix_duplicate_names(header, joint), null_if_duplicates),
        fallback,
    )


def parse_column_names(header_record: Column) -> Column:
    """Parse a raw header record into unique column names (see `distinct_names`), using the layer's separator."""
    return let(
        header_record,
        lambda record: let(
            apply_with_layer_separator(split_fields, record), distinct_names
        ),
    )
