"""Helpers for normalizing artist, group and column names and quoting identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
)

# Unicode whitespace characters trimmed from both ends of a name.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
CREDIT_SEPARATOR = " & "


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain spaces, dots or backticks."""
    return "`{}`".format(name.replace("`", "``"))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def normal_form(name: Column | str) -> Column:
    """Normalize a name for use as a join key by lowercasing it and trimming whitespace."""
    return btrim(lower(name), lit(WHITESPACE))


def normalize_alphanumeric(name: Column | str) -> Column:
    """Lowercase a name and remove whitespace, punctuation and invisible characters; return null if nothing remains."""
    return nullif(regexp_replace(lower(name), r"[^\p{L}\p{M}\p{N}]+", ""), lit(""))


def parse_credited_artists(credit: Column) -> Column:
    """Split a credit such as ``a & b`` into distinct, normalized artist names."""
    artists = transform(split(credit, CREDIT_SEPARATOR), normal_form)
    return array_remove(array_distinct(artists), "")


def standard_column_name(name: Column | str) -> Column:
    """Convert a header field to snake case: ``Length (s)`` becomes ``length_s``."""
    snake_case = regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "_")
    return coalesce(nullif(btrim(snake_case, lit("_")), lit("")), lit("unnamed"))
