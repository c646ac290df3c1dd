"""Prevent expensive expressions, such as JSON and CSV parsing, from being evaluated more than once per row.

Predicate pushdown moves a filter on a projected column below the projection, duplicating the whole
expression. A filter on a generator's output is not pushed down.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator for use in ``select``, so that downstream operations don't re-evaluate it."""
    return explode(array(value))


def expand_struct_once(struct_col: Column) -> Column:
    """Like `evaluate_once`, but expand a struct into one column per field. A null struct yields null columns."""
    return inline(array(struct_col))
