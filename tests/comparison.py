"""Compare Spark results with expected rows or with reference SQL."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from popstrata.definitions import with_layer_ctes
from popstrata.schemas import SOURCE_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete DuckDB statement over the source tables in a folder."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns), strict=True)
    )


def query_layer_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement against the SQL definitions of the layers, and return its rows."""
    return collect_rows(run_sql(data_dir, with_layer_ctes(statement)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    exact_key = [
        repr(value.timestamp() if hasattr(value, "tzinfo") else value)
        for value in non_floats
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"found {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that the columns, types and rows match the result of a complete SQL statement."""
    result = _to_arrow(actual)
    expected = run_sql(data_dir, statement)
    assert _columns(result) == _columns(
        expected
    ), f"found {_columns(result)}, expected {_columns(expected)}"
    assert_rows(result, collect_rows(expected))
