"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kithrank.queries import sql
from tests.support.datasets import SCHEMAS


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_statement(name: str, data_dir: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return (
        duck(data_dir)
        .sql(f"SELECT {columns} FROM ({sql.build_statement(name)})")
        .fetchall()
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(result)
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result has exactly the expected rows, in any order and within floating-point tolerance."""
    actual = rows(result)
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got!r}, expected {wanted!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the statement run in DuckDB."""
    actual = _strip_timezones(result)
    expected = duck(data_dir).sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, rows(expected))


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    result.collect()
    return get_physical_plan(result)


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    timestamp_ntz = pa.timestamp("us")
    fields = [
        field.with_type(timestamp_ntz) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(unsorted_rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list) else _round_if_float(value),
            )
            for value in row
        ]

    return sorted(unsorted_rows, key=sort_key)


def _round_if_float(value):
    return round(value, 7) if isinstance(value, float) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
