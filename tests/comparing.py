"""Comparing DataFrames with plain values and with the results of DuckDB statements."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from threadpulse.sources.dataset import SCHEMAS


def collect_sorted_rows(result: DataFrame, *names: str) -> list[tuple]:
    """The named columns, or all, as sorted tuples. Nulls come first."""
    rows = map(tuple, result.select(*names or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text."""
    with redirect_stdout(io.StringIO()) as text:
        result.explain("formatted")
    return text.getvalue()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """The rows of a DuckDB statement over the input tables."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view of each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _normalize_schema(table: pa.Table) -> pa.Table:
    """The table without the differences in time zone and nullability between the two engines."""

    def plain_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, plain_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in exact])
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> int:
    """Check names, types and rows, in any order, and return the number of rows."""
    actual = _normalize_schema(result.toArrow())
    with connect_duckdb(data_dir) as connection:
        expected = _normalize_schema(connection.sql(statement).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(
            _values_match(got[name], wanted[name]) for name in got
        ), f"{got} is not {wanted}"
    return actual.num_rows
