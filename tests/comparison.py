"""Comparing a plan's result with the same result stated in DuckDB's SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """The statement's result over the tables in a folder."""
    with duckdb.connect() as database:
        # An odd session zone shows up any statement that depends on it.
        database.execute("SET TimeZone = 'America/St_Johns'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return database.sql(statement).to_arrow_table()


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return "string" if pa.types.is_large_string(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows in an order that the last bits of a double affect only when all other columns are equal."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    order = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    plain = pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in order]
    )
    return list(zip(*(column.to_pylist() for column in plain.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Both have the same column names, types and rows, in any row order."""
    actual_schema, expected_schema = (
        [(f.name, _normalize_type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{actual.column_names}\n{left}\n!=\n{right}"
