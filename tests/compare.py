"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fareflow.catalog import get_sql_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def get_sql_rows(name: str, data_dir: str, *columns: str) -> list[tuple]:
    """Run one of the library's SQL definitions and return the sorted rows."""
    return rows(run_sql(get_sql_definition(name), data_dir), *columns)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_order)


def _order(row: tuple) -> list:
    def sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (1, value)

    return [sort_key(value) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    assert found.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(found), rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
