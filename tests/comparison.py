"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barovane.sources.snapshot import TABLE_SCHEMAS


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(snapshot_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert equal schemas and rows, ignoring row order. Only float64 columns use a tolerance."""
    actual = result.toArrow()
    expected = connect(snapshot_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    approx_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in approx_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + approx_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            if actual_value != expected_value and not (
                name in approx_columns and _close(actual_value, expected_value)
            ):
                rows = [
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual, expected)
                ]
                raise AssertionError(
                    f"{name} differs: got {rows[0]}, expected {rows[1]}"
                )


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _close(actual: float | None, expected: float | None) -> bool:
    return None not in (actual, expected) and math.isclose(
        actual, expected, rel_tol=1e-9, abs_tol=1e-9
    )
