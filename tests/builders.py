"""Test data builders and assertion helpers. All readings are synthetic."""

import io
import json
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barovane.operators.parsing import route
from barovane.schemas import CSV_FIELDS, CSV_HEADER
from barovane.scratch import create_literal_df
from barovane.sources.snapshot import TABLE_SCHEMAS

DEFAULT_READING = {
    "sensor_id": 113,
    "sensor_type": "BME280",
    "location": 7,
    "lat": 48.5,
    "lon": 9.25,
    "timestamp": "2025-06-01T10:00:00",
    "pressure": 100000.0,
    "altitude": None,
    "pressure_sealevel": None,
    "temperature": 20.0,
    "humidity": 50.0,
}


def line(**overrides) -> str:
    """Return the default reading as an archive CSV line, with field overrides applied."""
    reading = DEFAULT_READING | overrides
    return ";".join(
        "" if reading[name] is None else str(reading[name]) for name in CSV_FIELDS
    )


def make_message(**overrides) -> bytes:
    """Return the default reading as a JSON message value, with field overrides applied."""
    return json.dumps(DEFAULT_READING | overrides).encode()


def write_archive_file(path: Path, *lines: str, header: str = CSV_HEADER) -> str:
    """Write an archive file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in (header, *lines)).encode())
    return str(path)


def make_pending_writes(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one pending write per dict of overrides to the default reading, with sequential ids."""
    rows = [
        {"write_id": n} | DEFAULT_READING | override
        for n, override in enumerate(overrides)
    ]
    values = [tuple(row.values()) for row in rows]
    return create_literal_df(spark, values, TABLE_SCHEMAS["pending_inserts"])


def readings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Like :func:`make_pending_writes`, but routed to include all columns of stored readings."""
    return route(make_pending_writes(spark, *overrides))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_data_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
