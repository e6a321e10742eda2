"""Parse archive lines into typed, routed readings. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from barovane.functions import clock, routing, text
from barovane.schemas import CSV_FIELDS, FLOAT_FIELDS

SHORT_LINE = "short_line"


def is_data_line() -> Column:
    """Match non-empty lines after the header. A file's first line is always treated as its header."""
    return (col("line_no") > 1) & ~col("line").eqNullSafe("")


def is_accepted() -> Column:
    """Match lines that have all the standard fields. Extra fields are allowed."""
    return col("field_count") >= len(CSV_FIELDS)


def is_routed() -> Column:
    """Match classified lines, messages or readings that have no reject reason."""
    return col("reject_reason").isNull()


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and empty lines."""
    return lines.filter(is_data_line())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with their ``field_count`` and an ``accepted`` flag based on it."""
    with_field_count = data_lines(lines).withColumn(
        "field_count", text.field_count(col("line"))
    )
    return with_field_count.withColumn("accepted", is_accepted())


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``fields``, their count, and each standard field as a string (null if missing)."""
    with_fields = lines.withColumn(
        "fields", text.pushdown_barrier(text.trimmed_fields(col("line")))
    )
    field_exprs = [
        f"get(fields, {position}) AS {name}" for position, name in enumerate(CSV_FIELDS)
    ]
    return with_fields.selectExpr("*", "size(fields) AS field_count", *field_exprs)


def with_finite_floats(
    df: DataFrame, columns: Sequence[str] = FLOAT_FIELDS
) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: text.finite_or_null(name) for name in columns})


def clean_readings(df: DataFrame, columns: Sequence[str] = FLOAT_FIELDS) -> DataFrame:
    """Cast string columns to floats. Invalid values become null; no rows are dropped."""
    with_floats = df.withColumns({name: text.to_float(col(name)) for name in columns})
    return with_finite_floats(with_floats, columns)


def clean_ids(df: DataFrame, columns: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Cast string columns to IDs. Invalid values become 0; no rows are dropped."""
    return df.withColumns({name: text.to_sensor_id(col(name)) for name in columns})


def with_time_keys(readings: DataFrame) -> DataFrame:
    """Derive ``day`` and ``hour`` from the timestamp, overwriting any existing values."""
    timestamp = col("timestamp")
    return readings.withColumns(
        {"day": clock.day_of(timestamp), "hour": clock.extract_hour(timestamp)}
    )


def route(readings: DataFrame, upstream_reason: Column | None = None) -> DataFrame:
    """Add the time keys, ``type_key`` and ``reject_reason``, which is null for a routable row.

    ``upstream_reason`` is a reject reason from an earlier check and takes precedence over the
    routing rules.
    """
    reason = routing.reject_reason(col("sensor_type"), col("day"), col("sensor_id"))
    if upstream_reason is not None:
        reason = coalesce(upstream_reason, reason)
    return with_time_keys(readings).withColumns(
        {"type_key": lower("sensor_type"), "reject_reason": reason}
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the typed reading columns to every line."""
    return with_time_keys(clean_readings(clean_ids(split_lines(lines).drop("fields"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the accepted data lines into typed readings, including unroutable ones."""
    return parse_fields(data_lines(lines)).filter(is_accepted())


def classify_lines(lines: DataFrame, routing_rules: bool = True) -> DataFrame:
    """Parse every line and add a ``reject_reason``, without dropping any rows.

    If ``routing_rules`` is false, only short lines are rejected. Only the quarantine needs the raw
    text downstream, so ``line`` is set to null for rows that are not rejected.
    """
    parsed = parse_fields(lines)
    short_line_reason = when(~is_accepted(), SHORT_LINE)
    if routing_rules:
        classified = route(parsed, short_line_reason)
    else:
        classified = parsed.withColumn("reject_reason", short_line_reason)
    return classified.withColumn(
        "line", when(col("reject_reason").isNotNull(), col("line"))
    )
