"""Reusable DuckDB expressions and subqueries for composing each query's SQL."""

from barovane.schemas import (
    CSV_FIELDS,
    FLOAT_FIELDS,
    MESSAGE_FIELDS,
    READING_COLUMNS,
    ROW_KEY,
)

KEY_COLUMNS = ", ".join(ROW_KEY)
COLUMNS = ", ".join(READING_COLUMNS)
FIELDS = ", ".join(MESSAGE_FIELDS)
FLOATS = ", ".join(FLOAT_FIELDS)
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def each(columns: tuple[str, ...], template: str, separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in columns)


def figures(*measures: str) -> str:
    """Return SQL for the count, minimum, maximum and mean of each measure."""
    return each(
        measures,
        "count({0}) AS {0}_count, min({0}) AS {0}_min, max({0}) AS {0}_max, avg({0}) AS {0}_mean",
    )


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses optionally signed ASCII digits as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses an ASCII decimal number as a finite float, or null if invalid."""
    float_expr = finite_or_null(f"try_cast({expr} AS FLOAT)")
    return (
        f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN {float_expr} END"
    )


def is_date(expr: str) -> str:
    """Return a SQL predicate that checks for a valid date in yyyy-MM-dd format."""
    return (
        rf"(regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') "
        f"AND try_cast({expr} AS DATE) IS NOT NULL)"
    )


def split_fields(line: str) -> str:
    """Return SQL that splits a semicolon-delimited line into a list of trimmed fields."""
    trimmed = f"regexp_replace(field, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    return f"[{trimmed} FOR field IN string_split({line}, ';')]"


def seconds(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def latest_per_key(relation: str, order_by: str, key_columns: str = KEY_COLUMNS) -> str:
    """Return a subquery that deduplicates by key, keeping the row with the highest ``order_by``."""
    row_number = (
        f"row_number() OVER (PARTITION BY {key_columns} ORDER BY ({order_by}) DESC)"
    )
    return f"(FROM {relation} QUALIFY {row_number} = 1)"


def upsert(target: str, source: str) -> str:
    """Return a subquery that upserts ``source`` into ``target`` by row key."""
    return f"""(
        SELECT {COLUMNS} FROM {source}
        UNION ALL SELECT {COLUMNS} FROM {target} ANTI JOIN {source} USING ({KEY_COLUMNS}))"""


def routed(relation: str) -> str:
    """Return a subquery that adds ``type_key``, ``day``, ``hour`` and ``reject_reason``."""
    hour_expr = parse_integer(
        "split_part(split_part(timestamp, 'T', 2), ':', 1)", "INTEGER"
    )
    return f"""(
        SELECT *, lower(sensor_type) AS type_key, split_part(timestamp, 'T', 1) AS day,
            coalesce({hour_expr}, 0) AS hour,
            CASE WHEN NOT regexp_full_match(sensor_type, '[A-Za-z0-9_]+') THEN 'bad_type'
                WHEN NOT {is_date("day")} THEN 'bad_day'
                WHEN try_cast(sensor_id AS INTEGER) IS NULL THEN 'bad_id' END AS reject_reason
        FROM {relation})"""


def with_event_time(relation: str) -> str:
    """Return a subquery of rows with valid naive timestamps, adding ``time`` and ``hour_start``."""
    return rf"""(
        SELECT *, try_cast(timestamp AS TIMESTAMP) AS time, date_trunc('hour', time) AS hour_start
        FROM {relation}
        WHERE time IS NOT NULL AND regexp_full_match(
            timestamp, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'))"""


def _with_finite_floats(table: str) -> str:
    return f"(SELECT * REPLACE ({each(FLOAT_FIELDS, finite_or_null('{0}') + ' AS {0}')}) FROM {table})"


HOT = f"(SELECT *, lower(sensor_type) AS type_key FROM {_with_finite_floats('measurements')})"
COLD = f"(SELECT *, lower(sensor_type) AS type_key FROM {_with_finite_floats('cold_measurements')})"
TIMESTAMPED_READINGS = with_event_time(HOT)
TEMPERATURES = f"(FROM {TIMESTAMPED_READINGS} WHERE temperature IS NOT NULL)"
HAS_VALID_COORDINATES = (
    "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
)

WRITES = routed(f"(SELECT DISTINCT * FROM {_with_finite_floats('pending_inserts')})")
LATEST_WRITES = latest_per_key(
    f"(FROM {WRITES} WHERE reject_reason IS NULL)", "write_id"
)

LINES = r"(SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line FROM archive_lines)"
DATA_LINES = f"(FROM {LINES} WHERE line_no > 1 AND line <> '')"
SPLIT_LINES = f"(SELECT *, {split_fields('line')} AS fields FROM {DATA_LINES})"
_PARSED_FLOATS = ", ".join(
    f"{parse_decimal(f'fields[{CSV_FIELDS.index(name) + 1}]')} AS {name}"
    for name in FLOAT_FIELDS
)
PARSED_LINES = routed(f"""(
    SELECT *, len(fields) >= {len(CSV_FIELDS)} AS accepted,
        coalesce({parse_integer("fields[1]")}, 0) AS sensor_id,
        fields[2] AS sensor_type, fields[6] AS timestamp, {_PARSED_FLOATS}
    FROM {SPLIT_LINES})""")
ROUTED_LINES = f"(FROM {PARSED_LINES} WHERE accepted AND reject_reason IS NULL)"
LATEST_LINES = latest_per_key(ROUTED_LINES, "file_id, line_no")

MESSAGES = "(SELECT DISTINCT * FROM topic_messages)"
_FLOATS_ARE_VALID = each(
    FLOAT_FIELDS,
    "((body ->> '{0}') IS NULL OR isfinite(try_cast((body -> '{0}')::VARCHAR AS FLOAT)))",
    " AND ",
)
DECODED_MESSAGES = f"""(
    SELECT * EXCLUDE (body),
        coalesce(json_type(body) = 'OBJECT' AND {_FLOATS_ARE_VALID} AND (
            (body ->> 'sensor_id') IS NULL
            OR {parse_integer("(body -> 'sensor_id')::VARCHAR")} IS NOT NULL), false) AS decoded,
        coalesce(try_cast(body ->> 'sensor_id' AS BIGINT), 0) AS sensor_id,
        {each(("sensor_type", "day", "timestamp"), "coalesce(body ->> '{0}', '') AS {0}")},
        {each(FLOAT_FIELDS, "try_cast(body ->> '{0}' AS FLOAT) AS {0}")}
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS body FROM {MESSAGES}))"""
CLASSIFIED_MESSAGES = routed(f"(SELECT * EXCLUDE (day) FROM {DECODED_MESSAGES})")
ROUTED_MESSAGES = (
    f"(FROM {CLASSIFIED_MESSAGES} WHERE decoded AND reject_reason IS NULL)"
)
LATEST_MESSAGES = latest_per_key(ROUTED_MESSAGES, "msg_offset, partition_no")

_COALESCED_COUNTERS = each(
    ("records_read", "records_written", "records_rejected"), "coalesce({0}, 0) AS {0}"
)
INGEST_LOG = f"""(
    SELECT DISTINCT * REPLACE ({_COALESCED_COUNTERS}),
        time_bucket(INTERVAL 10 SECOND, logged_at) AS window_start
    FROM ingest_log)"""
SUBSET_MEMBERS = "(SELECT DISTINCT * FROM sensor_subsets)"
