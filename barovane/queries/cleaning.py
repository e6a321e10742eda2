"""Queries that validate, parse and route incoming rows."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import audits, parsing
from barovane.plans import screening
from barovane.queries import sql_terms as terms
from barovane.schemas import CSV_FIELDS, FLOAT_FIELDS, MESSAGE_FIELDS, STORED_COLUMNS
from barovane.sources.snapshot import Snapshot, create_scratch_store


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data line's field count and whether the line can be parsed."""
    return screening.screen_lines(
        Snapshot(spark, folder).lines(), create_scratch_store(spark)
    )


VALIDATE_RECORDS_SQL = f"""
SELECT file_id, line_no, len(fields)::INTEGER AS field_count, accepted FROM {terms.PARSED_LINES}
"""


def parse_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted archive lines into typed columns, keeping rows with invalid values."""
    parsed = parsing.parse_lines(Snapshot(spark, folder).lines())
    return parsed.select("file_id", "line_no", *MESSAGE_FIELDS)


PARSE_MEASUREMENTS_SQL = f"""
SELECT file_id, line_no, {terms.FIELDS} FROM {terms.PARSED_LINES} WHERE accepted
"""


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values parsed as null, by cause, for each file and float field."""
    return audits.float_field_report(Snapshot(spark, folder).lines())


CLEAN_READINGS_SQL = f"""
SELECT file_id, field_name, count(value) AS valid_count, count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '' AND NOT is_number) AS unparsable_count,
    count(*) FILTER (is_number AND value IS NULL) AS overflow_count,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT *, regexp_full_match(text, {terms.DECIMAL_PATTERN}) AS is_number,
        {terms.parse_decimal("text")} AS value
    FROM (
        SELECT file_id, unnest({list(CSV_FIELDS)}) AS field_name, unnest(fields) AS text
        FROM {terms.PARSED_LINES} WHERE accepted))
WHERE field_name IN {FLOAT_FIELDS} GROUP BY ALL
"""


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw sensor id string in the archive to its normalized id."""
    return audits.sensor_id_variants_report(Snapshot(spark, folder).lines())


CLEAN_IDS_SQL = f"""
SELECT fields[1] AS id_text, sensor_id, {terms.parse_integer("fields[1]")} IS NULL AS defaulted,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM {terms.PARSED_LINES} WHERE accepted GROUP BY ALL
"""


def derive_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add the day and hour key columns to each pending write."""
    writes = Snapshot(spark, folder).pending_writes().dropDuplicates(["write_id"])
    return parsing.with_time_keys(writes).select("write_id", *STORED_COLUMNS)


DERIVE_TIME_KEYS_SQL = (
    f"SELECT write_id, {', '.join(STORED_COLUMNS)} FROM {terms.WRITES}"
)


def route_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target dataset or reject reason for each pending write."""
    return screening.screen_writes(
        Snapshot(spark, folder).pending_writes(), create_scratch_store(spark)
    )


ROUTE_DATASETS_SQL = f"""
SELECT write_id,
    CASE WHEN reject_reason IS NULL
        THEN 'sensor_measurements_' || type_key || '_' || replace(day, '-', '_') END AS dataset,
    reject_reason
FROM {terms.WRITES}
"""
