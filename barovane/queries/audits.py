"""Queries that audit the rows read, stored and changed by loads."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import audits
from barovane.plans.lineage import read_lineage, record_lineage
from barovane.queries import sql_terms as terms
from barovane.schemas import FLOAT_FIELDS
from barovane.sources.snapshot import Snapshot, create_scratch_store


def file_line_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines of each downloaded file by ingestion outcome."""
    snapshot = Snapshot(spark, folder)
    return audits.line_status_report(snapshot.lines(), snapshot.table("archive_files"))


FILE_LINE_ACCOUNTING_SQL = f"""
WITH kept AS (SELECT file_id, line_no, true AS is_kept FROM {terms.LATEST_LINES})
SELECT file_id, file_name, count(line_no) AS lines_read,
    count(*) FILTER (line_no = 1) AS header_lines,
    count(*) FILTER (line_no > 1 AND accepted IS NULL) AS empty_lines,
    count(*) FILTER (NOT accepted) AS rejected_lines,
    count(*) FILTER (accepted AND reject_reason IS NOT NULL) AS unroutable_lines,
    count(*) FILTER (accepted AND reject_reason IS NULL AND is_kept IS NULL) AS superseded_lines,
    count(is_kept) AS kept_lines
FROM archive_lines
LEFT JOIN {terms.PARSED_LINES} USING (file_id, line_no)
LEFT JOIN kept USING (file_id, line_no)
FULL JOIN archive_files USING (file_id)
GROUP BY ALL
"""


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find row keys shared by multiple archive lines, before an upsert deduplicates them."""
    return audits.find_duplicate_keys(Snapshot(spark, folder).lines())


DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT {terms.KEY_COLUMNS}, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    count(DISTINCT [{terms.FLOATS}]) AS version_count,
    max(file_id) AS winning_file_id, max([file_id, line_no])[2] AS winning_line_no
FROM {terms.ROUTED_LINES} GROUP BY ALL HAVING count(*) > 1
"""


def ingest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile archive line counts with hot store row counts for each dataset."""
    snapshot = Snapshot(spark, folder)
    return audits.reconcile(snapshot.lines(), snapshot.readings())


INGEST_RECONCILE_SQL = f"""
WITH archive AS (SELECT {terms.KEY_COLUMNS}, count(*) AS lines FROM {terms.ROUTED_LINES} GROUP BY ALL),
compared AS (
    SELECT type_key, day, sum(lines) AS ingested, sum(lines - 1) AS duplicates,
        count(*) FILTER (sensor_type IS NULL) AS missing, count(sensor_type) AS stored,
        count(*) FILTER (lines IS NULL) AS stored_only
    FROM archive FULL JOIN {terms.HOT} USING ({terms.KEY_COLUMNS}) GROUP BY ALL
), failures AS (
    SELECT if(named, type_key, '') AS type_key, if(named, day, '') AS day, count(*) AS failed
    FROM (
        SELECT *, len(fields) >= 6 AND coalesce(reject_reason, 'bad_id') = 'bad_id' AS named
        FROM {terms.PARSED_LINES} WHERE NOT accepted OR reject_reason IS NOT NULL)
    GROUP BY ALL
)
SELECT type_key, day, {
    terms.each(
        ("ingested", "duplicates", "missing", "stored", "stored_only", "failed"),
        "coalesce({0}, 0)::BIGINT AS {0}",
    )
}
FROM compared FULL JOIN failures USING (type_key, day)
"""


def ingest_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Record lineage for a full archive load and read it back from the lineage table."""
    snapshot = Snapshot(spark, folder)
    store = create_scratch_store(spark)
    run_id = record_lineage(snapshot.lines(), snapshot.table("archive_files"), store)
    return read_lineage(store, run_id)


INGEST_LINEAGE_SQL = f"""
WITH routed AS (FROM {terms.ROUTED_LINES} JOIN archive_files USING (file_id)),
failures AS (
    SELECT file_id, count(*) FILTER (NOT accepted OR reject_reason IS NOT NULL) AS failed
    FROM {terms.PARSED_LINES} GROUP BY ALL
), sources AS (
    SELECT tenant_id, type_key, day, count(*) AS source_files,
        sum(size_bytes)::BIGINT AS source_bytes, last(source_url ORDER BY file_id) AS source_url,
        max(downloaded_at) AS last_downloaded_at, sum(failed)::BIGINT AS records_failed
    FROM (SELECT DISTINCT file_id, type_key, day FROM routed)
    JOIN archive_files USING (file_id) JOIN failures USING (file_id) GROUP BY ALL
), records AS (
    SELECT tenant_id, type_key, day, count(*) AS records_ingested,
        count(DISTINCT ({terms.KEY_COLUMNS})) AS records_stored
    FROM routed WHERE tenant_id IS NOT NULL GROUP BY ALL
)
SELECT concat('lineage-', day, '-', type_key, '-tenant', tenant_id) AS lineage_id,
    * EXCLUDE (records_failed), records_failed
FROM sources JOIN records USING (tenant_id, type_key, day)
"""


def upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pending writes as inserts, updates or unchanged rows against the hot store."""
    snapshot = Snapshot(spark, folder)
    return audits.upsert_changes(snapshot.pending_writes(), snapshot.readings())


_CHANGED_FIELDS = terms.each(
    tuple(sorted(FLOAT_FIELDS)),
    "CASE WHEN held.{0} IS DISTINCT FROM sent.{0} THEN '{0}' END",
)
_NULLED_FIELD_COUNT = terms.each(
    FLOAT_FIELDS, "(held.{0} IS NOT NULL AND sent.{0} IS NULL)::INTEGER", " + "
)
UPSERT_CHANGES_SQL = f"""
SELECT {terms.KEY_COLUMNS}, write_id,
    CASE WHEN held.sensor_type IS NULL THEN 'insert'
        WHEN coalesce({_CHANGED_FIELDS}) IS NULL THEN 'unchanged' ELSE 'update' END AS change_kind,
    if(change_kind = 'update', concat_ws(',', {_CHANGED_FIELDS}), '') AS changed_fields,
    {_NULLED_FIELD_COUNT} AS values_erased
FROM {terms.LATEST_WRITES} AS sent LEFT JOIN {terms.HOT} AS held USING ({terms.KEY_COLUMNS})
"""


def pressure_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that report pressure in the wrong unit, which skews averages."""
    return audits.find_pressure_unit_mismatches(Snapshot(spark, folder).readings())


PRESSURE_UNIT_AUDIT_SQL = f"""
SELECT type_key, sensor_id, pressure_count, count(*) AS hpa_count,
    min(day)::DATE AS first_hpa_day, max(day)::DATE AS last_hpa_day
FROM (
    SELECT *, count(pressure) OVER (PARTITION BY type_key, sensor_id) AS pressure_count
    FROM {terms.HOT})
WHERE pressure BETWEEN 300 AND 1100 GROUP BY ALL
"""


def tenant_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the archive file, line and byte counts for each tenant."""
    snapshot = Snapshot(spark, folder)
    files = snapshot.table("archive_files")
    tenants = snapshot.table("tenants")
    return audits.tenant_usage_report(snapshot.lines(), files, tenants)


TENANT_USAGE_SQL = f"""
SELECT tenant_id, keyspace, count(DISTINCT file_id) AS file_count,
    count(DISTINCT file_id) - count(DISTINCT file_name) AS repeated_downloads,
    count(line) AS data_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS data_bytes
FROM tenants LEFT JOIN archive_files USING (tenant_id) LEFT JOIN {terms.DATA_LINES} USING (file_id)
GROUP BY ALL
"""
