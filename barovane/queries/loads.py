"""Queries that load or modify the store and return its resulting state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barovane import scratch
from barovane.operators.counts import count_rows
from barovane.operators.statistics import build_overview
from barovane.plans import loading
from barovane.plans.daily import run_daily_ingest
from barovane.plans.statistics import build_hourly_stats, upsert_and_refresh
from barovane.plans.tenants import load_tenants
from barovane.queries import sql_terms as terms
from barovane.schemas import DATASET_HOUR_KEY
from barovane.sources.snapshot import Snapshot, create_scratch_store

_IS_RELOADED_DATASET = "type_key = 'bme280' AND day = '2025-06-01'"
_IS_EARLY_DOWNLOAD = "downloaded_at < '2025-06-10'"


def store_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the pending writes into a new store."""
    store = create_scratch_store(spark)
    loading.load_writes(Snapshot(spark, folder).pending_writes(), store)
    return store.read()


STORE_WRITE_SQL = f"SELECT {terms.COLUMNS} FROM {terms.LATEST_WRITES}"


def store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending writes into the hot store."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    loading.load_writes(snapshot.pending_writes(), store)
    return store.read()


STORE_UPSERT_SQL = f"SELECT * FROM {terms.upsert(terms.HOT, terms.LATEST_WRITES)}"


def store_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the BME280 dataset for 2025-06-01 and return the row count of each dataset."""
    store = Snapshot(spark, folder).restore_store()
    store.truncate("BME280", "2025_06_01")
    return count_rows(store.read())


STORE_TRUNCATE_SQL = f"""
SELECT type_key, day, count(*) AS record_count FROM {terms.HOT} WHERE NOT ({_IS_RELOADED_DATASET}) GROUP BY ALL
"""


def archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the readings from all archive files into the hot store."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    loading.load_archive(snapshot.restore_archive(), store)
    return store.read()


ARCHIVE_LOAD_SQL = f"SELECT * FROM {terms.upsert(terms.HOT, terms.LATEST_LINES)}"


def lineage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage of two loads: files downloaded before 2025-06-10, then the rest."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    downloads = snapshot.table("archive_files")
    early_file_ids = scratch.materialize_lookup(
        downloads.filter(_IS_EARLY_DOWNLOAD).select("file_id")
    )
    lines = snapshot.table("archive_lines")
    lineage = store.table("load_lineage")
    loading.load_archive(
        snapshot.restore_archive(lines.join(early_file_ids, "file_id", "left_semi")),
        store,
        downloads,
    )
    first_run_id = lineage.read().agg(F.max("run_id")).first()[0]
    loading.load_archive(
        snapshot.restore_archive(lines.join(early_file_ids, "file_id", "left_anti")),
        store,
        downloads,
    )
    load_no = when(col("run_id") == first_run_id, 1).otherwise(2).alias("load_no")
    records = lineage.read().select(load_no, "*")
    return records.drop(
        "run_id", "run_day", "started_at", "ended_at", "duration_s", "file"
    )


LINEAGE_LOAD_SQL = f"""
WITH files AS (
    SELECT *, if({_IS_EARLY_DOWNLOAD}, 1, 2) AS load_no
    FROM (SELECT DISTINCT file_id FROM archive_lines) LEFT JOIN archive_files USING (file_id)
), lines AS (
    SELECT {terms.KEY_COLUMNS}, file_id, load_no, row_number() OVER (
        PARTITION BY load_no, {terms.KEY_COLUMNS} ORDER BY (file_id, line_no) DESC) = 1 AS wins
    FROM {terms.ROUTED_LINES} JOIN files USING (file_id)
), keys AS (
    SELECT {terms.KEY_COLUMNS}, min(load_no) AS since FROM (
        SELECT {terms.KEY_COLUMNS}, load_no FROM lines UNION ALL SELECT {terms.KEY_COLUMNS}, 0 FROM {terms.HOT})
    GROUP BY ALL
), fed AS (
    SELECT file_id, load_no, type_key, day, count(*) AS records_ingested,
        count(*) FILTER (wins AND since = load_no) AS records_inserted,
        count(*) FILTER (wins AND since < load_no) AS records_replaced, 0::BIGINT AS records_failed
    FROM lines JOIN keys USING ({terms.KEY_COLUMNS}) GROUP BY ALL
)
SELECT load_no, files.* EXCLUDE load_no, records.* EXCLUDE file_id
FROM files JOIN (
    SELECT * EXCLUDE load_no, (
        SELECT count(*) FROM keys
        WHERE type_key = fed.type_key AND day = fed.day AND since <= fed.load_no) AS dataset_rows
    FROM fed
    UNION ALL SELECT file_id, '', '', 0, 0, 0, count(*), 0 FROM {terms.PARSED_LINES}
    WHERE NOT accepted OR reject_reason IS NOT NULL GROUP BY file_id
) AS records USING (file_id)
"""


def dataset_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the BME280 dataset for 2025-06-01 from the archive and summarize the store by hour."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    loading.reload_dataset(snapshot.restore_archive(), store, "BME280", "2025-06-01")
    return build_overview(store.read(), DATASET_HOUR_KEY)


DATASET_RELOAD_SQL = f"""
SELECT type_key, day, hour, count(*) AS record_count, count(DISTINCT sensor_id) AS sensor_count,
    avg(temperature) AS temperature_mean
FROM (
    SELECT {terms.COLUMNS} FROM {terms.HOT} WHERE NOT ({_IS_RELOADED_DATASET})
    UNION ALL SELECT {terms.COLUMNS} FROM {terms.LATEST_LINES} WHERE {_IS_RELOADED_DATASET})
GROUP BY ALL
"""


def tenant_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each tenant's archive files into that tenant's keyspace."""
    snapshot = Snapshot(spark, folder)
    multi_tenant_store = create_scratch_store(spark, keyspace=None)
    files = snapshot.table("archive_files")
    tenants = snapshot.table("tenants")
    load_tenants(snapshot.restore_archive(), files, tenants, multi_tenant_store.root)
    return multi_tenant_store.read()


_TENANT_LINES = f"""(
    FROM {terms.ROUTED_LINES} JOIN archive_files USING (file_id) JOIN tenants USING (tenant_id))"""
TENANT_LOAD_SQL = f"""
SELECT keyspace, {terms.COLUMNS}
FROM {terms.latest_per_key(_TENANT_LINES, "file_id, line_no", f"keyspace, {terms.KEY_COLUMNS}")}
"""


def mixed_layout_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files of all sensor types into a single long-format table of measures."""
    store = create_scratch_store(spark)
    loading.load_mixed_layouts(Snapshot(spark, folder).restore_archive(), store)
    return store.table("measures").read()


MIXED_LAYOUT_LOAD_SQL = f"""
WITH headers AS (
    SELECT file_id, {terms.split_fields("lower(regexp_replace(line, '^' || chr(65279), ''))")} AS names
    FROM {terms.LINES} WHERE line_no = 1
), measures AS (
    SELECT {terms.KEY_COLUMNS}, file_id, line_no, generate_subscripts(names, 1) AS position,
        unnest(names) AS measure, unnest(fields[:len(names)]) AS text
    FROM {terms.PARSED_LINES} JOIN headers USING (file_id)
    WHERE names[:6] = ['sensor_id', 'sensor_type', 'location', 'lat', 'lon', 'timestamp']
        AND len(fields) >= len(names) AND reject_reason IS NULL
)
SELECT {terms.KEY_COLUMNS}, measure, {terms.parse_decimal("text")} AS reading
FROM measures WHERE position > 6
QUALIFY row_number() OVER (
    PARTITION BY {terms.KEY_COLUMNS}, measure ORDER BY (file_id, line_no, position) DESC) = 1
"""


def hourly_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending writes and return the refreshed hourly statistics table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    build_hourly_stats(store)
    upsert_and_refresh(snapshot.pending_writes(), store)
    return store.table("hourly_stats").read()


HOURLY_STATS_REFRESH_SQL = f"""
SELECT type_key, day, hour, count(*) AS record_count, {terms.figures("temperature")},
    (type_key, day, hour) IN (SELECT type_key, day, hour FROM {terms.LATEST_WRITES}) AS refreshed
FROM {terms.upsert(terms.HOT, terms.LATEST_WRITES)} GROUP BY type_key, day, hour
"""


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily ingest for 2025-06-01 end to end and return the hourly counts."""
    report = run_daily_ingest(
        Snapshot(spark, folder).restore_archive(),
        "2025-06-01",
        create_scratch_store(spark),
        scratch.create_scratch_dir(spark, "daily"),
        workers=12,
    )
    return report.hourly_counts


DAILY_INGEST_SQL = f"""
WITH stored AS (
    SELECT DISTINCT {terms.KEY_COLUMNS} FROM {terms.ROUTED_LINES}
    WHERE split_part(split_part(line, ';', 6), 'T', 1) = '2025-06-01'
)
SELECT type_key, hour, count(day) AS record_count
FROM (SELECT DISTINCT type_key, unnest(range(24))::INTEGER AS hour FROM stored)
LEFT JOIN stored USING (type_key, hour) GROUP BY ALL
"""
