"""Queries that read, export, audit and migrate the hot and cold storage tiers."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lower, substring_index

from barovane import scratch
from barovane.operators import tiers
from barovane.operators.parsing import parse_lines
from barovane.operators.series import compute_weekly_history
from barovane.operators.statistics import build_hourly_report, build_overview
from barovane.plans import exports
from barovane.plans.tiering import TieredStore
from barovane.queries import sql_terms as terms
from barovane.schemas import (
    CSV_FIELDS,
    DATASET_KEY,
    DATASET_HOUR_KEY,
    FLOAT_FIELDS,
    MEASURES,
    READING_COLUMNS,
)
from barovane.sources.archive import read_lines
from barovane.sources.snapshot import Snapshot, create_scratch_store

_AS_OF_DATE = datetime.date(2025, 6, 8)
_IS_PAST_RETENTION = "day < '2025-05-09'"
_DATASET_STATES = "(SELECT type_key, day, max_by(state, mark_id) AS state FROM tier_marks GROUP BY ALL)"


def tiered_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read both tiers as one table, using one tier per dataset to hide partial migrations."""
    return tiers.read_tiered(*_read_tiers_and_marks(spark, folder))


TIERED_READ_SQL = f"""
SELECT tier, {terms.COLUMNS}
FROM (SELECT *, 'hot' AS tier FROM {terms.HOT} UNION ALL SELECT *, 'cold' FROM {terms.COLD})
LEFT JOIN {_DATASET_STATES} USING (type_key, day)
WHERE tier = if(state = 'cold', 'cold', 'hot')
"""


def tiered_hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build each dataset's 24-hour report from the restored stores, regardless of its tier."""
    report_df = build_hourly_report(
        _restore_tiers(spark, folder).read_with_tier(), [*DATASET_KEY, "tier"]
    )
    return report_df.select(
        *DATASET_HOUR_KEY, *report_df.drop(*DATASET_HOUR_KEY).columns
    )


TIERED_HOURLY_REPORT_SQL = f"""
WITH readings AS ({TIERED_READ_SQL}), hours AS (
    SELECT *, unnest(range(24))::INTEGER AS hour
    FROM (SELECT type_key, day, tier, count(*) AS dataset_rows FROM readings GROUP BY ALL)
)
SELECT type_key, day, hour, tier, count(sensor_id) AS record_count,
    count(DISTINCT sensor_id) AS sensor_count, {terms.each(MEASURES, "avg({0}) AS {0}_mean")},
    dataset_rows
FROM hours LEFT JOIN readings USING (type_key, day, tier, hour) GROUP BY ALL
"""


def archive_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full history of both tiers as one archive per dataset, then read it back."""
    output_path = f"{scratch.create_scratch_dir(spark, 'export')}/history"
    exports.export_readings(_restore_tiers(spark, folder), output_path)
    lines_df = parse_lines(read_lines(spark, output_path))
    # Directory names abbreviate very long sensor types, so take the full type from the rows.
    day = substring_index(exports.extract_partition_value("export"), "_", 1)
    export_name = format_string("%s_%s.csv", day, lower("sensor_type"))
    return lines_df.select(export_name.alias("export_name"), "line", *CSV_FIELDS)


def tiered_weekly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's weekly mean temperature and week-over-week change across both tiers."""
    return compute_weekly_history(tiered_read(spark, folder))


TIERED_WEEKLY_HISTORY_SQL = f"""
WITH weeks AS (
    SELECT type_key, sensor_id, date_trunc('week', time)::DATE AS week_start,
        count(*) AS reading_count, count(*) FILTER (tier = 'cold') AS cold_count,
        count(DISTINCT day) AS day_count, avg(temperature) AS temperature_mean
    FROM {terms.with_event_time(f"({TIERED_READ_SQL})")} WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.temperature_mean - earlier.temperature_mean AS mean_change
FROM weeks AS this LEFT JOIN weeks AS earlier
    ON (this.type_key, this.sensor_id, this.week_start - 7)
    = (earlier.type_key, earlier.sensor_id, earlier.week_start)
"""


def tier_copy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the hot and cold copies of each dataset in ``tier_marks``, row by row."""
    return tiers.audit_copies(*_read_tiers_and_marks(spark, folder))


_ANY_FIELD_DIFFERS = terms.each(
    ("sensor_type", *FLOAT_FIELDS), "hot.{0} IS DISTINCT FROM cold.{0}", " OR "
)
_AUDIT_COUNT_COLUMNS = ("hot_rows", "cold_rows", "hot_only", "cold_only", "differing")
TIER_COPY_AUDIT_SQL = f"""
SELECT type_key, day, state, {terms.each(_AUDIT_COUNT_COLUMNS, "coalesce({0}, 0) AS {0}")},
    coalesce(hot_only + differing, 0) = 0 AS copy_complete
FROM {_DATASET_STATES} LEFT JOIN (
    SELECT type_key, day, count(hot.sensor_type) AS hot_rows, count(cold.sensor_type) AS cold_rows,
        count(*) - cold_rows AS hot_only, count(*) - hot_rows AS cold_only,
        count(hot.sensor_type || cold.sensor_type) FILTER ({_ANY_FIELD_DIFFERS}) AS differing
    FROM {terms.HOT} AS hot FULL JOIN {terms.COLD} AS cold USING ({terms.KEY_COLUMNS})
    GROUP BY type_key, day
) USING (type_key, day)
"""


def tier_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate datasets over 30 days old as of 2025-06-08, then summarize both tiers by dataset."""
    store = TieredStore(
        Snapshot(spark, folder).restore_store(), create_scratch_store(spark)
    )
    store.migrate(_AS_OF_DATE)
    return build_overview(
        tiers.union_tiers(store.hot.read(), store.cold.read()), ["tier", *DATASET_KEY]
    )


TIER_MIGRATE_SQL = f"""
SELECT if({_IS_PAST_RETENTION}, 'cold', 'hot') AS tier, type_key, day, count(*) AS record_count,
    count(DISTINCT sensor_id) AS sensor_count, avg(temperature) AS temperature_mean
FROM {terms.HOT} GROUP BY ALL
"""


def tier_migrate_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted migration and return all rows from both tiers."""
    store = _restore_tiers(spark, folder)
    store.migrate(_AS_OF_DATE)
    # Avoid a shuffle by dataset, which would sort all rows of the largest dataset in one task.
    states_df = scratch.materialize_lookup(tiers.get_dataset_states(store.marks()))
    return (
        tiers.union_tiers(store.hot.read(), store.cold.read())
        .join(states_df, list(DATASET_KEY), "left")
        .select("tier", "state", *READING_COLUMNS)
    )


TIER_MIGRATE_RESUME_SQL = f"""
WITH due AS (FROM {terms.HOT} WHERE {_IS_PAST_RETENTION})
SELECT tier, if((type_key, day) IN (SELECT type_key, day FROM due), 'cold', state) AS state,
    {terms.COLUMNS}
FROM (
    SELECT 'hot' AS tier, {terms.COLUMNS} FROM {terms.HOT} WHERE NOT {_IS_PAST_RETENTION}
    UNION ALL SELECT 'cold', * FROM {terms.upsert(terms.COLD, "due")})
LEFT JOIN {_DATASET_STATES} USING (type_key, day)
"""


def _restore_tiers(spark: SparkSession, folder: str) -> TieredStore:
    snapshot = Snapshot(spark, folder)
    store = TieredStore(
        snapshot.restore_store(), snapshot.restore_store("cold_measurements")
    )
    store.append_marks(snapshot.table("tier_marks"))
    return store


def _read_tiers_and_marks(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    snapshot = Snapshot(spark, folder)
    return (
        snapshot.readings(),
        snapshot.readings("cold_measurements"),
        snapshot.table("tier_marks"),
    )
