"""Row count and lookup queries on the stored datasets."""

from pyspark.sql import DataFrame, SparkSession

from barovane.functions.routing import dataset_filter
from barovane.operators import counts
from barovane.queries.sql_terms import COLUMNS, HOT
from barovane.sources.snapshot import Snapshot

_IS_IN_FIRST_FIVE = "row_number() OVER (PARTITION BY type_key, day ORDER BY hour, sensor_id, timestamp) <= 5"


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the 24 hours of the BME280 dataset for 2025-06-01.

    The ``hourly-counts`` command runs this report for any type, day or single hour, with a total.
    """
    dataset_df = (
        Snapshot(spark, folder)
        .readings()
        .filter(dataset_filter("BME280", "2025_06_01"))
    )
    return counts.hourly_counts(dataset_df)


HOURLY_COUNTS_SQL = f"""
SELECT hour::INTEGER AS hour, count(day) AS record_count
FROM range(24) AS hours(hour)
LEFT JOIN (FROM {HOT} WHERE type_key = 'bme280' AND day = '2025-06-01') USING (hour)
GROUP BY ALL ORDER BY hour
"""


def count_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each dataset."""
    return counts.count_rows(Snapshot(spark, folder).readings())


COUNT_DATASET_SQL = (
    f"SELECT type_key, day, count(*) AS record_count FROM {HOT} GROUP BY ALL"
)


def count_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for hour 10 in each dataset."""
    counts_df = counts.count_rows(Snapshot(spark, folder).readings(), hour=10)
    return counts_df.selectExpr("type_key", "day", "10 AS hour", "record_count")


COUNT_HOUR_SQL = f"""
SELECT type_key, day, 10 AS hour, count(*) FILTER (hour = 10) AS record_count
FROM {HOT} GROUP BY type_key, day
"""


def count_hour_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows for sensor 113 and hour 0 in each dataset."""
    return counts.count_rows(Snapshot(spark, folder).readings(), hour=0, sensor_id=113)


COUNT_HOUR_SENSOR_SQL = f"""
SELECT type_key, day, count(*) FILTER (hour = 0 AND sensor_id = 113) AS record_count
FROM {HOT} GROUP BY ALL
"""


def hourly_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's hourly report total and the count of rows outside hours 0-23."""
    return counts.hourly_totals(Snapshot(spark, folder).readings())


HOURLY_TOTAL_SQL = f"""
SELECT type_key, day, count(*) FILTER (hour BETWEEN 0 AND 23) AS total_records,
    count(*) FILTER (hour NOT BETWEEN 0 AND 23) AS unreported_records
FROM {HOT} GROUP BY ALL
"""


def hourly_volume_dips(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly row counts, flagging hours below half of the dataset's median count."""
    return counts.flag_volume_dips(Snapshot(spark, folder).readings())


HOURLY_VOLUME_DIPS_SQL = f"""
SELECT *, median(record_count) OVER (PARTITION BY type_key, day) AS median_count,
    record_count < median_count / 2 AS is_dip
FROM (
    SELECT type_key, day, hour, count(sensor_id) AS record_count,
        count(DISTINCT sensor_id) AS sensor_count
    FROM (SELECT DISTINCT type_key, day, unnest(range(24))::INTEGER AS hour FROM {HOT})
    LEFT JOIN {HOT} USING (type_key, day, hour) GROUP BY ALL)
"""


def partition_key_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the cardinality and skew of each candidate partition key per dataset."""
    return counts.partition_key_sizes(Snapshot(spark, folder).readings())


PARTITION_KEY_SIZES_SQL = f"""
WITH stored AS {HOT}
SELECT type_key, day, partition_key, count(*) AS partition_count, avg(size) AS mean_rows,
    max(size) AS max_rows
FROM (
    SELECT type_key, day, 'hour' AS partition_key, count(*) AS size FROM stored GROUP BY 1, 2, hour
    UNION ALL SELECT type_key, day, 'sensor', count(*) FROM stored GROUP BY 1, 2, sensor_id
    UNION ALL
    SELECT type_key, day, 'hour_sensor', count(*) FROM stored GROUP BY 1, 2, hour, sensor_id)
GROUP BY ALL
"""


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of each dataset as a post-load sanity check."""
    return counts.get_first_rows(Snapshot(spark, folder).readings(), limit=5)


PREVIEW_SQL = f"SELECT {COLUMNS} FROM {HOT} QUALIFY {_IS_IN_FIRST_FIVE}"


def rows_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows for hour 10 in each dataset."""
    return counts.get_first_rows(Snapshot(spark, folder).readings(), limit=5, hour=10)


ROWS_BY_HOUR_SQL = (
    f"SELECT {COLUMNS} FROM {HOT} WHERE hour = 10 QUALIFY {_IS_IN_FIRST_FIVE}"
)


def rows_by_hour_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows for sensor 113 and hour 10 in each dataset."""
    return counts.get_first_rows(
        Snapshot(spark, folder).readings(), limit=5, hour=10, sensor_id=113
    )


ROWS_BY_HOUR_SENSOR_SQL = f"""
SELECT {COLUMNS} FROM {HOT} WHERE hour = 10 AND sensor_id = 113 QUALIFY {_IS_IN_FIRST_FIVE}
"""
