"""Exact, approximate and sampling queries on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import outliers, sketches, statistics
from barovane.queries.sql_terms import HOT, SUBSET_MEMBERS, figures
from barovane.schemas import MEASURES
from barovane.sources.snapshot import Snapshot


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature, humidity and pressure by sensor type and hour."""
    return statistics.hourly_stats(Snapshot(spark, folder).readings())


HOURLY_STATS_SQL = f"""
SELECT type_key, day, hour, count(*) AS record_count, count(DISTINCT sensor_id) AS sensor_count,
    {figures(*MEASURES)}
FROM {HOT} GROUP BY ALL
"""


def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature, humidity and pressure by sensor and hour."""
    return statistics.compute_sensor_hourly_stats(Snapshot(spark, folder).readings())


SENSOR_HOURLY_STATS_SQL = f"""
SELECT type_key, sensor_id, day, hour, count(*) AS record_count, {figures(*MEASURES)}
FROM {HOT} GROUP BY ALL
"""


def subset_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature, humidity and pressure by tenant subset, sensor type and hour."""
    snapshot = Snapshot(spark, folder)
    return statistics.compute_subset_hourly_stats(
        snapshot.readings(), snapshot.table("sensor_subsets")
    )


SUBSET_HOURLY_STATS_SQL = f"""
SELECT tenant_id, subset_name, type_key, day, hour, count(*) AS record_count,
    count(DISTINCT sensor_id) AS sensor_count, {figures(*MEASURES)}
FROM {HOT} JOIN {SUBSET_MEMBERS} USING (sensor_id) GROUP BY ALL
"""


def stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up counts and temperature statistics by hour, day, sensor type and overall."""
    return statistics.compute_stats_rollup(Snapshot(spark, folder).readings())


STATS_ROLLUP_SQL = f"""
SELECT CASE grouping(type_key, day, hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'type' ELSE 'all' END AS grain,
    type_key, day, hour, count(*) AS record_count, count(DISTINCT sensor_id) AS sensor_count,
    min(temperature) AS temperature_min, max(temperature) AS temperature_max,
    avg(temperature) AS temperature_mean
FROM {HOT} GROUP BY ROLLUP (type_key, day, hour)
"""


def sensor_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct sensors of each type."""
    return statistics.sensor_census(Snapshot(spark, folder).readings())


SENSOR_CENSUS_SQL = f"""
SELECT type_key, count(DISTINCT sensor_id) AS sensor_count FROM {HOT} GROUP BY ALL
"""


def clipped_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly mean temperatures after up to ten iterations of sigma clipping."""
    return outliers.compute_clipped_hourly_mean(Snapshot(spark, folder).readings())


CLIPPED_HOURLY_MEAN_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT type_key, day, hour, temperature, 0 AS pass FROM {HOT} WHERE temperature IS NOT NULL
    UNION ALL
    SELECT type_key, day, hour, temperature, pass + 1 FROM kept WHERE pass < 10
    WINDOW peers AS (PARTITION BY type_key, day, hour)
    QUALIFY abs(temperature - avg(temperature) OVER peers)
        <= 3 * stddev_pop(temperature) OVER peers + 0.001
), passes AS (
    SELECT type_key, day, hour, pass, count(*) AS size, avg(temperature) AS mean,
        min(temperature) AS lowest, max(temperature) AS highest
    FROM kept GROUP BY ALL
)
SELECT type_key, day, hour, max(size) AS reading_count, min(size) AS kept_count,
    (count(DISTINCT size) - 1)::INTEGER AS rounds, max_by(mean, pass) AS clipped_mean,
    max(lowest) AS kept_min, min(highest) AS kept_max
FROM passes GROUP BY ALL
"""


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active sensors per type, daily and over a trailing 30-day window."""
    return sketches.estimate_active_sensors(Snapshot(spark, folder).readings())


def approx_reading_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per dataset."""
    return sketches.estimate_reading_percentiles(Snapshot(spark, folder).readings())


def approx_chatty_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter sensors whose share of a day's rows could overload a topic partition."""
    return sketches.find_heavy_hitter_sensors(Snapshot(spark, folder).readings())


def dataset_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of 100 rows from each dataset."""
    return sketches.sample_datasets(Snapshot(spark, folder).readings(), size=100)
