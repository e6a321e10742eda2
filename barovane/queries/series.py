"""Per-sensor time series queries."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import outliers, presence, runs, series
from barovane.queries.sql_terms import (
    HOT,
    HAS_VALID_COORDINATES,
    TEMPERATURES,
    TIMESTAMPED_READINGS,
    each,
    seconds,
)
from barovane.schemas import MEASURES
from barovane.sources.snapshot import Snapshot


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's latest non-null values and its lag behind the newest reading overall."""
    return series.latest_readings(Snapshot(spark, folder).readings())


LATEST_READINGS_SQL = f"""
SELECT type_key, sensor_id, max(timestamp) AS last_timestamp,
    {each(MEASURES, "max_by({0}, timestamp) FILTER ({0} IS NOT NULL) AS {0}")},
    {seconds("max(time)", "max(max(time)) OVER ()")} AS silent_s
FROM {TIMESTAMPED_READINGS} GROUP BY type_key, sensor_id
"""


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of more than an hour between a sensor's consecutive readings."""
    return presence.detect_outages(Snapshot(spark, folder).readings(), gap_s=3600)


SENSOR_OUTAGES_SQL = f"""
SELECT type_key, sensor_id, lag(timestamp) OVER series AS last_seen, timestamp AS next_seen,
    {seconds("lag(time) OVER series", "time")} AS gap_s
FROM {TIMESTAMPED_READINGS} WINDOW series AS (PARTITION BY type_key, sensor_id ORDER BY timestamp)
QUALIFY gap_s > 3600
"""


def rolling_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's rolling 24-hour mean, minimum and maximum temperature."""
    return series.rolling_temperature(Snapshot(spark, folder).readings())


ROLLING_TEMPERATURE_SQL = f"""
SELECT DISTINCT ON (type_key, sensor_id, hour_start) type_key, sensor_id, hour_start,
    avg(temperature) OVER (PARTITION BY type_key, sensor_id, hour_start) AS hour_mean,
    count(*) OVER span AS span_count, count(DISTINCT hour_start) OVER span AS span_hours,
    avg(temperature) OVER span AS span_mean, min(temperature) OVER span AS span_min,
    max(temperature) OVER span AS span_max
FROM {TEMPERATURES}
WINDOW span AS (
    PARTITION BY type_key, sensor_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
"""


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's temperature hourly, linearly interpolating gaps of up to six hours."""
    return series.fill_hourly_gaps(Snapshot(spark, folder).readings())


HOURLY_GAP_FILL_SQL = f"""
WITH hours AS (
    SELECT type_key, sensor_id, hour_start, count(*) AS reading_count,
        avg(temperature) AS temperature
    FROM {TEMPERATURES} GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS width,
        lead(temperature) OVER series - temperature AS rise
    FROM hours WINDOW series AS (PARTITION BY type_key, sensor_id ORDER BY hour_start)
)
SELECT * FROM hours
UNION ALL
SELECT type_key, sensor_id, hour_start + to_hours(step), 0, temperature + rise * step / width
FROM (SELECT *, unnest(range(1, width)) AS step FROM gaps WHERE width <= 7)
"""


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's linear temperature trend in degrees per day."""
    return series.compute_temperature_trend(Snapshot(spark, folder).readings())


TEMPERATURE_TREND_SQL = f"""
SELECT type_key, sensor_id, count(*) AS day_count, min(date) AS first_day, max(date) AS last_day,
    avg(mean) AS temperature_mean,
    CASE WHEN count(*) > 1 THEN regr_slope(mean, date - DATE '1970-01-01') END AS slope_per_day
FROM (
    SELECT type_key, sensor_id, time::DATE AS date, avg(temperature) AS mean
    FROM {TEMPERATURES} GROUP BY ALL)
GROUP BY ALL
"""


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous temperatures by z-score against the sensor's preceding 24 hours."""
    return outliers.detect_temperature_anomalies(Snapshot(spark, folder).readings())


TEMPERATURE_ANOMALIES_SQL = f"""
SELECT type_key, sensor_id, timestamp, temperature, count(*) OVER baseline AS baseline_count,
    avg(temperature) OVER baseline AS baseline_mean,
    (temperature - baseline_mean) / greatest(0.5, stddev_pop(temperature) OVER baseline) AS score
FROM {TEMPERATURES}
WINDOW baseline AS (
    PARTITION BY type_key, sensor_id ORDER BY hour_start
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY baseline_count >= 12 AND abs(score) > 4
"""


def daily_hottest_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sensors per day by median temperature."""
    return series.rank_daily_hottest(Snapshot(spark, folder).readings(), places=10)


DAILY_HOTTEST_SENSORS_SQL = f"""
SELECT day, row_number() OVER (
        PARTITION BY day ORDER BY temperature_median DESC, sensor_id, type_key)::INTEGER AS place,
    * EXCLUDE (day)
FROM (
    SELECT day, type_key, sensor_id, count(*) AS reading_count,
        median(temperature::DOUBLE) AS temperature_median
    FROM {HOT} WHERE temperature IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""


def stuck_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten or more consecutive identical temperature or humidity values."""
    return runs.stuck_readings(Snapshot(spark, folder).readings())


STUCK_READINGS_SQL = f"""
SELECT type_key, sensor_id, measure, min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp, reading, count(*) AS reading_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY type_key, sensor_id, measure ORDER BY timestamp)
        - row_number() OVER (PARTITION BY type_key, sensor_id, measure, reading ORDER BY timestamp)
        AS run
    FROM {TIMESTAMPED_READINGS} UNPIVOT (reading FOR measure IN (temperature, humidity)))
GROUP BY type_key, sensor_id, measure, reading, run HAVING count(*) >= 10
"""


def sensor_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each sensor's location history with validity intervals (SCD Type 2)."""
    return runs.location_history(Snapshot(spark, folder).readings())


SENSOR_LOCATION_HISTORY_SQL = f"""
WITH stays AS (
    SELECT type_key, sensor_id, location, lat, lon, min(timestamp) AS valid_from,
        count(*) AS reading_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY type_key, sensor_id ORDER BY timestamp)
            - row_number() OVER (
                PARTITION BY type_key, sensor_id, location, lat, lon ORDER BY timestamp) AS stay
        FROM {TIMESTAMPED_READINGS} WHERE {HAS_VALID_COORDINATES} AND location IS NOT NULL)
    GROUP BY type_key, sensor_id, location, lat, lon, stay
)
SELECT type_key, sensor_id, row_number() OVER series AS stay_no, location, lat, lon, valid_from,
    lead(valid_from) OVER series AS valid_to, reading_count
FROM stays WINDOW series AS (PARTITION BY type_key, sensor_id ORDER BY valid_from)
"""
