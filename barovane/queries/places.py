"""Geospatial queries: grid maps, nearest neighbours, clustering and sensor calibration."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import calibration, clusters, grid, neighbours
from barovane.queries.sql_terms import (
    HAS_VALID_COORDINATES,
    TEMPERATURES,
    TIMESTAMPED_READINGS,
)
from barovane.sources.snapshot import Snapshot


def _series_means_sql(period_column: str) -> str:
    return f"""(
    SELECT type_key, sensor_id, floor(4 * lat::DOUBLE)::INTEGER AS cell_y,
        floor(4 * lon::DOUBLE)::INTEGER AS cell_x, {period_column},
        count(*) AS readings, avg(temperature) AS sensor_mean
    FROM {TEMPERATURES} WHERE {HAS_VALID_COORDINATES} GROUP BY ALL)"""


_DISTANCE_CTES = f"""
positions AS (
    SELECT sensor_id, radians(lat) AS north, radians(lon) AS east FROM {TIMESTAMPED_READINGS} WHERE {HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, type_key) = 1
), distances AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
        round(2 * 6371000 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))))::BIGINT
            AS distance_m
    FROM positions AS a JOIN positions AS b ON b.north BETWEEN a.north - 0.004 AND a.north + 0.004
)"""


def grid_hourly_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build an hourly temperature map on a quarter-degree grid."""
    return grid.build_hourly_map(Snapshot(spark, folder).readings())


GRID_HOURLY_MAP_SQL = f"""
SELECT cell_y, cell_x, hour_start, count(*) AS series_count, sum(readings)::BIGINT AS reading_count,
    avg(sensor_mean) AS temperature_mean, min(sensor_mean) AS coolest_mean,
    max(sensor_mean) AS warmest_mean
FROM {_series_means_sql("hour_start")} GROUP BY ALL
"""


def grid_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily temperature maps, imputing empty cells up to four grid steps from a sensor."""
    return grid.fill_daily_map(Snapshot(spark, folder).readings(), rings=4)


_RING_CTE_TEMPLATE = """
map_{ring} AS MATERIALIZED (
    SELECT * FROM map_{before}
    UNION ALL
    SELECT * FROM (
        SELECT day, cell_y + dy AS cell_y, cell_x + dx AS cell_x, {ring}, avg(temperature)
        FROM (SELECT *, unnest([1, -1, 0, 0]) AS dy, unnest([0, 0, 1, -1]) AS dx FROM map_{before})
        GROUP BY ALL
    ) ANTI JOIN map_{before} USING (day, cell_y, cell_x)
)"""
GRID_GAP_FILL_SQL = f"""
WITH map_0 AS MATERIALIZED (
    SELECT day, cell_y, cell_x, 0 AS filled_round, avg(sensor_mean) AS temperature
    FROM {_series_means_sql("day")} GROUP BY ALL
), {",".join(_RING_CTE_TEMPLATE.format(ring=ring, before=ring - 1) for ring in range(1, 5))}
SELECT * FROM map_4
"""


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors whose hourly mean temperature is over five degrees from their cell's median."""
    return grid.find_spatial_outliers(Snapshot(spark, folder).readings())


NEIGHBOUR_OUTLIERS_SQL = f"""
SELECT type_key, sensor_id, cell_y, cell_x, hour_start, count(*) OVER cell AS series_count,
    sensor_mean, median(sensor_mean) OVER cell AS cell_median,
    sensor_mean - cell_median AS deviation
FROM {_series_means_sql("hour_start")} WINDOW cell AS (PARTITION BY cell_y, cell_x, hour_start)
QUALIFY series_count >= 3 AND abs(deviation) > 5
"""


def nearest_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's three nearest neighbours within 25 kilometres."""
    positions_df = neighbours.get_latest_sensor_positions(
        Snapshot(spark, folder).readings()
    )
    return neighbours.nearest_sensors(positions_df, count=3, within_m=25_000)


NEAREST_SENSORS_SQL = f"""
WITH {_DISTANCE_CTES}
SELECT sensor_id,
    row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, neighbour_id)::INTEGER AS place,
    neighbour_id, distance_m
FROM distances WHERE sensor_id <> neighbour_id AND distance_m <= 25000 QUALIFY place <= 3
"""


def sensor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sensors into connected components, linking pairs at most three kilometres apart."""
    positions_df = neighbours.get_latest_sensor_positions(
        Snapshot(spark, folder).readings()
    )
    return clusters.cluster_sensors(positions_df, link_m=3000)


SENSOR_CLUSTERS_SQL = f"""
WITH RECURSIVE {_DISTANCE_CTES},
links AS MATERIALIZED (SELECT sensor_id, neighbour_id FROM distances WHERE distance_m <= 3000),
reached AS (
    SELECT sensor_id AS origin, sensor_id FROM positions
    UNION
    SELECT origin, neighbour_id FROM reached JOIN links USING (sensor_id)
    WHERE origin < neighbour_id
)
SELECT sensor_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY sensor_id
"""


def colocated_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each non-BME280 sensor's temperature with the reference BME280 at its location."""
    return calibration.compare_colocated(Snapshot(spark, folder).readings())


COLOCATED_COMPARISON_SQL = f"""
WITH located AS (FROM {TEMPERATURES} WHERE location IS NOT NULL),
anchors AS (
    SELECT location, time, time AS anchor_time, temperature::DOUBLE AS anchor_temperature
    FROM located WHERE type_key = 'bme280'
    QUALIFY row_number() OVER (PARTITION BY location, time ORDER BY timestamp DESC, sensor_id) = 1
), matched AS (
    SELECT *, CASE WHEN anchor_time >= time - INTERVAL 600 SECONDS
        THEN temperature - anchor_temperature END AS difference
    FROM (FROM located WHERE type_key <> 'bme280') ASOF LEFT JOIN anchors USING (location, time)
)
SELECT location, type_key, sensor_id, count(*) AS reading_count, count(difference) AS matched_count,
    avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference
FROM matched GROUP BY ALL HAVING matched_count > 0
"""


def sensor_bias_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sensor's constant temperature bias relative to others in its grid cell."""
    return calibration.calibrate_bias(Snapshot(spark, folder).readings(), passes=10)


SENSOR_BIAS_CALIBRATION_SQL = f"""
WITH RECURSIVE observations AS MATERIALIZED (
    FROM {_series_means_sql("hour_start")}
    QUALIFY count(*) OVER (PARTITION BY cell_y, cell_x, hour_start) > 1
), biases AS (
    SELECT type_key, sensor_id, 0 AS pass, count(*) AS observation_count, 0::DOUBLE AS bias
    FROM observations GROUP BY ALL
    UNION ALL
    SELECT type_key, sensor_id, pass + 1, count(*), sum(sensor_mean - level) / (count(*) + 1)
    FROM (
        SELECT *, avg(sensor_mean - bias) OVER (PARTITION BY cell_y, cell_x, hour_start) AS level
        FROM observations JOIN biases USING (type_key, sensor_id) WHERE pass < 10)
    GROUP BY ALL
)
SELECT * EXCLUDE (pass) FROM biases WHERE pass = 10
"""
