"""Temperature maps and spatial outlier detection on a quarter-degree grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, inline, lit, when

from barovane import scratch
from barovane.functions.clock import hour_start
from barovane.functions.geo import has_valid_coordinates, to_grid_index
from barovane.operators.medians import with_exact_median
from barovane.operators.series import get_timestamped_temperatures
from barovane.schemas import SERIES_KEY

CELL_KEYS = ("cell_y", "cell_x")
CELL_HOUR_KEYS = (*CELL_KEYS, "hour_no")


def compute_series_means(readings: DataFrame, period: str) -> DataFrame:
    """Compute each series' ``sensor_mean`` per cell and ``period`` (``hour_no`` or ``day``).

    Maps are built from these means so that sensors have equal weight however often they report.
    """
    cell_columns = {
        "cell_y": to_grid_index(col("lat")),
        "cell_x": to_grid_index(col("lon")),
    }
    return (
        get_timestamped_temperatures(readings.filter(has_valid_coordinates()))
        .withColumns(cell_columns)
        .groupBy(*SERIES_KEY, *CELL_KEYS, period)
        .agg(count("*").alias("reading_count"), avg("temperature").alias("sensor_mean"))
    )


def build_hourly_map(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of the series means for each cell and hour with data."""
    return (
        compute_series_means(readings, "hour_no")
        .groupBy(*CELL_KEYS, hour_start(col("hour_no")).alias("hour_start"))
        .agg(
            count("*").alias("series_count"),
            F.sum("reading_count").alias("reading_count"),
            avg("sensor_mean").alias("temperature_mean"),
            F.min("sensor_mean").alias("coolest_mean"),
            F.max("sensor_mean").alias("warmest_mean"),
        )
    )


def fill_daily_map(readings: DataFrame, rings: int = 4) -> DataFrame:
    """Build daily maps, filling ``rings`` rings of empty cells with their filled neighbours' mean.

    Each ring takes one aggregation: the most recently filled cells propagate their value to the
    four adjacent cells, and cells that already have a value keep it.
    """
    cells = (
        compute_series_means(readings, "day")
        .groupBy("day", *CELL_KEYS)
        .agg(lit(0).alias("filled_round"), avg("sensor_mean").alias("temperature"))
    )
    zero_offset = expr("array(struct(0, 0))")
    fill_offsets = expr(
        "array(struct(0, 0), struct(1, 0), struct(-1, 0), struct(0, 1), struct(0, -1))"
    )
    is_same_cell = expr("dy = 0 AND dx = 0")
    existing_temperature = F.max(when(is_same_cell, col("temperature")))
    existing_ring = F.max(when(is_same_cell, col("filled_round")))
    for ring in range(1, rings + 1):
        offsets = when(col("filled_round") == ring - 1, fill_offsets).otherwise(
            zero_offset
        )
        cells = (
            cells.select("*", inline(offsets).alias("dy", "dx"))
            .groupBy(
                "day", expr("cell_y + dy AS cell_y"), expr("cell_x + dx AS cell_x")
            )
            .agg(
                coalesce(existing_ring, lit(ring)).alias("filled_round"),
                coalesce(existing_temperature, avg("temperature")).alias("temperature"),
            )
        )
    return cells


def find_spatial_outliers(
    readings: DataFrame, min_series: int = 3, limit: float = 5.0
) -> DataFrame:
    """Return the series whose hourly mean deviates from their cell's median by more than ``limit``."""
    means = scratch.materialize(
        compute_series_means(readings, "hour_no").drop("reading_count")
    )
    cell_stats = with_exact_median(
        means,
        CELL_HOUR_KEYS,
        "sensor_mean",
        count("*").alias("series_count"),
        F.min("sensor_mean").alias("lowest"),
        F.max("sensor_mean").alias("highest"),
    )
    max_deviation = expr("greatest(highest - median, median - lowest)")
    outlier_cells = cell_stats.filter(
        (col("series_count") >= min_series) & (max_deviation > limit)
    )
    deviation = col("sensor_mean") - col("median")
    return (
        means.join(scratch.materialize_lookup(outlier_cells), list(CELL_HOUR_KEYS))
        .filter(F.abs(deviation) > limit)
        .select(
            *SERIES_KEY,
            *CELL_KEYS,
            hour_start(col("hour_no")).alias("hour_start"),
            "series_count",
            "sensor_mean",
            col("median").alias("cell_median"),
            deviation.alias("deviation"),
        )
    )
