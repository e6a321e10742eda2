"""Hourly statistics by sensor type, by sensor, and by a tenant's subset of sensors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from barovane.operators.counts import HOURS_IN_DAY, validate_hour_arg, is_valid_hour
from barovane.schemas import (
    DATASET_KEY,
    DATASET_HOUR_KEY,
    MEASURES,
    SERIES_KEY,
    SUBSET_KEY,
)


def summarize(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and the count, min, max and mean of each measure."""
    aggregates = _measure_aggregates(
        measures, count="count({})", min="min({})", max="max({})", mean="avg({})"
    )
    return readings.groupBy(*keys).agg(count("*").alias("record_count"), *aggregates)


def build_overview(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's row count, sensor count and mean temperature to sanity-check a store."""
    return readings.groupBy(*keys).agg(
        count("*").alias("record_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        avg("temperature").alias("temperature_mean"),
    )


def compute_sensor_hourly_stats(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute statistics per sensor and stored hour."""
    return summarize(readings, [*SERIES_KEY, "day", "hour"], measures)


def hourly_stats(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    sensors: Sequence[int] | None = None,
) -> DataFrame:
    """Compute statistics per sensor type and stored hour, optionally filtered to ``sensors``."""
    if sensors is not None:
        readings = readings.filter(col("sensor_id").isin(list(sensors)))
    sensor_hours = _preaggregate_sensor_hours(readings, measures)
    return sensor_hours.groupBy(*DATASET_HOUR_KEY).agg(
        *_final_aggregates(measures, count("*"))
    )


def build_hourly_report(
    readings: DataFrame, keys: Sequence[str] = DATASET_KEY, hour: int | None = None
) -> DataFrame:
    """Report each dataset's hourly row counts, sensor counts and means, plus its total row count.

    Covers all 24 hours unless ``hour`` is given.
    """
    hours = list(range(HOURS_IN_DAY)) if hour is None else [validate_hour_arg(hour)]
    aggregates = struct(
        count("*").alias("record_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        *_measure_aggregates(MEASURES, mean="avg({})"),
    )
    # Invalid hours share one bucket, which counts only towards the dataset total.
    hour_bucket = when(is_valid_hour(), col("hour")).otherwise(-1).alias("slot")
    return (
        readings.groupBy(*keys, hour_bucket)
        .agg(aggregates.alias("figures"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("slot", "figures"))).alias("by_hour"),
            F.sum("figures.record_count").alias("dataset_rows"),
        )
        .withColumn("hour", explode(lit(hours)))
        .withColumn("figures", expr("by_hour[hour]"))
        .select(*keys, "hour", "figures.*", "dataset_rows")
        .fillna(0, ["record_count", "sensor_count"])
    )


def get_subset_members(subsets: DataFrame) -> DataFrame:
    """Return the distinct non-null sensor IDs of each subset."""
    return (
        subsets.select(*SUBSET_KEY, "sensor_id")
        .filter(col("sensor_id").isNotNull())
        .distinct()
    )


def compute_subset_hourly_stats(
    readings: DataFrame, subsets: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute statistics per subset, sensor type and stored hour.

    Readings are pre-aggregated to one row per sensor and hour before the join, so a high-volume
    sensor in many subsets costs no more to join than a low-volume one.
    """
    member_hours = _preaggregate_sensor_hours(readings, measures).join(
        get_subset_members(subsets), "sensor_id"
    )
    return member_hours.groupBy(*SUBSET_KEY, *DATASET_HOUR_KEY).agg(
        *_final_aggregates(measures, count("*"))
    )


def compute_stats_rollup(readings: DataFrame) -> DataFrame:
    """Roll up counts and temperature statistics at each ``grain``: hour, day, type and all."""
    grain = expr(
        "elt(bit_count(grouping_id()) + 1, 'hour', 'day', 'type', 'all') AS grain"
    )
    # A zero-count placeholder ensures the grand total row is present even for an empty store.
    placeholder_row = readings.sparkSession.sql("SELECT 0L AS rows")
    rollup_stats = (
        _preaggregate_sensor_hours(readings, ["temperature"])
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*DATASET_HOUR_KEY)
        .agg(grain, *_final_aggregates(["temperature"], count_distinct("sensor_id")))
        .filter("record_count > 0 OR grain = 'all'")
    )
    return rollup_stats.select(
        "grain", *rollup_stats.drop("grain", "temperature_count").columns
    )


def sensor_census(readings: DataFrame) -> DataFrame:
    """Return the exact distinct sensor count per sensor type."""
    return readings.groupBy("type_key").agg(
        count_distinct("sensor_id").alias("sensor_count")
    )


def _preaggregate_sensor_hours(
    readings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates per sensor and hour for :func:`_final_aggregates` to combine."""
    aggregates = _measure_aggregates(
        measures, count="count({})", min="min({})", max="max({})", sum="sum({})"
    )
    return readings.groupBy(*DATASET_HOUR_KEY, "sensor_id").agg(
        count("*").alias("rows"), *aggregates
    )


def _final_aggregates(measures: Sequence[str], sensor_count: Column) -> list[Column]:
    aggregates = _measure_aggregates(
        measures,
        count="sum({}_count)",
        min="min({}_min)",
        max="max({}_max)",
        mean="try_divide(sum({0}_sum), sum({0}_count))",
    )
    return [
        F.sum("rows").alias("record_count"),
        sensor_count.alias("sensor_count"),
        *aggregates,
    ]


def _measure_aggregates(measures: Sequence[str], **templates: str) -> list[Column]:
    return [
        expr(f"{template.format(measure)} AS {measure}_{stat_name}")
        for measure in measures
        for stat_name, template in templates.items()
    ]
