"""Per-sensor temperature time series.

The data is skewed: one sensor may account for a third of all rows. Windows over a whole series
therefore run only on hourly, daily or weekly aggregates, so their size is bounded by the time range
rather than by the sensor's reporting rate.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    max_by,
    regr_slope,
    sequence,
    trunc,
    unix_date,
    var_pop,
    when,
)

from barovane import scratch
from barovane.functions import clock
from barovane.operators.medians import with_exact_median
from barovane.operators.ordering import top_n_per_key
from barovane.schemas import MEASURES, SERIES_KEY


def with_event_time(readings: DataFrame) -> DataFrame:
    """Keep rows with a valid timezone-naive timestamp and add ``time_us``, ``hour_no`` and ``tick``."""
    timestamp = col("timestamp")
    time_us = col("time_us")
    derived_cols = {
        "hour_no": clock.floor_div(time_us, clock.HOUR_US),
        "tick": clock.encode_timestamp(timestamp, time_us),
    }
    valid_readings = readings.filter(clock.is_valid_timestamp(timestamp))
    return valid_readings.withColumn("time_us", clock.parse_us(timestamp)).withColumns(
        derived_cols
    )


def get_timestamped_temperatures(readings: DataFrame) -> DataFrame:
    """Apply :func:`with_event_time` to the readings with a non-null temperature."""
    return with_event_time(readings.filter(col("temperature").isNotNull()))


def aggregate_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the temperature count, sum, mean, min, max and variance per series and hour."""
    temperature = col("temperature").cast("double")
    return (
        get_timestamped_temperatures(readings)
        .groupBy(*SERIES_KEY, "hour_no")
        .agg(
            count("*").alias("reading_count"),
            F.sum(temperature).alias("total"),
            var_pop(temperature).alias("variance"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
        .withColumn("mean", col("total") / col("reading_count"))
    )


def series_window(order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by series, for rows already aggregated by time period."""
    return Window.partitionBy(*SERIES_KEY).orderBy(order_by)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each series' latest non-null values and its lag behind the newest reading overall."""
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col("tick"))).alias(name)
        for name in MEASURES
    ]
    latest_per_series, metrics = scratch.materialize_measured(
        with_event_time(readings)
        .groupBy(*SERIES_KEY)
        .agg(F.max("tick").alias("tick"), *latest_values),
        time_us=F.max(clock.encoded_to_us(col("tick"))),
    )
    silence_us = lit(metrics["time_us"]) - clock.encoded_to_us(col("tick"))
    return latest_per_series.select(
        *SERIES_KEY,
        clock.decode_timestamp(col("tick")).alias("last_timestamp"),
        *MEASURES,
        (silence_us / clock.SECOND_US).alias("silent_s"),
    )


def rolling_temperature(readings: DataFrame, span_hours: int = 24) -> DataFrame:
    """Compute each series' hourly mean and rolling statistics over the trailing ``span_hours``.

    The window is measured in clock hours and includes the current hour.
    """
    rolling_window = series_window("hour_no").rangeBetween(1 - span_hours, 0)
    rolling_count = F.sum("reading_count").over(rolling_window)
    return aggregate_hourly_temperatures(readings).select(
        *SERIES_KEY,
        clock.hour_start(col("hour_no")).alias("hour_start"),
        col("mean").alias("hour_mean"),
        rolling_count.alias("span_count"),
        count("*").over(rolling_window).alias("span_hours"),
        (F.sum("total").over(rolling_window) / rolling_count).alias("span_mean"),
        F.min("lowest").over(rolling_window).alias("span_min"),
        F.max("highest").over(rolling_window).alias("span_max"),
    )


def fill_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each series' hourly means, linearly interpolating gaps of up to ``max_gap_hours``."""
    window = series_window("hour_no")
    hourly = aggregate_hourly_temperatures(readings).withColumns(
        {
            "distance": lead("hour_no").over(window) - col("hour_no"),
            "rise": lead("mean").over(window) - col("mean"),
        }
    )
    missing_hours = col("distance") - 1
    hours_to_fill = when(missing_hours <= max_gap_hours, missing_hours).otherwise(0)
    step = col("step")
    interpolated = col("mean") + col("rise") * step / col("distance")
    return hourly.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        *SERIES_KEY,
        clock.hour_start(col("hour_no") + step).alias("hour_start"),
        when(step == 0, col("reading_count")).otherwise(0).alias("reading_count"),
        when(step == 0, col("mean")).otherwise(interpolated).alias("temperature"),
    )


def compute_temperature_trend(readings: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each series' daily means (null for a single day)."""
    daily = _aggregate_daily_temperatures(readings).withColumn(
        "mean", col("total") / col("reading_count")
    )
    return daily.groupBy(*SERIES_KEY).agg(
        count("*").alias("day_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        avg("mean").alias("temperature_mean"),
        regr_slope("mean", unix_date("date")).alias("slope_per_day"),
    )


def compute_weekly_history(tiered_readings: DataFrame) -> DataFrame:
    """Compute each series' weekly mean across both storage tiers and its week-over-week change."""
    daily = _aggregate_daily_temperatures(
        tiered_readings, count_if(col("tier") == "cold").alias("cold")
    )
    weekly = daily.groupBy(*SERIES_KEY, trunc("date", "week").alias("week_start")).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("cold").alias("cold_count"),
        count("*").alias("day_count"),
        (F.sum("total") / F.sum("reading_count")).alias("temperature_mean"),
    )
    prev_week_window = series_window(unix_date("week_start")).rangeBetween(-7, -7)
    mean = col("temperature_mean")
    return weekly.withColumn("mean_change", mean - F.max(mean).over(prev_week_window))


def rank_daily_hottest(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` series by median temperature, which is robust to spikes."""
    medians = with_exact_median(
        readings.filter(col("temperature").isNotNull()),
        ["day", *SERIES_KEY],
        "temperature",
        count("*").alias("reading_count"),
    )
    order_by = [desc("median"), "sensor_id", "type_key"]
    return top_n_per_key(medians, ["day"], order_by, places, "place").select(
        "day",
        "place",
        *SERIES_KEY,
        "reading_count",
        col("median").alias("temperature_median"),
    )


def _aggregate_daily_temperatures(
    readings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return (
        get_timestamped_temperatures(readings)
        .groupBy(*SERIES_KEY, col("timestamp").try_cast("date").alias("date"))
        .agg(
            count("*").alias("reading_count"),
            F.sum("temperature").alias("total"),
            *extra_aggs,
        )
    )
