"""Imputation of missing humidity from a reading's temperature, time and sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from barovane import scratch
from barovane.functions.clock import MINUTE_US, floor_div
from barovane.models.evaluation import Evaluated, clamp
from barovane.operators.series import get_timestamped_temperatures
from barovane.schemas import SERIES_KEY

# A temperature that deviates from its local mean by more than this is treated as a spike.
MAX_DEVIATION = 8.0
# Ridge penalty that shrinks the slope of a low-variance series towards 0.
SLOPE_RIDGE = 1.0


def impute_humidity(readings: DataFrame) -> Evaluated:
    """Predict humidity where it is missing and for a holdout set of every tenth minute.

    Relative humidity falls as temperature rises. That slope is fitted per series and applied to a
    reading's temperature deviation from the most granular level available: the hourly mean, falling
    back to the daily and then the series mean. The metrics are the mean absolute errors of the
    model and of a global-mean baseline.
    """
    is_holdout = floor_div(col("time_us"), MINUTE_US) % 10 == 0
    examples = get_timestamped_temperatures(readings).withColumn(
        "training", col("humidity").isNotNull() & ~is_holdout
    )
    levels, training_stats = scratch.materialize_lookup_with_metrics(
        _fit_hourly_levels(examples),
        mean=expr("try_divide(sum(hour_humidity * training_rows), sum(training_rows))"),
    )
    temperature_delta = clamp(
        expr("temperature - level_temperature"), -MAX_DEVIATION, MAX_DEVIATION
    )
    predicted = clamp(
        col("level_humidity") + col("slope") * temperature_delta, 0.0, 100.0
    )
    predictions, metrics = scratch.materialize_measured(
        examples.filter(~col("training"))
        .join(levels, [*SERIES_KEY, "hour_no"])
        .select(
            *SERIES_KEY, "timestamp", "humidity", predicted.alias("predicted_humidity")
        ),
        model_error=avg(F.abs(col("humidity") - col("predicted_humidity"))),
        mean_error=avg(F.abs(col("humidity") - lit(training_stats["mean"]))),
    )
    return Evaluated("humidity imputation", predictions, metrics).logged()


def _fit_hourly_levels(examples: DataFrame) -> DataFrame:
    """Compute the levels and slope for every hour of each series that has training data."""
    series_window = Window.partitionBy(*SERIES_KEY)
    day_window = Window.partitionBy(*SERIES_KEY, "day")
    measures = ("temperature", "humidity")
    hourly_means = examples.groupBy(*SERIES_KEY, "day", "hour_no").agg(
        count_if("training").alias("training_rows"),
        *[
            expr(f"avg({name}) FILTER (WHERE training) AS hour_{name}")
            for name in measures
        ],
    )
    # Repartition by series so that the per-day window does not need a separate shuffle.
    with_daily_means = hourly_means.repartition(*SERIES_KEY).withColumns(
        {f"day_{name}": avg(f"hour_{name}").over(day_window) for name in measures}
    )
    temperature_delta, humidity_delta = (
        expr(f"hour_{name} - day_{name}") for name in measures
    )

    def sum_inliers(value: Column) -> Column:
        return zeroifnull(
            F.sum(when(F.abs(temperature_delta) <= MAX_DEVIATION, value)).over(
                series_window
            )
        )

    def resolve_level(name: str) -> Column:
        return coalesce(
            f"hour_{name}", f"day_{name}", avg(f"hour_{name}").over(series_window)
        )

    return with_daily_means.select(
        *SERIES_KEY,
        "hour_no",
        "training_rows",
        "hour_humidity",
        *[resolve_level(name).alias(f"level_{name}") for name in measures],
        (
            sum_inliers(temperature_delta * humidity_delta)
            / (sum_inliers(temperature_delta * temperature_delta) + SLOPE_RIDGE)
        ).alias("slope"),
    ).filter(col("level_humidity").isNotNull())
