"""One-hour-ahead forecasts of each sensor's mean temperature."""

import datetime
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, expr, lit, sin, zeroifnull

from barovane import scratch
from barovane.functions.clock import hour_start
from barovane.models.evaluation import Evaluated, clamp
from barovane.operators.series import series_window, aggregate_hourly_temperatures
from barovane.schemas import SERIES_KEY

# Temperature rarely changes by more degrees than this per hour; larger changes are sensor spikes.
MAX_HOURLY_CHANGE = 2.5
DAILY_HARMONICS = 2


def forecast_temperature(
    readings: DataFrame, learn_before: datetime.datetime
) -> Evaluated:
    """Train on the hours that end by ``learn_before`` and forecast those starting at or after it.

    A single linear model for all sensors predicts the change from the previous hour. Its features
    are the time of day, the series' last two changes, and its change at the same hour a day earlier.
    The metrics are the median absolute errors of the forecast and of a persistence baseline that
    repeats the previous hour.
    """
    features = _build_features()
    examples = scratch.materialize(
        aggregate_hourly_temperatures(readings)
        .select(
            *SERIES_KEY,
            hour_start(col("hour_no")).alias("hour_start"),
            _lagged_mean(1).alias("previous_mean"),
            col("mean").alias("actual_mean"),
            array(*features).alias("features"),
        )
        .filter(col("previous_mean").isNotNull())
    )
    cutoff = lit(learn_before.isoformat()).cast("timestamp_ntz")
    predicted_change = _fit_change_model(
        examples.filter(expr("hour_start + INTERVAL 1 HOUR") <= cutoff)
    )
    predictions, metrics = scratch.materialize_measured(
        examples.filter(col("hour_start") >= cutoff)
        .withColumn("predicted_mean", col("previous_mean") + predicted_change)
        .drop("features"),
        forecast_error=expr(
            "percentile_approx(abs(predicted_mean - actual_mean), 0.5)"
        ),
        repeat_error=expr("percentile_approx(abs(previous_mean - actual_mean), 0.5)"),
    )
    return Evaluated("temperature forecast", predictions, metrics).logged()


def _lagged_mean(lag_hours: int) -> Column:
    return F.max("mean").over(
        series_window("hour_no").rangeBetween(-lag_hours, -lag_hours)
    )


def _clamp_change(change: Column) -> Column:
    return clamp(change, -MAX_HOURLY_CHANGE, MAX_HOURLY_CHANGE)


def _build_features() -> list[Column]:
    angle = col("hour_no") % 24 * (2 * math.pi / 24)
    harmonics = [
        trig_fn(k * angle)
        for k in range(1, DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    lagged_changes = [_lagged_mean(lag) - _lagged_mean(lag + 1) for lag in (1, 2, 24)]
    return harmonics + [zeroifnull(_clamp_change(change)) for change in lagged_changes]


def _fit_change_model(training_df: DataFrame) -> Column:
    """Fit the hourly change and return it as an expression over ``features``, or 0 without data."""
    if training_df.isEmpty():
        return lit(0.0)
    label = _clamp_change(col("actual_mean") - col("previous_mean"))
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        training_df.select(
            array_to_vector(col("features")).alias("features"), label.alias("label")
        )
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
