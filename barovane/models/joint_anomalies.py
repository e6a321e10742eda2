"""Anomaly detection on each sensor's joint distribution of temperature and humidity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, try_divide, var_pop

from barovane import scratch
from barovane.schemas import SERIES_KEY

# Added to both variances to keep the covariance matrix of a stuck sensor invertible.
VARIANCE_FLOOR = 0.01


def fit_joint_model(readings: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute the means and covariance matrix of each series with enough complete readings."""
    return (
        _filter_complete_readings(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("training_count"),
            avg("temperature").alias("temperature_mean"),
            avg("humidity").alias("humidity_mean"),
            (var_pop("temperature") + VARIANCE_FLOOR).alias("temperature_variance"),
            (var_pop("humidity") + VARIANCE_FLOOR).alias("humidity_variance"),
            covar_pop("temperature", "humidity").alias("covariance"),
        )
        .filter(col("training_count") >= min_rows)
    )


def score_readings(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance under its series' model."""
    temperature_delta = col("temperature") - col("temperature_mean")
    humidity_delta = col("humidity") - col("humidity_mean")
    numerator = (
        col("humidity_variance") * temperature_delta * temperature_delta
        - 2 * col("covariance") * temperature_delta * humidity_delta
        + col("temperature_variance") * humidity_delta * humidity_delta
    )
    determinant = expr(
        "temperature_variance * humidity_variance - covariance * covariance"
    )
    return (
        _filter_complete_readings(readings)
        .join(scratch.materialize_lookup(model), list(SERIES_KEY))
        .withColumn("score", try_divide(numerator, determinant))
        .select(
            *SERIES_KEY,
            "timestamp",
            "temperature",
            "humidity",
            "training_count",
            "score"
        )
    )


def detect_joint_anomalies(
    readings: DataFrame, model_path: str, threshold: float = 16.0
) -> DataFrame:
    """Fit a model, write it to ``model_path`` (which must not exist) and return the anomalies."""
    model = fit_joint_model(readings)
    model.write.parquet(model_path)
    saved_model = readings.sparkSession.read.schema(model.schema).parquet(model_path)
    return score_readings(readings, saved_model).filter(col("score") > threshold)


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("temperature IS NOT NULL AND humidity IS NOT NULL")
