"""Queries that train and apply models on the stored readings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barovane import scratch
from barovane.models.faults import score_faults
from barovane.models.forecast import forecast_temperature
from barovane.models.imputation import impute_humidity
from barovane.models.joint_anomalies import detect_joint_anomalies
from barovane.models.profiles import cluster_profiles
from barovane.queries.sql_terms import HOT
from barovane.sources.snapshot import Snapshot


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast temperature one hour ahead from noon on 2025-06-01, training on earlier data."""
    train_cutoff = datetime.datetime(2025, 6, 1, 12)
    return forecast_temperature(
        Snapshot(spark, folder).readings(), learn_before=train_cutoff
    ).predictions


def humidity_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict humidity for readings where it is missing and for the holdout set."""
    return impute_humidity(Snapshot(spark, folder).readings()).predictions


def sensor_fault_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sensor-day for faults, training on manual reviews before 2025-06-01."""
    snapshot = Snapshot(spark, folder)
    reviews = snapshot.table("sensor_reviews")
    return score_faults(
        snapshot.readings(), reviews, test_from="2025-06-01"
    ).predictions


def daily_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sensor-day to one of four clusters by its temperature profile."""
    centroids_path = f"{scratch.create_scratch_dir(spark, 'model')}/centres"
    return cluster_profiles(
        Snapshot(spark, folder).readings(), centroids_path, clusters=4
    )


def joint_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose combination of temperature and humidity is anomalous for their sensor."""
    model_path = f"{scratch.create_scratch_dir(spark, 'model')}/covariances"
    return detect_joint_anomalies(Snapshot(spark, folder).readings(), model_path)


JOINT_ANOMALY_SCORES_SQL = f"""
SELECT type_key, sensor_id, timestamp, temperature, humidity, training_count,
    (hh * t * t - 2 * th * t * h + tt * h * h) / (tt * hh - th * th) AS score
FROM (
    SELECT *, count(*) OVER series AS training_count,
        temperature - avg(temperature) OVER series AS t, humidity - avg(humidity) OVER series AS h,
        var_pop(temperature) OVER series + 0.01 AS tt, var_pop(humidity) OVER series + 0.01 AS hh,
        covar_pop(temperature, humidity) OVER series AS th
    FROM {HOT} WHERE temperature IS NOT NULL AND humidity IS NOT NULL
    WINDOW series AS (PARTITION BY type_key, sensor_id))
WHERE training_count >= 30 AND score > 16
"""
