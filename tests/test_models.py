"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barovane.models.faults import score_faults
from barovane.models.forecast import forecast_temperature
from barovane.models.imputation import impute_humidity
from barovane.models.joint_anomalies import detect_joint_anomalies
from barovane.models.profiles import DAY_PARTS, cluster_profiles
from barovane.queries import learning
from barovane.queries.sql_terms import HOT, TEMPERATURES
from barovane.sources.snapshot import Snapshot
from tests.builders import readings, collect_sorted_rows
from tests.comparison import assert_matches_sql

NOON = datetime.datetime(2025, 6, 1, 12)

FORECAST_EXAMPLES_SQL = f"""
WITH hours AS (
    SELECT type_key, sensor_id, hour_start, avg(temperature) AS mean
    FROM {TEMPERATURES} GROUP BY ALL
), earlier AS (SELECT * REPLACE (hour_start + INTERVAL 1 HOUR AS hour_start) FROM hours)
SELECT type_key, sensor_id, hour_start, earlier.mean AS previous_mean, hours.mean AS actual_mean
FROM hours JOIN earlier USING (type_key, sensor_id, hour_start)
WHERE hour_start >= '{NOON}'
"""
IMPUTED_ROWS_SQL = f"""
SELECT type_key, sensor_id, timestamp, humidity
FROM (SELECT *, humidity IS NOT NULL AND minute(time) % 10 <> 0 AS training FROM {TEMPERATURES})
QUALIFY NOT training AND bool_or(training) OVER (PARTITION BY type_key, sensor_id)
"""
LABELLED_DAYS_SQL = f"""
SELECT sensor_id, day, count(*) AS record_count, faulty,
    CASE WHEN faulty IS NULL THEN 'unlabelled' WHEN day < '2025-06-01' THEN 'train' ELSE 'test' END
        AS split
FROM {HOT} LEFT JOIN (
    SELECT sensor_id, day, max_by(faulty, review_id) AS faulty
    FROM sensor_reviews WHERE faulty IS NOT NULL GROUP BY ALL) USING (sensor_id, day)
GROUP BY ALL
"""
PROFILES_SQL = f"""
SELECT type_key, sensor_id, day,
    {", ".join(f"max(mean) FILTER (block = {n}) - avg(mean) AS {b}" for n, b in enumerate(DAY_PARTS))}
FROM (
    SELECT type_key, sensor_id, day, hour(time) // 6 AS block, avg(temperature) AS mean
    FROM {TEMPERATURES} GROUP BY ALL)
GROUP BY ALL HAVING count(*) = 4
"""


@pytest.fixture
def snapshot(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.01"))


@pytest.mark.parametrize(
    "query, sql, learned",
    [
        (
            learning.temperature_forecast,
            FORECAST_EXAMPLES_SQL,
            {"predicted_mean": (-100, 100)},
        ),
        (
            learning.humidity_imputation,
            IMPUTED_ROWS_SQL,
            {"predicted_humidity": (0, 100)},
        ),
        (learning.sensor_fault_classifier, LABELLED_DAYS_SQL, {"fault_score": (0, 1)}),
        (
            learning.daily_profile_clusters,
            PROFILES_SQL,
            {"cluster_no": (0, 3), "distance": (0, 99)},
        ),
    ],
    ids=["forecast", "imputation", "faults", "profiles"],
)
def test_models_return_expected_rows_with_predictions_in_range(
    spark, awkward, query, sql, learned
):
    result_df = query(spark, awkward)
    assert_matches_sql(result_df.drop(*learned), sql, awkward)
    for row in result_df.collect():
        assert all(low <= row[name] <= high for name, (low, high) in learned.items())


def test_forecast_beats_persistence_baseline_without_leakage(snapshot):
    result = forecast_temperature(snapshot.readings(), NOON)
    predictions_pdf = result.predictions.toPandas()
    error = (
        (predictions_pdf.predicted_mean - predictions_pdf.actual_mean).abs().median()
    )
    assert (
        error
        < 0.6
        * (predictions_pdf.previous_mean - predictions_pdf.actual_mean).abs().median()
    )
    assert result.metrics["forecast_error"] == pytest.approx(error, rel=0.01)

    perturbed_col = expr(
        f"if(timestamp >= '{NOON.isoformat()}', -temperature, temperature)"
    )
    perturbed_result = forecast_temperature(
        snapshot.readings().withColumn("temperature", perturbed_col), NOON
    )
    noon_predictions = [
        np.array(
            collect_sorted_rows(
                run.predictions.where(f"hour_start = '{NOON}'"), "predicted_mean"
            )
        )
        for run in (result, perturbed_result)
    ]
    assert noon_predictions[0].size and np.allclose(*noon_predictions)


def test_imputation_beats_mean_baseline_without_leakage(snapshot):
    result = impute_humidity(snapshot.readings())
    test_pdf = result.predictions.dropna().toPandas()
    error = (test_pdf.humidity - test_pdf.predicted_humidity).abs().mean()
    assert error < 0.4 * (test_pdf.humidity - test_pdf.humidity.mean()).abs().mean()
    assert result.metrics["model_error"] == pytest.approx(error)

    perturbed_col = expr("if(substr(timestamp, 16, 1) = '0', -humidity, humidity)")
    perturbed_result = impute_humidity(
        snapshot.readings().withColumn("humidity", perturbed_col)
    )
    assert np.allclose(
        *[
            collect_sorted_rows(run.predictions, "predicted_humidity")
            for run in (result, perturbed_result)
        ]
    )


def test_fault_classifier_has_high_auc_without_label_leakage(snapshot):
    reviews_df = snapshot.table("sensor_reviews")
    result = score_faults(snapshot.readings(), reviews_df, "2025-06-01")
    test_pdf = result.predictions.where("split = 'test'").toPandas()
    scores = test_pdf.fault_score.to_numpy()
    score_diffs = scores[test_pdf.faulty][:, None] - scores[~test_pdf.faulty]
    auc = (np.sign(score_diffs).mean() + 1) / 2
    assert auc > 0.85 and result.metrics["area_under_roc"] == pytest.approx(auc)

    flipped_df = reviews_df.withColumn(
        "faulty", expr("faulty != (day >= '2025-06-01')")
    )
    flipped_result = score_faults(snapshot.readings(), flipped_df, "2025-06-01")
    assert flipped_result.metrics["area_under_roc"] == pytest.approx(1 - auc)


def test_profiles_are_assigned_to_nearest_saved_centroid(spark, snapshot, tmp_path):
    result_df = cluster_profiles(snapshot.readings(), str(tmp_path / "centres"))
    assert_matches_sql(
        result_df.drop("cluster_no", "distance"), PROFILES_SQL, snapshot.folder
    )
    result_pdf = result_df.toPandas()
    centroids_pdf = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_no").toPandas()
    )
    profiles = result_pdf[list(DAY_PARTS)].to_numpy()
    distances = np.linalg.norm(
        profiles[:, None] - centroids_pdf[list(DAY_PARTS)].to_numpy(), axis=2
    )
    assert (result_pdf.cluster_no == distances.argmin(axis=1)).all()
    assert np.allclose(result_pdf.distance, distances.min(axis=1))
    assert list(centroids_pdf["size"]) == list(np.bincount(result_pdf.cluster_no))
    assert (result_pdf.distance**2).sum() < 0.5 * profiles.var(axis=0).sum() * len(
        profiles
    )


def test_joint_model_is_saved_and_flags_multivariate_outlier(spark, tmp_path):
    inliers = [
        {"timestamp": f"2025-06-01T{n}", "temperature": n, "humidity": 90 - n}
        for n in range(40)
    ]
    readings_df = readings(spark, *inliers, {"temperature": 35, "humidity": 85})
    anomalies_df = detect_joint_anomalies(readings_df, str(tmp_path / "model"))
    assert collect_sorted_rows(anomalies_df, "temperature", "humidity") == [(35, 85)]
    (model,) = spark.read.parquet(str(tmp_path / "model")).collect()
    assert model.training_count == 41 and model.covariance < 0


@pytest.mark.parametrize("hours", [[], range(24)], ids=["no readings", "one flat day"])
def test_models_handle_empty_or_constant_input(spark, snapshot, tmp_path, hours):
    readings_df = readings(
        spark, *({"timestamp": f"2025-06-01T{hour:02}:00:00"} for hour in hours)
    )
    num_days = min(1, len(hours))
    forecasts_df = forecast_temperature(readings_df, NOON).predictions
    assert (
        collect_sorted_rows(forecasts_df, "predicted_mean") == [(20,)] * 12 * num_days
    )
    assert impute_humidity(readings_df).predictions.isEmpty()
    empty_reviews_df = snapshot.table("sensor_reviews").limit(0)
    scores_df = score_faults(readings_df, empty_reviews_df, "2025-06-01").predictions
    assert collect_sorted_rows(scores_df, "fault_score") == [(0,)] * num_days
    assert (
        collect_sorted_rows(
            cluster_profiles(readings_df, str(tmp_path / "centres")), "distance"
        )
        == [(0,)] * num_days
    )
