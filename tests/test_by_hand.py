"""Tests on small synthetic inputs with hand-computed expected results."""

import datetime

import pytest

from barovane.operators import audits, counts, grid, topic_metrics, worker_metrics
from barovane.operators.calibration import compare_colocated
from barovane.operators.outliers import (
    compute_clipped_hourly_mean,
    detect_temperature_anomalies,
)
from barovane.schemas import ENVELOPE_SCHEMA, INGEST_LOG_SCHEMA
from barovane.scratch import create_literal_df
from tests.builders import make_message, readings, collect_sorted_rows


def make_reading_at(time: str, temperature: float, **overrides) -> dict:
    return {
        "timestamp": f"2025-06-01T{time}:00",
        "temperature": temperature,
    } | overrides


def topic(spark, *messages: tuple):
    return spark.createDataFrame(
        [(*fields, None) for fields in messages], ENVELOPE_SCHEMA
    )


@pytest.mark.parametrize("level", [20.0, 1e9])
def test_sigma_clipping_removes_outlier_at_any_magnitude(spark, level):
    # The standard deviation is 2.02, so the threshold is 6.07; the outlier is 63.9 from the mean.
    readings_df = readings(
        spark, *[{"temperature": level}] * 1000, {"temperature": level + 64}
    )
    actual = collect_sorted_rows(
        compute_clipped_hourly_mean(readings_df),
        "reading_count",
        "kept_count",
        "rounds",
        "clipped_mean",
    )
    assert actual == [(1001, 1000, 1, level)]


@pytest.mark.parametrize("level, step", [(20.0, 2.0), (4e12, 262144.0 * 4)])
def test_flags_anomalies_over_four_stddevs_from_trailing_baseline(spark, level, step):
    baseline = [
        make_reading_at(f"{hour:02}:00", level + step * (-1) ** hour)
        for hour in range(12)
    ]
    readings_df = readings(
        spark,
        *baseline,
        make_reading_at("12:00", level + 4 * step),
        make_reading_at("12:30", level - 5 * step),
    )
    actual = collect_sorted_rows(
        detect_temperature_anomalies(readings_df),
        "timestamp",
        "baseline_count",
        "score",
    )
    assert actual == [("2025-06-01T12:30:00", 12, -5.0)]


def test_compares_reading_with_latest_reference_within_ten_minutes(spark):
    reference_readings = [
        make_reading_at("09:55", 20.0),
        make_reading_at("10:20", 30.0),
    ]
    temperature_by_time = {"09:50": 0.0, "10:05": 23.0, "10:06": 0.0, "10:20": 29.0}
    colocated_readings = [
        make_reading_at(time, value, sensor_type="DHT22")
        for time, value in temperature_by_time.items()
    ]
    assert collect_sorted_rows(
        compare_colocated(readings(spark, *reference_readings, *colocated_readings))
    ) == [(7, "dht22", 113, 4, 2, 1.0, 2.0)]


def test_grid_fill_adds_one_ring_of_cells_per_iteration(spark):
    filled_df = grid.fill_daily_map(
        readings(spark, make_reading_at("10:00", 10.0), make_reading_at("11:00", 20.0)),
        rings=2,
    )
    ring_counts_df = filled_df.groupBy("filled_round", "temperature").count()
    assert collect_sorted_rows(ring_counts_df) == [
        (0, 15.0, 1),
        (1, 15.0, 4),
        (2, 15.0, 8),
    ]


def test_reconciliation_counts_deliveries_by_outcome(spark):
    original = make_message()
    correction = make_message(temperature=1)
    deliveries = [
        (0, original),
        (0, original),
        (1, original),
        (2, correction),
        (3, b"{"),
    ]
    result_df = topic_metrics.reconcile_deliveries(
        topic(spark, *((0, offset, b"113", value) for offset, value in deliveries))
    )
    columns = (
        "type_key",
        "delivered",
        "redelivered",
        "rejected",
        "resent",
        "corrected",
        "stored",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        ("", 1, 0, 1, 0, 0, 0),
        ("bme280", 4, 1, 0, 1, 1, 1),
    ]


def test_key_audit_lists_only_sensors_without_ordering_guarantee(spark):
    envelopes = [(0, 0, b"113"), (0, 1, None), (1, 0, b"7")]
    messages_df = topic(
        spark,
        *((*envelope, make_message()) for envelope in envelopes),
        (2, 0, b"5", make_message(sensor_id=5)),
    )
    columns = (
        "sensor_id",
        "message_count",
        "unkeyed_count",
        "miskeyed_count",
        "partition_count",
    )
    assert collect_sorted_rows(
        topic_metrics.audit_message_keys(messages_df), *columns
    ) == [(113, 3, 1, 1, 2)]


def test_finds_offset_gaps_within_each_partition(spark):
    partition_offsets = [(0, 5), (0, 6), (0, 6), (0, 9), (0, 70_000), (1, 7)]
    gaps_df = topic_metrics.find_offset_gaps(
        topic(spark, *((*position, None, None) for position in partition_offsets))
    )
    columns = ("partition_no", "first_missing", "last_missing", "missing_count")
    assert collect_sorted_rows(gaps_df, *columns) == [
        (0, 7, 8, 2),
        (0, 10, 69_999, 69_990),
    ]


def test_detects_stall_only_when_pause_exceeds_threshold(spark):
    times = ["00:00", "00:30", "01:01"]
    log_rows = [
        (n, 1, "w", "consumer", f"2025-06-01T10:{time}", 0, 0, 0)
        for n, time in enumerate(times)
    ]
    stalls_df = worker_metrics.detect_stalls(
        create_literal_df(spark, log_rows, INGEST_LOG_SCHEMA), min_pause_s=30
    )
    assert collect_sorted_rows(stalls_df, "stalled_at", "stall_s") == [
        (datetime.datetime(2025, 6, 1, 10, 0, 30), 31)
    ]


def test_reports_partition_sizes_per_candidate_key(spark):
    readings_df = readings(
        spark,
        make_reading_at("10:00", 0),
        make_reading_at("10:01", 0),
        make_reading_at("11:00", 0),
        make_reading_at("12:00", 0, sensor_id=1),
    )
    actual = collect_sorted_rows(
        counts.partition_key_sizes(readings_df),
        "partition_key",
        "partition_count",
        "max_rows",
    )
    assert actual == [("hour", 3, 2), ("hour_sensor", 3, 2), ("sensor", 2, 3)]


def test_detects_pressures_reported_in_hectopascals(spark):
    readings_df = readings(
        spark, {}, {"pressure": 1013, "timestamp": "2025-06-03"}, {"sensor_id": 1}
    )
    actual = collect_sorted_rows(
        audits.find_pressure_unit_mismatches(readings_df),
        "sensor_id",
        "pressure_count",
        "hpa_count",
        "first_hpa_day",
    )
    assert actual == [(113, 2, 1, datetime.date(2025, 6, 3))]


def test_tenant_usage_counts_data_lines_and_bytes(spark):
    line_rows = [
        (1, 1, "head"),
        (1, 2, "é;"),
        (1, 3, ""),
        (2, 1, "head"),
        (2, 2, "abcd"),
    ]
    lines_df = create_literal_df(
        spark, line_rows, "file_id bigint, line_no bigint, line string"
    )
    files_df = create_literal_df(
        spark,
        [(1, 9, "a"), (2, 9, "a")],
        "file_id bigint, tenant_id bigint, file_name string",
    )
    tenants_df = create_literal_df(
        spark, [(8, "idle"), (9, "busy")], "tenant_id bigint, keyspace string"
    )
    columns = (
        "keyspace",
        "file_count",
        "repeated_downloads",
        "data_lines",
        "data_bytes",
    )
    actual = collect_sorted_rows(
        audits.tenant_usage_report(lines_df, files_df, tenants_df), *columns
    )
    assert actual == [("busy", 2, 1, 2, 7), ("idle", 0, 0, 0, 0)]
