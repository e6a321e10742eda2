"""Tests for approximate aggregations and sampling against exact results."""

import datetime
from collections import Counter

import pytest

from barovane.operators import sketches
from barovane.queries import sql_terms as terms
from barovane.queries import statistics
from barovane.sources.snapshot import Snapshot
from tests.builders import collect_sorted_rows
from tests.comparison import connect


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, data_dir, awkward):
    return awkward if request.param == "awkward" else str(data_dir / request.param)


@pytest.fixture
def stored(folder):
    return connect(folder).sql(f"FROM {terms.HOT}").df()


def test_approx_active_sensors(spark, folder, stored):
    estimates = statistics.approx_active_sensors(spark, folder).collect()
    assert len(estimates) == stored.groupby(["type_key", "day"]).ngroups
    for type_key, day, record_count, day_sensors, month_sensors in estimates:
        window_start = str(
            datetime.date.fromisoformat(day) - datetime.timedelta(days=29)
        )
        month_pdf = stored[
            (stored.type_key == type_key) & stored.day.between(window_start, day)
        ]
        day_pdf = month_pdf[month_pdf.day == day]
        assert record_count == len(day_pdf)
        assert day_sensors == pytest.approx(
            day_pdf.sensor_id.nunique(), rel=0.05, abs=2
        )
        assert month_sensors == pytest.approx(
            month_pdf.sensor_id.nunique(), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    readings_df = spark.range(300_000).selectExpr(
        "'bme280' AS type_key",
        "'2025-06-01' AS day",
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 110 = 1 THEN -2 ELSE id END AS sensor_id",
    )
    exact_count = readings_df.select("sensor_id").distinct().count()
    assert sketches.estimate_active_sensors(readings_df).first()[3:] == pytest.approx(
        (exact_count, exact_count), rel=0.03
    )
    (heavy_hitter,) = sketches.find_heavy_hitter_sensors(readings_df).collect()
    assert (heavy_hitter.sensor_id, heavy_hitter.estimated_rows) == (
        -1,
        pytest.approx(6000, abs=1500),
    )


def test_approx_percentiles(spark, folder, stored):
    unpivoted_pdf = stored.melt(
        ["type_key", "day"], ["temperature", "humidity", "pressure"]
    ).dropna()
    groups = unpivoted_pdf.groupby(["type_key", "day", "variable"]).value
    estimates = statistics.approx_reading_percentiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group(row[:3])
        group_size = row.reading_count
        assert group_size == len(values) and row.p05 <= row.p50 <= row.p95
        for quantile, estimate in zip([0.05, 0.5, 0.95], row[4:]):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.01) * group_size + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * group_size - 1


def test_approx_heavy_hitter_sensors(spark, folder, stored):
    heavy_hitters = {
        row[:2]: row
        for row in statistics.approx_chatty_sensors(spark, folder).collect()
    }
    daily_counts = Counter(stored.day)
    for (day, sensor_id), exact_count in Counter(
        zip(stored.day, stored.sensor_id)
    ).items():
        row = heavy_hitters.pop((day, sensor_id), None)
        if row is None:
            assert exact_count < 0.02 * daily_counts[day]
        else:
            assert (
                exact_count >= 0.01 * daily_counts[day]
                and row.day_rows == daily_counts[day]
            )
            assert row.estimated_rows == pytest.approx(
                exact_count, abs=max(1, 0.005 * row.day_rows)
            )
    assert not heavy_hitters


def test_sampling_is_uniform_and_without_replacement(spark, folder, stored):
    sample_df = statistics.dataset_sample(spark, folder)
    sampled_rows = [row[3:] for row in sample_df.collect()]
    all_rows = (
        connect(folder).sql(f"SELECT {terms.COLUMNS} FROM {terms.HOT}").fetchall()
    )
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        all_rows
    )
    sample_groups = sample_df.toPandas().groupby(["type_key", "day"])
    for key, dataset_pdf in stored.groupby(["type_key", "day"]):
        sample_pdf = sample_groups.get_group(key)
        assert sorted(sample_pdf.draw_no) == list(
            range(1, min(100, len(dataset_pdf)) + 1)
        )
        assert set(sample_pdf.dataset_rows) == {len(dataset_pdf)}
        assert sample_pdf.weight.sum() == pytest.approx(len(dataset_pdf))
        assert (sample_pdf.hour < 12).mean() == pytest.approx(
            (dataset_pdf.hour < 12).mean(), abs=0.25
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward):
    readings_df = Snapshot(spark, awkward).readings()
    sampled_rows = collect_sorted_rows(sketches.sample_datasets(readings_df, size=5))
    assert (
        collect_sorted_rows(
            sketches.sample_datasets(readings_df.repartition(7), size=5)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sketches.sample_datasets(readings_df, size=5, seed=1))
        != sampled_rows
    )
