"""Tests for the command-line interface."""

import pytest

from barovane import cli
from barovane.operators.worker_metrics import parse_interval_seconds
from tests.builders import line, readings, collect_sorted_rows, write_archive_file


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        cli.main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_publish_consume_and_hourly_report_end_to_end(spark, run, tmp_path):
    lines = [line(), line(sensor_id=5), line(timestamp="2025-06-01T99:00:00"), "short"]
    source = write_archive_file(tmp_path / "day.csv", *lines)
    store_arg = f"--store {tmp_path}/store"
    topic_arg = f"--topic {tmp_path}/topic"
    assert "read 5, wrote 3, rejected 1" in run(
        f"publish {source} {topic_arg} {store_arg}"
    )
    consume_output = run(
        f"consume {topic_arg} {store_arg} --checkpoint {tmp_path}/checkpoint"
    )
    assert "read 3, wrote 3, rejected 0" in consume_output

    dataset_args = f"{store_arg} --sensor-type Bme280 --day 2025_06_01"
    report = [row.split() for row in run(f"hourly-counts {dataset_args}").splitlines()]
    assert report == [[str(hour), str(2 * (hour == 10))] for hour in range(24)] + [
        ["total", "2"]
    ]
    assert run(f"hourly-counts {dataset_args} --hour 4").split() == [
        "4",
        "0",
        "total",
        "0",
    ]
    assert "|bme280  |2025-06-01|3 " in run(f"count {store_arg}")
    assert run(f"rows {dataset_args} --hour 10 --limit 1").count("BME280") == 1

    run(f"--save {tmp_path}/runs runs {store_arg}")
    summary = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/runs"), "worker_kind", "records_read"
    )
    assert summary == [("consumer", 3), ("producer", 5)]


def test_extract_shard_load_and_migrate_end_to_end(run, store, tmp_path):
    source = write_archive_file(
        tmp_path / "a.csv", line(), line(sensor_id=5), line(timestamp="2025-06-02")
    )
    hot_store_arg = f"--store {store.root}"
    cold_store_path = f"{tmp_path}/cold"
    assert "2 lines" in run(
        f"extract-day {source} --day 2025-06-01 --output {tmp_path}/day"
    )
    assert "record_count" in run(
        f"shard {tmp_path}/day --chunks 2 --output {tmp_path}/chunks"
    )
    assert "read 4, wrote 2" in run(f"load {tmp_path}/chunks {hot_store_arg}")
    assert "1 rows" in run(
        f"reload {source} {hot_store_arg} --sensor-type BME280 --day 2025-06-02"
    )
    assert "moved 1" in run(
        f"migrate {hot_store_arg} --cold-store {cold_store_path} --as-of 2025-07-02"
    )
    assert "2025-06-01|2" in run(f"count --store {cold_store_path}")
    run(f"truncate {hot_store_arg} --sensor-type BME280 --day 2025-06-02")
    assert store.read().isEmpty()


def test_reports_are_unchanged_after_migration(spark, run, store, tmp_path):
    store.replace(readings(spark, {}, {"sensor_id": 5}, {"timestamp": "2025-06-30T01"}))
    hot_store_arg = f"--store {store.root}"
    commands = [
        f"hourly-counts {hot_store_arg} --sensor-type BME280 --day 2025-06-01",
        *(
            f"{name} {hot_store_arg}"
            for name in ("count", "rows", "stats", "report --hour 10")
        ),
        f"sql SELECT(sum(sensor_id))FROM`sensor_measurements_bme280_2025_06_01` {hot_store_arg}",
    ]
    outputs_before = list(map(run, commands))
    assert "moved 1" in run(
        f"migrate {hot_store_arg} --cold-store {tmp_path}/cold --as-of 2025-07-02"
    )
    assert list(map(run, commands)) == outputs_before and "118" in outputs_before[-1]


def test_stats_filters_by_sensor_ids(spark, run, store, tmp_path):
    store.replace(
        readings(spark, *({"sensor_id": n, "temperature": n} for n in (1, 2, 9)))
    )
    run(f"--save {tmp_path}/stats stats --store {store.root} --sensors 1 2")
    stats_df = spark.read.parquet(f"{tmp_path}/stats")
    assert collect_sorted_rows(stats_df, "sensor_count", "temperature_mean") == [
        (2, 1.5)
    ]


@pytest.mark.parametrize("command", ["hourly-counts", "count"])
@pytest.mark.parametrize("hour", [-1, 24])
def test_rejects_out_of_range_hour(run, store, command, hour):
    with pytest.raises(SystemExit, match="1"):
        run(
            f"{command} --store {store.root} --sensor-type BME280 --day 2025-06-01 --hour {hour}"
        )


def test_queries_can_be_listed_and_run(run, awkward):
    assert "sensor_census" in run("list-queries")
    assert "dht22" in run(f"query sensor_census --snapshot {awkward}")


def test_invalid_interval_defaults_to_ten_seconds():
    assert [parse_interval_seconds(setting) for setting in (5, "60", "+7")] == [
        5,
        60,
        7,
    ]
    assert {
        parse_interval_seconds(setting)
        for setting in (None, "", 0, -3, 2.5, "soon", True)
    } == {10}
