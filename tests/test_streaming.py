"""Test that streaming output is unaffected by batching, arrival order and crash recovery."""

import datetime
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barovane.operators.topic_metrics import summarize_message_keys
from barovane.queries import catalog
from barovane.schemas import INGEST_LOG_SCHEMA
from barovane.scratch import create_literal_df
from barovane.sources.snapshot import Snapshot
from barovane.sources.store import Store
from barovane.sources.table import Table
from barovane.sources.topic import FolderTopic
from barovane.streaming import alerts, dashboards, ingest, live_table, monitors, runner
from tests.awkward_snapshot import write_table
from tests.builders import (
    get_data_file_mtimes,
    line,
    make_message,
    collect_sorted_rows,
    write_archive_file,
)
from tests.comparison import assert_matches_sql
from tests.concurrency import run_cases

BAD_MESSAGES_SQL = f"""
SELECT partition_no, sum(undecodable_count + unroutable_count)::BIGINT AS count
FROM ({catalog()["stream_reject_monitor"].sql}) GROUP BY ALL HAVING count > 0
"""


class StreamingScenario:
    """Test harness for a streaming job that receives its input one file at a time."""

    def __init__(self, spark, folder, snapshot=None):
        self.spark = spark
        self.input = folder / "input"
        self.input.mkdir()
        self.topic = FolderTopic(spark, str(self.input), files_per_batch=1)
        self.store = Store(spark, str(folder / "store"))
        self.output = str(folder / "output")
        self.subsets = snapshot and Snapshot(spark, snapshot).table("sensor_subsets")

    def feed(self, table_name, rows):
        write_table(
            self.input / f"{len(list(self.input.iterdir()))}.parquet", table_name, rows
        )

    def stream_ingest(self):
        ingest.ingest_topic(self.topic, self.store, self.output).awaitTermination()
        return self.store.read()

    def message_stream(self):
        return summarize_message_keys(
            monitors.land_messages(self.topic, self.output).final()
        )

    def stream_hourly_counts(self):
        return dashboards.live_hourly_counts(self.topic, self.output).final()

    def stream_subset_stats(self):
        return dashboards.live_subset_stats(
            self.topic, self.subsets, self.output
        ).final()

    def stream_latest_readings(self):
        return dashboards.live_latest_readings(self.topic, self.output).final()

    def stream_sensor_sessions(self):
        return dashboards.live_sessions(self.topic, self.output).final().drop("day")

    def stream_jump_alerts(self):
        return alerts.live_jump_alerts(self.topic, self.output).final().drop("day")

    def stream_reject_monitor(self):
        return (
            monitors.monitor_rejects(self.topic, self.store, self.output)
            .final()
            .drop("day")
        )

    def stream_ingest_throughput(self):
        log_stream = self.spark.readStream.schema(INGEST_LOG_SCHEMA).parquet(
            str(self.input)
        )
        return monitors.monitor_backlog(log_stream, self.output).final().drop("day")

    def live_silence_alerts(self):
        return (
            alerts.live_silence_alerts(self.topic, self.subsets, self.output)
            .final()
            .drop("day")
        )


JOBS = sorted(set(catalog()) & set(vars(StreamingScenario)))


def crash_once_before_committing_batch_one(crashed_checkpoints: set):
    """Return a stream runner that fails once per checkpoint, so batch 1 is written twice."""

    def start_query(stream_df, batch_handler, checkpoint, *args):
        def process_batch_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1 and checkpoint not in crashed_checkpoints:
                crashed_checkpoints.add(checkpoint)
                raise RuntimeError("made-up crash")

        return runner.for_each_batch(
            stream_df, process_batch_then_crash, checkpoint, *args
        )

    return start_query


@pytest.fixture(scope="module")
def replays(request, spark, awkward, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def replay_and_verify(name: str) -> None:
        scenario = StreamingScenario(spark, job_dirs[name], awkward)
        run_job = getattr(scenario, name)
        table_name = (
            "ingest_log" if name == "stream_ingest_throughput" else "topic_messages"
        )
        rows = pq.read_table(f"{awkward}/{table_name}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        batch_size = len(rows) // 3
        scenario.feed(table_name, rows[:batch_size])
        run_job()
        scenario.feed(table_name, rows[batch_size : 2 * batch_size] + rows[:20])
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_job()
        scenario.feed(table_name, rows[2 * batch_size :])
        run_job()
        assert_matches_sql(run_job(), catalog()[name].sql, awkward)
        if name in ("stream_ingest", "stream_reject_monitor"):
            rejected_df = scenario.store.table("rejected_messages").read()
            assert_matches_sql(
                rejected_df.groupBy("partition_no").count(), BAD_MESSAGES_SQL, awkward
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(live_table, "COMPACT_EVERY", 2)
        for module in (alerts, dashboards, ingest, live_table, monitors):
            patch.setattr(
                module, "for_each_batch", crash_once_before_committing_batch_one(set())
            )
        return run_cases(
            request, test_batches_repeats_and_a_crash_change_nothing, replay_and_verify
        )


@pytest.mark.parametrize("name", JOBS)
def test_batches_repeats_and_a_crash_change_nothing(replays, name):
    replays[name,].result()


START = datetime.datetime(2025, 6, 1)
MINUTE = datetime.timedelta(minutes=1)


def make_message_row(minute: int, sensor_id: int, **overrides) -> dict:
    sent_at = START + minute * MINUTE
    payload = make_message(
        sensor_id=sensor_id, **{"timestamp": sent_at.isoformat()} | overrides
    )
    return {
        "partition_no": sensor_id,
        "msg_offset": minute,
        "msg_value": payload,
        "sent_at": sent_at,
    }


@pytest.fixture
def alerts_after(spark, tmp_path):
    """Provide a function that publishes messages and returns silence alerts for sensors 1 and 2.

    Alert timestamps are expressed in minutes since START.
    """
    scenario = StreamingScenario(spark, tmp_path)
    scenario.subsets = create_literal_df(
        spark,
        [(7, "roof", 1), (7, "roof", 2)],
        "tenant_id bigint, subset_name string, sensor_id bigint",
    )

    def publish_and_collect_alerts(*messages):
        scenario.feed("topic_messages", list(messages))
        alert_rows = collect_sorted_rows(
            scenario.live_silence_alerts(),
            "sensor_id",
            "last_heard_at",
            "raised_at",
            "cleared_at",
        )
        return [
            (row[0], *(ts and (ts - START) // MINUTE for ts in row[1:]))
            for row in alert_rows
        ]

    return publish_and_collect_alerts


def make_background_messages(minute: int) -> list[dict]:
    return [make_message_row(minute, sensor_id) for sensor_id in (7, 8, 9)]


def test_silence_alerts_are_raised_cleared_and_retracted(alerts_after):
    never_seen_alert = (2, None, 60, None)
    assert (
        alerts_after(
            make_message_row(0, 1),
            *make_background_messages(0),
            *make_background_messages(60),
        )
        == []
    )
    assert alerts_after(*make_background_messages(61)) == [
        (1, 0, 60, None),
        never_seen_alert,
    ]
    assert alerts_after(make_message_row(100, 1)) == [(1, 0, 60, 100), never_seen_alert]
    assert alerts_after(make_message_row(50, 1), make_message_row(30, 2)) == []


def test_clock_skew_on_one_sensor_raises_no_alerts_for_others(alerts_after):
    future_message = make_message_row(365 * 24 * 60, 9)
    assert (
        alerts_after(
            make_message_row(0, 1),
            make_message_row(0, 2),
            *make_background_messages(0),
            future_message,
        )
        == []
    )
    assert alerts_after(make_message_row(5, 1), make_message_row(5, 2)) == []


def test_topic_file_with_old_mtime_is_consumed_after_restart(spark, tmp_path):
    scenario = StreamingScenario(spark, tmp_path)
    scenario.feed("topic_messages", [make_message_row(0, 1)])
    scenario.stream_ingest()
    scenario.feed(
        "topic_messages",
        [make_message_row(1, 2), make_message_row(2, 3, sensor_type="L" * 300)],
    )
    old_mtime = time.time() - 30 * 24 * 3600
    os.utime(scenario.input / "1.parquet", (old_mtime, old_mtime))
    stored_rows = collect_sorted_rows(scenario.stream_ingest(), "sensor_id", "type_key")
    assert stored_rows == [(1, "bme280"), (2, "bme280"), (3, "l" * 300)]


def test_correction_from_recreated_topic_overwrites_stored_reading(spark, tmp_path):
    scenario = StreamingScenario(spark, tmp_path)
    for offset, temperature in [(500, 1.0), (0, 2.0)]:
        message_row = make_message_row(0, 1, temperature=temperature) | {
            "msg_offset": offset
        }
        write_table(scenario.input / "0.parquet", "topic_messages", [message_row])
        scenario.output = str(tmp_path / f"checkpoint-{offset}")
        assert collect_sorted_rows(scenario.stream_ingest(), "temperature") == [
            (temperature,)
        ]


@pytest.mark.parametrize("job", ["stream_hourly_counts", "stream_sensor_sessions"])
def test_incremental_update_reads_only_affected_hour_and_rewrites_no_files(
    spark, tmp_path, monkeypatch, job
):
    scenario = StreamingScenario(spark, tmp_path)
    minutes = range(0, 3 * 24 * 60, 20)
    scenario.feed(
        "topic_messages",
        [
            make_message_row(minute, sensor_id)
            for minute in minutes
            for sensor_id in (1, 2)
        ],
    )
    getattr(scenario, job)()
    mtimes_before = get_data_file_mtimes(scenario.output)
    rows_read = []
    original_read_around = Table.read_around

    def spy_read_around(*args):
        rows_read.append(original_read_around(*args).count())
        return original_read_around(*args)

    monkeypatch.setattr(Table, "read_around", spy_read_around)
    scenario.feed("topic_messages", [make_message_row(minutes[-1] + 1, 1)])
    assert (
        sum(row[-1] for row in getattr(scenario, job)().collect())
        == 2 * len(minutes) + 1
    )
    mtimes_after = get_data_file_mtimes(scenario.output)
    assert rows_read == [7 if job == "stream_hourly_counts" else 4]
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    } == {1}


def test_write_failure_stops_consumer_without_data_loss(spark, tmp_path, monkeypatch):
    scenario = StreamingScenario(spark, tmp_path)
    scenario.feed("topic_messages", [make_message_row(0, 1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Table, "_write")
        scenario.stream_ingest()
    assert collect_sorted_rows(scenario.stream_ingest(), "sensor_id") == [(1,)]


def test_folder_ingest_loads_each_file_once_and_prefers_higher_file_id(store, tmp_path):
    reports = []

    def ingest_and_collect_temperatures(file_name, *lines):
        write_archive_file(tmp_path / "in" / file_name, *lines)
        checkpoint = str(tmp_path / "checkpoint")
        query = ingest.ingest_folder(
            f"{tmp_path}/in", store, checkpoint, on_batch=reports.append
        )
        query.awaitTermination()
        return collect_sorted_rows(store.read(), "sensor_id", "temperature")

    assert ingest_and_collect_temperatures(
        "file-9.csv", line(temperature=9), "short"
    ) == [(113, 9)]
    (tmp_path / "in/empty.csv").touch()
    two_sensor_lines = [line(temperature=2), line(sensor_id=1, temperature=2)]
    assert ingest_and_collect_temperatures("file-2.csv", *two_sensor_lines) == [
        (1, 2),
        (113, 9),
    ]
    assert ingest_and_collect_temperatures("late.csv", line(temperature=5)) == [
        (1, 2),
        (113, 5),
    ]
    assert [report.records_read for report in reports] == [3, 3, 2]
    assert collect_sorted_rows(
        store.table("rejected_lines").read(), "file_id", "line_no"
    ) == [(9, 3)]
