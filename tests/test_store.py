"""Tests for store writes, upserts, compaction and truncation."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barovane import scratch
from barovane.operators import ordering
from barovane.operators.parsing import route
from barovane.plans.loading import load_writes
from barovane.scratch import create_literal_df
from barovane.sources import lease
from barovane.sources import table as table_module
from barovane.sources.store import Store
from barovane.sources.table import Table
from tests.builders import (
    get_data_file_mtimes,
    get_physical_plan,
    readings,
    collect_sorted_rows,
    make_pending_writes,
)

CORRECTIONS = [
    {"temperature": 20.0},
    {"sensor_type": "bme280", "temperature": None},
    {"timestamp": "2025-06-01T10:00:00Z", "temperature": 21.0},
    {"sensor_type": "DHT22", "temperature": 22.0},
]


def upsert(store, *changes, feed=None):
    order_cols = ["write_id", "sensor_id"]
    return store.upsert(readings(store.spark, *changes), order_cols, feed).datasets


@pytest.mark.parametrize(
    "loads", [[CORRECTIONS], [[change] for change in CORRECTIONS], [CORRECTIONS] * 2]
)
def test_latest_write_replaces_entire_row(store, loads):
    for changes in loads:
        upsert(store, *changes)
    assert collect_sorted_rows(
        store.read(), "sensor_type", "timestamp", "temperature"
    ) == [
        ("BME280", "2025-06-01T10:00:00Z", 21.0),
        ("DHT22", "2025-06-01T10:00:00", 22.0),
        ("bme280", "2025-06-01T10:00:00", None),
    ]


def test_upsert_does_not_rewrite_unaffected_partitions(store):
    upsert(store, {"sensor_type": "DHT22"}, {"timestamp": "2025-06-02"})
    mtimes_before = get_data_file_mtimes(store.root)
    changes = [{}, {"sensor_type": "DHT22", "timestamp": "2025-06-02"}]
    for _ in range(2):
        assert upsert(store, *changes) == [
            ("2025-06-01", "bme280"),
            ("2025-06-02", "dht22"),
        ]
    assert (
        mtimes_before.items() < get_data_file_mtimes(store.root).items()
        and len(get_data_file_mtimes(store.root)) == 4
    )


def test_large_partition_is_split_into_sorted_non_overlapping_files(spark, store):
    key_exprs = {
        "sensor_id": col("n").cast("bigint") % 7,
        "timestamp": expr("concat('2025-06-01T', n % 5, ':', n)"),
    }
    writes_df = make_pending_writes(spark, {}).withColumn(
        "n", expr("explode(sequence(1, 150000))")
    )
    store.upsert(route(writes_df.withColumns(key_exprs)), ["write_id"])
    sort_cols = ["hour", "sensor_id", "timestamp"]
    tables = [
        pq.ParquetFile(path).read(sort_cols)
        for path in sorted(get_data_file_mtimes(store.root))
    ]
    keys = [
        [row[name] for name in sort_cols]
        for table in tables
        for row in table.to_pylist()
    ]
    assert len(tables) == 3 and len(keys) == 150_000 and keys == sorted(keys)


@pytest.mark.parametrize("sensor_id, shuffles", [("n", 1), ("if(n % 2 = 0, 0, n)", 2)])
def test_only_skewed_keys_add_second_shuffle(
    spark, store, monkeypatch, sensor_id, shuffles
):
    plans, original_write = [], Table._write

    def capture_plan_and_write(table, rows, mode):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original_write(table, rows, mode)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    writes_df = make_pending_writes(spark, {}).withColumn(
        "n", expr("explode(sequence(1L, 150000L))")
    )
    overrides = {"sensor_id": expr(sensor_id), "temperature": col("n").cast("float")}
    store.upsert(route(writes_df.withColumns(overrides)), ["n"])
    assert plans[0].count("Exchange") == shuffles
    expected_df = writes_df.groupBy(expr(sensor_id)).agg(F.max("n"))
    assert collect_sorted_rows(
        store.read(), "sensor_id", "temperature"
    ) == collect_sorted_rows(expected_df)


def test_out_of_order_write_is_ignored_only_within_same_feed(store):
    def upsert_and_get_temperature(write_id, feed):
        upsert(store, {"write_id": write_id, "temperature": write_id}, feed=feed)
        return store.read().first().temperature

    steps = [(5, "topic"), (4, "topic"), (3, "folder"), (2, None), (1, "topic")]
    assert [upsert_and_get_temperature(*step) for step in steps] == [5, 5, 3, 2, 1]


def test_interrupted_partition_overwrite_recovers_without_data_loss(store, monkeypatch):
    upsert(store, {"sensor_id": 1}, {"sensor_id": 2, "temperature": 0.0})
    upsert(store, {"sensor_id": 2}, {"sensor_id": 3})

    def truncate_partition_and_fail(table, rows, mode):
        partition_dir = f"{table.path}/day=2025-06-01/type_key=bme280"
        rows.limit(0).write.mode("overwrite").parquet(partition_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", truncate_partition_and_fail)
        store.compact("2025-06-01")
    assert store.read().filter("sensor_id != 2").isEmpty()
    upsert(store, {"sensor_id": 3, "temperature": 1.0})
    upsert(store, {"sensor_id": 4})
    assert collect_sorted_rows(store.read(), "sensor_id", "temperature") == [
        (1, 20),
        (2, 20),
        (3, 1),
        (4, 20),
    ]


def test_upsert_writes_only_new_and_changed_rows(store):
    def upsert_and_count_written_rows(*changes):
        mtimes_before = get_data_file_mtimes(store.root)
        upsert(store, *changes)
        mtimes_after = get_data_file_mtimes(store.root)
        assert mtimes_before.items() <= mtimes_after.items()
        return sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )

    assert upsert_and_count_written_rows(*({"sensor_id": n} for n in range(50))) == 50
    assert upsert_and_count_written_rows({"sensor_id": 50}) == 1
    assert (
        upsert_and_count_written_rows(
            {"sensor_id": 7, "temperature": None}, {"sensor_id": 8}
        )
        == 1
    )
    assert upsert_and_count_written_rows({"sensor_id": 7, "temperature": None}) == 0
    assert upsert_and_count_written_rows({"sensor_id": 7, "temperature": 3.0}) == 1
    for _ in range(2):
        assert collect_sorted_rows(store.read().groupBy("temperature").count()) == [
            (3, 1),
            (20, 50),
        ]
        store.compact("2025_06_01")
    assert len(get_data_file_mtimes(store.root)) == 1


def test_corrections_are_compacted_above_size_threshold(store, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD_BYTES", 1)
    for temperature in (1.0, 2.0):
        upsert(store, {"temperature": temperature})
    assert len(get_data_file_mtimes(store.root)) == 1 and collect_sorted_rows(
        store.read(), "temperature"
    ) == [(2,)]


def test_corrections_are_merged_on_read_and_dropped_with_base_rows(spark, store):
    unscoped_store = Store(spark, store.root, keyspace=None)
    for temperature in (1.0, 2.0):
        upsert(store, {"temperature": temperature})
    assert collect_sorted_rows(unscoped_store.read(), "keyspace", "temperature") == [
        ("weather", 2)
    ]
    store.replace(readings(spark, {"temperature": 3.0}))
    assert collect_sorted_rows(store.read(), "temperature") == [(3,)]
    upsert(store, {"temperature": 4.0})
    store.truncate("BME280", "2025-06-01")
    assert store.read().isEmpty()


def test_deleted_key_can_be_reinserted(spark, tmp_path):
    def make_df(*keys):
        return create_literal_df(spark, [(key, 0) for key in keys], "id int, part int")

    table = Table.like(make_df(), str(tmp_path / "table"), ["id"], ["part"])
    for keys in [(1, 2), (2, 3), (1,), ()]:
        table.supersede(table.read(), make_df(*keys))
        assert collect_sorted_rows(table.read(), "id") == [(key,) for key in keys]


def test_batch_lookup_reads_only_matching_hours_and_sensors(spark, store, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    hourly_rows = [{"timestamp": f"2025-06-01T{hour:02}:00:00"} for hour in range(24)]
    upsert(store, *hourly_rows, hourly_rows[3] | {"sensor_id": 1})
    batch_df = readings(spark, hourly_rows[3], hourly_rows[20])
    matched_df = store.readings.read_around(
        batch_df, store.readings.sizes_of(batch_df), store.readings.key
    )
    assert collect_sorted_rows(matched_df, "hour", "sensor_id") == [(3, 113), (20, 113)]
    assert (
        "In(hour, [20,3])" in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sensor_types_exceeding_directory_name_limit_are_preserved(store):
    long_types = ["X" * 300, "X" * 299 + "Y"]
    for temperature in (1.0, 2.0):
        upsert(
            store,
            {},
            *({"sensor_type": name, "temperature": temperature} for name in long_types),
        )
    for _ in range(2):
        expected = [("bme280", 20), *((name.lower(), 2) for name in long_types)]
        assert collect_sorted_rows(store.read(), "type_key", "temperature") == expected
        store.compact("2025-06-01")
    store.truncate(long_types[0], "2025-06-01")
    actual = [
        collect_sorted_rows(store.dataset(name, "2025-06-01"), "type_key")
        for name in long_types
    ]
    assert actual == [[], [(long_types[1].lower(),)]]


def test_concurrent_writer_fails_but_expired_lease_does_not_block(
    spark, store, monkeypatch
):
    monkeypatch.setattr(lease, "PATIENCE_S", 0)
    with ThreadPoolExecutor() as executor, store.readings.writing():
        executor.submit(upsert, Store(spark, store.root, "other"), {}).result()
        with pytest.raises(lease.TableBusyError):
            executor.submit(upsert, store, {}).result()
    expired_lease = Path(store.readings.folder, "_writers", "killed.weather")
    expired_lease.touch()
    os.utime(expired_lease, (0, 0))
    upsert(store, {})
    assert store.read().count() == 1


def test_unroutable_writes_are_quarantined_once(spark, store):
    incoming_df = make_pending_writes(
        spark, {}, {"sensor_type": "a b"}, {"sensor_id": 2**40}
    )
    for _ in range(2):
        report = load_writes(incoming_df.union(incoming_df), store)
    assert (report.records_read, report.records_written, report.records_rejected) == (
        6,
        2,
        4,
    )
    rejected_df = store.table("rejected_rows").read()
    assert collect_sorted_rows(rejected_df, "write_id", "reject_reason") == [
        (1, "bad_type"),
        (2, "bad_id"),
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, store):
    table = store.table("rejected_rows")
    rejected_df = readings(spark, {"sensor_type": ""})
    rejected_df.write.partitionBy("reject_reason").parquet(
        f"{table.path}/_temporary/0/task_1_m_0"
    )
    table.append_missing(rejected_df)
    assert table.read().count() == 1


def test_compaction_merges_files_and_preserves_rows(spark, store):
    for sensor_id in range(3):
        load_writes(
            make_pending_writes(spark, {"sensor_type": "", "sensor_id": sensor_id}),
            store,
        )
    assert len(get_data_file_mtimes(store.root)) == 3
    store.compact()
    assert len(get_data_file_mtimes(store.root)) == 1
    assert collect_sorted_rows(store.table("rejected_rows").read(), "sensor_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_sql_resolves_dataset_by_table_name(store):
    upsert(
        store,
        {},
        {"sensor_id": 5},
        {"sensor_type": "BME_2"},
        {"timestamp": "2025-06-02"},
    )
    expected_counts = {
        "sensor_measurements_BME280_2025_06_01": 2,
        "sensor_measurements_bme280_2025_06_01 WHERE hour = 10 AND sensor_id = 113": 1,
        "sensor_measurements_bme_2_2025_06_01": 1,
        "readings": 4,
    }
    for source, count in expected_counts.items():
        assert collect_sorted_rows(store.sql(f"SELECT COUNT(*) FROM {source};")) == [
            (count,)
        ]


def test_empty_input_writes_nothing(spark, store):
    load_writes(make_pending_writes(spark), store)
    assert store.read().isEmpty() and not Path(store.root).exists()


def test_truncated_dataset_can_be_reloaded(store):
    upsert(store, {}, {"sensor_type": "DHT22"}, {"timestamp": "2025-06-02"})
    for _ in range(2):
        store.truncate("Bme280", "2025_06_01")
    assert store.dataset("BME280", "2025-06-01").isEmpty() and store.read().count() == 2
    upsert(store, {"sensor_id": 5})
    assert collect_sorted_rows(store.dataset("BME280", "2025-06-01"), "sensor_id") == [
        (5,)
    ]


def test_reset_clears_only_its_own_keyspace(spark, store):
    store.reset()
    assert not Path(store.root).exists()
    other_store = Store(spark, store.root, "other")
    for target_store in (store, other_store):
        load_writes(make_pending_writes(spark, {}, {"sensor_type": ""}), target_store)
    store.reset()
    assert store.read().isEmpty() and store.table("rejected_rows").read().isEmpty()
    assert collect_sorted_rows(
        Store(spark, store.root, keyspace=None).read(), "keyspace"
    ) == [("other",)]


def test_rejects_keyspace_path_traversal_and_unscoped_reset(spark, store):
    with pytest.raises(ValueError):
        Store(spark, store.root, "../other")
    with pytest.raises(ValueError):
        Store(spark, store.root, keyspace=None).reset()


@pytest.mark.parametrize("rows", [40_000_000, 240_000_000])
def test_large_write_sorts_at_most_one_million_rows_per_task(store, rows):
    assert (
        rows / store.readings._task_count({("2025-06-01", "bme280"): rows}) <= 1_000_000
    )


def test_shuffle_partitions_scale_with_upsert_size(spark, store, monkeypatch):
    upsert(store, *({"sensor_id": n} for n in range(20)))
    partition_counts = []
    original_materialize = scratch.materialize_measured

    def capture_shuffle_partitions(df, **metrics):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(scratch, "materialize_measured", capture_shuffle_partitions)
    monkeypatch.setattr(table_module, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 4)
    upsert(store, *({"sensor_id": n, "temperature": 1.0} for n in range(20)))
    assert (
        max(partition_counts) == 10
        and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    )
    assert collect_sorted_rows(store.read(), "sensor_id", "temperature") == [
        (n, 1.0) for n in range(20)
    ]


def test_upsert_sorts_by_key_hash_independent_of_integer_width(spark, store):
    first_result = store.upsert(readings(spark, {}, {"temperature": 1.0}), ["write_id"])
    assert "Sort [_key_hash" in get_physical_plan(first_result.winners)
    int_key_df = readings(spark, {"temperature": 1.0}).withColumn(
        "sensor_id", expr("int(sensor_id)")
    )
    second_result = store.upsert(int_key_df, ["write_id"])
    assert (
        "_key_hash" not in first_result.winners.columns + second_result.winners.columns
    )
    assert collect_sorted_rows(second_result.winners, "was_stored") == [(True,)]
    assert collect_sorted_rows(store.read(), "temperature") == [(1.0,)]


@pytest.mark.parametrize(
    "broadcast_corrections, join", [(5, "BroadcastHash"), (4, "ShuffledHash")]
)
def test_merge_on_read_avoids_sort_merge_join(
    store, configure, monkeypatch, broadcast_corrections, join
):
    upsert(store, *({"sensor_id": n} for n in range(21)))
    upsert(store, *({"sensor_id": n, "temperature": 1.0} for n in range(5)))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(table_module, "BROADCAST_CORRECTIONS", broadcast_corrections)
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 2)
    plan = get_physical_plan(store.read())
    assert f"{join}Join" in plan and "SortMergeJoin" not in plan
    assert (", 13), REPARTITION_BY_NUM" in plan) == (join == "ShuffledHash")
    expected = [(n, 1.0 if n < 5 else 20.0) for n in range(21)]
    assert collect_sorted_rows(store.read(), "sensor_id", "temperature") == expected


def test_sort_partitions_scale_with_correction_count(store, monkeypatch):
    for temperature in (20.0, 1.0, 2.0):
        upsert(store, *({"sensor_id": n, "temperature": temperature} for n in range(7)))
    monkeypatch.setattr(table_module, "BROADCAST_CORRECTIONS", 4)
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 2)
    pre_sort_plan = get_physical_plan(store.read()).rpartition("Sort [")[2]
    assert ", 7), REPARTITION_BY_NUM" in pre_sort_plan
    assert collect_sorted_rows(store.read(), "sensor_id", "temperature") == [
        (n, 2.0) for n in range(7)
    ]
