"""Tests for migrating datasets from the hot store to the cold store."""

import datetime

import pytest

from barovane.operators import ordering
from barovane.plans.tiering import IncompleteCopyError, TieredStore
from barovane.sources.store import Store
from barovane.sources.table import Table
from tests.builders import get_data_file_mtimes, readings, collect_sorted_rows

AS_OF = datetime.date(2025, 6, 8)
DAYS = ["2025-05-07", "2025-05-08", "2025-05-09"]


@pytest.fixture
def tiers(spark, store, tmp_path):
    store.replace(readings(spark, *({"timestamp": day} for day in DAYS)))
    return TieredStore(store, Store(spark, str(tmp_path / "cold")))


def stop(*_):
    raise InterruptedError


def test_interrupted_migration_does_not_lose_or_duplicate_rows(tiers, monkeypatch):
    for cls, method_name in [
        (Table, "upsert"),
        (TieredStore, "_verify"),
        (Table, "clear"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cls, method_name, stop)
            tiers.migrate(AS_OF)
        assert collect_sorted_rows(tiers.read(), "day") == [(day,) for day in DAYS]
    tiers.migrate(AS_OF)
    assert collect_sorted_rows(tiers.read_with_tier(), "day", "tier") == list(
        zip(DAYS, ["cold", "cold", "hot"])
    )
    assert collect_sorted_rows(tiers.hot.read(), "day") == [(DAYS[2],)]


def test_migration_is_idempotent(tiers, tmp_path):
    assert tiers.migrate(AS_OF) == [(day, "bme280") for day in DAYS[:2]]
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        tiers.migrate(AS_OF) == [] and get_data_file_mtimes(tmp_path) == mtimes_before
    )
    expected_states = ["in_transit", "in_transit", "cold", "cold"]
    assert collect_sorted_rows(tiers.marks(), "mark_id", "state") == list(
        enumerate(expected_states, 1)
    )


def test_cold_dataset_stays_readable_while_late_rows_are_merged(
    spark, tiers, monkeypatch
):
    tiers.migrate(AS_OF)
    tiers.hot.replace(readings(spark, {"timestamp": DAYS[0], "sensor_id": 1}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", stop)
        tiers.migrate(AS_OF)
    assert collect_sorted_rows(
        tiers.read().filter(f"day = '{DAYS[0]}'"), "sensor_id"
    ) == [(113,)]
    tiers.migrate(AS_OF)
    assert collect_sorted_rows(tiers.cold.dataset("BME280", DAYS[0]), "sensor_id") == [
        (1,),
        (113,),
    ]


def test_hot_rows_are_retained_when_copy_verification_fails(spark, tiers, monkeypatch):
    tiers.cold.replace(
        readings(spark, *({"timestamp": day, "humidity": None} for day in DAYS[:2]))
    )
    monkeypatch.setattr(Table, "upsert", lambda *_: None)
    with pytest.raises(IncompleteCopyError):
        tiers.migrate(AS_OF)
    assert collect_sorted_rows(tiers.read_with_tier(), "tier") == [("hot",)] * 3


@pytest.mark.parametrize(
    "late", [{"sensor_id": 1}, {"sensor_type": "DHT22"}, {"humidity": None}]
)
def test_row_written_during_migration_is_preserved(spark, tiers, monkeypatch, late):
    original_verify = TieredStore._verify

    def verify_then_upsert_late_row(*args):
        original_verify(*args)
        tiers.hot.upsert(readings(spark, {"timestamp": DAYS[0]} | late), ["write_id"])

    with monkeypatch.context() as patch:
        patch.setattr(TieredStore, "_verify", verify_then_upsert_late_row)
        assert tiers.migrate(AS_OF) == [(DAYS[1], "bme280")]
    all_rows = collect_sorted_rows(tiers.read())
    assert len(all_rows) == (3 if "humidity" in late else 4)
    tiers.migrate(AS_OF)
    assert collect_sorted_rows(tiers.read()) == all_rows and collect_sorted_rows(
        tiers.hot.read(), "day"
    ) == [(DAYS[2],)]


def test_rejects_second_cold_store_for_namespace(spark, tiers, tmp_path):
    tiers.migrate(AS_OF, hot_days=365)
    with pytest.raises(ValueError, match="has its cold store at"):
        TieredStore(tiers.hot, Store(spark, str(tmp_path / "another"))).migrate(AS_OF)


def test_rejects_same_store_for_both_tiers(spark, store):
    with pytest.raises(ValueError):
        TieredStore(store, Store(spark, f"file://{store.root}/"))


def test_verification_scales_shuffle_partitions_with_migration_size(
    spark, tiers, monkeypatch
):
    partition_counts = []
    original_verify = TieredStore._verify

    def record_shuffle_partitions(*args):
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
        original_verify(*args)

    monkeypatch.setattr(TieredStore, "_verify", record_shuffle_partitions)
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 1)
    assert tiers.migrate(AS_OF) == [(day, "bme280") for day in DAYS[:2]]
    assert (
        partition_counts == ["4"]
        and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    )
