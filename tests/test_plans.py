"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from barovane import scratch
from barovane.operators import counts, messages, parsing, series
from barovane.queries import catalog
from barovane.sources.snapshot import Snapshot
from tests.builders import readings

# The JVM never JIT-compiles methods with more bytecode than this, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.debug.maxToStringFields", "1000")


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, store):
    store.replace(
        readings(spark, {}, {"sensor_type": "DHT22"}, {"timestamp": "2025-06-02"})
    )
    dataset_df = store.dataset("BME280", "2025-06-01")
    assert all("day=2025-06-01" in path for path in dataset_df.inputFiles())
    plan = get_physical_plan(
        counts.get_first_rows(dataset_df, limit=5, hour=10, sensor_id=113)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*bme280", plan)
    assert "EqualTo(hour,10)" in plan and "EqualTo(sensor_id,113)" in plan


def test_hourly_counts_use_column_pruning_and_partial_aggregation(spark, store):
    store.replace(readings(spark, {}))
    plan = get_physical_plan(
        counts.hourly_counts(store.dataset("BME280", "2025-06-01"))
    )
    assert "ReadSchema: struct<hour:int>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize("name", ["preview", "rows_by_hour", "upsert_changes"])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward, name):
    plan = get_physical_plan(catalog()[name].run(spark, awkward))
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sensor_outages",
        "rolling_temperature",
        "hourly_gap_fill",
        "tiered_weekly_history",
    ],
)
def test_time_series_windows_run_on_aggregated_rows(spark, awkward, name):
    plan = get_physical_plan(catalog()[name].run(spark, awkward))
    assert "HashAggregate" in plan.rpartition("Window ")[2]
    assert "SinglePartition" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_readings",
        "nearest_sensors",
        "colocated_comparison",
        "hourly_volume_dips",
    ],
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward, name
):
    plan = get_physical_plan(catalog()[name].run(spark, awkward))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_rows_are_parsed_once_within_jit_size_limit(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    parsed_dfs = {
        "split(": parsing.classify_lines(snapshot.lines()).filter(parsing.is_routed()),
        "from_json(": series.with_event_time(
            messages.extract_routed_readings(snapshot.table("topic_messages"))
        ),
    }
    for parse_call, df in parsed_dfs.items():
        plan = get_physical_plan(df)
        assert (
            plan.count(parse_call) == 1
            and "Exchange" not in plan
            and "Python" not in plan
        )
        stages = df._jdf.queryExecution().debug().codegenToSeq()
        method_sizes = [
            stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
        ]
        assert 0 < max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_broadcast_size_estimate_includes_nested_columns(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for array_length, is_broadcast in [(2, True), (200, False)]:
        lookup_df = spark.range(1).selectExpr(
            "id", f"map(1, array_repeat('x', {array_length})) AS names"
        )
        joined_df = spark.range(100).join(
            scratch.materialize_lookup(lookup_df, limit=1000), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 1000)
    for num_rows, text_length, is_broadcast in [
        (5, 1, True),
        (50, 1, False),
        (1, 1000, False),
    ]:
        lookup_df = spark.range(num_rows).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        joined_df = spark.range(100).join(scratch.materialize_lookup(lookup_df), "id")
        assert (
            "Broadcast" in get_physical_plan(joined_df)
        ) == is_broadcast and joined_df.count() == num_rows
