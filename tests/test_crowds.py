"""Tests that a skewed sensor-hour (a third of all rows) is split across tasks with equal results."""

import pytest
from pyspark.sql.functions import spark_partition_id, substring

from barovane import scratch
from barovane.operators import ordering
from barovane.operators.calibration import compare_colocated
from barovane.operators.runs import location_history, stuck_readings
from tests.builders import collect_sorted_rows

ROW_COUNT = 9000
TASK_COUNT = 8


@pytest.fixture
def crowded(spark, configure):
    """Return skewed synthetic readings where every third row has the same site and hour."""
    configure("spark.sql.shuffle.partitions", str(TASK_COUNT))
    timestamp_expr = (
        "timestamp_millis(1748772000000 + if(id % 3 = 0, id * 300, id * 90000))"
    )
    readings_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0 AND id % 900 != 30 OR id % 7 = 1, 'dht22', 'bme280') AS type_key",
        "if(id % 3 = 0, 113, id % 5) AS sensor_id",
        "float(7) AS location",
        "float(48 + pmod(hash(id div 4), 2)) AS lat",
        "float(9) AS lon",
        f"""date_format({timestamp_expr}, "yyyy-MM-dd'T'HH:mm:ss.SSS") AS timestamp""",
        "float(pmod(hash(id div 500), 2)) AS temperature",
        "float(pmod(hash(id div 20), 2)) AS humidity",
    )
    return scratch.materialize(readings_df)


@pytest.mark.parametrize(
    "operator", [stuck_readings, location_history, compare_colocated]
)
def test_splitting_skewed_groups_preserves_results(crowded, monkeypatch, operator):
    expected = collect_sorted_rows(operator(crowded))
    monkeypatch.setattr(ordering, "CROWD_ROWS", 100)
    assert collect_sorted_rows(operator(crowded)) == expected != []


def test_largest_partition_is_under_twice_the_average_size(crowded, monkeypatch):
    monkeypatch.setattr(ordering, "CROWD_ROWS", 100)
    group_keys = ["sensor_id", "hour"]
    with_hour_df = crowded.withColumn("hour", substring("timestamp", 1, 13))
    unskewed_df, skewed_df = ordering.split_skewed_groups(
        with_hour_df, group_keys, ["timestamp"]
    )
    repartitioned_df = unskewed_df.unionByName(skewed_df).repartition(
        TASK_COUNT, *group_keys, "part"
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == ROW_COUNT
        and max(partition_sizes) < 2 * ROW_COUNT / TASK_COUNT
    )


def test_partition_count_scales_with_row_count(crowded, monkeypatch):
    expected = collect_sorted_rows(stuck_readings(crowded))
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 1000)
    runs_df = stuck_readings(crowded)
    assert runs_df.rdd.getNumPartitions() == 2 * ROW_COUNT / 1000
    assert collect_sorted_rows(runs_df) == expected
