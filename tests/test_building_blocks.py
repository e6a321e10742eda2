"""Tests for operators that split large groups, using tiny limits and plain Python references."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barovane.functions.clock import floor_div
from barovane.operators import ordering
from barovane.operators.calibration import calibrate_bias
from barovane.operators.components import connected_components
from barovane.operators.medians import with_exact_median
from barovane.operators.runs import find_equal_value_runs
from barovane.queries.places import SENSOR_BIAS_CALIBRATION_SQL
from barovane.scratch import create_literal_df
from barovane.sources.snapshot import Snapshot
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("group_limit", [2, 10_000])
def test_medians_are_exact(spark, group_limit):
    rng = random.Random(0)
    groups = {
        "one": [4.0],
        "equal": [7.0] * 30,
        "halves": [1.0] * 10 + [9.0] * 10,
        "heavy middle": [1.0, 2.0, 99.0] + [5.0] * 50,
        "far spikes": [-3e38, 1e20, 3e38] + [rng.random() for _ in range(3001)],
        **{
            f"random {size}": [rng.gauss(0, 5) for _ in range(size)]
            for size in range(2, 12)
        },
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, "name string, value double")
    medians_df = with_exact_median(
        df, ["name"], "value", F.max("value"), group_limit=group_limit
    )
    expected = [
        (name, statistics.median(values), max(values))
        for name, values in groups.items()
    ]
    assert collect_sorted_rows(medians_df) == sorted(expected)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(0)
    positions_by_key = {
        key: sorted(rng.sample(range(-50, 50), size))
        for key, size in enumerate([1, 8, 70])
    }
    rows, expected = [], []
    for key, positions in positions_by_key.items():
        values = [rng.randint(-9, 9) for _ in positions]
        for index, (position, value) in enumerate(zip(positions, values)):
            preceding = values[:index]
            following = values[index + 1 :]
            rows.append((key, position, value))
            aggregates = (
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
            expected.append((key, position, *aggregates))
    value = col("value")
    result_df = ordering.with_running_aggregates(
        create_literal_df(spark, rows, "key int, position int, value int"),
        ["key"],
        "position",
        floor_div(col("position"), 7),
        total=ordering.sum_before(value),
        highest=ordering.max_before(value),
        lowest=ordering.min_after(value),
    )
    assert (
        collect_sorted_rows(result_df, "key", "position", "total", "highest", "lowest")
        == expected
    )


@pytest.mark.parametrize("blocks_per_task", [3, 1000])
def test_ordinals_are_contiguous_across_sources(spark, monkeypatch, blocks_per_task):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4)
    monkeypatch.setattr(ordering, "BLOCKS_PER_TASK", blocks_per_task)
    positions_by_source = {-1: range(-6, 9), 2: range(2**62, 2**62 + 30), 5: range(1)}
    rows = [
        (source, position)
        for source, positions in positions_by_source.items()
        for position in positions
    ]
    df = create_literal_df(spark, rows[::-1], "source int, position bigint")
    numbered_df = ordering.with_ordinal(df, "source", "position")
    actual = collect_sorted_rows(numbered_df, "ordinal", "source", "position")
    assert actual == [(ordinal, *row) for ordinal, row in enumerate(rows)]


@pytest.mark.parametrize("block_us, min_length", [(1, 1), (5, 1), (5, 4), (10_000, 4)])
def test_equal_value_runs_are_independent_of_block_size(spark, block_us, min_length):
    rng = random.Random(0)
    rows = [
        (key, 8 * time_us, int(rng.random() < probability))
        for key, probability in enumerate([0.0, 0.1, 0.5])
        for time_us in sorted(rng.sample(range(-100, 100), 120))
    ]
    expected = []
    for (key, value), run in itertools.groupby(rows, key=lambda row: (row[0], row[2])):
        ticks = [tick for _, tick, _ in run]
        if len(ticks) >= min_length:
            expected.append((key, value, ticks[0], ticks[-1], len(ticks)))
    df = create_literal_df(spark, rows, "key int, tick bigint, value int")
    assert collect_sorted_rows(
        find_equal_value_runs(df, ["key"], ["value"], min_length, block_us)
    ) == sorted(expected)


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    labels_df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    component_stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert collect_sorted_rows(component_stats_df.drop("component")) == [
        (-2, -1, 2),
        (0, 199, 200),
        (1000, 1099, 100),
    ]


def test_calibration_matches_sql_when_cell_exceeds_group_limit(spark, awkward):
    biases_df = calibrate_bias(Snapshot(spark, awkward).readings(), group_limit=1)
    assert_matches_sql(biases_df, SENSOR_BIAS_CALIBRATION_SQL, awkward)
