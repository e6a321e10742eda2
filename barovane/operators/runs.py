"""Detect runs of consecutive identical sensor values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, when

from barovane import scratch
from barovane.functions.clock import HOUR_US, floor_div, decode_timestamp, encoded_to_us
from barovane.functions.geo import has_valid_coordinates
from barovane.operators.ordering import (
    min_after,
    get_sort_partition_count,
    split_skewed_groups,
    sum_before,
    with_running_aggregates,
)
from barovane.operators.series import with_event_time
from barovane.schemas import SERIES_KEY

_MAX_PARTS_PER_BLOCK = 2**24


def find_equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    min_length: int = 1,
    block_us: int = HOUR_US,
) -> DataFrame:
    """Find each key's maximal runs of rows with equal non-null ``value_cols``, in ``tick`` order.

    Returns the key and value columns, ``first_tick``, ``last_tick`` and ``reading_count``. Runs are
    first found within blocks of bounded size, which spreads a skewed key over many tasks. Only a
    block's first and last run can cross its boundaries, so only those two are merged across blocks.
    The partition count of both steps scales with the row count.
    """
    num_partitions = get_sort_partition_count(df.sparkSession, df.count())
    block_window = Window.partitionBy(*keys, "block").orderBy("first_tick")
    is_boundary = (
        lag("block").over(block_window).isNull()
        | lead("block").over(block_window).isNull()
    )
    projected = df.select(*keys, *value_cols, col("tick").alias("first_tick"))
    blocks = _assign_blocks(projected, keys, block_us).repartition(
        num_partitions, *keys, "block"
    )
    flagged_rows = blocks.withColumn("at_edge", is_boundary)
    block_runs = _merge_adjacent_runs(
        flagged_rows, [*keys, "block"], value_cols, lit(False)
    ).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("first_tick").alias("last_tick"),
        count("*").alias("reading_count"),
        F.max("at_edge").alias("at_edge"),
    )
    meets_min_length = col("reading_count") >= min_length
    # A key's boundary runs get a null ``lane`` so they share a window partition for merging.
    # Interior runs are already complete and stay partitioned by block.
    candidate_runs = (
        block_runs.filter(col("at_edge") | meets_min_length)
        .withColumn("lane", when(~col("at_edge"), col("block")))
        .repartition(num_partitions, *keys, "lane")
    )
    merge_window = Window.partitionBy(*keys, "lane").orderBy("first_tick")
    is_same_block = col("block") == lag("block").over(merge_window)
    runs = _merge_adjacent_runs(
        candidate_runs, [*keys, "lane"], value_cols, is_same_block
    ).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.sum("reading_count").alias("reading_count"),
    )
    return runs.filter(meets_min_length).drop("lane", "run")


def stuck_readings(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature", "humidity"),
    min_length: int = 10,
) -> DataFrame:
    """Return runs of at least ``min_length`` identical values per measure, ignoring nulls."""
    unpivoted = (
        with_event_time(readings)
        .unpivot([*SERIES_KEY, "tick"], list(measures), "measure", "reading")
        .filter(col("reading").isNotNull())
    )
    return find_equal_value_runs(
        unpivoted, [*SERIES_KEY, "measure"], ["reading"], min_length
    ).select(
        *SERIES_KEY,
        "measure",
        decode_timestamp(col("first_tick")).alias("first_timestamp"),
        decode_timestamp(col("last_tick")).alias("last_timestamp"),
        "reading",
        "reading_count",
    )


def location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each series' location and coordinates.

    Each row is one numbered stay. The current stay has a null ``valid_to``.
    """
    location_cols = ["location", "lat", "lon"]
    located_readings = with_event_time(
        readings.filter(has_valid_coordinates() & col("location").isNotNull())
    )
    first_tick = col("first_tick")
    stays = with_running_aggregates(
        _assign_blocks(
            scratch.materialize(
                find_equal_value_runs(located_readings, SERIES_KEY, location_cols)
            ),
            SERIES_KEY,
            HOUR_US,
        ),
        SERIES_KEY,
        "first_tick",
        col("block"),
        earlier_stays=sum_before(lit(1)),
        next_tick=min_after(first_tick),
    )
    return stays.select(
        *SERIES_KEY,
        (col("earlier_stays") + 1).alias("stay_no"),
        *location_cols,
        decode_timestamp(first_tick).alias("valid_from"),
        decode_timestamp(col("next_tick")).alias("valid_to"),
        "reading_count",
    )


def _assign_blocks(df: DataFrame, keys: Sequence[str], block_us: int) -> DataFrame:
    """Add a ``block`` ID ordered by ``first_tick``: one per time period, or several if it is skewed."""
    with_period = df.withColumn(
        "period", floor_div(encoded_to_us(col("first_tick")), block_us)
    )
    non_skewed, skewed = split_skewed_groups(
        with_period, [*keys, "period"], ["first_tick"]
    )
    block_id = col("period") * _MAX_PARTS_PER_BLOCK + col("part")
    return (
        non_skewed.unionByName(skewed)
        .withColumn("block", block_id)
        .drop("period", "part")
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    group_keys: list[str],
    value_cols: Sequence[str],
    starts_new_run: Column,
):
    """Group each partial run with the previous one, unless values differ or ``starts_new_run`` is true."""
    window = Window.partitionBy(group_keys).orderBy("first_tick")
    for name in value_cols:
        starts_new_run = starts_new_run | (col(name) != lag(name).over(window))
    run_id = count_if("apart").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        partial_runs.withColumn("apart", starts_new_run)
        .withColumn("run", run_id)
        .groupBy(*group_keys, "run", *value_cols)
    )
