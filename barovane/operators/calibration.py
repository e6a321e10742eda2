"""Temperature bias of each sensor relative to nearby sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    sequence,
    struct,
    when,
)

from barovane import scratch
from barovane.functions.clock import SECOND_US, floor_div, encoded_to_us
from barovane.operators.grid import CELL_HOUR_KEYS, compute_series_means
from barovane.operators.groups import MAX_GROUP_SIZE, SizeAwareGroups
from barovane.operators.ordering import split_skewed_groups
from barovane.operators.series import get_timestamped_temperatures
from barovane.schemas import SERIES_KEY

# Length of a time block in the as-of join, as a multiple of the tolerance.
_TOLERANCES_PER_BLOCK = 6
_PARTITION_KEYS = ["location", "block", "part"]


def compare_colocated(
    readings: DataFrame, anchor_type: str = "bme280", tolerance_s: int = 600
) -> DataFrame:
    """Compare each non-anchor series' temperature with the latest anchor reading at its location.

    The as-of join uses a window to avoid generating row pairs: anchor and non-anchor rows are
    sorted together per location and time block, and each row takes the most recent anchor. Anchors
    near the end of a block are replicated into the next one. Skewed blocks are split into parts,
    each of which gets a copy of the last preceding anchor.
    """
    tolerance_us = tolerance_s * SECOND_US
    block_us = _TOLERANCES_PER_BLOCK * max(tolerance_us, SECOND_US)
    is_anchor = col("type_key") == anchor_type
    valid_until_us = col("time_us") + when(is_anchor, tolerance_us).otherwise(0)
    blocks = sequence(
        floor_div(col("time_us"), block_us), floor_div(valid_until_us, block_us)
    )
    rows = get_timestamped_temperatures(
        readings.filter(col("location").isNotNull())
    ).select(
        "location", *SERIES_KEY, "tick", "temperature", explode(blocks).alias("block")
    )
    # At equal timestamps, anchors sort first, and the anchor that wins the tie sorts last of those.
    time_us = encoded_to_us(col("tick"))
    order = [time_us, ~is_anchor, col("tick"), bitwise_not("sensor_id")]
    unskewed, skewed = split_skewed_groups(rows, ["location", "block"], order)
    rows = unskewed.unionByName(skewed).unionByName(
        _carry_forward_anchors(skewed, is_anchor, order)
    )
    window = (
        Window.partitionBy(_PARTITION_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    anchor_us = F.max(when(is_anchor, time_us)).over(window)
    anchor_value = last(when(is_anchor, col("temperature")), ignorenulls=True).over(
        window
    )
    difference = col("temperature").cast("double") - anchor_value
    return (
        rows.withColumn(
            "difference", when(time_us - anchor_us <= tolerance_us, difference)
        )
        .filter(~is_anchor)
        .groupBy("location", *SERIES_KEY)
        .agg(
            count("*").alias("reading_count"),
            count("difference").alias("matched_count"),
            avg("difference").alias("mean_difference"),
            avg(F.abs("difference")).alias("mean_abs_difference"),
        )
        .filter(col("matched_count") > 0)
    )


def _carry_forward_anchors(
    rows: DataFrame, is_anchor: Column, order: list[Column]
) -> DataFrame:
    """For each part, return the last anchor from the preceding parts of its block."""
    reading = struct(*SERIES_KEY, "tick", "temperature").alias("reading")
    parts = rows.groupBy(_PARTITION_KEYS).agg(
        F.max(when(is_anchor, struct(*order, reading))).alias("last")
    )
    window = Window.partitionBy("location", "block").orderBy("part")
    prev_anchor = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        parts.withColumn("last", prev_anchor)
        .dropna(subset="last")
        .select(*_PARTITION_KEYS, "last.reading.*")
    )


def calibrate_bias(
    readings: DataFrame, passes: int = 10, group_limit: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Estimate each series' constant bias from the grid cells it shares with other series.

    A series' mean in a cell and hour is modelled as the local level for that hour plus the series'
    bias. Levels and biases are estimated alternately. Each bias is regularised towards 0, because
    the model would otherwise determine the biases only up to a shared offset.

    The means stay cached, grouped by cell and hour, so only the biases move between passes.
    """
    means = scratch.materialize(
        compute_series_means(readings, "hour_no").drop("reading_count")
    )
    cell_hours = SizeAwareGroups(means, CELL_HOUR_KEYS, group_limit)
    with_counts = cell_hours.with_aggregates(means, series_count=count("*"))
    observations = (
        with_counts.filter(col("series_count") > 1).drop("series_count").persist()
    )
    with_bias = observations.withColumn("bias", lit(0.0))
    try:
        for _ in range(passes):
            biases = scratch.materialize_lookup(
                cell_hours.with_aggregates(
                    with_bias, level=avg(expr("sensor_mean - bias"))
                )
                .groupBy(*SERIES_KEY)
                .agg(
                    count("*").alias("observation_count"),
                    expr("sum(sensor_mean - level) / (count(*) + 1) AS bias"),
                )
            )
            with_bias = observations.join(
                biases.drop("observation_count"), list(SERIES_KEY)
            )
    finally:
        observations.unpersist()
    return biases
