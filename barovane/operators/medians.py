"""Exact medians for groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    median,
    width_bucket,
)

from barovane import scratch
from barovane.operators.groups import MAX_GROUP_SIZE

_NUM_BUCKETS = 1024


def with_exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    group_limit: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Compute each group's ``aggregates`` and the ``median`` of the non-null column ``value``.

    Spark's built-in median holds all distinct values of a group in one task. For groups larger than
    ``group_limit``, histograms are first used to find a narrow range around the median. Clamping
    the values to that range preserves the median and leaves few distinct values.
    """
    keys = list(keys)
    rows = rows.withColumn("_value", col(value).cast("double"))
    group_stats = rows.groupBy(keys).agg(
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    large_groups, metrics = scratch.materialize_lookup_with_metrics(
        group_stats.filter((col("_size") > group_limit) & (col("_low") < col("_high"))),
        groups=count("*"),
    )
    if metrics["groups"]:
        # ``least`` and ``greatest`` skip nulls, so values in the other groups are not clamped.
        rows = rows.join(
            _find_median_ranges(rows, keys, large_groups, group_limit), keys, "left"
        ).withColumn("_value", greatest("_low", least("_high", "_value")))
    return rows.groupBy(keys).agg(median("_value").alias("median"), *aggregates)


def _find_median_ranges(
    rows: DataFrame, keys: list[str], groups: DataFrame, group_limit: int
) -> DataFrame:
    """For each group, find a range that contains its middle values and few other distinct values."""
    value_counts = scratch.materialize(
        rows.join(groups, keys, "left_semi")
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_weight"))
    )
    pending = groups.withColumn("_below", lit(0))
    converged = []
    while True:
        ranges, metrics = scratch.materialize_lookup_with_metrics(
            _narrow_median_ranges(value_counts.join(pending, keys), keys, group_limit),
            wide=count_if("_wide"),
        )
        converged.append(ranges.filter("NOT _wide").select(*keys, "_low", "_high"))
        if not metrics["wide"]:
            return scratch.materialize_lookup(reduce(DataFrame.union, converged))
        pending = ranges.filter("_wide")


def _narrow_median_ranges(
    value_counts: DataFrame, keys: list[str], group_limit: int
) -> DataFrame:
    """Bucket each group's range and narrow it to the bucket that contains the middle ranks."""
    bucket = width_bucket("_value", "_low", "_high", lit(_NUM_BUCKETS))
    histogram = (
        value_counts.filter(col("_value").between(col("_low"), col("_high")))
        .groupBy(*keys, "_size", "_below", bucket)
        .agg(
            F.sum("_weight").alias("_inside"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    last_rank = col("_below") + F.sum("_inside").over(
        Window.partitionBy(keys).orderBy("_low")
    )
    median_buckets = (
        histogram.withColumn("_below", last_rank - col("_inside"))
        .filter("2 * _below <= _size AND 2 * (_below + _inside) >= _size")
        .groupBy(*keys, "_size")
    )
    # If the middle values span two buckets, they are the lower one's max and the upper one's min.
    bounds = F.max("_low"), F.min("_high")
    return median_buckets.agg(
        F.min("_below").alias("_below"),
        least(*bounds).alias("_low"),
        greatest(*bounds).alias("_high"),
        ((bounds[0] < bounds[1]) & (F.sum("_inside") > group_limit)).alias("_wide"),
    )
