"""Order-dependent operators that tolerate heavy skew, such as one group with a third of all rows."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from barovane import scratch
from barovane.functions.clock import floor_div
from barovane.session import session_setting

# Maximum number of positions per block within a file or topic partition.
BLOCK_ROWS = 65_536
BLOCKS_PER_TASK = 200_000
# Minimum skew threshold; smaller groups are never worth splitting.
CROWD_ROWS = 5_000
PARTS_PER_SHARE = 8
# Approximate maximum number of rows sorted by one task.
SORT_TASK_ROWS = 1_000_000

_GROUP_BUCKETS = 2**16
_PARTITIONS = "spark.sql.shuffle.partitions"


def get_sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, raised if needed to average at most ``SORT_TASK_ROWS``."""
    return max(int(spark.conf.get(_PARTITIONS)), math.ceil(row_count / SORT_TASK_ROWS))


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Return a context manager that sets shuffle partitions to :func:`get_sort_partition_count`."""
    partition_count = str(get_sort_partition_count(spark, row_count))
    if partition_count == spark.conf.get(_PARTITIONS):
        return nullcontext()
    return session_setting(spark, _PARTITIONS, partition_count)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column ``name``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    before the shuffle, so each task shuffles at most ``limit`` rows even for a heavily skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, with all its columns."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values per key, with all its columns."""
    return first_per_key(rows, key, [desc(name) for name in order])


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows, with a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def over(self, value: Column, key: Sequence[str], order: str) -> Column:
        """Aggregate ``value`` over the preceding or following rows using a regular window."""
        window = Window.partitionBy(*key).orderBy(self.direction(order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over all preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum over all preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the running minimum over all following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``key`` without shuffling all of a key's rows to a single task.

    ``block`` must be non-decreasing in ``order``, which must have no ties. Each block is scanned
    independently, and the other blocks' contribution is joined from a table of per-block totals.
    """
    rows = rows.withColumn("_block", block)
    block_key = [*key, "_block"]
    block_totals = rows.groupBy(block_key).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    running_totals = block_totals.withColumns(
        {name: agg.over(col(name), key, "_block") for name, agg in aggregates.items()}
    )
    result_columns = {
        name: agg.combine(agg.over(agg.value, block_key, order), col(name))
        for name, agg in aggregates.items()
    }
    return (
        rows.join(running_totals, block_key).withColumns(result_columns).drop("_block")
    )


def split_skewed_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(unskewed, skewed)`` DataFrames, each with a ``part`` column.

    A group is skewed if it exceeds both ``CROWD_ROWS`` and half the average rows per task. Unskewed
    rows get part 0. Skewed groups are range-partitioned by ``order`` into ascending parts, each a
    fraction of a task's rows. Only skewed rows incur the extra shuffle and scratch table.
    """
    spark, group = rows.sparkSession, list(group)
    rows = rows.withColumn("part", lit(0))
    # There may be nearly as many groups as rows, so only count groups in oversized hash buckets.
    bucket = pmod(xxhash64(*group), lit(_GROUP_BUCKETS))
    bucket_counts, metrics = scratch.materialize_measured(
        rows.groupBy(bucket.alias("_bucket")).count(),
        rows=zeroifnull(F.sum("count")),
        largest=zeroifnull(F.max("count")),
    )
    rows_per_task = metrics["rows"] / get_sort_partition_count(spark, metrics["rows"])
    skew_threshold = max(CROWD_ROWS, rows_per_task / 2)
    if metrics["largest"] <= skew_threshold:
        return rows, rows.limit(0)
    is_skewed = col("count") > skew_threshold
    skewed_buckets = broadcast(bucket_counts.filter(is_skewed).select("_bucket"))
    candidates = rows.join(skewed_buckets, bucket == col("_bucket"), "left_semi")
    skewed_keys, metrics = scratch.materialize_lookup_with_metrics(
        candidates.groupBy(group).count().filter(is_skewed), rows=F.sum("count")
    )
    if not metrics["rows"]:
        return rows, rows.limit(0)
    part_count = math.ceil(PARTS_PER_SHARE * metrics["rows"] / rows_per_task)
    partitioned = rows.join(skewed_keys, group, "left_semi").repartitionByRange(
        part_count, *group, *order
    )
    skewed = scratch.materialize(partitioned.withColumn("part", spark_partition_id()))
    return rows.join(skewed_keys, group, "left_anti"), skewed


def with_start_offsets(
    blocks: DataFrame, order: Sequence[str], max_blocks: int
) -> DataFrame:
    """Add each block's 0-based ``start`` offset, the cumulative ``size`` of the preceding blocks.

    If ``max_blocks`` is too large for one task, the blocks are range-partitioned and only one total
    per partition is collected to the driver.
    """
    range_count = max_blocks // BLOCKS_PER_TASK + 1
    partitioned = blocks.repartitionByRange(range_count, *order)
    partitioned = partitioned.withColumn("_range", spark_partition_id())
    range_sizes = {}
    if range_count > 1:
        partitioned = scratch.materialize(partitioned)
        range_sizes = dict(partitioned.groupBy("_range").agg(F.sum("size")).collect())
    range_offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(range_count - 1)), initial=0
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        lit(list(range_offsets))[col("_range")]
        + F.sum("size").over(window)
        - col("size")
    )
    return partitioned.withColumn("start", start).drop("_range")


def compute_block_offsets(
    blocks: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the result of :func:`with_start_offsets` as a lookup table, and the total size."""
    blocks, metrics = scratch.materialize_lookup_with_metrics(
        blocks, blocks=count("*"), total=zeroifnull(F.sum("size"))
    )
    return with_start_offsets(blocks, order, metrics["blocks"]), metrics["total"]


def with_ordinal(rows: DataFrame, source: str, position: str) -> DataFrame:
    """Add ``ordinal``, a 0-based global sequence number in (source, position) order.

    It has gaps only where the positions within a source do. This avoids sorting the rows, but reads
    them twice.
    """
    rows = rows.withColumn("_block", floor_div(col(position), BLOCK_ROWS))
    block_key = [source, "_block"]
    blocks = rows.groupBy(block_key).agg(
        F.min(position).alias("_first"),
        (F.max(position) - F.min(position) + 1).alias("size"),
    )
    block_offsets, _ = compute_block_offsets(blocks, block_key)
    return (
        rows.join(block_offsets.drop("size"), block_key)
        .withColumn("ordinal", col(position) - col("_first") + col("start"))
        .drop("_block", "_first", "start")
    )
