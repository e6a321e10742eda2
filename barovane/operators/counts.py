"""Row counts and row lookups over one or more datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from barovane.operators.ordering import top_n_per_key
from barovane.schemas import DATASET_KEY, READING_COLUMNS

HOURS_IN_DAY = 24


def is_valid_hour() -> Column:
    """Check that the stored hour is in 0-23. Irregular timestamps are stored under other values."""
    return col("hour").between(0, HOURS_IN_DAY - 1)


def hourly_counts(dataset: DataFrame, hour: int | None = None) -> DataFrame:
    """Count a dataset's rows for all 24 hours or a single ``hour``, sorted and zero-filled."""
    first, last = (
        (0, HOURS_IN_DAY - 1) if hour is None else (validate_hour_arg(hour), hour)
    )
    zero_counts = dataset.sparkSession.range(
        first, last + 1, numPartitions=1
    ).selectExpr("int(id)", "0L")
    # The limit drops no rows; it lets Spark sort without an extra shuffle.
    return (
        dataset.filter(col("hour").between(first, last))
        .selectExpr("hour", "1L AS record_count")
        .union(zero_counts)
        .groupBy("hour")
        .agg(F.sum("record_count").alias("record_count"))
        .orderBy("hour")
        .limit(HOURS_IN_DAY)
    )


def hourly_counts_by(
    readings: DataFrame, keys: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Return ``record_count`` and ``extra_counts`` for each group and each of the 24 hours."""
    counts = {"record_count": F.count("*"), **extra_counts}
    # Invalid hours map to a null slot, so their group is reported but their rows are not counted.
    slot = when(is_valid_hour(), col("hour")).alias("slot")
    slot_counts = readings.groupBy(*keys, slot).agg(
        struct(*[count.alias(name) for name, count in counts.items()]).alias("counts")
    )
    entry = when(col("slot").isNotNull(), struct("slot", "counts"))
    return (
        slot_counts.groupBy(*keys)
        .agg(map_from_entries(collect_list(entry)).alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_IN_DAY - 1))))
        .selectExpr(
            *keys,
            "hour",
            *[f"nvl(by_hour[hour].{name}, 0) AS {name}" for name in counts],
        )
    )


def count_rows(
    readings: DataFrame, hour: int | None = None, sensor_id: int | None = None
) -> DataFrame:
    """Count each dataset's rows, optionally filtered by hour or sensor; 0 if none match."""
    if hour is not None:
        validate_hour_arg(hour)
    row_filter = _build_row_filter(hour, sensor_id)
    return readings.groupBy(*DATASET_KEY).agg(
        count_if(row_filter).alias("record_count")
    )


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Count each dataset's rows with a valid hour (0-23) and those stored under any other hour."""
    return readings.groupBy(*DATASET_KEY).agg(
        count_if(is_valid_hour()).alias("total_records"),
        count_if(~is_valid_hour()).alias("unreported_records"),
    )


def flag_volume_dips(readings: DataFrame, dip_share: float = 0.5) -> DataFrame:
    """Return each dataset's 24 hourly counts, flagging those below ``dip_share`` of the median."""
    counts = hourly_counts_by(
        readings, DATASET_KEY, sensor_count=count_distinct("sensor_id")
    )
    median = F.median("record_count").over(Window.partitionBy(*DATASET_KEY))
    is_dip = col("record_count") < col("median_count") * dip_share
    return counts.withColumn("median_count", median).withColumn("is_dip", is_dip)


def partition_key_sizes(readings: DataFrame) -> DataFrame:
    """Return each dataset's partition count and sizes if partitioned by hour, sensor or both."""
    partition_key = (
        when(col("sensor_id").isNull(), "hour")
        .when(col("hour").isNull(), "sensor")
        .otherwise("hour_sensor")
    )
    all_keys = [*DATASET_KEY, "hour", "sensor_id"]
    return (
        readings.groupBy(all_keys)
        .count()
        .groupingSets(
            [[*DATASET_KEY, "hour"], [*DATASET_KEY, "sensor_id"], all_keys], *all_keys
        )
        .agg(F.sum("count").alias("rows"))
        .groupBy(*DATASET_KEY, partition_key.alias("partition_key"))
        .agg(
            F.count("*").alias("partition_count"),
            avg("rows").alias("mean_rows"),
            F.max("rows").alias("max_rows"),
        )
    )


def get_first_rows(
    readings: DataFrame,
    limit: int | None,
    hour: int | None = None,
    sensor_id: int | None = None,
) -> DataFrame:
    """Return each dataset's first ``limit`` rows in storage order, or all rows if it is ``None``.

    The optional ``hour`` and ``sensor_id`` filters are both pushed down to the Parquet scan.
    """
    if limit is not None and limit < 1:
        raise ValueError(f"the limit must be 1 or more, not {limit}")
    rows = readings.filter(_build_row_filter(hour, sensor_id))
    if limit is not None:
        rows = top_n_per_key(
            rows, DATASET_KEY, ["hour", "sensor_id", "timestamp"], limit, "place"
        )
    return rows.select(*READING_COLUMNS)


def _build_row_filter(hour: int | None, sensor_id: int | None) -> Column:
    condition = lit(True)
    if hour is not None:
        condition &= col("hour") == hour
    if sensor_id is not None:
        condition &= col("sensor_id") == sensor_id
    return condition


def validate_hour_arg(hour: int) -> int:
    """Return a user-supplied hour, raising ``ValueError`` if it is not in 0-23."""
    if hour not in range(HOURS_IN_DAY):
        raise ValueError(f"the hour must be from 0 to {HOURS_IN_DAY - 1}, not {hour!r}")
    return hour
