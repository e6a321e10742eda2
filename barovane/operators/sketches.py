"""Single-pass approximate aggregations and sampling with bounded memory per group."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    struct,
    to_date,
    when,
    xxhash64,
)

from barovane import scratch
from barovane.functions.clock import is_valid_date
from barovane.operators.ordering import top_n_per_key
from barovane.schemas import DATASET_KEY, MEASURES, READING_COLUMNS, ROW_KEY

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Bounds a quantile's rank error to 0.1 percent of the group size.
QUANTILE_ACCURACY = 1000
# Bounds the error in a frequent sensor's count to about 0.1 percent of the group's rows.
MAX_TRACKED_SENSORS = 2000


def estimate_active_sensors(readings: DataFrame, span_days: int = 30) -> DataFrame:
    """Return each dataset's row count and approximate daily and rolling active sensor counts.

    The input is scanned once to build a HyperLogLog sketch per day. The rolling count comes from
    the union of the sketches for the trailing ``span_days``.
    """
    daily_sketches = (
        readings.groupBy(*DATASET_KEY)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("sensor_id", HLL_PRECISION).alias("ids"),
        )
        .filter(is_valid_date(col("day")))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(span_days - 1))))
        .groupBy(
            "type_key", date_add(to_date("day"), "age").cast("string").alias("day")
        )
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("record_count"),
            F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("day_sensors"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("month_sensors"),
        )
        .filter(col("record_count").isNotNull())
    )


def estimate_reading_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per dataset."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("reading_count"),
            percentile_approx(name, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("p"),
        )
        for name in MEASURES
    ]
    return (
        readings.groupBy(*DATASET_KEY)
        .agg(array(*summaries).alias("summaries"))
        .select(*DATASET_KEY, inline("summaries"))
        .filter(col("reading_count") > 0)
        .selectExpr(
            *DATASET_KEY, "measure", "reading_count", "p[0] p05", "p[1] p50", "p[2] p95"
        )
    )


def find_heavy_hitter_sensors(
    readings: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find sensors with at least ``min_share`` of a day's rows, estimated by a frequent-items sketch."""
    # Request twice the maximum number of sensors that could reach that share.
    k = math.ceil(2 / min_share)
    top_sensors = expr(
        f"approx_top_k(sensor_id, {k}, {max(MAX_TRACKED_SENSORS, 10 * k)})"
    )
    return (
        readings.groupBy("day")
        .agg(count("*").alias("day_rows"), top_sensors.alias("frequent"))
        .select(
            "day", inline("frequent").alias("sensor_id", "estimated_rows"), "day_rows"
        )
        .filter(col("estimated_rows") >= col("day_rows") * min_share)
    )


def sample_datasets(readings: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` rows per dataset, each with its sampling ``weight``.

    Bottom-k sampling selects the rows with the lowest row key hashes, so the result is deterministic
    regardless of row order, partitioning or task retries. A histogram of hash bit lengths gives a
    cutoff for the selected hashes, so only about twice ``size`` rows per dataset need sorting.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 1)
    hashed = readings.withColumn("lot", row_hash).withColumn(
        "bits", expr("int(log2(lot + 1d))")
    )
    dataset_window = Window.partitionBy(*DATASET_KEY)
    shorter_hash_count = F.sum("count").over(dataset_window.orderBy("bits")) - col(
        "count"
    )
    cutoffs = (
        hashed.groupBy(*DATASET_KEY, "bits")
        .count()
        .withColumn("needed_bits", when(shorter_hash_count < size, col("bits")))
        .groupBy(*DATASET_KEY)
        .agg(
            F.sum("count").alias("dataset_rows"), F.max("needed_bits").alias("max_bits")
        )
    )
    candidates = hashed.join(
        scratch.materialize_lookup(cutoffs), list(DATASET_KEY)
    ).filter("bits <= max_bits")
    sampled = top_n_per_key(
        candidates, DATASET_KEY, ["lot", "sensor_id", "timestamp"], size, "draw_no"
    )
    weight = col("dataset_rows") / least("dataset_rows", lit(size))
    return sampled.select(
        "draw_no", "dataset_rows", weight.alias("weight"), *READING_COLUMNS
    )
