"""Temperature outlier detection against a sensor's history or the other readings in an hour."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
)

from barovane import scratch
from barovane.operators.ordering import latest_per_key
from barovane.operators.series import (
    series_window,
    aggregate_hourly_temperatures,
    get_timestamped_temperatures,
)
from barovane.schemas import DATASET_HOUR_KEY, SERIES_KEY

# Tolerance that prevents rounding error in the mean from clipping a group of identical values.
CLIP_MARGIN = 0.001


def detect_temperature_anomalies(
    readings: DataFrame,
    baseline_hours: int = 24,
    min_baseline: int = 12,
    threshold: float = 4.0,
    min_deviation: float = 0.5,
) -> DataFrame:
    """Return readings whose absolute z-score against a trailing baseline exceeds ``threshold``.

    Baselines are computed per series from hourly aggregates. An hour's min and max show whether it
    contains an anomaly, so only those few hours are joined back to the readings.
    """
    baseline_window = series_window("hour_no").rangeBetween(-baseline_hours, -1)
    baseline_count = F.sum("reading_count").over(baseline_window)
    hour_stats = struct(col("reading_count").alias("size"), "mean", "variance")
    baselines = aggregate_hourly_temperatures(readings).withColumns(
        {
            "baseline_count": baseline_count,
            "baseline_mean": F.sum("total").over(baseline_window) / baseline_count,
            "hours": collect_list(hour_stats).over(baseline_window),
        }
    )
    stddev = _pooled_stddev("hours", "baseline_count", "baseline_mean")
    baselines = baselines.withColumn("scale", greatest(stddev, lit(min_deviation)))

    def z_score(col_name: str) -> Column:
        return (col(col_name) - col("baseline_mean")) / col("scale")

    anomalous_hours = baselines.filter(
        (col("baseline_count") >= min_baseline)
        & ((z_score("highest") > threshold) | (z_score("lowest") < -threshold))
    ).select(*SERIES_KEY, "hour_no", "baseline_count", "baseline_mean", "scale")
    return (
        get_timestamped_temperatures(readings)
        .join(scratch.materialize_lookup(anomalous_hours), [*SERIES_KEY, "hour_no"])
        .withColumn("score", z_score("temperature"))
        .filter(F.abs("score") > threshold)
        .select(
            *SERIES_KEY,
            "timestamp",
            "temperature",
            "baseline_count",
            "baseline_mean",
            "score"
        )
    )


def compute_clipped_hourly_mean(
    readings: DataFrame, sigmas: float = 3.0, max_rounds: int = 10
) -> DataFrame:
    """Compute the hourly mean temperature per sensor type using iterative sigma clipping.

    A group's retained values always form a contiguous range. Every iteration therefore reuses one
    table of value counts and carries forward only the bounds of groups that have not converged.
    """
    group_keys = list(DATASET_HOUR_KEY)
    value_counts = scratch.materialize(
        readings.filter(col("temperature").isNotNull())
        .groupBy(*group_keys, "temperature")
        .count()
    )
    remaining = value_counts.withColumn("reading_count", lit(None))
    summaries = []
    for iteration in range(max_rounds + 1):
        summary, metrics = scratch.materialize_lookup_with_metrics(
            _compute_clipping_stats(remaining, group_keys, sigmas).withColumn(
                "rounds", lit(iteration)
            ),
            unsettled=count_if("unsettled"),
        )
        summaries.append(summary)
        if not metrics["unsettled"]:
            break
        bounds = summary.filter("unsettled").select(
            *group_keys, "reading_count", "low", "high"
        )
        remaining = value_counts.join(bounds, group_keys).filter(
            "temperature BETWEEN low AND high"
        )
    return latest_per_key(
        reduce(DataFrame.union, summaries), group_keys, ["rounds"]
    ).select(
        *group_keys,
        "reading_count",
        "kept_count",
        "rounds",
        "clipped_mean",
        "kept_min",
        "kept_max"
    )


def _compute_clipping_stats(
    value_counts: DataFrame, group_keys: list[str], sigmas: float
) -> DataFrame:
    """Compute per-group statistics and the ``low`` and ``high`` bounds for the next iteration.

    Spark's numerically stable variance does not support weights, so values are first aggregated
    into subgroups of equal frequency.
    """
    value = col("temperature").cast("double")
    subgroup_stats = value_counts.groupBy(*group_keys, "count").agg(
        F.sum("count").alias("size"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        F.min("temperature").alias("kept_min"),
        F.max("temperature").alias("kept_max"),
        F.max("reading_count").alias("reading_count"),
    )
    summary = subgroup_stats.groupBy(group_keys).agg(
        coalesce(F.max("reading_count"), F.sum("size")).alias("reading_count"),
        F.sum("size").alias("kept_count"),
        expr("sum(size * mean) / sum(size) AS clipped_mean"),
        F.min("kept_min").alias("kept_min"),
        F.max("kept_max").alias("kept_max"),
        collect_list(struct("size", "mean", "variance")).alias("parts"),
    )
    max_deviation = (
        sigmas * _pooled_stddev("parts", "kept_count", "clipped_mean") + CLIP_MARGIN
    )
    bounds = {
        "low": greatest("kept_min", col("clipped_mean") - max_deviation),
        "high": least("kept_max", col("clipped_mean") + max_deviation),
    }
    with_bounds = summary.withColumns(bounds).drop("parts")
    return with_bounds.withColumn(
        "unsettled", expr("kept_min < low OR kept_max > high")
    )


def _pooled_stddev(subgroups_col: str, count_col: str, mean_col: str) -> Column:
    """Combine subgroup sizes, means and variances into an overall population standard deviation.

    ``count_col`` and ``mean_col`` hold the overall count and mean. Only differences are squared,
    which avoids catastrophic cancellation for large values.
    """

    def add_squared_deviations(acc: Column, subgroup: Column) -> Column:
        return acc + subgroup["size"] * (
            subgroup["variance"] + (subgroup["mean"] - col(mean_col)) ** 2
        )

    return sqrt(
        aggregate(subgroups_col, lit(0.0), add_squared_deviations) / col(count_col)
    )
