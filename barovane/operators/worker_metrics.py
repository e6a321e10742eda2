"""Producer and consumer throughput metrics, computed from their per-batch log entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, when

from barovane import scratch
from barovane.functions.clock import (
    SECOND_US,
    floor_div,
    from_us,
    floor_to_interval,
    to_us,
)
from barovane.operators.medians import with_exact_median
from barovane.operators.ordering import (
    BLOCK_ROWS,
    max_before,
    sum_before,
    with_running_aggregates,
)

DEFAULT_INTERVAL_S = 10

_COUNTER_COLUMNS = ("records_read", "records_written", "records_rejected")


def parse_interval_seconds(value: object) -> int:
    """Parse a reporting interval, falling back to the default unless it is a positive integer."""
    digits = str(value).removeprefix("+")
    is_valid = digits.isascii() and digits.isdigit() and int(digits) > 0
    return int(digits) if is_valid else DEFAULT_INTERVAL_S


def clean_log_entries(log: DataFrame) -> DataFrame:
    """Deduplicate log entries that were shipped twice and fill null counters with 0."""
    return log.distinct().fillna(0, list(_COUNTER_COLUMNS))


def summarize_ingest(log: DataFrame) -> DataFrame:
    """Return each worker's record totals, duration and throughput."""
    by_worker = clean_log_entries(log).groupBy("run_id", "worker_kind", "worker")
    return by_worker.agg(
        *[F.sum(name).alias(name) for name in _COUNTER_COLUMNS],
        _seconds_between(F.min("logged_at"), F.max("logged_at")).alias("duration_s"),
    ).withColumn("records_per_s", try_divide("records_written", "duration_s"))


def compute_ingest_throughput(
    log: DataFrame, interval: object = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return each worker's record count, throughput and running total per interval with writes."""
    seconds = parse_interval_seconds(interval)
    worker_keys = ["run_id", "worker"]
    interval_counts = scratch.materialize(
        clean_log_entries(log)
        .groupBy(
            *worker_keys,
            floor_to_interval(col("logged_at"), seconds).alias("window_start"),
        )
        .agg(F.sum("records_written").alias("record_count"))
        .filter(col("record_count") > 0)
    )
    day = col("window_start").cast("date")
    previous_total = sum_before(col("record_count"))
    return with_running_aggregates(
        interval_counts, worker_keys, "window_start", day, earlier=previous_total
    ).select(
        *worker_keys,
        "window_start",
        "record_count",
        (col("record_count") / seconds).alias("records_per_s"),
        (col("earlier") + col("record_count")).alias("running_total"),
    )


def detect_stalls(log: DataFrame, min_pause_s: int = 30) -> DataFrame:
    """Return gaps longer than ``min_pause_s`` between a worker's consecutive log entries."""
    worker_keys = ["run_id", "worker_kind", "worker"]
    min_pause_us = min_pause_s * SECOND_US
    # A stall cannot fit inside a min_pause_s bucket, so only each bucket's min and max time matter.
    time_buckets = scratch.materialize(
        log.withColumn("time_us", to_us(col("logged_at")))
        .groupBy(*worker_keys, floor_div(col("time_us"), min_pause_us).alias("slot"))
        .agg(F.min("time_us").alias("first_us"), F.max("time_us").alias("last_us"))
    )
    block = floor_div(col("slot"), BLOCK_ROWS)
    gap_us = col("first_us") - col("previous_us")
    return (
        with_running_aggregates(
            time_buckets,
            worker_keys,
            "slot",
            block,
            previous_us=max_before(col("last_us")),
        )
        .filter(gap_us > min_pause_us)
        .select(
            *worker_keys,
            from_us(col("previous_us")).alias("stalled_at"),
            from_us(col("first_us")).alias("resumed_at"),
            (gap_us / SECOND_US).alias("stall_s"),
        )
    )


def backlog(entries: DataFrame, keys: Sequence[str], seconds: int) -> DataFrame:
    """Compare published and inserted counts by ``keys``, where each group spans ``seconds``."""

    def sum_written_by(worker_kind: str) -> Column:
        return F.sum(
            when(col("worker_kind") == worker_kind, col("records_written")).otherwise(0)
        )

    return entries.groupBy(*keys).agg(
        sum_written_by("producer").alias("published"),
        sum_written_by("consumer").alias("inserted"),
        (sum_written_by("consumer") / seconds).alias("inserted_per_s"),
        (sum_written_by("producer") - sum_written_by("consumer")).alias(
            "backlog_change"
        ),
    )


def build_scaling_report(log: DataFrame) -> DataFrame:
    """Return the median duration, median throughput and max imbalance of runs by consumer count."""
    worker_stats = (
        clean_log_entries(log.filter(col("worker_kind") == "consumer"))
        .groupBy("run_id", "worker")
        .agg(
            F.sum("records_written").alias("total"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )
    run_stats = scratch.materialize(
        worker_stats.groupBy("run_id")
        .agg(
            count("*").alias("consumer_count"),
            F.sum("total").alias("run_total"),
            _seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "duration_s"
            ),
            try_divide(F.max("total"), avg("total")).alias("imbalance"),
        )
        .filter("run_total > 0 AND duration_s > 0")
        .withColumn("records_per_s", try_divide("run_total", "duration_s"))
    )
    metric_columns = ["duration_s", "records_per_s"]
    medians = with_exact_median(
        run_stats.unpivot(
            ["consumer_count", "imbalance"], metric_columns, "figure", "value"
        ),
        ["consumer_count", "figure"],
        "value",
        count("*").alias("run_count"),
        F.max("imbalance").alias("imbalance"),
    )
    return medians.groupBy("consumer_count").agg(
        F.max("run_count").alias("run_count"),
        *[
            expr(f"max(if(figure = '{name}', median, null)) AS median_{name}")
            for name in metric_columns
        ],
        F.max("imbalance").alias("max_imbalance"),
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return (to_us(end) - to_us(start)) / SECOND_US
