"""Throughput metrics for past ingest runs."""

from pyspark.sql import DataFrame, SparkSession

from barovane.operators import worker_metrics
from barovane.queries.sql_terms import INGEST_LOG, seconds
from barovane.sources.snapshot import Snapshot


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize record counts, duration and throughput per run for each producer and consumer."""
    return worker_metrics.summarize_ingest(Snapshot(spark, folder).table("ingest_log"))


INGEST_SUMMARY_SQL = f"""
SELECT run_id, worker_kind, worker, sum(records_read)::BIGINT AS records_read,
    sum(records_written)::BIGINT AS records_written,
    sum(records_rejected)::BIGINT AS records_rejected,
    {seconds("min(logged_at)", "max(logged_at)")} AS duration_s,
    sum(records_written) / nullif(duration_s, 0) AS records_per_s
FROM {INGEST_LOG} GROUP BY run_id, worker_kind, worker
"""


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each worker's record count, throughput and running total per 10-second window."""
    log_df = Snapshot(spark, folder).table("ingest_log")
    return worker_metrics.compute_ingest_throughput(log_df, interval=10)


INGEST_THROUGHPUT_SQL = f"""
SELECT run_id, worker, window_start, sum(records_written)::BIGINT AS record_count,
    record_count / 10 AS records_per_s,
    sum(record_count) OVER (PARTITION BY run_id, worker ORDER BY window_start)::BIGINT
        AS running_total
FROM {INGEST_LOG} GROUP BY run_id, worker, window_start HAVING record_count > 0
"""


def ingest_scaling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare past runs by consumer count to help choose how many consumers to start."""
    return worker_metrics.build_scaling_report(
        Snapshot(spark, folder).table("ingest_log")
    )


INGEST_SCALING_REPORT_SQL = f"""
WITH entries AS (
    SELECT *, sum(records_written) OVER (PARTITION BY run_id, worker) AS worker_total
    FROM {INGEST_LOG} WHERE worker_kind = 'consumer'
), runs AS (
    SELECT count(DISTINCT worker) AS consumer_count, sum(records_written) AS total,
        {seconds("min(logged_at)", "max(logged_at)")} AS duration, max(worker_total) AS largest
    FROM entries GROUP BY run_id
)
SELECT consumer_count, count(*) AS run_count, median(duration) AS median_duration_s,
    median(total / duration) AS median_records_per_s,
    max(largest / (total / consumer_count)) AS max_imbalance
FROM runs WHERE total > 0 AND duration > 0 GROUP BY ALL
"""


def worker_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of more than 30 seconds between a producer's or consumer's log entries."""
    return worker_metrics.detect_stalls(
        Snapshot(spark, folder).table("ingest_log"), min_pause_s=30
    )


WORKER_STALLS_SQL = f"""
SELECT run_id, worker_kind, worker,
    lag(logged_at) OVER (PARTITION BY run_id, worker_kind, worker ORDER BY logged_at) AS stalled_at,
    logged_at AS resumed_at, {seconds("stalled_at", "resumed_at")} AS stall_s
FROM ingest_log QUALIFY stall_s > 30
"""
