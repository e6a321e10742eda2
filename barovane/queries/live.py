"""Streaming queries. Each runs its stream to completion and reads back the output."""

from pyspark.sql import DataFrame, SparkSession

from barovane import scratch
from barovane.operators.topic_metrics import summarize_message_keys
from barovane.queries import sql_terms as terms
from barovane.sources.snapshot import Snapshot, create_scratch_store
from barovane.streaming import alerts, dashboards, ingest, monitors

_TIMESTAMPED_MESSAGES = terms.with_event_time(terms.ROUTED_MESSAGES)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the entire topic into a new store and return its readings."""
    store = create_scratch_store(spark)
    ingest.ingest_topic(
        Snapshot(spark, folder).topic(), store, _new_output_folder(spark)
    ).awaitTermination()
    return store.read()


STREAM_INGEST_SQL = f"SELECT {terms.COLUMNS} FROM {terms.LATEST_MESSAGES}"


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all archive files from a watched folder into a new store and return its readings."""
    store = create_scratch_store(spark)
    source_dir = Snapshot(spark, folder).restore_archive()
    ingest.ingest_folder(
        source_dir, store, _new_output_folder(spark)
    ).awaitTermination()
    return store.read()


STREAM_ARCHIVE_INGEST_SQL = f"SELECT {terms.COLUMNS} FROM {terms.LATEST_LINES}"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the messages in the topic's raw landing table by partition and key."""
    landing = monitors.land_messages(
        Snapshot(spark, folder).topic(), _new_output_folder(spark)
    )
    return summarize_message_keys(landing.final())


MESSAGE_STREAM_SQL = f"""
SELECT partition_no, decode(msg_key) AS msg_key, count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM {terms.MESSAGES} GROUP BY ALL
"""


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed readings per hour, deduplicating resent readings."""
    return dashboards.live_hourly_counts(
        Snapshot(spark, folder).topic(), _new_output_folder(spark)
    ).final()


STREAM_HOURLY_COUNTS_SQL = f"""
SELECT type_key, day, hour, count(*) AS record_count
FROM {terms.LATEST_MESSAGES} WHERE hour BETWEEN 0 AND 23 GROUP BY ALL
"""


def stream_subset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute streaming hourly statistics for each tenant's subsets, with corrections applied."""
    snapshot = Snapshot(spark, folder)
    subsets = snapshot.table("sensor_subsets")
    return dashboards.live_subset_stats(
        snapshot.topic(), subsets, _new_output_folder(spark)
    ).final()


STREAM_SUBSET_STATS_SQL = f"""
SELECT tenant_id, subset_name, type_key, day, hour, count(*) AS record_count,
    {terms.figures("temperature")}
FROM {terms.LATEST_MESSAGES} JOIN {terms.SUBSET_MEMBERS} USING (sensor_id) GROUP BY ALL
"""


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest streamed reading for each sensor."""
    return dashboards.live_latest_readings(
        Snapshot(spark, folder).topic(), _new_output_folder(spark)
    ).final()


_PLAUSIBLE_TIME_MESSAGES = (
    f"(FROM {_TIMESTAMPED_MESSAGES} WHERE time <= sent_at + INTERVAL 3600 SECONDS)"
)
STREAM_LATEST_READINGS_SQL = f"""
SELECT type_key, sensor_id, timestamp, temperature, humidity, pressure, sent_at
FROM {terms.latest_per_key(_PLAUSIBLE_TIME_MESSAGES, "timestamp, msg_offset, partition_no", "type_key, sensor_id")}
"""


def stream_sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize streamed readings into the periods when each sensor was online."""
    topic = Snapshot(spark, folder).topic()
    return (
        dashboards.live_sessions(topic, _new_output_folder(spark)).final().drop("day")
    )


STREAM_SENSOR_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, time > lag(time) OVER series + INTERVAL 3600 SECONDS AS after_gap
    FROM (SELECT DISTINCT {terms.KEY_COLUMNS}, time FROM {_TIMESTAMPED_MESSAGES})
    WINDOW series AS (PARTITION BY type_key, sensor_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER series AS session
    FROM gaps WINDOW series AS (PARTITION BY type_key, sensor_id ORDER BY timestamp)
)
SELECT type_key, sensor_id, min(time) AS session_start, max(time) AS session_end,
    count(*) AS reading_count
FROM numbered GROUP BY type_key, sensor_id, session
"""


def stream_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaming alerts for temperature changes of more than 10 degrees within 30 minutes."""
    alert_stream = alerts.live_jump_alerts(
        Snapshot(spark, folder).topic(), _new_output_folder(spark)
    )
    return alert_stream.final().drop("day")


STREAM_JUMP_ALERTS_SQL = f"""
SELECT type_key, sensor_id,
    time_bucket(INTERVAL 10 MINUTES, time) - to_minutes(earlier) AS window_start,
    min(temperature) AS temperature_min, max(temperature) AS temperature_max
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM {_TIMESTAMPED_MESSAGES})
GROUP BY ALL HAVING temperature_max::DOUBLE - temperature_min > 10
"""


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the rate of malformed and unroutable messages per partition and hour."""
    topic = Snapshot(spark, folder).topic()
    return (
        monitors.monitor_rejects(
            topic, create_scratch_store(spark), _new_output_folder(spark)
        )
        .final()
        .drop("day")
    )


STREAM_REJECT_MONITOR_SQL = f"""
SELECT partition_no, date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (NOT decoded) AS undecodable_count,
    count(reject_reason) FILTER (decoded) AS unroutable_count,
    (undecodable_count + unroutable_count) / message_count AS reject_share
FROM {terms.CLASSIFIED_MESSAGES} GROUP BY partition_no, hour_start
"""


def stream_ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the number of records each run publishes and inserts per 10-second window."""
    ingest_log = Snapshot(spark, folder).stream("ingest_log")
    return (
        monitors.monitor_backlog(ingest_log, _new_output_folder(spark), interval=10)
        .final()
        .drop("day")
    )


STREAM_INGEST_THROUGHPUT_SQL = f"""
SELECT run_id, window_start,
    sum(if(worker_kind = 'producer', records_written, 0))::BIGINT AS published,
    sum(if(worker_kind = 'consumer', records_written, 0))::BIGINT AS inserted,
    inserted / 10 AS inserted_per_s, published - inserted AS backlog_change
FROM {terms.INGEST_LOG} GROUP BY run_id, window_start
"""


def live_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and cleared alerts for subset sensors that sent no data for over an hour."""
    snapshot = Snapshot(spark, folder)
    subsets = snapshot.table("sensor_subsets")
    return (
        alerts.live_silence_alerts(snapshot.topic(), subsets, _new_output_folder(spark))
        .final()
        .drop("day")
    )


LIVE_SILENCE_ALERTS_SQL = f"""
WITH heard AS (
    SELECT DISTINCT sensor_id, sent_at FROM {terms.ROUTED_MESSAGES} WHERE sent_at IS NOT NULL
), sensors AS (
    SELECT sensor_id, min(sent_at) AS first_at, max(sent_at) AS last_at FROM heard GROUP BY ALL
), clock AS (
    SELECT min(first_at, 3)[3] AS since, max(last_at, 3)[3] AS present FROM sensors
), silences AS (
    SELECT tenant_id, subset_name, sensor_id, last_heard_at, next_at
    FROM {terms.SUBSET_MEMBERS} JOIN (
        SELECT sensor_id, sent_at AS last_heard_at,
            lead(sent_at) OVER (PARTITION BY sensor_id ORDER BY sent_at) AS next_at
        FROM heard) USING (sensor_id)
    UNION ALL SELECT tenant_id, subset_name, sensor_id, NULL, first_at
    FROM {terms.SUBSET_MEMBERS} LEFT JOIN sensors USING (sensor_id) WHERE sensor_id IS NOT NULL
)
SELECT tenant_id, subset_name, sensor_id, last_heard_at,
    coalesce(last_heard_at, since) + INTERVAL 1 HOUR AS raised_at,
    if(next_at <= present + INTERVAL 1 HOUR, next_at, NULL) AS cleared_at,
    if(cleared_at IS NULL, 'open', 'cleared') AS status
FROM silences, clock WHERE raised_at < present AND raised_at < coalesce(next_at, present)
"""


def _new_output_folder(spark: SparkSession) -> str:
    return scratch.create_scratch_dir(spark, "stream")
