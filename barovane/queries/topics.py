"""Queries that encode, publish, decode and inspect topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barovane import scratch
from barovane.functions.text import decode_utf8
from barovane.operators import topic_metrics
from barovane.operators.messages import decode, encode
from barovane.plans.publishing import publish_archive, republish
from barovane.plans.screening import screen_messages
from barovane.queries import sql_terms as terms
from barovane.schemas import MESSAGE_FIELDS
from barovane.sources.snapshot import Snapshot, create_scratch_store
from barovane.sources.topic import FolderTopic


def archive_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all archive files to a 12-partition topic and read the messages back."""
    topic = FolderTopic(
        spark, scratch.create_scratch_dir(spark, "topic"), partitions=12
    )
    rejected_lines_table = create_scratch_store(spark).table("rejected_lines")
    publish_archive(
        Snapshot(spark, folder).restore_archive(), topic, rejected_lines_table
    )
    messages_df = _decode_key_and_value(decode(topic.read()))
    return messages_df.select("partition_no", "msg_offset", "msg_key", *MESSAGE_FIELDS)


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the captured messages to a 5-partition topic and read them back."""
    topic = FolderTopic(spark, scratch.create_scratch_dir(spark, "topic"), partitions=5)
    republish(Snapshot(spark, folder).table("topic_messages"), topic)
    return _decode_key_and_value(
        topic.read("source_partition int, source_offset bigint")
    ).select(
        "source_partition",
        "source_offset",
        "msg_key",
        "msg_value",
        "partition_no",
        "msg_offset",
    )


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stored reading as a keyed JSON message and return it with its decoded fields."""
    messages_df = _decode_key_and_value(
        decode(encode(Snapshot(spark, folder).readings()))
    )
    return messages_df.select("msg_key", "msg_value", *MESSAGE_FIELDS)


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the captured messages into typed columns, flagging those that fail to decode."""
    return screen_messages(Snapshot(spark, folder).topic(), create_scratch_store(spark))


MESSAGE_DECODE_SQL = f"""
SELECT partition_no, msg_offset, decoded,
    {terms.each(MESSAGE_FIELDS, "CASE WHEN decoded THEN {0} END AS {0}")}
FROM {terms.DECODED_MESSAGES}
"""


def topic_partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure partition skew from keying by sensor, and find each partition's most frequent key."""
    return topic_metrics.compute_partition_balance(
        Snapshot(spark, folder).table("topic_messages")
    )


TOPIC_PARTITION_BALANCE_SQL = f"""
WITH top_keys AS (
    SELECT partition_no, decode(msg_key) AS top_key, count(*) AS key_messages
    FROM {terms.MESSAGES} WHERE msg_key IS NOT NULL GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, msg_key) = 1
), deliveries AS (SELECT partition_no, count(*) AS delivered FROM topic_messages GROUP BY ALL)
SELECT partition_no, count(*) AS message_count, delivered - count(*) AS redelivered_count,
    count(DISTINCT msg_key) AS key_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER () AS message_share,
    top_key, coalesce(key_messages, 0) AS top_key_count
FROM {terms.MESSAGES} JOIN deliveries USING (partition_no) LEFT JOIN top_keys USING (partition_no)
GROUP BY partition_no, delivered, top_key, key_messages
"""


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing offset ranges in each partition, which may indicate message loss."""
    return topic_metrics.find_offset_gaps(
        Snapshot(spark, folder).table("topic_messages")
    )


TOPIC_OFFSET_GAPS_SQL = f"""
SELECT partition_no,
    lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count
FROM {terms.MESSAGES} QUALIFY missing_count > 0
"""


def message_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors whose message ordering is not guaranteed due to missing or incorrect keys."""
    return topic_metrics.audit_message_keys(
        Snapshot(spark, folder).table("topic_messages")
    )


MESSAGE_KEY_AUDIT_SQL = f"""
SELECT sensor_id, count(*) AS message_count, count(*) - count(msg_key) AS unkeyed_count,
    count(*) FILTER (msg_key <> encode(sensor_id::VARCHAR)) AS miskeyed_count,
    count(DISTINCT partition_no) AS partition_count
FROM {terms.DECODED_MESSAGES} WHERE decoded
GROUP BY sensor_id HAVING unkeyed_count + miskeyed_count + partition_count > 1
"""


def delivery_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile delivered message counts with the consumer's stored row counts per dataset."""
    return topic_metrics.reconcile_deliveries(
        Snapshot(spark, folder).table("topic_messages")
    )


DELIVERY_ACCOUNTING_SQL = f"""
WITH messages AS (
    SELECT *, decoded AND reject_reason IS NULL AS routed,
        row_number() OVER (PARTITION BY routed, {terms.KEY_COLUMNS}
            ORDER BY msg_offset, partition_no) = 1 AS new_key,
        row_number() OVER (PARTITION BY routed, {terms.KEY_COLUMNS}, {terms.FLOATS}
            ORDER BY msg_offset, partition_no) = 1 AS new_values
    FROM {terms.CLASSIFIED_MESSAGES}
    JOIN (SELECT partition_no, msg_offset, count(*) AS deliveries FROM topic_messages GROUP BY ALL)
    USING (partition_no, msg_offset)
)
SELECT if(routed, type_key, '') AS type_key, if(routed, day, '') AS day,
    sum(deliveries)::BIGINT AS delivered, sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (NOT routed) AS rejected, count(*) FILTER (routed AND NOT new_values) AS resent,
    count(*) FILTER (routed AND new_values AND NOT new_key) AS corrected,
    count(*) FILTER (routed AND new_key) AS stored
FROM messages GROUP BY ALL
"""


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure arrival delay and count early, late and out-of-order messages per dataset."""
    return topic_metrics.compute_lateness(
        Snapshot(spark, folder).table("topic_messages")
    )


MESSAGE_LATENESS_SQL = f"""
SELECT type_key, day, count(*) AS message_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 3600) AS late_count,
    count(*) FILTER (time < newest) AS out_of_order_count,
    median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM (
    SELECT *, {terms.seconds("time", "sent_at")} AS delay, max(time) OVER (
        PARTITION BY type_key, day, sensor_id, partition_no ORDER BY msg_offset) AS newest
    FROM {terms.with_event_time(terms.ROUTED_MESSAGES)})
GROUP BY ALL
"""


def _decode_key_and_value(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {name: decode_utf8(col(name)) for name in ("msg_key", "msg_value")}
    )
