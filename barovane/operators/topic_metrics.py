"""Topic health metrics: partition balance, message keys, offset gaps and reading lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    struct,
    when,
    zeroifnull,
)

from barovane import scratch
from barovane.functions.clock import SECOND_US, floor_div, to_us
from barovane.functions.text import decode_utf8
from barovane.operators.medians import with_exact_median
from barovane.operators.messages import (
    classify_messages,
    decode,
    extract_routed_readings,
)
from barovane.operators.ordering import BLOCK_ROWS, max_before, with_running_aggregates
from barovane.operators.parsing import is_routed
from barovane.operators.series import with_event_time
from barovane.schemas import (
    DATASET_KEY,
    FLOAT_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    ROW_KEY,
)


def summarize_message_keys(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and payload size per partition and key."""
    return messages.groupBy(
        "partition_no", decode_utf8(col("msg_key")).alias("msg_key")
    ).agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(zeroifnull(length("msg_value"))).alias("value_bytes"),
    )


def compute_partition_balance(deliveries: DataFrame) -> DataFrame:
    """Return each partition's message count, redeliveries, share of the topic and hottest key."""
    value_bytes = zeroifnull(length("msg_value")).alias("bytes")
    messages = deliveries.groupBy(
        *MESSAGE_POSITION_COLUMNS, "msg_key", value_bytes
    ).count()
    key_stats = messages.groupBy("partition_no", "msg_key").agg(
        count("*").alias("messages"),
        F.sum("count").alias("deliveries"),
        F.sum("bytes").alias("bytes"),
    )
    sort_key = struct(-col("messages"), "msg_key", "messages")
    top_key = F.min(when(col("msg_key").isNotNull(), sort_key))
    partition_stats, topic_metrics = scratch.materialize_measured(
        key_stats.groupBy("partition_no").agg(
            F.sum("messages").alias("message_count"),
            (F.sum("deliveries") - F.sum("messages")).alias("redelivered_count"),
            count("msg_key").alias("key_count"),
            F.sum("bytes").alias("value_bytes"),
            decode_utf8(top_key["msg_key"]).alias("top_key"),
            zeroifnull(top_key["messages"]).alias("top_key_count"),
        ),
        messages=F.sum("message_count"),
    )
    return partition_stats.select(
        "partition_no",
        "message_count",
        "redelivered_count",
        "key_count",
        "value_bytes",
        (col("message_count") / topic_metrics["messages"]).alias("message_share"),
        "top_key",
        "top_key_count",
    )


def find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    offset = col("msg_offset")
    messages = with_running_aggregates(
        scratch.materialize(deliveries.select(*MESSAGE_POSITION_COLUMNS).distinct()),
        ["partition_no"],
        "msg_offset",
        floor_div(offset, BLOCK_ROWS),
        previous=max_before(offset),
    )
    return messages.filter("previous + 1 < msg_offset").selectExpr(
        "partition_no",
        "previous + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous - 1 AS missing_count",
    )


def audit_message_keys(deliveries: DataFrame) -> DataFrame:
    """Return sensors whose messages are not all keyed by sensor ID or span multiple partitions.

    The consumer keeps the highest offset, but offsets only order messages within a partition.
    """
    key = col("msg_key")
    messages = (
        decode(deliveries)
        .filter("decoded")
        .select(*MESSAGE_POSITION_COLUMNS, "sensor_id", key)
    )
    return (
        messages.distinct()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("message_count"),
            count_if(key.isNull()).alias("unkeyed_count"),
            count_if(expr("string(msg_key) != string(sensor_id)")).alias(
                "miskeyed_count"
            ),
            count_distinct("partition_no").alias("partition_count"),
        )
        .filter("unkeyed_count > 0 OR miskeyed_count > 0 OR partition_count > 1")
    )


def reconcile_deliveries(deliveries: DataFrame) -> DataFrame:
    """Reconcile delivered message counts with stored row counts for each dataset.

    ``delivered = redelivered + rejected + resent + corrected + stored``. A reading is resent if
    another message has the same row key and values, and corrected if another has the same row key
    but different values. Rejected messages are counted under an empty type and day.
    """
    content_columns = [*ROW_KEY, *FLOAT_FIELDS]
    classified = classify_messages(deliveries).withColumns(
        {name: when(is_routed(), col(name)).otherwise("") for name in DATASET_KEY}
    )
    versions = (
        classified.groupBy(*MESSAGE_POSITION_COLUMNS, *content_columns)
        .count()
        .groupBy(content_columns)
        .agg(F.sum("count").alias("deliveries"), count("*").alias("messages"))
    )
    totals = versions.groupBy(*DATASET_KEY).agg(
        F.sum("deliveries").alias("delivered"),
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
        count_distinct("sensor_id", "timestamp").alias("keys"),
    )
    return totals.selectExpr(
        *DATASET_KEY,
        "delivered",
        "delivered - messages AS redelivered",
        "if(day = '', messages, 0) AS rejected",
        "if(day = '', 0, messages - versions) AS resent",
        "if(day = '', 0, versions - keys) AS corrected",
        "if(day = '', 0, keys) AS stored",
    )


def compute_lateness(deliveries: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Return each dataset's delay from event time to send time, and its out-of-order count.

    A message is out of order if its sensor sent a later reading of the same dataset at a lower
    offset in the same partition.
    """
    group_keys = [*DATASET_KEY, "sensor_id", "partition_no"]
    delay = (to_us(col("sent_at")) - col("time_us")) / SECOND_US
    messages = scratch.materialize(
        with_event_time(extract_routed_readings(deliveries))
        .select(*group_keys, "msg_offset", "time_us", delay.alias("delay_s"))
        .distinct()
    )
    block = floor_div(col("msg_offset"), BLOCK_ROWS)
    out_of_order_counts = (
        with_running_aggregates(
            messages, group_keys, "msg_offset", block, newest=max_before(col("time_us"))
        )
        .groupBy(*DATASET_KEY)
        .agg(count_if(col("newest") > col("time_us")).alias("out_of_order_count"))
    )
    delay_stats = with_exact_median(
        messages,
        DATASET_KEY,
        "delay_s",
        count("*").alias("message_count"),
        count_if(col("delay_s") < 0).alias("early_count"),
        count_if(col("delay_s") > late_after_s).alias("late_count"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return delay_stats.join(out_of_order_counts, list(DATASET_KEY)).select(
        *DATASET_KEY,
        "message_count",
        "early_count",
        "late_count",
        "out_of_order_count",
        col("median").alias("median_delay_s"),
        "max_delay_s",
    )
