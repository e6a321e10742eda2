"""Streaming tables that monitor ingestion. Each job writes all output under one ``folder``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from barovane import scratch
from barovane.functions.clock import format_date, floor_to_interval
from barovane.operators.messages import UNDECODABLE, classify_messages
from barovane.operators.parsing import is_routed
from barovane.operators.worker_metrics import (
    DEFAULT_INTERVAL_S,
    backlog,
    parse_interval_seconds,
)
from barovane.plans.loading import quarantine_messages
from barovane.sources.store import Store
from barovane.sources.table import Table
from barovane.sources.topic import Topic
from barovane.streaming.live_table import BY_DAY, GroupedView, LiveTable, record_facts
from barovane.streaming.runner import for_each_batch

_MESSAGE = ("partition_no", "msg_offset")


def land_messages(topic: Topic, folder: str, every_s: int | None = None) -> LiveTable:
    """Store each raw, undecoded message exactly once, partitioned by the ``day`` it was sent."""
    messages = topic.stream().withColumn("day", format_date(col("sent_at")))
    table = Table.like(messages, f"{folder}/table", _MESSAGE, BY_DAY)
    write_batch = partial(record_facts, ledger=table)
    return LiveTable(
        for_each_batch(messages, write_batch, f"{folder}/checkpoint", every_s), table
    )


def monitor_rejects(
    topic: Topic, store: Store, folder: str, every_s: int | None = None
) -> LiveTable:
    """Track the message reject rate per topic partition and hour sent.

    Each rejected message is also quarantined exactly once in ``rejected_messages`` of ``store``.
    """
    sent_at = col("sent_at")
    group_keys = ["day", "partition_no", "hour_start"]
    messages = classify_messages(topic.stream()).select(
        *_MESSAGE,
        "msg_key",
        "msg_value",
        "sent_at",
        "reject_reason",
        format_date(sent_at).alias("day"),
        floor_to_interval(sent_at, 3600).alias("hour_start"),
    )

    def select_reject_reasons(df: DataFrame) -> DataFrame:
        return df.select(*group_keys, "msg_offset", "reject_reason")

    def aggregate_rejects(df: DataFrame) -> DataFrame:
        undecodable_count = count_if(col("reject_reason") == UNDECODABLE)
        return df.groupBy(group_keys).agg(
            count("*").alias("message_count"),
            undecodable_count.alias("undecodable_count"),
            (count("reject_reason") - undecodable_count).alias("unroutable_count"),
            (count("reject_reason") / count("*")).alias("reject_share"),
        )

    view = GroupedView(
        folder, select_reject_reasons(messages), _MESSAGE, group_keys, aggregate_rejects
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = scratch.materialize(batch_df)
        quarantine_messages(materialized_df.filter(~is_routed()), topic.name, store)
        view.update(select_reject_reasons(materialized_df), batch_id)

    return LiveTable(
        for_each_batch(messages, process_batch, view.checkpoint, every_s), view.table
    )


def monitor_backlog(
    log_stream: DataFrame,
    folder: str,
    every_s: int | None = None,
    interval: object = DEFAULT_INTERVAL_S,
) -> LiveTable:
    """Track records published by producers versus inserted by consumers, per run and interval."""
    interval_s = parse_interval_seconds(interval)
    log_entries = (
        log_stream.withColumn(
            "window_start", floor_to_interval(col("logged_at"), interval_s)
        )
        .withColumn("day", format_date(col("window_start")))
        .select(
            "day", "run_id", "window_start", "log_id", "worker_kind", "records_written"
        )
        .fillna(0, ["records_written"])
    )
    group_keys = ["day", "run_id", "window_start"]
    aggregate_backlog = partial(backlog, keys=group_keys, seconds=interval_s)
    view = GroupedView(folder, log_entries, ["log_id"], group_keys, aggregate_backlog)
    return view.start(every_s)
