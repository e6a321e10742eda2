"""Streaming consumers that upsert into the store.

There is no watermark, so late readings are never dropped. Each stored row records its position in
the stream, so the result is independent of batching, arrival order and replays. Positions are only
compared within one checkpoint, so a recreated topic read with a new checkpoint takes precedence.
"""

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from barovane import filesystem, scratch
from barovane.operators.messages import classify_messages
from barovane.operators.parsing import classify_lines, is_routed
from barovane.plans.lineage import LoadRun
from barovane.plans.loading import (
    outcome_count_aggregates,
    quarantine_messages,
    store_lines,
)
from barovane.plans.reporting import IngestReport
from barovane.schemas import MESSAGE_POSITION_COLUMNS
from barovane.sources.archive import (
    assign_line_numbers,
    small_file_packing,
    tag_lines,
    read_line_stream,
)
from barovane.sources.store import Store
from barovane.sources.topic import Topic
from barovane.streaming.runner import for_each_batch

Listener = Callable[[IngestReport], object]

_FILE_IDS_PER_BATCH = 2**32


def ingest_topic(
    topic: Topic,
    store: Store,
    checkpoint: str,
    every_s: int | None = None,
    on_batch: Listener | None = None,
    republished: bool = False,
) -> StreamingQuery:
    """Decode, route and upsert a topic's messages, keeping the highest offset per row key.

    Invalid messages go to ``rejected_messages`` and never fail the job; write failures do.
    ``on_batch`` receives each batch's consumed message count, inserted record count and throughput.
    Set ``republished`` if the same input may be published again, so that an invalid value that is
    already quarantined is not added again under its new offset.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        messages, counts = scratch.materialize_measured(
            batch, **outcome_count_aggregates(lit(True), is_routed())
        )
        if counts["records_rejected"]:
            rejected_df = messages.filter(~is_routed())
            if republished:
                quarantined_df = (
                    store.table("rejected_messages")
                    .read()
                    .filter(col("topic") == topic.name)
                )
                rejected_df = rejected_df.join(quarantined_df, "msg_value", "left_anti")
            quarantine_messages(rejected_df, topic.name, store)
        store.upsert(
            messages.filter(is_routed()),
            MESSAGE_POSITION_COLUMNS,
            _get_stream_id(store, checkpoint),
        )
        _report_batch(batch_id, counts, start_time, on_batch)

    return for_each_batch(
        classify_messages(topic.stream()), process_batch, checkpoint, every_s
    )


def ingest_folder(
    folder: str,
    store: Store,
    checkpoint: str,
    every_s: int | None = None,
    on_batch: Listener | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert each new archive file in ``folder`` once. Files must be complete when they appear.

    The higher ``file_id`` takes precedence regardless of arrival order. Files with no ID in their
    name get one derived from the batch ID, so among those the later arrival takes precedence.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time, run = time.monotonic(), LoadRun()
        lines = assign_line_numbers(
            tag_lines(batch), first_file_id=batch_id * _FILE_IDS_PER_BATCH + 1
        )
        counts = store_lines(lines, store, run, _get_stream_id(store, checkpoint))
        _report_batch(batch_id, counts, start_time, on_batch)

    lines = classify_lines(read_line_stream(store.spark, folder, files_per_batch))
    with small_file_packing(store.spark):
        return for_each_batch(lines, process_batch, checkpoint, every_s)


def _get_stream_id(store: Store, checkpoint: str) -> str:
    """Return the streaming query ID, which Spark persists in the checkpoint across restarts."""
    return json.loads(filesystem.read_text(store.spark, f"{checkpoint}/metadata"))["id"]


def _report_batch(
    batch_id: int, counts: dict, start_time: float, listener: Listener | None
) -> None:
    duration_s = time.monotonic() - start_time
    report = IngestReport(f"batch {batch_id}", **counts, duration_s=duration_s).logged()
    if listener:
        listener(report)
