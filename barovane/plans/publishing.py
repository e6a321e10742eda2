"""Producer jobs that publish archive lines, stored readings or other messages to a topic."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barovane import scratch
from barovane.operators.messages import encode
from barovane.operators.ordering import scaled_shuffle_partitions, with_ordinal
from barovane.operators.parsing import classify_lines, data_lines, is_accepted
from barovane.plans.loading import count_lines, quarantine
from barovane.plans.reporting import IngestReport
from barovane.schemas import LINE_POSITION
from barovane.sources.archive import Paths, assign_line_numbers, scan_lines
from barovane.sources.table import Table
from barovane.sources.topic import Topic

_log = logging.getLogger(__name__)


def publish_archive(
    paths: Paths, topic: Topic, rejected_lines: Table | None
) -> IngestReport:
    """Publish each accepted line as a cleaned message, in file and line order.

    Lines with too few fields go to ``rejected_lines`` with their file, line number and field count.
    Pass ``None`` if they have already been quarantined. Routing is left to the consumer, so
    unroutable readings are published too.
    """
    start_time = time.monotonic()
    with scratch.cleanup(topic.spark):
        lines = assign_line_numbers(
            classify_lines(scan_lines(topic.spark, paths), routing_rules=False)
        )
        counts = count_lines(lines, is_accepted())
        if counts["records_rejected"] and rejected_lines:
            quarantine(data_lines(lines).filter(~is_accepted()), rejected_lines)
            _log.info(
                "%d short lines are in %s",
                counts["records_rejected"],
                rejected_lines.path,
            )
        accepted = data_lines(lines).filter(is_accepted())
        with scaled_shuffle_partitions(topic.spark, counts["records_written"]):
            topic.publish(encode(with_ordinal(accepted, *LINE_POSITION), "ordinal"))
    return IngestReport(
        "publish", **counts, duration_s=time.monotonic() - start_time
    ).logged()


def republish(messages: DataFrame, topic: Topic) -> None:
    """Copy deduplicated messages to another topic, preserving order within each source partition.

    A folder topic retains the original position as ``source_partition`` and ``source_offset``.
    """
    source_messages = messages.select(
        col("partition_no").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
        "msg_key",
        "msg_value",
    )
    with scratch.cleanup(topic.spark):
        topic.publish(
            with_ordinal(
                source_messages, "source_partition", "source_offset"
            ).distinct()
        )
