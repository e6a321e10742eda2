"""Dry runs that validate every input row and quarantine invalid ones without storing readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barovane import scratch
from barovane.functions.routing import dataset_name
from barovane.operators.messages import UNDECODABLE, decode
from barovane.operators.parsing import SHORT_LINE, is_routed, route, validate_lines
from barovane.plans.loading import quarantine, quarantine_messages
from barovane.schemas import LINE_POSITION, MESSAGE_FIELDS
from barovane.sources.store import Store
from barovane.sources.topic import Topic


def screen_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Return each data line's field count and validity. Short lines go to ``rejected_lines``."""
    validated = validate_lines(lines)
    short_lines = validated.filter(~col("accepted")).withColumn(
        "reject_reason", lit(SHORT_LINE)
    )
    quarantine(short_lines, store.table("rejected_lines"))
    return validated.select(*LINE_POSITION, "field_count", "accepted")


def screen_writes(writes: DataFrame, store: Store) -> DataFrame:
    """Return each write's dataset or reject reason. Unroutable writes go to ``rejected_rows``."""
    routed = route(writes)
    quarantine(routed.filter(~is_routed()), store.table("rejected_rows"))
    dataset = when(is_routed(), dataset_name(col("type_key"), col("day")))
    return routed.select(
        "write_id", dataset.alias("dataset"), "reject_reason"
    ).distinct()


def screen_messages(topic: Topic, store: Store) -> DataFrame:
    """Return each message's fields as sent. Undecodable messages go to ``rejected_messages``."""
    decode_failed = ~col("decoded")
    messages = scratch.materialize(
        decode(topic.read().distinct()).withColumn(
            "msg_value", when(decode_failed, col("msg_value"))
        )
    )
    undecodable = messages.filter(decode_failed).withColumn(
        "reject_reason", lit(UNDECODABLE)
    )
    quarantine_messages(undecodable, topic.name, store)
    return messages.select("partition_no", "msg_offset", "decoded", *MESSAGE_FIELDS)
