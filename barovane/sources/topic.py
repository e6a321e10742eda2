"""Topics of keyed messages, backed by Kafka or by a folder of Parquet files that emulates it.

Both backends are read as ``(partition_no, msg_offset, msg_key, msg_value, sent_at)``. Both accept
messages as ``(msg_key, msg_value, ordinal)``, assign each key to one partition, and deliver a key's
messages in ordinal order. Ordinals must be distinct and non-negative.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_micros

from barovane import filesystem
from barovane.functions.clock import floor_div, from_us, utc_now
from barovane.operators.ordering import BLOCK_ROWS, sum_before, with_running_aggregates
from barovane.schemas import ENVELOPE_SCHEMA

DEFAULT_PARTITIONS = 12
DEFAULT_MESSAGES_PER_BATCH = 20_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Can also read a dump of a Kafka topic."""

    spark: SparkSession
    path: str
    partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError(
                f"a topic needs at least one partition, not {self.partitions}"
            )

    @property
    def name(self) -> str:
        """The fully qualified path, which identifies the topic that an offset belongs to."""
        return filesystem.qualify_path(self.spark, self.path)

    def read(self, extra_schema: str | None = None) -> DataFrame:
        """Read all published messages, including any additional columns in ``extra_schema``."""
        schema = (
            f"{ENVELOPE_SCHEMA}, {extra_schema}" if extra_schema else ENVELOPE_SCHEMA
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the first message."""
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA).options(
            **filesystem.NO_MAX_FILE_AGE_OPTIONS
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source accepts a single file only if its name is written as a glob.
        return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic, preserving any additional columns.

        Offsets are contiguous within each partition. They are computed in blocks of ordinals, so a
        hot key is numbered and written by many tasks. Null keys are treated as a single key, with
        the same partitioning and ordering guarantees. ``messages`` is scanned twice.
        """
        numbered_df = with_running_aggregates(
            messages.withColumn(
                "partition_no", pmod(F.hash("msg_key"), self.partitions)
            ),
            ["partition_no"],
            "ordinal",
            floor_div(col("ordinal"), BLOCK_ROWS),
            msg_offset=sum_before(lit(1)),
        )
        offset = col("msg_offset") + lit(self._next_offsets())[col("partition_no")]
        envelopes = numbered_df.withColumns(
            {"msg_offset": offset, "sent_at": utc_now()}
        )
        writer = envelopes.drop("ordinal").write.mode("append")
        writer.options(**filesystem.unique_attempt_options()).parquet(self.path)

    def _next_offsets(self) -> list[int]:
        end_offsets = {}
        if filesystem.list_names(self.spark, self.path):
            end_offsets = dict(
                self.read()
                .groupBy("partition_no")
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        return [
            end_offsets.get(partition_no, 0) for partition_no in range(self.partitions)
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = DEFAULT_MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all messages that the cluster still retains."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream from the earliest offset, splitting any backlog into multiple micro-batches."""
        return self._load(
            self.spark.readStream.option(
                "maxOffsetsPerTrigger", self.messages_per_batch
            )
        )

    def publish(self, messages: DataFrame) -> None:
        """Send messages and wait for all in-sync replicas to acknowledge them."""
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(
            topic=self.name, **kafka_options
        ).save()

    def _load(self, reader) -> DataFrame:
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Otherwise a single task would read each Kafka partition, even one with hot keys.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }
        return from_kafka_records(
            reader.format("kafka").options(**kafka_options).load()
        )


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Repartitions by key, because Kafka preserves a key's order only if one task sends its messages.
    """
    return (
        messages.repartition(
            coalesce("msg_key", col("ordinal").cast("string").cast("binary"))
        )
        .sortWithinPartitions("ordinal")
        .select(col("msg_key").alias("key"), col("msg_value").alias("value"))
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message envelope schema, with ``sent_at`` in UTC."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_us(unix_micros("timestamp")).alias("sent_at"),
    )


def open_topic(
    spark: SparkSession,
    address: str,
    partitions: int = DEFAULT_PARTITIONS,
    batch_size: int | None = None,
) -> Topic:
    """Return a Kafka topic for a ``kafka://host:port/name`` address, otherwise a folder topic.

    ``batch_size`` limits each micro-batch: in messages for Kafka, or in files for a folder.
    """
    if kafka_match := re.fullmatch("kafka://([^/]+)/([^/]+)", address):
        return KafkaTopic(
            spark, *kafka_match.groups(), batch_size or DEFAULT_MESSAGES_PER_BATCH
        )
    return FolderTopic(spark, address, partitions, batch_size)
