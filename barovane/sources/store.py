"""The store: every tenant's readings and auxiliary tables under one root directory.

    <root>/readings/keyspace=<namespace>/day=<day>/type_key=<type>/*.parquet
    <root>/readings_corrections/keyspace=<namespace>/day=<day>/type_key=<type>/*.parquet
    <root>/rejected_lines/keyspace=<namespace>/reject_reason=<reason>/*.parquet

A dataset is one partition, sorted by hour, sensor and timestamp, so lookups prune first by
partition and then by Parquet statistics. The day comes first in the path because data is aged out
by day.
"""

import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from barovane import filesystem
from barovane.functions.routing import (
    find_dataset_names,
    parse_day_arg,
    parse_sensor_type_arg,
)
from barovane.schemas import (
    CSV_FIELDS,
    DATASET_KEY,
    ENVELOPE_SCHEMA,
    INGEST_LOG_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    READING_COLUMNS,
    ROW_KEY,
    TIER_MARK_SCHEMA,
    build_schema_ddl,
)
from barovane.sources.folders import Partitions
from barovane.sources.table import PartitionSizes, Table

DEFAULT_KEYSPACE = "weather"
DATASET_PARTITION_COLUMNS = ("day", "type_key")

_REJECT_PARTITION_COLUMNS = ("reject_reason",)
_IS_OUTDATED = "feed = stored.feed AND (feed_major, feed_minor) < (stored.feed_major, stored.feed_minor)"

# Table name -> (schema, key columns, partition columns).
_TABLES = {
    "readings": (
        f"{build_schema_ddl(*READING_COLUMNS)}, feed bigint, feed_major bigint, feed_minor bigint",
        ROW_KEY,
        DATASET_PARTITION_COLUMNS,
    ),
    "measures": (
        f"{build_schema_ddl(*ROW_KEY)}, measure string, reading float",
        (*ROW_KEY, "measure"),
        DATASET_PARTITION_COLUMNS,
    ),
    "hourly_stats": (
        "type_key string, day string, hour int, record_count bigint, temperature_count bigint, "
        "temperature_min float, temperature_max float, temperature_mean double, refreshed boolean",
        ("type_key", "day", "hour"),
        DATASET_PARTITION_COLUMNS,
    ),
    "lineage": (
        "lineage_id string, run_id string, run_day string, tenant_id bigint, "
        "source struct<files bigint, bytes bigint, url string, last_downloaded_at timestamp_ntz>, "
        "dataset struct<type_key string, day string, name string>, "
        "run struct<id string, application_id string>, "
        "execution struct<started_at timestamp_ntz, ended_at timestamp_ntz, duration_s double>, "
        "quality struct<records_ingested bigint, records_stored bigint, records_failed bigint>",
        ("run_id", "lineage_id"),
        ("run_day",),
    ),
    "load_lineage": (
        "run_id string, run_day string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "duration_s double, file string, file_id bigint, tenant_id bigint, file_name string, "
        "source_url string, size_bytes bigint, downloaded_at timestamp_ntz, type_key string, "
        "day string, records_ingested bigint, records_inserted bigint, records_replaced bigint, "
        "records_failed bigint, dataset_rows bigint",
        ("run_id", "file_id", *DATASET_KEY),
        ("run_day",),
    ),
    "ingest_log": (f"{INGEST_LOG_SCHEMA}, day string", ("log_id",), ("day",)),
    "tier_marks": (f"{TIER_MARK_SCHEMA}, year int", ("mark_id",), ("year",)),
    "rejected_files": (
        "file string, file_id bigint, reject_reason string",
        ("file",),
        _REJECT_PARTITION_COLUMNS,
    ),
    "rejected_lines": (
        "file string, file_id bigint, line_no bigint, field_count int, line string, "
        "reject_reason string",
        ("file", "line_no", "line"),
        _REJECT_PARTITION_COLUMNS,
    ),
    "rejected_rows": (
        f"write_id bigint, {build_schema_ddl(*CSV_FIELDS)}, reject_reason string",
        ("write_id", "sensor_id", "sensor_type", "timestamp"),
        _REJECT_PARTITION_COLUMNS,
    ),
    "rejected_messages": (
        f"topic string, {ENVELOPE_SCHEMA}, reject_reason string",
        # The key includes sent_at because a recreated topic reuses its offsets.
        ("topic", *MESSAGE_POSITION_COLUMNS, "sent_at"),
        _REJECT_PARTITION_COLUMNS,
    ),
}


class UpsertResult(NamedTuple):
    """The datasets affected by an upsert, and the latest row per key with a ``was_stored`` flag."""

    datasets: Partitions
    winners: DataFrame


class ReadingsSource(ABC):
    """Query interface for readings, independent of where they are stored."""

    spark: SparkSession

    @abstractmethod
    def read(self, datasets: Partitions | None = None) -> DataFrame:
        """Return all stored readings, or only those in the given ``(day, type_key)`` datasets."""

    def dataset(self, sensor_type: str, day: str) -> DataFrame:
        """Return the readings for one sensor type (case-insensitive) and day."""
        return self.read([self._partition(sensor_type, day)])

    def select(
        self, sensor_type: str | None = None, day: str | None = None
    ) -> DataFrame:
        """Return one dataset, or all readings if no dataset is specified."""
        if (sensor_type is None) != (day is None):
            raise ValueError("give both a sensor type and a day, or neither")
        return self.read() if day is None else self.dataset(sensor_type, day)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with temp views for the store (``readings``) and each referenced dataset.

        For example ``SELECT count(*) FROM sensor_measurements_BME280_2025_06_01 WHERE hour = 10``.
        """
        if re.search(r"\breadings\b", statement, re.IGNORECASE):
            self.read().createOrReplaceTempView("readings")
        for view_name, sensor_type, day in find_dataset_names(statement):
            self.dataset(sensor_type, day).drop("type_key").createOrReplaceTempView(
                view_name
            )
        return self.spark.sql(statement)

    def _partition(self, sensor_type: str, day: str) -> tuple[str, str]:
        return parse_day_arg(day), parse_sensor_type_arg(sensor_type)


class Store(ReadingsSource):
    """The tables of one keyspace under ``root``, or of all keyspaces if ``keyspace=None``.

    In the latter case every row has a ``keyspace`` column that determines where it is written.
    """

    def __init__(
        self, spark: SparkSession, root: str, keyspace: str | None = DEFAULT_KEYSPACE
    ):
        if keyspace is not None and not re.fullmatch("[a-z0-9_]+", keyspace):
            raise ValueError(f"not a keyspace: {keyspace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keyspace = keyspace
        self.scope = ("keyspace",) if keyspace is None else ()
        self.readings = self.table("readings")

    def table(self, name: str) -> Table:
        """Return a table by name, such as ``rejected_lines`` or ``lineage``."""
        schema, key_columns, partition_by = _TABLES[name]
        path = f"{self.root}/{name}"
        if self.keyspace is not None:
            return Table(
                self.spark,
                path,
                schema,
                key_columns,
                partition_by,
                f"keyspace={self.keyspace}",
            )
        key_columns = self.scope + key_columns
        partition_by = self.scope + partition_by
        return Table(
            self.spark, path, f"keyspace string, {schema}", key_columns, partition_by
        )

    def read(self, datasets: Partitions | None = None) -> DataFrame:
        """Return all stored readings, or only those in the given ``(day, type_key)`` datasets."""
        return self.readings.read(datasets).drop("feed", "feed_major", "feed_minor")

    def replace(
        self,
        readings_df: DataFrame,
        order_by: Sequence[str] = (),
        partition_sizes: PartitionSizes | None = None,
    ) -> None:
        """Overwrite the datasets that the routed readings belong to.

        Duplicate row keys are allowed only if ``order_by`` is given. See :meth:`upsert` for
        ``order_by`` and ``partition_sizes``.
        """
        partition_sizes = (
            self.readings.sizes_of(readings_df)
            if partition_sizes is None
            else partition_sizes
        )
        self.readings.replace(
            _add_feed_columns(readings_df, None, order_by), partition_sizes, order_by
        )

    def upsert(
        self,
        readings_df: DataFrame,
        order_by: Sequence[str],
        feed: str | None = None,
        partition_sizes: PartitionSizes | None = None,
    ) -> UpsertResult:
        """Upsert routed readings into the store, at a cost proportional to the input size.

        For each row key, the reading with the highest ``order_by`` values replaces the entire
        stored row, nulls included. Streams pass a ``feed`` name, in which case the two ``order_by``
        columns are stored as well, so a late-arriving row cannot overwrite a newer row from the
        same feed. Pass ``partition_sizes`` if already known to avoid an extra pass over the input.
        """
        partition_sizes = (
            self.readings.sizes_of(readings_df)
            if partition_sizes is None
            else partition_sizes
        )
        latest_df = self.readings.upsert(
            _add_feed_columns(readings_df, feed, order_by),
            partition_sizes,
            order_by,
            expr(_IS_OUTDATED),
        )
        return UpsertResult(list(partition_sizes), latest_df)

    def truncate(self, sensor_type: str, day: str) -> None:
        """Delete all rows of one dataset. It can be reloaded afterwards."""
        self.readings.clear(*self._partition(sensor_type, day))

    def compact(self, day: str | None = None) -> None:
        """Compact small files and corrections in one day's readings, or else in auxiliary tables."""
        if day is not None:
            self.readings.compact(self.datasets_on(day))
            return
        for name, (_, _, partition_by) in _TABLES.items():
            if partition_by != DATASET_PARTITION_COLUMNS:
                self.table(name).compact()

    def datasets_on(self, day: str) -> Partitions:
        """List the datasets that have a partition directory for ``day``."""
        self._require_namespace()
        day = parse_day_arg(day)
        names = filesystem.list_names(self.spark, f"{self.readings.path}/day={day}")
        return [(day, name.partition("=")[2]) for name in names if "=" in name]

    def reset(self) -> None:
        """Truncate every table in the keyspace. Does not create the keyspace if it is missing."""
        self._require_namespace()
        for name in _TABLES:
            self.table(name).clear()

    def _partition(self, sensor_type: str, day: str) -> tuple[str, str]:
        self._require_namespace()
        return super()._partition(sensor_type, day)

    def _require_namespace(self) -> None:
        if self.keyspace is None:
            raise ValueError("this needs a store opened on one keyspace")


def _feed_id(feed: str | None) -> Column:
    """Hash the feed name to a compact id, since it is stored in every row."""
    return lit(zlib.crc32(feed.encode()) if feed else None).cast("bigint")


def _add_feed_columns(
    readings_df: DataFrame, feed: str | None, order_by: Sequence[str]
) -> DataFrame:
    major, minor = map(col, order_by) if feed else (lit(None), lit(None))
    return readings_df.withColumns(
        {
            "feed": _feed_id(feed),
            "feed_major": major.cast("bigint"),
            "feed_minor": minor.cast("bigint"),
        }
    )
