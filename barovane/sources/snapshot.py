"""Snapshots: read-only directories with one ``<name>.parquet`` table per platform component.

Analyses read the tables directly. Jobs that need files or a writable store get a working copy of
the same rows in scratch space, so they never modify the snapshot.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower

from barovane import filesystem, scratch
from barovane.functions.text import strip_line_ending
from barovane.operators.parsing import with_finite_floats
from barovane.schemas import (
    CSV_FIELDS,
    ENVELOPE_SCHEMA,
    INGEST_LOG_SCHEMA,
    STORED_COLUMNS,
    TIER_MARK_SCHEMA,
    build_schema_ddl,
)
from barovane.sources.store import DEFAULT_KEYSPACE, Store
from barovane.sources.text_output import restore_files
from barovane.sources.topic import FolderTopic

TABLE_SCHEMAS = {
    "measurements": build_schema_ddl(*STORED_COLUMNS),
    "cold_measurements": build_schema_ddl(*STORED_COLUMNS),
    "tier_marks": TIER_MARK_SCHEMA,
    "pending_inserts": f"write_id bigint, {build_schema_ddl(*CSV_FIELDS)}",
    "archive_files": (
        "file_id bigint, tenant_id bigint, file_name string, source_url string, "
        "size_bytes bigint, downloaded_at timestamp_ntz"
    ),
    "archive_lines": "file_id bigint, line_no bigint, line string",
    "topic_messages": ENVELOPE_SCHEMA,
    "ingest_log": INGEST_LOG_SCHEMA,
    "tenants": "tenant_id bigint, keyspace string, topic string",
    "sensor_subsets": "tenant_id bigint, subset_name string, sensor_id bigint",
    "sensor_reviews": "review_id bigint, sensor_id bigint, day string, faulty boolean",
}


@dataclass(frozen=True)
class Snapshot:
    """The snapshot tables in ``folder``. Each is a single Parquet file or a directory of them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without any transformations."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.options(**filesystem.NO_MAX_FILE_AGE_OPTIONS)
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def readings(self, name: str = "measurements") -> DataFrame:
        """Return the hot or cold readings in the same format as a store."""
        return with_finite_floats(self.table(name)).withColumn(
            "type_key", lower("sensor_type")
        )

    def pending_writes(self) -> DataFrame:
        """Return the typed readings that are pending insertion."""
        return with_finite_floats(self.table("pending_inserts"))

    def lines(self) -> DataFrame:
        """Return the archive lines in the same format as the archive reader."""
        return self.table("archive_lines").withColumns(
            {
                "file": concat(lit("file-"), "file_id", lit(".csv")),
                "line": strip_line_ending(col("line")),
            }
        )

    def topic(self) -> FolderTopic:
        """Open the captured topic for reading."""
        return FolderTopic(self.spark, f"{self.folder}/topic_messages.parquet")

    def restore_archive(self, lines_df: DataFrame | None = None) -> str:
        """Write the archive, or only ``lines_df``, as text files and return the scratch path."""
        archive_dir = scratch.create_scratch_dir(self.spark, "archive")
        restore_files(
            self.table("archive_lines") if lines_df is None else lines_df, archive_dir
        )
        return archive_dir

    def restore_store(self, name: str = "measurements") -> Store:
        """Create a scratch store populated with the hot or cold readings."""
        store = create_scratch_store(self.spark)
        store.replace(self.readings(name))
        return store


def create_scratch_store(
    spark: SparkSession, keyspace: str | None = DEFAULT_KEYSPACE
) -> Store:
    """Create an empty store in scratch space."""
    return Store(spark, scratch.create_scratch_dir(spark, "store"), keyspace)
