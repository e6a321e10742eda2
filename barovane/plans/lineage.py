"""Dataset lineage, recorded automatically for each load and on demand for each tenant."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from barovane import scratch
from barovane.functions.clock import SECOND_US, format_date, from_us
from barovane.functions.routing import dataset_name
from barovane.operators.audits import lineage_report
from barovane.operators.parsing import is_data_line, is_routed
from barovane.schemas import DATASET_KEY
from barovane.sources.archive import parse_file_id, decode_file_name
from barovane.sources.folders import Partitions
from barovane.sources.store import Store

LINEAGE_COUNT_COLUMNS = ("lines_read", "records_ingested", "records_failed")

_DOWNLOAD_METADATA_COLUMNS = (
    "tenant_id",
    "file_name",
    "source_url",
    "size_bytes",
    "downloaded_at",
)


def file_shares(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate classified lines into :data:`LINEAGE_COUNT_COLUMNS` per file and dataset.

    Lines that belong to no dataset are counted under an empty type and day.
    """
    is_valid = is_data_line() & is_routed()
    dataset_columns = [
        when(is_valid, col(name)).otherwise("").alias(name) for name in DATASET_KEY
    ]
    # min() on a string column forces a sort, so apply it to pre-aggregated counts, not raw lines.
    partial_counts = lines.groupBy(*scope, "file_id", "file", *dataset_columns).agg(
        count("*").alias("lines_read"),
        count_if(is_valid).alias("records_ingested"),
        count_if(is_data_line() & ~is_routed()).alias("records_failed"),
    )
    return partial_counts.groupBy(*scope, "file_id", *DATASET_KEY).agg(
        F.min("file").alias("file"),
        *[F.sum(name).alias(name) for name in LINEAGE_COUNT_COLUMNS]
    )


class LoadRun:
    """Tracks one load, timed from construction. ``downloads`` has file metadata by ``file_id``."""

    def __init__(self, downloads: DataFrame | None = None):
        self.id = uuid.uuid4().hex
        self._downloads = downloads
        self._started_us = time.time_ns() // 1000

    @property
    def elapsed_s(self) -> float:
        """Seconds elapsed since the load started."""
        return time.time() - self._started_us / SECOND_US

    def record(
        self,
        store: Store,
        file_counts: DataFrame,
        datasets: Partitions,
        upserted_rows: DataFrame | None = None,
    ) -> None:
        """Finish the load and append its :func:`file_shares` counts to the ``load_lineage`` table.

        ``upserted_rows`` is used to count the rows that each file inserted or replaced. Readings
        ingested through a topic lose their source file, so those two counts are null for them.
        """
        ended_us = time.time_ns() // 1000
        dataset_keys = [*store.scope, *DATASET_KEY]
        dataset_sizes = store.readings.key_counts(datasets).withColumnRenamed(
            "count", "dataset_rows"
        )
        records = file_counts.filter("records_ingested + records_failed > 0").join(
            dataset_sizes, dataset_keys, "left"
        )
        if upserted_rows is not None:
            upsert_counts = upserted_rows.groupBy("file_id", *dataset_keys).agg(
                count_if(~col("was_stored")).alias("records_inserted"),
                count_if("was_stored").alias("records_replaced"),
            )
            records = records.join(upsert_counts, ["file_id", *dataset_keys], "left")
        run_columns = {
            "run_id": lit(self.id),
            "run_day": format_date(from_us(lit(self._started_us))),
            "started_at": from_us(lit(self._started_us)),
            "ended_at": from_us(lit(ended_us)),
            "duration_s": lit((ended_us - self._started_us) / SECOND_US),
        }
        table = store.table("load_lineage")
        enriched = self._with_download_facts(records.fillna(0)).withColumns(run_columns)
        schema_aligned = table.read([]).unionByName(enriched, allowMissingColumns=True)
        rows, metrics = scratch.materialize_measured(schema_aligned, count=count("*"))
        if metrics["count"]:
            table.append(rows)

    def _with_download_facts(self, records: DataFrame) -> DataFrame:
        if self._downloads is None:
            return records
        available_columns = [
            name
            for name in _DOWNLOAD_METADATA_COLUMNS
            if name in self._downloads.columns
        ]
        metadata = self._downloads.select(
            col("file_id").alias("listed_id"), *available_columns
        )
        # File IDs generated by the reader are unrelated to download IDs, so check the name too.
        name_matches = parse_file_id() == col("listed_id")
        if "file_name" in available_columns:
            name_matches |= decode_file_name() == col("file_name")
        return records.join(
            metadata, (col("file_id") == col("listed_id")) & name_matches, "left"
        )


def record_lineage(lines: DataFrame, files: DataFrame, store: Store) -> str:
    """Append one record per tenant and dataset to the ``lineage`` table and return the run ID.

    ``lines`` holds the numbered lines of a load, and ``files`` holds its download metadata.
    """
    run_id = uuid.uuid4().hex
    started_us = time.time_ns() // 1000
    with scratch.cleanup(store.spark):
        report = scratch.materialize(lineage_report(lines, files))
        ended_us = time.time_ns() // 1000
        started_at = from_us(lit(started_us))
        struct_columns = {
            "source": struct(
                col("source_files").alias("files"),
                col("source_bytes").alias("bytes"),
                col("source_url").alias("url"),
                "last_downloaded_at",
            ),
            "dataset": struct(
                "type_key",
                "day",
                dataset_name(col("type_key"), col("day")).alias("name"),
            ),
            "run": struct(
                lit(run_id).alias("id"),
                lit(store.spark.sparkContext.applicationId).alias("application_id"),
            ),
            "execution": struct(
                started_at.alias("started_at"),
                from_us(lit(ended_us)).alias("ended_at"),
                lit((ended_us - started_us) / SECOND_US).alias("duration_s"),
            ),
            "quality": struct("records_ingested", "records_stored", "records_failed"),
        }
        key_columns = {"run_id": lit(run_id), "run_day": format_date(started_at)}
        store.table("lineage").append(
            report.withColumns({**struct_columns, **key_columns})
        )
    return run_id


def read_lineage(store: Store, run_id: str) -> DataFrame:
    """Read one run's source, dataset and quality metadata as flattened columns."""
    records = store.table("lineage").read().filter(col("run_id") == run_id)
    return records.selectExpr(
        "lineage_id",
        "tenant_id",
        "dataset.type_key",
        "dataset.day",
        "source.files AS source_files",
        "source.bytes AS source_bytes",
        "source.url AS source_url",
        "source.last_downloaded_at",
        "quality.*",
    )
