"""Jobs that load archive files and typed readings into the store.

Each job parses its input once, quarantines invalid rows with a reject reason, and writes the rest.
Jobs are idempotent for the readings and quarantine tables, even after an interruption.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from barovane import scratch
from barovane.functions.routing import (
    parse_day_arg,
    dataset_filter,
    parse_sensor_type_arg,
)
from barovane.operators import layouts
from barovane.operators.parsing import (
    classify_lines,
    data_lines,
    is_data_line,
    is_routed,
    route,
)
from barovane.plans.lineage import LINEAGE_COUNT_COLUMNS, LoadRun, file_shares
from barovane.plans.reporting import IngestReport
from barovane.schemas import LINE_POSITION, READING_COLUMNS
from barovane.sources.archive import Paths, assign_line_numbers, read_lines, scan_lines
from barovane.sources.store import Store
from barovane.sources.table import Table


def read_classified_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read archive files, then parse, route and number every line in a single pass."""
    return assign_line_numbers(classify_lines(scan_lines(spark, paths)))


def outcome_count_aggregates(is_record: Column, is_valid: Column) -> dict[str, Column]:
    """Build the aggregate expressions for the counts in an :class:`IngestReport`."""
    return {
        "records_read": count("*"),
        "records_written": count_if(is_record & is_valid),
        "records_rejected": count_if(is_record & ~is_valid),
    }


def count_lines(lines: DataFrame, is_valid: Column) -> dict[str, int]:
    """Count all classified lines, and the valid and invalid data lines among them."""
    aggregates = outcome_count_aggregates(is_data_line(), is_valid)
    return (
        lines.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def quarantine(rejected: DataFrame, table: Table) -> None:
    """Append rejected rows to a quarantine table for repair, deduplicating on the table's key."""
    with scratch.cleanup(table.spark):
        table.append_missing(
            scratch.materialize(rejected.dropDuplicates(list(table.key)))
        )


def quarantine_messages(rejected: DataFrame, topic_name: str, store: Store) -> None:
    """Quarantine a topic's rejected messages with their position, reject reason and raw value."""
    quarantine(
        rejected.withColumn("topic", lit(topic_name)), store.table("rejected_messages")
    )


def store_lines(
    lines: DataFrame, store: Store, run: LoadRun, feed: str | None = None
) -> dict[str, int]:
    """Upsert valid classified lines, quarantine invalid ones, and return the counts.

    The counts per file and dataset are recorded as the lineage of ``run``.
    """
    file_counts = scratch.materialize(file_shares(lines, store.scope))
    totals = file_counts.agg(
        *[zeroifnull(F.sum(name)) for name in LINEAGE_COUNT_COLUMNS]
    ).first()
    counts = dict(zip(("records_read", "records_written", "records_rejected"), totals))
    if counts["records_rejected"]:
        quarantine(
            data_lines(lines).filter(~is_routed()), store.table("rejected_lines")
        )
    partition_sizes = store.readings.sizes_of(
        file_counts.filter("records_ingested > 0"), "records_ingested"
    )
    upsert_result = store.upsert(
        data_lines(lines).filter(is_routed()), LINE_POSITION, feed, partition_sizes
    )
    run.record(store, file_counts, *upsert_result)
    return counts


def load_archive(
    paths: Paths, store: Store, downloads: DataFrame | None = None
) -> IngestReport:
    """Upsert archive files into the store, keeping the last line per row key in file order.

    Lineage is appended to ``load_lineage``, enriched with file metadata from ``downloads``.
    """
    run = LoadRun(downloads)
    with scratch.cleanup(store.spark):
        counts = store_lines(read_classified_lines(store.spark, paths), store, run)
    return IngestReport("load", **counts, duration_s=run.elapsed_s).logged()


def load_writes(writes: DataFrame, store: Store) -> IngestReport:
    """Upsert typed readings into the store, keeping the highest ``write_id`` per row key."""
    start_time = time.monotonic()
    with scratch.cleanup(store.spark):
        routed, counts = scratch.materialize_measured(
            route(writes), **outcome_count_aggregates(lit(True), is_routed())
        )
        if counts["records_rejected"]:
            quarantine(routed.filter(~is_routed()), store.table("rejected_rows"))
        store.upsert(routed.filter(is_routed()), ["write_id"])
    return IngestReport(
        "write", **counts, duration_s=time.monotonic() - start_time
    ).logged()


def reload_dataset(paths: Paths, store: Store, sensor_type: str, day: str) -> int:
    """Overwrite one dataset with its rows from the archive files and return the new row count.

    The existing rows remain readable until the new ones are ready.
    """
    in_dataset = is_routed() & dataset_filter(sensor_type, day)
    # Prefilter on the raw text to parse only lines that contain the day and sensor type.
    prefilter = col("line").contains(parse_day_arg(day)) & col("line").rlike(
        f"(?i){sensor_type}"
    )
    with scratch.cleanup(store.spark):
        lines = classify_lines(
            data_lines(read_lines(store.spark, paths, prefilter))
        ).filter(in_dataset)
        lines, metrics = scratch.materialize_measured(
            lines.select(*READING_COLUMNS, *LINE_POSITION), rows=count("*")
        )
        if metrics["rows"]:
            dataset = (parse_day_arg(day), parse_sensor_type_arg(sensor_type))
            store.replace(lines, LINE_POSITION, {dataset: metrics["rows"]})
        else:
            store.truncate(sensor_type, day)
    return store.dataset(sensor_type, day).count()


def load_mixed_layouts(paths: Paths, store: Store) -> IngestReport:
    """Upsert files of any sensor type into the ``measures`` table, parsing each by its own header.

    For each row key and measure, the last value in file, line and field order is kept. Files
    without a usable header go to ``rejected_files``. The report counts the data lines of the
    remaining files, whose invalid lines go to ``rejected_lines``.
    """
    start_time = time.monotonic()
    with scratch.cleanup(store.spark):
        lines = read_lines(store.spark, paths)
        headers = scratch.materialize(layouts.parse_file_headers(lines))
        rejected_files = headers.filter(~col("usable")).withColumn(
            "reject_reason", lit("bad_header")
        )
        quarantine(rejected_files, store.table("rejected_files"))
        classified, counts = scratch.materialize_measured(
            layouts.classify_by_header(lines, headers),
            **outcome_count_aggregates(lit(True), is_routed()),
        )
        quarantine(classified.filter(~is_routed()), store.table("rejected_lines"))
        store.table("measures").upsert_bundles(
            classified.filter(is_routed()),
            layouts.named_measures,
            [*LINE_POSITION, "position"],
        )
    return IngestReport(
        "mixed load", **counts, duration_s=time.monotonic() - start_time
    ).logged()
