"""Jobs that write archive files: day files and chunks of raw lines, and store exports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    least,
    lit,
    pmod,
    regexp_extract,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from barovane import filesystem, scratch
from barovane.functions.clock import day_of, floor_div, is_valid_date
from barovane.functions.routing import parse_day_arg
from barovane.operators.ordering import BLOCK_ROWS, compute_block_offsets, with_ordinal
from barovane.operators.parsing import data_lines, with_finite_floats
from barovane.schemas import CSV_FIELDS, DATASET_KEY, ROW_KEY
from barovane.sources.archive import Paths, assign_line_numbers, read_lines, scan_lines
from barovane.sources.folders import type_key_partition_value
from barovane.sources.store import ReadingsSource
from barovane.sources.text_output import validate_export_folder, write_with_header

# Bounds on the approximate number of lines that a task writes to one part file.
MIN_PART_LINES = 50_000
MAX_PART_LINES = 250_000

_BLOCK = ["file_id", "block"]
# Matches delimiters, and leading or trailing whitespace that a reader would trim.
_UNFIT_TEXT = r"(?U)[;\r\n]|\A\s|\s\z"

_log = logging.getLogger(__name__)


class NoLinesError(LookupError):
    """Raised when the input has no lines for the requested day."""


@dataclass(frozen=True)
class SplitReport:
    """Day and data line counts from :func:`split_by_day`."""

    days: int
    lines_written: int
    lines_without_day: int


def extract_day(
    spark: SparkSession,
    paths: Paths,
    day: str,
    output: str,
    inspect: Callable[[DataFrame], object] | None = None,
) -> int:
    """Write one day's data lines in input order and return the line count.

    If there are none, the job fails and leaves any existing output unchanged. ``inspect`` is called
    with the lines and their source files and line numbers, which the output does not preserve.
    """
    day = parse_day_arg(day)
    _validate_output_path(spark, paths, output)
    with scratch.cleanup(spark):
        # Prefilter with a cheap substring check before extracting the sixth field.
        matches_day = col("line").contains(day) & (_extract_line_day() == day)
        lines = data_lines(read_lines(spark, paths, matches_day))
        lines, blocks, total = _assign_blocks(lines)
        if total == 0:
            raise NoLinesError(f"no line of {day} in {paths}")
        part = floor_div(col("start"), _get_lines_per_part(spark, total))
        write_with_header(
            lines.join(blocks, _BLOCK).withColumn("part", part), output, total=total
        )
        if inspect:
            inspect(lines)
    return total


def split_by_day(spark: SparkSession, paths: Paths, output: str) -> SplitReport:
    """Write each day's data lines to ``<output>/day=<day>`` in a single pass over the input."""
    _validate_output_path(spark, paths, output)
    with scratch.cleanup(spark):
        with_raw_day = scan_lines(spark, paths).withColumn("day", _extract_line_day())
        with_day = with_raw_day.withColumn(
            "day", when(is_valid_date(col("day")), col("day"))
        )
        lines = data_lines(assign_line_numbers(with_day))
        line_count = col("count")
        day_counts, metrics = scratch.materialize_lookup_with_metrics(
            lines.groupBy("day").count(),
            days=count("day"),
            lines_written=zeroifnull(F.sum(when(col("day").isNotNull(), line_count))),
            lines_without_day=zeroifnull(F.sum(when(col("day").isNull(), line_count))),
        )
        part_count = ceil(
            line_count / _get_lines_per_part(spark, metrics["lines_written"])
        )
        part = pmod(xxhash64("file_id", "line_no"), part_count)
        partitioned = lines.join(day_counts, "day").withColumn("part", part)
        write_with_header(partitioned, output, "day", total=metrics["lines_written"])
    report = SplitReport(**metrics)
    _log.info("%s", report)
    return report


def shard(spark: SparkSession, paths: Paths, chunks: int, output: str) -> DataFrame:
    """Split the data lines into contiguous, equal-sized chunks at ``<output>/chunk_id=<n>``.

    The size is rounded up, so the last chunk may be smaller and there may be fewer than requested.
    Returns each chunk's 1-based ``first_row`` and ``last_row``, and its ``record_count``.
    """
    if isinstance(chunks, bool) or not isinstance(chunks, int) or chunks < 1:
        raise ValueError(
            f"the number of chunks must be an integer of 1 or more, not {chunks!r}"
        )
    _validate_output_path(spark, paths, output)
    with scratch.cleanup(spark):
        lines, blocks, total = _assign_blocks(data_lines(read_lines(spark, paths)))
        chunk_size = max(1, -(-total // chunks))
        start = col("start")
        chunk_id = floor_div(start, chunk_size)
        # Exact row numbers are only needed for blocks that span a chunk boundary.
        spans_boundary = chunk_id != floor_div(start + col("size") - 1, chunk_size)
        offset_in_block = (
            row_number().over(Window.partitionBy(_BLOCK).orderBy("line_no")) - 1
        )
        with_offsets = lines.join(blocks, _BLOCK)
        boundary_lines = with_offsets.filter(spans_boundary).withColumn(
            "start", start + offset_in_block
        )
        part = floor_div(start % chunk_size, _get_lines_per_part(spark, total))
        chunked = with_offsets.filter(~spans_boundary).unionByName(boundary_lines)
        chunked = chunked.withColumns({"chunk_id": chunk_id, "part": part})
        write_with_header(chunked, output, "chunk_id", total=total)
    last_row = least(col("id") + chunk_size, lit(total))
    return spark.range(0, total, chunk_size).select(
        floor_div(col("id"), chunk_size).cast("int").alias("chunk_id"),
        (col("id") + 1).alias("first_row"),
        last_row.alias("last_row"),
        (last_row - col("id")).alias("record_count"),
    )


def export_readings(source: ReadingsSource, output: str) -> DataFrame:
    """Export each dataset as archive files that round-trip, overwriting any previous export.

    Each dataset is written under ``<output>/export=<day>_<type>.csv``. Returns the readings that
    were skipped because the format cannot represent their text.
    """
    spark, readings = source.spark, source.read()
    has_unsafe_text = col("sensor_type").rlike(_UNFIT_TEXT) | col("timestamp").rlike(
        _UNFIT_TEXT
    )
    with scratch.cleanup(spark):
        dataset_sizes, metrics = scratch.materialize_lookup_with_metrics(
            readings.groupBy(*DATASET_KEY).agg(
                count("*").alias("size"), count_if(has_unsafe_text).alias("unfit")
            ),
            rows=zeroifnull(F.sum("size")),
            unfit=zeroifnull(F.sum("unfit")),
        )
        fields = [coalesce(col(name).cast("string"), lit("")) for name in CSV_FIELDS]
        part_count = ceil(col("size") / _get_lines_per_part(spark, metrics["rows"]))
        output_columns = {
            "line": concat_ws(";", *fields),
            "export": format_string("%s_%s.csv", "day", type_key_partition_value()),
            "part": pmod(xxhash64(*ROW_KEY), part_count),
        }
        exportable = with_finite_floats(readings.filter(~has_unsafe_text)).join(
            dataset_sizes, list(DATASET_KEY)
        )
        write_with_header(
            exportable.withColumns(output_columns),
            output,
            "export",
            total=metrics["rows"],
            order=["timestamp", "sensor_id"],
        )
    _log.info(
        "exported %d readings and left out %d",
        metrics["rows"] - metrics["unfit"],
        metrics["unfit"],
    )
    return readings.filter(has_unsafe_text)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's data lines, with a 1-based ``row_no`` that runs across all its files."""
    lines = with_ordinal(data_lines(read_lines(spark, folder)), "file_id", "line_no")
    return lines.withColumn("row_no", col("ordinal") + 1).drop("ordinal")


def extract_partition_value(level: str) -> Column:
    """Extract the ``day``, ``chunk_id`` or ``export`` partition value from the ``file`` path."""
    return regexp_extract("file", rf"/{level}=([^/]+)/part=[0-9]+/[^/]+\z", 1)


def _extract_line_day() -> Column:
    """Extract the day from a line's untrimmed sixth field; empty if the field is missing."""
    return day_of(regexp_extract("line", r"\A(?:[^;]*+;){5}([^;]*+)", 1))


def _get_lines_per_part(spark: SparkSession, total: int) -> int:
    lines_per_core = total // spark.sparkContext.defaultParallelism
    return min(max(lines_per_core, MIN_PART_LINES), MAX_PART_LINES)


def _assign_blocks(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the lines with their block, each block's ``start`` and ``size``, and the row count."""
    lines = lines.withColumn("block", floor_div(col("line_no"), BLOCK_ROWS))
    return lines, *compute_block_offsets(
        lines.groupBy(_BLOCK).agg(count("*").alias("size")), _BLOCK
    )


def _validate_output_path(spark: SparkSession, paths: Paths, output: str) -> None:
    validate_export_folder(spark, output)
    output_prefix = filesystem.qualify_path(spark, output) + "/"
    for path in [paths] if isinstance(paths, str) else paths:
        if (filesystem.qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ValueError(f"writing {output} would replace the input {path}")
