"""Queries that read, filter and split the archive's CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barovane import scratch
from barovane.operators.parsing import data_lines
from barovane.plans import exports
from barovane.queries.sql_terms import DATA_LINES, is_date
from barovane.sources.archive import read_lines
from barovane.sources.snapshot import Snapshot

_LINE_DAY = "split_part(split_part(line, ';', 6), 'T', 1)"


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines of all archive files with their line numbers."""
    lines = read_lines(spark, Snapshot(spark, folder).restore_archive())
    return data_lines(lines).select("file_id", "line_no", "line")


CSV_SCAN_SQL = f"SELECT file_id, line_no, line FROM {DATA_LINES}"


def csv_extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive lines for 2025-06-01 and read them back."""
    output_path = f"{scratch.create_scratch_dir(spark, 'export')}/day"
    exports.extract_day(
        spark, Snapshot(spark, folder).restore_archive(), "2025-06-01", output_path
    )
    return exports.read_export(spark, output_path).select("row_no", "line")


CSV_EXTRACT_DAY_SQL = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_no, line
FROM {DATA_LINES} WHERE {_LINE_DAY} = '2025-06-01'
"""


def csv_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the archive into 12 contiguous chunks, one per producer, and read them back."""
    output_path = f"{scratch.create_scratch_dir(spark, 'export')}/chunks"
    chunks = exports.shard(
        spark, Snapshot(spark, folder).restore_archive(), 12, output_path
    )
    return (
        exports.read_export(spark, output_path)
        .withColumn("chunk_id", exports.extract_partition_value("chunk_id").cast("int"))
        .join(chunks, "chunk_id")
        .select(
            "chunk_id", (col("row_no") - col("first_row") + 1).alias("row_no"), "line"
        )
    )


CSV_SHARD_SQL = f"""
SELECT (position // size)::INTEGER AS chunk_id, position % size + 1 AS row_no, line
FROM (
    SELECT line, row_number() OVER (ORDER BY file_id, line_no) - 1 AS position,
        (count(*) OVER () + 11) // 12 AS size
    FROM {DATA_LINES})
"""


def csv_split_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive partitioned by day and read it back."""
    output_path = f"{scratch.create_scratch_dir(spark, 'export')}/days"
    exports.split_by_day(spark, Snapshot(spark, folder).restore_archive(), output_path)
    lines = data_lines(read_lines(spark, output_path))
    return lines.select(exports.extract_partition_value("day").alias("day"), "line")


CSV_SPLIT_BY_DAY_SQL = (
    f"SELECT {_LINE_DAY} AS day, line FROM {DATA_LINES} WHERE {is_date('day')}"
)
