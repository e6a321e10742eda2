"""Write lines to text files, preserving their exact bytes."""

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, concat_ws, lit, row_number, when

from barovane import filesystem
from barovane.operators.ordering import get_sort_partition_count
from barovane.schemas import CSV_HEADER, LINE_POSITION

RESTORED_PART_LINES = 200_000

_EXPORT_ENTRY = re.compile(
    r"_SUCCESS|\._SUCCESS\.crc|_temporary|(day|chunk_id|part)=[-0-9]+|export=[-\w]+\.csv"
)


def validate_export_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than a previous export."""
    names = filesystem.list_names(spark, folder)
    unexpected = [name for name in names if not _EXPORT_ENTRY.fullmatch(name)]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is not part of an export"
        )


def write_with_header(
    lines: DataFrame,
    folder: str,
    *partition_cols: str,
    total: int,
    order: Sequence[str] = LINE_POSITION,
) -> None:
    """Write lines sorted by ``order`` with the standard header, overwriting any previous export.

    The output is partitioned by ``partition_cols`` and ``part``, with one file per partition. The
    text writer is used because the CSV writer quotes some lines regardless of its options.
    ``total`` is the line count, which determines the number of tasks and may be an estimate.
    """
    validate_export_folder(lines.sparkSession, folder)
    file_key = [*partition_cols, "part"]
    is_first = row_number().over(Window.partitionBy(file_key).orderBy(*order)) == 1
    header = when(is_first, CSV_HEADER + "\n")
    # Readers treat one trailing carriage return as part of the line ending, so add a second one.
    extra_cr = when(col("line").endswith("\r"), "\r")
    # Files are hash-partitioned across tasks, so some tasks get twice the average load.
    num_tasks = get_sort_partition_count(lines.sparkSession, 2 * total)
    (
        lines.repartition(num_tasks, *file_key)
        .withColumn("text", concat_ws("", header, "line", extra_cr))
        .sortWithinPartitions(*file_key, *order)
        .select(*file_key, "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(file_key)
        .text(folder)
    )


def restore_files(
    lines: DataFrame, folder: str, part_lines: int = RESTORED_PART_LINES
) -> None:
    """Rebuild text files from ``(file_id, line_no, line)`` rows. ``folder`` must be empty.

    Files longer than ``part_lines`` are split into parts, written in parallel and named so that the
    archive reader can reassemble them. Spark's writer cannot set file names, so it needs one
    directory per file, which costs far more than writing a small file. It is used only when the
    file system is not locally mounted; otherwise tasks write plain files with the same names.
    """
    spark = lines.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    part_start = col("line_no") - (col("line_no") - 1) % part_lines
    part_suffix = when(part_start > 1, concat(lit(".line-"), part_start))
    # Readers strip a file's leading byte order mark (BOM). Prepend one to every part after the
    # first, so that a line starting with U+FEFF keeps that character.
    bom = when((part_start > 1) & (col("line_no") == part_start), "\ufeff")
    # The cost of small files depends on their count, so AQE must not coalesce partitions by size.
    named_lines = (
        lines.repartition(
            get_sort_partition_count(spark, lines.count()), "file_id", part_suffix
        )
        .withColumn(
            "name", concat_ws("", lit("file-"), "file_id", part_suffix, lit(".csv"))
        )
        .withColumn("line", concat_ws("", bom, "line"))
    )
    if local_path := filesystem.to_local_path(spark, folder):
        _write_plain_files(named_lines.sortWithinPartitions(*LINE_POSITION), local_path)
    else:
        sorted_lines = named_lines.sortWithinPartitions("name", "line_no").select(
            "name", "line"
        )
        sorted_lines.write.mode("append").partitionBy("name").text(folder)


def _write_plain_files(named: DataFrame, folder: str) -> None:
    """Stream consecutive lines with the same ``name`` into one file each.

    ``folder`` must be mounted on all executors. Each file is written under a hidden temporary name
    and renamed when complete, so task failures and duplicate attempts are safe.
    """

    def concat_lines_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        names = pc.run_end_encode(batch["name"])
        contents = batch["content"]
        lines_by_file = pa.ListArray.from_arrays(
            [0, *names.run_ends.to_pylist()], contents
        )
        chunks = pc.binary_join(lines_by_file, pa.scalar(b"", contents.type))
        return zip(names.values.to_pylist(), chunks.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = Path(folder, f".{uuid.uuid4().hex}")
        for name, chunks in groupby(
            chain.from_iterable(map(concat_lines_by_file, batches)), key=itemgetter(0)
        ):
            with temp_path.open("xb") as file:
                file.writelines(map(itemgetter(1), chunks))
            temp_path.replace(Path(folder, f"name={name}"))
        yield from ()

    content = concat("line", lit("\n")).cast("binary").alias("content")
    result_df = named.select("name", content).mapInArrow(write_partition, "name string")
    result_df.write.format("noop").mode("append").save()
