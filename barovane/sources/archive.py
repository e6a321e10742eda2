"""Read archive text files as numbered lines.

Files of any size are read in byte ranges. Each line is tagged with its range and its position in
that range. Line numbers are then derived from a table with one row per range, so a large file never
has to go through a single task. A small file is a single range.

When files contain conflicting records, the higher ``file_id`` takes precedence. A file named
``file-<id>.csv`` has that id, and ``file-<id>.line-<n>.csv`` is the part of it that starts at
line n. All other files are assigned higher ids, in natural sort order of their paths (``chunk_2``
before ``chunk_10``). The same applies to files that have the same id and overlapping line numbers,
so ``(file_id, line_no)`` is always unique.
"""

import codecs
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    decode,
    encode,
    endswith,
    explode,
    greatest,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    startswith,
    substring,
    substring_index,
    try_add,
    try_url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from barovane import filesystem, scratch
from barovane.functions.text import strip_line_ending
from barovane.operators.ordering import scaled_shuffle_partitions, with_start_offsets
from barovane.session import session_setting

Paths = str | Sequence[str]

# Setting up a line reader costs more than reading a small file, so small files are read whole.
WHOLE_FILE_BYTES = 2**20
# Up to this many remaining files are read by explicit path, to avoid listing the small ones again.
NAMED_FILES = 1_000
# Each range row has five numeric columns, so this many fit within ``scratch.BROADCAST_BYTES``.
BROADCAST_RANGES = 750_000

# Treat a lone carriage return as data, not as a line separator.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_NUMBERED_NAME = (
    r"(?:/|/name=)file-(-?[0-9]+)(?:\.line-([0-9]+))?\.[^/]*(?:/part-[^/]*)?\z"
)


def read_lines(
    spark: SparkSession, paths: Paths, wanted: Column | None = None
) -> DataFrame:
    """Read files, glob patterns or directories as ``(file, file_id, line_no, line)`` rows.

    If ``wanted`` is given as a predicate on ``line``, only matching lines are returned, with their
    original line numbers. The other lines are aggregated to one count per range during the scan,
    so they are never written or shuffled.
    """
    tagged_df = scan_lines(spark, paths)
    if wanted is None:
        return assign_line_numbers(tagged_df)
    matched_line = when(wanted, col("line")).alias("line")
    matched_line_key = when(wanted, col("read_order")).alias("alone")
    grouped_df = tagged_df.groupBy(
        "file", "range_start", "range_hash", matched_line_key, matched_line
    ).agg(F.min("read_order").alias("read_order"), count("*").alias("line_count"))
    return assign_line_numbers(grouped_df.drop("alone")).filter(col("line").isNotNull())


def parse_file_id() -> Column:
    """Parse the ``file_id`` from the ``file`` path, or return null if its name has none."""
    return _extract_file_name_number(1)


def decode_file_name() -> Column:
    """Return the URL-decoded base name of the ``file`` path."""
    base_name = substring_index("file", "/", -1)
    return try_url_decode(replace(base_name, lit("+"), lit("%2B")))


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Scan lines and tag them for :func:`assign_line_numbers`. Raises if a path is missing."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no input files were given")
    is_plain_csv = col("_metadata.file_name").endswith(".csv")
    is_small_csv = is_plain_csv & (
        col("_metadata.file_size") <= _get_whole_file_max_bytes(spark)
    )
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    lines_df = _split_file_lines(files_df.filter(is_small_csv))
    if (
        remaining_files := files_df.filter(~is_small_csv)
        .select("path")
        .take(NAMED_FILES + 1)
    ):
        if len(remaining_files) <= NAMED_FILES:
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
                for file in remaining_files
            ]
        text_df = spark.read.options(**_TEXT_OPTIONS).text(paths)
        lines_df = _add_range_metadata(text_df.filter(~is_small_csv)).unionByName(
            lines_df
        )
    return tag_lines(lines_df)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the files in ``folder``. Pass each micro-batch to :func:`tag_lines`."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, **filesystem.NO_MAX_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _add_range_metadata(reader.text(folder))


def small_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Pack thousands of small files into each task for scans and streams started in this block.

    Spark's default file open cost is 4 MB, which results in a task for every few files.
    """
    return session_setting(spark, "spark.sql.files.openCostInBytes", "32k")


def tag_lines(lines: DataFrame) -> DataFrame:
    """Tag each line with its read order, a hash key for its byte range, and a line count of 1."""
    return lines.withColumns(
        {
            "read_order": monotonically_increasing_id(),
            "range_hash": xxhash64("file", "range_start"),
            "line_count": lit(1),
        }
    )


def assign_line_numbers(tagged_df: DataFrame, first_file_id: int = 1) -> DataFrame:
    """Derive ``file_id`` and a 1-based ``line_no`` from the tags of scanned lines.

    Columns may have been added or dropped since the scan, but rows must not have been. The lines
    are materialized because a second scan could split the files differently if executors are added
    or lost. The result is therefore cheap to reread, so add expensive columns before this step.
    """
    with small_file_packing(tagged_df.sparkSession):
        lines_df = scratch.materialize(tagged_df)
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = zeroifnull(F.sum("size").over(preceding_window))
    first_line = coalesce(_extract_file_name_number(2), lit(1)) + line_offset
    raw_ranges_df = (
        lines_df.groupBy("file", "range_start", "range_hash")
        .agg(F.sum("line_count").alias("size"), F.min("read_order").alias("first_read"))
        .withColumns({"file_id": parse_file_id(), "first_line": first_line})
    )
    ranges_df, metrics = scratch.materialize_measured(
        _clear_conflicting_file_ids(raw_ranges_df),
        ranges=count("*"),
        lines=F.sum("size"),
        numbered=count("file_id"),
        next_id=greatest(try_add(F.max(parse_file_id()), lit(1)), lit(first_file_id)),
    )
    if metrics["numbered"] < metrics["ranges"]:
        ranges_with_ids_df = _assign_missing_file_ids(
            ranges_df, metrics["ranges"], metrics["next_id"]
        )
        ranges_df = scratch.materialize(ranges_with_ids_df)
    ranges_df = ranges_df.drop("file", "range_start")
    if metrics["ranges"] <= BROADCAST_RANGES:
        return _join_line_numbers(lines_df, broadcast(ranges_df))
    # Materialize the join so that later passes over the lines do not repeat the shuffle.
    with scaled_shuffle_partitions(tagged_df.sparkSession, metrics["lines"]):
        return scratch.materialize(_join_line_numbers(lines_df, ranges_df))


def _join_line_numbers(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    # Join on the hash so later passes need not read the paths. The filter resolves hash collisions.
    offset_in_range = col("read_order") - col("first_read")
    return (
        lines.drop("range_start", "line_count")
        .join(ranges, "range_hash")
        .filter(offset_in_range.between(0, col("size") - 1))
        .withColumn("line_no", col("first_line") + offset_in_range)
        .drop("range_hash", "read_order", "size", "first_read", "first_line")
    )


def _add_range_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("range_start"),
        strip_line_ending(col("value")).alias("line"),
    )


def _get_whole_file_max_bytes(spark: SparkSession) -> int:
    """Return the size limit for reading a file whole, capped at ``maxPartitionBytes``."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.match("([0-9]+)(.?)", setting).groups()
    return min(WHOLE_FILE_BYTES, int(number) * 1024 ** "bkmgtp".index(unit or "b"))


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into lines as the text reader would, skipping any UTF-8 BOM."""
    content = col("content")
    size = length("content")
    bom_length = startswith(content, lit(codecs.BOM_UTF8)).cast("int") * len(
        codecs.BOM_UTF8
    )
    newline_length = endswith(content, lit(b"\n")).cast("int")
    # Latin-1 maps every byte to a character, so invalid UTF-8 bytes are preserved by the split.
    text = decode(
        substring(content, bom_length + 1, size - bom_length - newline_length),
        "ISO-8859-1",
    )
    lines_df = files.filter(size > bom_length).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("range_start"),
        explode(split(text, "\n")).alias("line"),
    )
    line_bytes = encode(strip_line_ending(col("line")), "ISO-8859-1")
    return lines_df.withColumn("line", line_bytes.cast("string"))


def _extract_file_name_number(group: int) -> Column:
    return nullif(regexp_extract("file", _NUMBERED_NAME, group), lit("")).try_cast(
        "bigint"
    )


def _clear_conflicting_file_ids(ranges: DataFrame) -> DataFrame:
    """Set ``file_id`` to null on all ranges that share it if any of their line numbers overlap."""
    file_id_window = Window.partitionBy(coalesce(col("file_id").cast("string"), "file"))
    previous_end = lag(col("first_line") + col("size")).over(
        file_id_window.orderBy("first_line")
    )
    flagged_df = ranges.withColumn("overlaps", col("first_line") < previous_end)
    has_no_overlap = count_if("overlaps").over(file_id_window) == 0
    return flagged_df.withColumn("file_id", when(has_no_overlap, col("file_id"))).drop(
        "overlaps"
    )


def _assign_missing_file_ids(
    ranges: DataFrame, range_count: int, first_id: int
) -> DataFrame:
    zero_padded_path = regexp_replace("file", "[0-9]+", "0" * 20 + "$0")
    natural_sort_key = regexp_replace(zero_padded_path, "0*([0-9]{20,})", "$1")
    files_without_id_df = (
        ranges.filter(col("file_id").isNull()).select("file").distinct()
    )
    ranked_df = with_start_offsets(
        files_without_id_df.withColumns(
            {"size": lit(1), "natural_order": natural_sort_key}
        ),
        ["natural_order", "file"],
        range_count,
    )
    new_ids_df = ranked_df.select("file", (col("start") + first_id).alias("file_id"))
    return ranges.dropna(subset="file_id").unionByName(
        ranges.drop("file_id").join(new_ids_df, "file")
    )
