"""Header-driven parsing of archive files whose measure columns vary by sensor type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lower,
    posexplode,
    regexp_replace,
    size,
    when,
)

from barovane import scratch
from barovane.functions import text
from barovane.operators.parsing import (
    SHORT_LINE,
    clean_ids,
    clean_readings,
    data_lines,
    is_routed,
    route,
    split_lines,
)
from barovane.schemas import CSV_FIELDS, LINE_POSITION, ROW_KEY

# All layouts share the fields up to and including the timestamp. The remaining fields are measures.
COMMON_FIELDS = CSV_FIELDS[: CSV_FIELDS.index("timestamp") + 1]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``measure_names`` and whether its header is ``usable``."""
    header = regexp_replace("line", "\\A\N{BYTE ORDER MARK}", "")
    field_names = text.trimmed_fields(lower(header))
    header_prefix = array_join(F.slice(field_names, 1, len(COMMON_FIELDS)), ";")
    return lines.filter(col("line_no") == 1).select(
        "file",
        "file_id",
        (header_prefix == ";".join(COMMON_FIELDS)).alias("usable"),
        _slice_measure_fields(field_names, size(field_names)).alias("measure_names"),
    )


def classify_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Route the data lines of usable files, rejecting lines with fewer fields than the header."""
    usable_headers = scratch.materialize_lookup(
        headers.filter("usable").select("file_id", "measure_names")
    )
    measure_count = size("measure_names")
    is_short = col("field_count") < measure_count + len(COMMON_FIELDS)
    tokenized = split_lines(data_lines(lines).join(usable_headers, "file_id"))
    return route(clean_ids(tokenized), when(is_short, SHORT_LINE)).select(
        "file",
        *LINE_POSITION,
        *ROW_KEY,
        "field_count",
        "reject_reason",
        when(~is_routed(), col("line")).alias("line"),
        "measure_names",
        _slice_measure_fields(col("fields"), measure_count).alias("measure_texts"),
    )


def named_measures(routed: DataFrame) -> DataFrame:
    """Explode routed lines into one row per ``measure``, with its ``reading`` and ``position``."""
    measures = routed.select(
        *ROW_KEY,
        *LINE_POSITION,
        "measure_names",
        posexplode("measure_texts").alias("position", "reading"),
    ).withColumn("measure", get("measure_names", col("position")))
    return clean_readings(measures.drop("measure_names"), ["reading"])


def _slice_measure_fields(fields: Column, count: Column) -> Column:
    return F.slice(fields, len(COMMON_FIELDS) + 1, count)
