"""Exact deduplication by distributed most-significant-digit radix partitioning.

Documents are first grouped by byte length. Each pass splits the groups by their next chunk of bytes
(the radix *digit*) until a group has one member or its texts are fully consumed. Texts in a fully
consumed group are byte-for-byte equal, so hash collisions cannot merge distinct texts.

The first chunk resolves nearly every unique text, so only the first pass shuffles the whole corpus.
The chunk size grows 16x per pass, so even a gigabyte text needs only seven passes. Groups are
counted with partial aggregation rather than collected, and large groups are salted across tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from barovane.llm.tables import salted_join, written, materialize_with_metrics

INITIAL_CHUNK_BYTES = 64
CHUNK_GROWTH_FACTOR = 16

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def group_exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` per row.

    Among identical texts, the row with the largest ``doc_id`` is kept, with null ids ranked lowest.
    Null and empty texts are treated as equal. Fully duplicated rows are all counted and returned,
    but only one is marked as kept.
    """
    passthrough_cols = [
        name for name in carry if name not in ("doc_id", *_RESULT_COLUMNS)
    ]
    original_cols = [
        col("carried")[name].alias(name) for name in ["doc_id", *passthrough_cols]
    ]
    return _partition(docs, passthrough_cols).select(*original_cols, *_RESULT_COLUMNS)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`group_exact_duplicates`, with all columns unchanged."""
    resolved = _partition(docs, [name for name in docs.columns if name != "doc_id"])
    original_cols = [col("carried")[name].alias(name) for name in docs.columns]
    return resolved.filter("kept").select(original_cols)


def _partition(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Run radix partitioning passes until every row is resolved.

    Each row stores only one copy of its text, even if ``text`` is in ``carry``.
    """
    payload = struct([col(f"`{name}`") for name in ["doc_id", *carry]]).alias("carried")
    top_level_text = lit(None).cast("string") if "text" in carry else col("text")
    text = col("carried.text" if "text" in carry else "text")
    text_bytes = coalesce(text, lit("")).cast("binary")
    pending = docs.select(
        payload, top_level_text.alias("text"), lit(None).cast("long").alias("row")
    )
    pending = pending.withColumn("group", length(text_bytes).cast("long"))
    resolved_dfs = []
    offset = 0
    chunk_size = INITIAL_CHUNK_BYTES
    while True:
        chunks = pending.withColumn(
            "digit", substring(text_bytes, offset + 1, min(chunk_size, 2**31 - 1))
        )
        # Tie-breaking needs row ids, which are only assigned when the first pass is materialized.
        is_consumed = (length(text_bytes) <= offset + chunk_size) & col(
            "row"
        ).isNotNull()
        is_unique = col("child").isNull()
        is_pending = ~(is_unique | is_consumed)
        keep_id = when(is_unique, col("carried.doc_id")).otherwise(col("best.doc_id"))
        pass_df, metrics = materialize_with_metrics(
            _with_child_groups(chunks).select(
                "carried",
                when(is_pending, col("text")).alias("text"),
                coalesce("row", monotonically_increasing_id()).alias("row"),
                when(is_pending, col("child")).alias("group"),
                keep_id.alias("keep_id"),
                coalesce("size", lit(1)).alias("group_size"),
                (is_unique | (col("row") == col("best.row"))).alias("kept"),
            ),
            open=count("group"),
        )
        resolved_dfs.append(
            pass_df.filter("group IS NULL").select("carried", *_RESULT_COLUMNS)
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        pending = pass_df.filter("group IS NOT NULL").drop(*_RESULT_COLUMNS)
        offset = offset + chunk_size
        chunk_size = chunk_size * CHUNK_GROWTH_FACTOR


def _with_child_groups(chunks: DataFrame) -> DataFrame:
    """Add the ``child`` group id, its ``size`` and its ``best`` row; all null for unique rows."""
    child_groups = written(
        chunks.groupBy("group", "digit")
        .agg(
            count("*").alias("size"),
            F.max(struct("carried.doc_id", "row")).alias("best"),
        )
        .filter("size > 1")
        .withColumn("child", monotonically_increasing_id())
    )
    salt_cols = ["carried.doc_id", "row"]
    return salted_join(
        chunks,
        child_groups,
        ["group", "digit"],
        salt_cols,
        sizes=child_groups,
        how="left",
    )
