"""DataFrame utilities: materialized intermediate tables and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from barovane import scratch
from barovane.session import session_setting

# Cap the number of salted keys to bound the broadcast size. Any key beyond the cap has less than
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and release its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return scratch.materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` like :func:`written`, computing aggregate metrics in the same write."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return scratch.materialize_measured(df, **metrics)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    sizes: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` with one row per key, salting skewed keys.

    The rows of a hot key are distributed across tasks by a hash of ``salt_cols`` and their input
    partition id, and the key's lookup row is replicated for each salt. ``sizes`` holds the row
    count per key in a ``size`` column. If omitted, the counts are computed here, which scans ``df``
    twice.
    """
    keys = list(keys)
    if sizes is None:
        sizes = df.groupBy(keys).agg(count("*").alias("size"))
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(col("size") / ROWS_PER_SALT), lit(max_salts)).cast("int")
    # Keys may be long, so only their hashes are broadcast. A collision merely salts a rare key.
    hashed = sizes.select(xxhash64(*keys).alias("_key"), "size")
    frequent = (
        hashed.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = frequent.groupBy("_key").agg(F.max(num_salts).alias("_salts"))
    hot_keys = broadcast(written(hot_keys))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key", xxhash64(*keys)).join(
            hot_keys, "_key", "left"
        )
        return (
            joined.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    # The partition id spreads even identical rows and, unlike a row number, is stable on retry.
    salted_df = add_salt(df, pmod(F.hash(*salt_cols, spark_partition_id()), "_salts"))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping invalid and conflicting labels."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_bounds.filter("doc_id IS NOT NULL AND label = top").drop("top")


def row_key() -> Column:
    """Build a join key that distinguishes documents with a null or duplicate ``doc_id``."""
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def flatten_row_key(key: Column) -> dict[str, Column]:
    """Split a :func:`row_key` into non-null columns, so a window and a join can share a shuffle."""
    return {
        "id": zeroifnull(key["doc_id"]),
        "has_id": isnotnull(key["doc_id"]),
        "text_hash": key["text_hash"],
    }


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, random_col: Column, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` distinct rows, never more, by lowest uniform ``random_col``.

    Rows are filtered first, so the input to the global limit does not grow with the task count.
    """
    fraction = 1.25 * max_rows / max(df.count(), 1)
    return (
        df.filter(random_col < fraction).distinct().orderBy(random_col).limit(max_rows)
    )
