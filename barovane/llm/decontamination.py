"""Benchmark decontamination using SimHash over sliding windows, with DataFrame functions only.

1. Windows sized to the benchmark items slide over each document with a stride of a few words. A
   window's SimHash is the bitwise majority of its word bigram hashes. Items are fingerprinted at
   every phase of the stride, so an exact copy always yields a window with an identical fingerprint.
   Item halves, quarters and all two-stride windows are also indexed, so an edited copy still
   matches if it preserves three consecutive strides of words, regardless of item length.
2. Fingerprints are split into ``radius + 1`` blocks. Two fingerprints within that Hamming radius
   share at least one block, so an equi-join on blocks finds every such pair (Norouzi, Punjani and
   Fleet, CVPR 2012).
3. Each candidate passage is verified exactly. Its similarity is the weighted fraction of the item's
   shingles that it contains. Weights are inverse item frequencies, so template text shared by many
   items contributes little.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout.
Texts are shuffled once. Windows are never shuffled: they are joined to an index that is broadcast
in size-limited slices.
"""

import math
import operator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    bit_count,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barovane import scratch
from barovane.llm.tables import (
    row_key,
    salted_join,
    sanitize_text,
    written,
    materialize_with_metrics,
)
from barovane.session import session_setting

# Supported window sizes, in strides. Items longer than the largest size are tiled with windows.
WINDOW_STRIDES = (1, 2, 3, 4, 6, 8, 12, 16, 24)
MAX_STRIDE = 4

# Lane j packs eight one-byte counters, for bits j, j + 8, j + 16, ... of the summed hashes.
_LANE_COLUMNS = [f"lane_{lane_idx}" for lane_idx in range(8)]
_BYTE_LSB_MASK = 0x0101010101010101
_INDEX_ROW_BYTES = 100
_DOC_KEY_COLUMNS = ["id", "has_id", "text_hash"]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the maximum size in bytes of each broadcast index slice."""

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 3
    index_bytes: int = 256 * 2**20

    def __post_init__(self):
        if self.shingle_words < 2 or not 1 <= self.radius < 64:
            raise ValueError(
                "shingles need two words, and the radius must be from 1 to 63"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``similarity`` for each matching document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts and items shorter than one
    shingle never match. Items with identical words are deduplicated to the smallest id. Duplicate
    document rows are reported once, and null ids are preserved.
    """
    return _find_matches(docs, benchmark, config).select(
        "key.doc_id", "item_id", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated_keys = written(
        _find_matches(docs, benchmark, config).select("key").distinct()
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def compute_window_fingerprints(
    texts: DataFrame, keys: list[str], stride: int, sizes: list[int]
) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each sliding window over the ``words`` column.

    A window spans ``size`` strides from word offset ``start``. Bits are counted once per stride,
    and a window's counts are the difference of two cumulative sums. The sums may overflow, but
    their difference is exact because every count within a window fits in one byte.
    """
    with _wrapping_arithmetic(texts):
        window_spec = Window.partitionBy(*keys).orderBy("start")
        cumulative_sums = {
            f"{lane}_{size}": F.sum(lane).over(
                window_spec.rowsBetween(Window.unboundedPreceding, size - 1)
            )
            for size in [0, *sizes]
            for lane in _LANE_COLUMNS
        }
        stack_args = [
            arg
            for size in sizes
            for arg in [lit(size), *(f"{lane}_{size}" for lane in _LANE_COLUMNS)]
        ]
        windows = (
            _count_stride_bits(texts, keys, stride)
            .withColumns(cumulative_sums)
            .select(
                *keys,
                "start",
                "room",
                *(f"{lane}_0" for lane in _LANE_COLUMNS),
                stack(lit(len(sizes)), *stack_args).alias("size", *_LANE_COLUMNS),
            )
        )
        # Adding this bias sets bit 6 of a byte exactly when its count is a strict majority.
        bias = (63 - shiftright(col("size") * stride, 1)) * lit(_BYTE_LSB_MASK)
        counts = (col(lane) - zeroifnull(f"{lane}_0") + bias for lane in _LANE_COLUMNS)
        bits = (
            shiftleft(_mask_low_bits(shiftright(count, 6)), n)
            for n, count in enumerate(counts)
        )
        fingerprint = reduce(lambda left, right: left.bitwiseOR(right), bits).alias(
            "fingerprint"
        )
        full_windows = windows.filter(col("room") >= col("size") * stride)
        return full_windows.select(*keys, "start", "size", fingerprint)


def explode_lsh_blocks(windows: DataFrame, radius: int) -> DataFrame:
    """Explode each window into ``radius + 1`` rows, one per LSH block.

    The ``block`` join key packs the window size, the block number and the block's bits.
    """
    block_width = 64 // (radius + 1)
    exploded = windows.withColumn("number", explode(lit(list(range(radius + 1)))))
    bits = expr(
        f"shiftright(fingerprint, number * {block_width}) & {2**block_width - 1}"
    )
    prefix = (col("size") * (radius + 1) + col("number")).cast("long")
    with _wrapping_arithmetic(windows):
        blocks = exploded.withColumn(
            "block", shiftleft(prefix, block_width).bitwiseOR(bits)
        )
    return blocks.drop("number", "size")


def join_within_radius(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join windows to all index entries within Hamming distance ``radius``.

    ``index`` must be the output of :func:`explode_lsh_blocks`.
    """
    candidates = explode_lsh_blocks(windows, radius).join(
        index.withColumnRenamed("fingerprint", "indexed"), "block"
    )
    return candidates.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("indexed"))) <= radius
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items, metrics = materialize_with_metrics(
        _prepare_items(benchmark, config), shortest=F.min("length"), count=F.count("*")
    )
    shingle_weights = _compute_shingle_weights(items, metrics["count"], config)
    stride = min(MAX_STRIDE, (metrics["shortest"] or 2 * MAX_STRIDE) // 2)
    item_windows, metrics = materialize_with_metrics(
        _build_item_windows(items, stride), rows=F.count("*"), sizes=collect_set("size")
    )
    index = explode_lsh_blocks(item_windows, config.radius)
    index_bytes = metrics["rows"] * (config.radius + 1) * _INDEX_ROW_BYTES
    slice_count = max(math.ceil(index_bytes / config.index_bytes), 1)

    # Non-null keys let the deduplication, window functions and join back share a single shuffle.
    keys = dict(
        zip(
            _DOC_KEY_COLUMNS,
            [zeroifnull("doc_id"), isnotnull("doc_id"), xxhash64("text")],
        )
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumns(keys)
    texts = texts.drop("doc_id").dropDuplicates(_DOC_KEY_COLUMNS)
    windows = compute_window_fingerprints(
        texts.select(*_DOC_KEY_COLUMNS, _words().alias("words")),
        _DOC_KEY_COLUMNS,
        stride,
        sorted(metrics["sizes"]) or [1],
    )
    passages = []
    for slice_idx in range(slice_count):
        index_slice = index.filter(
            pmod(xxhash64("item", "fingerprint"), slice_count) == slice_idx
        )
        hits = join_within_radius(
            windows,
            scratch.materialize_lookup(index_slice, config.index_bytes),
            config.radius,
        )
        passages.append(written(_passages(texts, hits, config)))
    return _verify_candidates(
        reduce(DataFrame.union, passages), shingle_weights, config
    )


def _wrapping_arithmetic(df: DataFrame) -> AbstractContextManager:
    """Disable ANSI mode so expressions built in this context wrap and skip overflow checks."""
    return session_setting(df.sparkSession, "spark.sql.ansi.enabled", "false")


def _count_stride_bits(texts: DataFrame, keys: list[str], stride: int) -> DataFrame:
    """Count the set bits of each stride's bigram hashes, packed into the lane columns.

    ``room`` is the number of bigrams from ``start`` to the end of the text.
    """
    last_start = F.size("words") - 1 - stride
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))
    strides = texts.select(*keys, "words", explode(starts).alias("start"))
    words = [get("words", col("start") + i) for i in range(stride + 1)]
    bigrams = {f"pair_{i}": xxhash64(*words[i : i + 2]) for i in range(stride)}
    hashed = strides.withColumns(
        {"room": F.size("words") - 1 - col("start"), **bigrams}
    )
    lanes = [
        reduce(
            operator.add,
            (_mask_low_bits(shiftright(bigram, shift)) for bigram in bigrams),
        ).alias(lane)
        for shift, lane in enumerate(_LANE_COLUMNS)
    ]
    return hashed.select(*keys, "start", "room", *lanes)


def _mask_low_bits(value: Column) -> Column:
    return value.bitwiseAND(_BYTE_LSB_MASK)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_hashes(words_col: str, shingle_size: int) -> Column:
    """Return the distinct shingle hashes of an array column of words."""
    count = F.size(words_col) - shingle_size + 1
    starts = when(count > 0, sequence(lit(1), count))
    return array_distinct(
        transform(
            starts, lambda start: xxhash64(F.slice(words_col, start, shingle_size))
        )
    )


def _prepare_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    tokenized = benchmark.select("item_id", sanitize_text().alias("text")).select(
        "item_id", _words().alias("words")
    )
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = deduplicated.withColumns(
        {"item": xxhash64("words"), "length": F.size("words")}
    )
    return items.filter(col("length") >= config.shingle_words)


def _build_item_windows(items: DataFrame, stride: int) -> DataFrame:
    """Fingerprint each item's full, half and quarter tiles and short windows at every phase."""

    def largest_window_size(word_count: Column) -> Column:
        return array_max(
            F.filter(
                lit(list(WINDOW_STRIDES)),
                lambda size: (size + 1) * stride <= word_count,
            )
        )

    phases = items.withColumn("phase", explode(lit(list(range(stride)))))
    shifted = phases.withColumn(
        "words", F.slice("words", col("phase") + 1, col("length"))
    )
    windows = compute_window_fingerprints(
        shifted, ["item", "length", "phase"], stride, list(WINDOW_STRIDES)
    )
    length = col("length")
    bigram_count = col("size") * stride
    # Use at least two strides: single-stride phrases are too common to identify part of an item.
    partial_sizes = [
        greatest(largest_window_size(floor(length / divisor)), lit(2))
        for divisor in (2, 4)
    ]
    offset = col("phase") + col("start")
    is_tile = (col("start") % bigram_count == 0) | (
        offset + bigram_count + stride >= length
    )
    # Scattered edits can alter every tile while leaving short runs of words intact.
    is_short = col("size") == when(length > 3 * stride, 2).otherwise(1)
    return windows.filter(
        (col("size").isin(largest_window_size(length), *partial_sizes) & is_tile)
        | is_short
    ).select("item", "length", offset.alias("offset"), "size", "fingerprint")


def _passages(texts: DataFrame, hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``shingles`` of the candidate passage at each item position implied by a hit.

    Passages are padded by the maximum number of inserted words that a match could contain. Each
    text is tokenized once, regardless of its number of hits.
    """
    position = struct("item", "length", (col("start") - col("offset")).alias("begin"))
    positions = hits.groupBy(_DOC_KEY_COLUMNS).agg(
        collect_set(position).alias("places")
    )
    key = struct(when(col("has_id"), col("id")).alias("doc_id"), "text_hash")
    matched_texts = texts.join(positions, _DOC_KEY_COLUMNS).withColumn("key", key)
    candidates = matched_texts.select("key", "places", _words().alias("words")).select(
        "key", "words", inline("places")
    )
    padding = ceil(col("length") * (1 - config.similarity)).cast("int")
    start = greatest(col("begin") - padding, lit(0))
    passages = candidates.withColumn(
        "passage", F.slice("words", start + 1, col("length") + 2 * padding)
    )
    return passages.select(
        "key",
        "item",
        _shingle_hashes("passage", config.shingle_words).alias("shingles"),
    )


def _verify_candidates(
    passages: DataFrame, shingle_weights: DataFrame, config: MatchConfig
) -> DataFrame:
    matched_shingles = F.filter(
        "shares", lambda entry: array_contains("shingles", entry["shingle"])
    )
    similarity = F.round(
        aggregate(
            matched_shingles["share"], lit(0.0), lambda acc, weight: acc + weight
        ),
        9,
    )
    scored = salted_join(passages, shingle_weights, ["item"], ["key"]).withColumn(
        "similarity", similarity
    )
    best_scores = scored.groupBy("key", "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    return best_scores.filter(col("similarity") >= config.similarity)


def _compute_shingle_weights(
    items: DataFrame, item_count: int, config: MatchConfig
) -> DataFrame:
    """Return each item's shingle weights in ``shares``, normalised to sum to 1."""
    shingle = explode(_shingle_hashes("words", config.shingle_words)).alias("shingle")
    shingles = items.select("item", "item_id", shingle)
    weight = log1p(item_count / col("count")).alias("weight")
    weighted_items = (
        shingles.join(shingles.groupBy("shingle").count(), "shingle")
        .groupBy("item", "item_id")
        .agg(
            collect_list(struct("shingle", weight)).alias("weights"),
            F.sum(weight).alias("total"),
        )
    )
    normalised_weights = transform(
        "weights",
        lambda entry: entry.withField("share", entry["weight"] / col("total")),
    )
    return weighted_items.select("item", "item_id", normalised_weights.alias("shares"))
