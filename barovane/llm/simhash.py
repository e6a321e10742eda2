"""Near-duplicate detection with SimHash fingerprints and exact, tiled pairwise comparison.

Distinct fingerprints are ordered by population count and split into tiles of bounded size. Each
task compares two tiles by Hamming distance (XOR and bit count). Fingerprints within the radius have
population counts within the radius, so tile pairs further apart than that are pruned.

Pruning by population count alone leaves a third of all pairs, which is still quadratic, so tiles
are built within shards. The bits are split into ``radius + 1`` bands, and each fingerprint is
assigned to one shard per band. Two matching fingerprints agree on at least one band, so no match is
lost and the work is linear. A skewed shard simply has more tiles. Each tile pair emits a spanning
forest of its matches rather than every edge.
"""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from barovane.llm.tables import (
    flatten_row_key,
    row_key,
    salted_join,
    sanitize_text,
    written,
    materialize_with_metrics,
)
from barovane.llm.workers import map_texts, ship_library
from barovane.operators.components import connected_components
from barovane.operators.ordering import first_per_key

HASH_SEED = 42
TILE_SIZE = 512
TILES_PER_SHARD = 8

_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash of UTF-8 text.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes. The text is split on
    ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. Text
    shorter than a shingle forms a single shingle, and text without words has the fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have the fingerprint 0 and match
    like any other. Duplicate rows are preserved. Rows with a null id are clustered too, but a null
    id is never chosen over a non-null one as ``component_id``.
    """
    members, leaders = _compute_components(docs, shingle_words, radius, tile_size)
    joined = salted_join(members, leaders, ["component"], ["key"], sizes=leaders)
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`simhash_components`."""
    _, leaders = _compute_components(docs, shingle_words, radius, TILE_SIZE)
    keys = flatten_row_key(row_key())
    key_cols = [column.alias(name) for name, column in keys.items()]
    keyed = docs.select(*key_cols, struct("*").alias("row"))
    deduped = first_per_key(keyed, list(keys), [lit(0)])
    # Leaders are unique, so an inner join is safe. A semi join would be pushed below the window
    # and add a shuffle.
    return deduped.join(
        leaders.withColumns(flatten_row_key(col("leader"))), list(keys)
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints within Hamming distance ``radius``.

    Edges may stand for a chain of matches. They yield the same connected components as the full
    set of matching pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    ship_library(fingerprints.sparkSession)
    shard_count = max(math.ceil(num_fingerprints / (tile_size * TILES_PER_SHARD)), 1)
    sharded = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("population"),
        explode(_shard_keys(radius, shard_count)).alias("shard"),
    )
    layout = written(_tile_layout(sharded, radius, tile_size))
    joined = salted_join(
        sharded, layout, ["shard", "population"], ["fingerprint"], sizes=layout
    )
    position = col("start") + pmod(xxhash64("fingerprint"), "size")
    tiled = joined.select(
        "shard",
        "fingerprint",
        floor(position / tile_size).alias("tile"),
        explode(sequence("first_partner", "last_partner")).alias("partner"),
    )
    pairs = tiled.select(
        "shard",
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
        sign(col("tile") - col("partner")).cast("byte").alias("side"),
        "fingerprint",
    )

    def compare(pair: pa.Table) -> pa.Table:
        return _compare_tiles(
            pair["fingerprint"].to_numpy(), pair["side"].to_numpy(), radius
        )

    return (
        pairs.groupBy("shard", "low", "high")
        .applyInArrow(compare, "a long, b long")
        .distinct()
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``component``, and each component's ``leader`` and ``size``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    fingerprint_col = map_texts(
        docs.sparkSession, compute_fingerprints, "long", sanitize_text()
    )
    hashed = written(
        docs.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    counts, metrics = materialize_with_metrics(
        hashed.groupBy("fingerprint").agg(count("*").alias("size")), count=count("*")
    )
    edges = written(
        build_fingerprint_edges(counts, metrics["count"], radius, tile_size)
    )
    labels = written(connected_components(edges).toDF("fingerprint", "component"))
    members = salted_join(
        hashed, labels, ["fingerprint"], ["key"], sizes=counts, how="left"
    )
    members = written(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    leader = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("leader")
    return members, written(
        members.groupBy("component").agg(leader, count("*").alias("size"))
    )


def _shard_keys(radius: int, shard_count: int) -> Column:
    """Return a shard id for each of the fingerprint's ``radius + 1`` interleaved bit bands."""
    shards = []
    for band in range(radius + 1):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, radius + 1))).view(
            np.int64
        )
        band_bits = col("fingerprint").bitwiseAND(int(mask))
        shards.append(pmod(xxhash64(band_bits), shard_count) + band * shard_count)
    return array(shards)


def _tile_layout(sharded: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Compute each population count's offset in its shard and the tiles to compare it with."""
    window = Window.partitionBy("shard").orderBy("population")

    def cumulative_size(distance: int) -> Column:
        return zeroifnull(
            F.sum("size").over(window.rangeBetween(Window.unboundedPreceding, distance))
        )

    sizes = sharded.groupBy("shard", "population").agg(count("*").alias("size"))
    return sizes.withColumns(
        {
            "start": cumulative_size(-1),
            "first_partner": floor(cumulative_size(-radius - 1) / tile_size),
            "last_partner": floor((cumulative_size(radius) - 1) / tile_size),
        }
    )


def _compare_tiles(values: np.ndarray, sides: np.ndarray, radius: int) -> pa.Table:
    """Union-find a tile pair's matches, linking each fingerprint to its component's minimum."""
    order = np.argsort(values)
    values, sides = values[order], sides[order]
    low = np.flatnonzero(sides <= 0)
    high = np.flatnonzero(sides >= 0)
    bits = values.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[low, None] ^ bits[high]) <= radius)
    left, right = low[left], high[right]
    roots = np.arange(len(values))
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    has_parent = roots != np.arange(len(values))
    return pa.table({"a": values[roots[has_parent]], "b": values[has_parent]})
