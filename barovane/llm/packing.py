"""Hierarchical multi-length packing of documents into training sequences.

Attention cost is quadratic in window length, so long windows are wasteful for short documents. Each
document is routed to the smallest context tier that fits it. Documents that exceed the largest tier
are first split into full windows, and only the remainder is routed. Tiers are packed longest first,
and a window's remaining capacity is filled from its own tier and shorter ones. A queued document is
split only when no whole document fits the remaining capacity.

Sequences are then grouped into steps with equal token counts, in which every data-parallel rank
gets the same number of tokens and nearly the same attention cost.

A single shuffle hash-partitions documents into shards of a few megabytes. This mixes sources,
bounds task size, and makes the output independent of file layout and task retries.
"""

import bisect
import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from barovane.llm.tables import sanitize_text
from barovane.llm.tokenizing import Encoder
from barovane.llm.workers import ship_library

SHARD_BYTES = 4 * 2**20

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context",
    "step_id",
    "rank",
)
_PIECE_SCHEMA = ", ".join(
    ["doc_id long", *(f"{name} long" for name in _NUMERIC_COLUMNS), "token_ids binary"]
)


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths and step size. Each step has ``ranks * rank_tokens`` tokens."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8
    rank_tokens: int = 8192

    def __post_init__(self):
        sizes = (*self.tiers, self.rank_tokens)
        if min(self.ranks, *sizes) < 1 or any(
            b % a for a, b in itertools.pairwise(sizes)
        ):
            raise ValueError(
                "each tier must divide the next, and the last must divide rank_tokens"
            )


class Piece(NamedTuple):
    """A contiguous span of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """One training sequence."""

    context: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost, assuming pieces do not attend to each other."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece.

    Every token belongs to exactly one piece. A piece covers ``length`` of its document's
    ``doc_tokens`` tokens, beginning at ``start``, stored as little-endian 32-bit ``token_ids``. It
    is placed at ``offset`` in ``sequence_id``, a window of ``context`` tokens assigned to ``rank``
    in ``step_id``. At most one window and one step per shard are partially filled.

    Null or empty text is encoded as just the end-of-document token. Duplicate rows and rows with a
    null ID are packed like any other row, regardless of how many there are.
    """
    ship_library(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))

    def pack_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), table, broadcast_encoder.value, config)

    return (
        _assign_shards(texts, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``token_ids`` and piece start ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id", "context", "step_id", "rank").agg(
        sorted_pieces
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    output_columns = {"offsets": col("pieces.offset"), "token_ids": token_ids}
    return sequences.withColumns(output_columns).drop("pieces")


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a hash-based ``shard`` column, salting duplicates if they would overflow a shard."""
    # Add a fixed per-row overhead so that empty texts still count towards shard size.
    row_bytes = octet_length("text").cast("long") + 64
    group_sizes = texts.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(row_bytes).alias("total"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("total"), zeroifnull(F.max("repeated"))
    ).first()
    if max_duplicate_bytes > shard_bytes:
        texts = _number_duplicates(texts)
    shard = pmod(xxhash64(*texts.columns), math.ceil((total_bytes or 1) / shard_bytes))
    return texts.select("doc_id", "text", shard.alias("shard"))


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index within each group of identical rows.

    Rows are counted and then exploded in two stages, so that no single task has to generate all
    duplicates of a row.
    """
    count = col("count")
    chunk_start = col("first")
    chunk_size = ceil(sqrt(count))
    row_counts = texts.groupBy("doc_id", "text").count()
    chunks = row_counts.withColumn(
        "first", explode(sequence(lit(0), count - 1, chunk_size))
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_index = explode(
        sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)
    ).alias("repeat")
    return chunks.repartition(num_partitions, "doc_id", "text", "first").select(
        "doc_id", "text", duplicate_index
    )


class _TieredPieceQueue:
    """Pending pieces, each queued in the smallest tier that fits it and sorted by length."""

    def __init__(self, context_lengths: tuple[int, ...]):
        self.contexts = context_lengths
        self.waiting: list[list[Piece]] = [[] for _ in context_lengths]

    def route(self, piece: Piece) -> None:
        bisect.insort(
            self.waiting[bisect.bisect_left(self.contexts, piece.length)], piece
        )

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits ``capacity``, or split the shortest piece if none fits."""
        for tier in reversed(self.waiting):
            if num_fitting := bisect.bisect_left(tier, (capacity + 1,)):
                return tier.pop(num_fitting - 1)
        for tier in self.waiting:
            if tier:
                length, doc_index, start = tier.pop(0)
                self.route(Piece(length - capacity, doc_index, start + capacity))
                return Piece(capacity, doc_index, start)
        return None


def fill_windows(lengths: list[int], context_lengths: tuple[int, ...]) -> list[Window]:
    """Pack documents of the given lengths into windows. Only the last may be partially filled."""
    max_context = context_lengths[-1]
    queue = _TieredPieceQueue(context_lengths)
    windows = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_context
        for start in range(0, length - remainder, max_context):
            windows.append(Window(max_context, [Piece(max_context, doc_index, start)]))
        if remainder:
            queue.route(Piece(remainder, doc_index, length - remainder))
    for context, pending in reversed(list(zip(context_lengths, queue.waiting))):
        while pending:
            pieces, capacity = [], context
            while capacity and (piece := queue.take(capacity)):
                pieces.append(piece)
                capacity -= piece.length
            windows.append(Window(context, pieces))
    return windows


def balance_steps(
    windows: list[Window], config: PackingConfig
) -> list[tuple[int, int, Window]]:
    """Assign each window to a step and a rank.

    Windows of similar size and cost share a step. Within a step, each window goes to the rank with
    the lowest accumulated cost that still has capacity. Window sizes are non-increasing and divide
    one another, so ranks fill exactly.
    """
    assignments, step, capacities, costs = [], -1, [], []
    for window in sorted(windows, key=lambda window: (-window.context, -window.cost)):
        if not any(capacities):
            step, capacities, costs = (
                step + 1,
                [config.rank_tokens] * config.ranks,
                [0] * config.ranks,
            )
        rank = min(
            (rank for rank, capacity in enumerate(capacities) if capacity),
            key=costs.__getitem__,
        )
        capacities[rank] -= window.context
        costs[rank] += window.cost
        assignments.append((step, rank, window))
    return assignments


def _pack_shard(
    shard_id: int, table: pa.Table, encoder: Encoder, config: PackingConfig
) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, offsets = encoder.encode(table["text"].combine_chunks())
    # Workers are reused across tasks, and Arrow's pool would retain the encoder's freed buffers.
    pa.default_memory_pool().release_unused()
    lengths = np.diff(offsets).tolist()
    doc_indices, records = [], []
    for sequence_index, (step, rank, window) in enumerate(
        balance_steps(fill_windows(lengths, config.tiers), config)
    ):
        sequence_id = shard_id << 32 | sequence_index
        step_id = shard_id << 32 | step
        offset = 0
        for length, doc_index, start in window.pieces:
            doc_indices.append(doc_index)
            records.append(
                (
                    start,
                    length,
                    lengths[doc_index],
                    sequence_id,
                    offset,
                    window.context,
                    step_id,
                    rank,
                )
            )
            offset += length
    columns = dict(zip(_NUMERIC_COLUMNS, np.array(records, np.int64).T))
    piece_starts = offsets[doc_indices] + columns["start"]
    token_bytes = [
        token_ids[piece_start : piece_start + length].tobytes()
        for piece_start, length in zip(piece_starts, columns["length"])
    ]
    return pa.table(
        {
            "doc_id": table["doc_id"].take(doc_indices),
            **columns,
            "token_ids": token_bytes,
        }
    )
