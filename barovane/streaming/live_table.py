"""Materialized tables that a stream updates incrementally, with no limit on late data.

A watermark would drop late rows, and without one the state store would grow with every reading.
Instead, the facts behind a live table are stored in a *ledger*: a deduplicated, append-only Parquet
table partitioned by day. After each batch, only the affected groups are recomputed, using a pruned
scan of the ledger. Both steps are idempotent, so replaying a batch has no effect.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barovane import scratch
from barovane.sources.table import PartitionSizes, Table
from barovane.streaming.runner import for_each_batch

BY_DAY = ("day",)
# Each batch adds files to the ledger, so compact the current day partitions every N batches.
COMPACT_EVERY = 1000


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def record_facts(
    batch: DataFrame, batch_id: int, ledger: Table
) -> tuple[DataFrame, PartitionSizes]:
    """Append a batch's new facts to the ledger. Return its distinct facts and their daily counts."""
    facts = scratch.materialize(batch.distinct())
    partition_sizes = ledger.sizes_of(facts)
    if partition_sizes:
        ledger.append_missing(facts, partition_sizes)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        ledger.compact(partition_sizes)
    return facts, partition_sizes


class GroupedView:
    """A ledger of ``facts`` under ``folder``, plus a summary table with at most one row per group.

    ``facts`` must have a ``day`` column, which must be part of ``group``. Facts with the same
    ``fact_key`` must be identical. ``summarize`` aggregates the facts of a set of groups into
    summary rows; adding facts must never remove a row from its output.
    """

    def __init__(
        self,
        folder: str,
        facts: DataFrame,
        fact_key: Sequence[str],
        group: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        summary_key: Sequence[str] | None = None,
    ):
        self.checkpoint = f"{folder}/checkpoint"
        self.ledger = Table.like(facts, f"{folder}/ledger", fact_key, BY_DAY)
        empty_summary = summarize(self.ledger.read([]))
        self.table = Table.like(
            empty_summary, f"{folder}/table", summary_key or group, BY_DAY
        )
        self._facts = facts
        self._group = list(group)
        self._summarize = summarize

    def update(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch of facts, then recompute, upsert and return the affected summary rows."""
        facts, partition_sizes = record_facts(batch, batch_id, self.ledger)
        affected_groups = scratch.materialize_lookup(
            facts.select(self._group).distinct()
        )
        candidate_facts = self.ledger.read_around(facts, partition_sizes, self._group)
        summary = scratch.materialize(
            self._summarize(
                candidate_facts.join(affected_groups, self._group, "left_semi")
            )
        )
        self.table.upsert(summary)
        return summary

    def start(self, every_s: int | None = None) -> LiveTable:
        """Start the streaming query that keeps the view up to date."""
        query = for_each_batch(self._facts, self.update, self.checkpoint, every_s)
        return LiveTable(query, self.table)
