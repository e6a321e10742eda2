"""Attach group-level aggregates to each row, for use in iterative algorithms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count

from barovane import scratch

# Maximum number of rows from one group that a single task should hold.
MAX_GROUP_SIZE = 100_000


class SizeAwareGroups:
    """Group rows by non-null ``keys``, choosing an aggregation strategy from a one-off size check.

    If every group fits in a task, aggregates are computed over a window, and any number of passes
    share one shuffle. Otherwise they are computed with a ``groupBy``, which aggregates partially in
    each task, and joined back.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], group_limit: int = MAX_GROUP_SIZE
    ):
        self.keys = list(keys)
        sizes = rows.groupBy(self.keys).agg(count("*").alias("size"))
        self.fit_in_tasks = sizes.filter(col("size") > group_limit).isEmpty()

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-group ``aggregates`` to ``rows``, which must be the checked rows or a subset."""
        if self.fit_in_tasks:
            window = Window.partitionBy(self.keys)
            return rows.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
        rows = scratch.materialize(rows)
        agg_exprs = [value.alias(name) for name, value in aggregates.items()]
        return rows.join(
            scratch.materialize_lookup(rows.groupBy(self.keys).agg(*agg_exprs)),
            self.keys,
        )
