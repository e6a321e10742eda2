"""Pushdown filters that let a scan skip data that cannot match a batch of rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, call_function, col, lit, struct, when

# Non-negative integers below this limit, such as hours and partition numbers, use an IN list.
_BITMASK_SIZE = 63


def build_pushdown_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a filter on ``columns`` that matches all of ``df`` and supports Parquet data skipping.

    Each column gets a min/max range predicate. Small integers are instead aggregated into a bitmask
    and emitted as an IN list, so a late-arriving row adds only its own hour rather than every hour
    since. Collects one row of aggregates to the driver.
    """
    dtypes = dict(df.dtypes)
    stats = df.agg(
        *(_column_stats(col(name), dtypes[name]).alias(name) for name in columns)
    ).first()
    return reduce(
        operator.and_,
        (
            _build_column_predicate(col(name), dtypes[name], *stats[name])
            for name in columns
        ),
    )


def _column_stats(column: Column, dtype: str) -> Column:
    """Return a struct of min and max as strings, the bitmask (-1 if unusable) and a has-nulls flag."""
    mask = lit(-1)
    if dtype == "int":
        bit = call_function("shiftleft", lit(1).cast("long"), column)
        mask = bit_or(
            when(column.between(0, _BITMASK_SIZE - 1), bit).when(column.isNotNull(), -1)
        )
    bounds = [agg_func(column).cast("string") for agg_func in (F.min, F.max)]
    return struct(*bounds, mask, bool_or(column.isNull()))


def _build_column_predicate(
    column: Column, dtype: str, low: str | None, high: str, mask: int, has_nulls: bool
) -> Column:
    if low is None:
        predicate = lit(False)
    elif mask >= 0:
        predicate = column.isin(
            [value for value in range(_BITMASK_SIZE) if mask >> value & 1]
        )
    else:
        predicate = column.between(lit(low).cast(dtype), lit(high).cast(dtype))
    return predicate | column.isNull() if has_nulls else predicate
