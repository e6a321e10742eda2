"""Build the hourly statistics table and refresh it after upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barovane import scratch
from barovane.operators.parsing import is_routed, route
from barovane.operators.statistics import summarize
from barovane.plans.loading import load_writes
from barovane.plans.reporting import IngestReport
from barovane.schemas import DATASET_HOUR_KEY
from barovane.sources.store import Store


def build_hourly_stats(store: Store) -> None:
    """Build the store's ``hourly_stats`` table from all its readings."""
    with scratch.cleanup(store.spark):
        _write(
            _compute_hourly_stats(store.read()).withColumn("refreshed", lit(False)),
            store,
        )


def upsert_and_refresh(writes: DataFrame, store: Store) -> IngestReport:
    """Upsert typed readings, then recompute the statistics of the affected datasets.

    A minimum cannot be updated from a delta, so the statistics are recomputed from the stored rows.
    ``refreshed`` flags the hours affected by the latest writes to their dataset.
    """
    report = load_writes(writes, store)
    with scratch.cleanup(store.spark):
        affected_hours = scratch.materialize_lookup(
            route(writes).filter(is_routed()).select(*DATASET_HOUR_KEY).distinct()
        )
        flags = affected_hours.withColumn("refreshed", lit(True))
        stats = _compute_hourly_stats(
            store.read(store.readings.sizes_of(affected_hours))
        )
        _write(
            stats.join(flags, list(DATASET_HOUR_KEY), "left").fillna(
                {"refreshed": False}
            ),
            store,
        )
    return report


def _compute_hourly_stats(readings: DataFrame) -> DataFrame:
    return summarize(readings, DATASET_HOUR_KEY, ["temperature"])


def _write(stats: DataFrame, store: Store) -> None:
    table = store.table("hourly_stats")
    materialized_stats = scratch.materialize(stats)
    table.replace(materialized_stats, table.sizes_of(materialized_stats))
