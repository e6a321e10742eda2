"""Read and reconcile the hot and cold storage tiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from barovane.schemas import DATASET_KEY, FLOAT_FIELDS, READING_COLUMNS, ROW_KEY

IN_TRANSIT = "in_transit"
COLD = "cold"
HOT = "hot"

_DATASET_COLUMNS = list(DATASET_KEY)


def get_dataset_states(tier_markers: DataFrame) -> DataFrame:
    """Return each dataset's ``state`` from its latest tier marker."""
    return tier_markers.groupBy(_DATASET_COLUMNS).agg(
        max_by("state", "mark_id").alias("state")
    )


def get_cold_datasets(tier_markers: DataFrame) -> DataFrame:
    """Return the datasets whose latest tier marker is cold."""
    is_cold = max_by(col("state") == COLD, "mark_id")
    return (
        tier_markers.groupBy(_DATASET_COLUMNS)
        .agg(is_cold.alias("is_cold"))
        .filter("is_cold")
        .drop("is_cold")
    )


def union_tiers(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Union the hot and cold stores, tagging each row with its ``tier``."""
    return hot.select(lit(HOT).alias("tier"), *READING_COLUMNS).union(
        cold.select(lit(COLD).alias("tier"), *READING_COLUMNS)
    )


def read_tiered(hot: DataFrame, cold: DataFrame, tier_markers: DataFrame) -> DataFrame:
    """Read both stores as one table, using the cold store only for datasets marked cold.

    A migration marks a dataset cold after its copy is complete and before its hot rows are deleted,
    so readers never see a partially migrated dataset.
    """
    cold_datasets = get_cold_datasets(tier_markers)
    return union_tiers(
        hot.join(cold_datasets, _DATASET_COLUMNS, "left_anti"),
        cold.join(cold_datasets, _DATASET_COLUMNS, "left_semi"),
    )


def compare_copies(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Count each non-empty dataset's rows per store, rows in only one store, and mismatched rows."""
    payload = struct("sensor_type", *FLOAT_FIELDS)
    joined = hot.select(*ROW_KEY, payload.alias("hot")).join(
        cold.select(*ROW_KEY, payload.alias("cold")), list(ROW_KEY), "full"
    )
    return joined.groupBy(_DATASET_COLUMNS).agg(
        count("hot").alias("hot_rows"),
        count("cold").alias("cold_rows"),
        count_if(col("cold").isNull()).alias("hot_only"),
        count_if(col("hot").isNull()).alias("cold_only"),
        count_if(col("hot") != col("cold")).alias("differing"),
    )


def audit_copies(hot: DataFrame, cold: DataFrame, tier_markers: DataFrame) -> DataFrame:
    """Reconcile the hot and cold copies of every dataset that has a tier marker.

    A cold copy is complete if it contains every hot row unchanged.
    """
    states = get_dataset_states(tier_markers)
    comparison = compare_copies(
        hot.join(states, _DATASET_COLUMNS, "left_semi"),
        cold.join(states, _DATASET_COLUMNS, "left_semi"),
    )
    is_complete = (col("hot_only") == 0) & (col("differing") == 0)
    return (
        states.join(comparison, _DATASET_COLUMNS, "left")
        .fillna(0)
        .withColumn("copy_complete", is_complete)
    )
