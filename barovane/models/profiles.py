"""Clustering of daily temperature profiles to distinguish shaded, sunlit and stuck sensors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from barovane import scratch
from barovane.operators.series import get_timestamped_temperatures
from barovane.schemas import SERIES_KEY

# The six-hour parts of a day, in chronological order.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean-centred day-part temperatures per series and day, dropping incomplete days."""
    part_means = [
        expr(f"avg(temperature) FILTER (WHERE hour DIV 6 = {index}) AS {part}")
        for index, part in enumerate(DAY_PARTS)
    ]
    complete_days = (
        get_timestamped_temperatures(readings)
        .groupBy(*SERIES_KEY, "day")
        .agg(*part_means)
        .dropna(subset=DAY_PARTS)
    )
    daily_mean = sum(map(col, DAY_PARTS)) / len(DAY_PARTS)
    return complete_days.withColumns(
        {part: col(part) - daily_mean for part in DAY_PARTS}
    )


def cluster_profiles(
    readings: DataFrame, centres_path: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each profile to its nearest k-means centre and add the ``distance`` to it.

    The centres and cluster sizes are written to ``centres_path``, which must not exist. Clusters
    are numbered by increasing temperature range, starting with the flattest profile.
    """
    profiles = scratch.materialize(build_daily_profiles(readings))
    centres = _fit_centres(profiles, clusters, seed)
    candidates = [
        struct(
            _distance_to(centre).alias("distance"), lit(cluster_no).alias("cluster_no")
        )
        for cluster_no, centre in enumerate(centres)
    ]
    nearest = array_min(array(*candidates))
    assignments = profiles.withColumns(
        {name: nearest[name] for name in ("cluster_no", "distance")}
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("size"))
    centres_df = scratch.create_literal_df(
        readings.sparkSession,
        [(cluster_no, *centre) for cluster_no, centre in enumerate(centres)],
        ", ".join(["cluster_no int", *[f"{part} double" for part in DAY_PARTS]]),
    )
    centres_df.join(cluster_sizes, "cluster_no").write.parquet(centres_path)
    return assignments


def _distance_to(centre: tuple[float, ...]) -> Column:
    return sqrt(sum((col(part) - value) ** 2 for part, value in zip(DAY_PARTS, centre)))


def _fit_centres(
    profiles: DataFrame, clusters: int, seed: int
) -> list[tuple[float, ...]]:
    min_values, max_values = profiles.agg(
        *[
            array(*[zeroifnull(agg_fn(part)) for part in DAY_PARTS])
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    if min_values == max_values:
        # There is nothing to cluster, and k-means fails on a single point.
        return [tuple(min_values)]
    points = profiles.select(array_to_vector(array(*DAY_PARTS)).alias("features"))
    # The tolerance matches the sensors' resolution of 0.01 degrees.
    model = KMeans(k=clusters, seed=seed, tol=0.01).fit(points)
    centres = [tuple(map(float, centre)) for centre in model.clusterCenters()]
    return sorted(centres, key=lambda centre: max(centre) - min(centre))
