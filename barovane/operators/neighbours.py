"""Sensor positions and k-nearest-neighbour search."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from barovane import scratch
from barovane.functions import geo
from barovane.operators.ordering import first_per_key, top_n_per_key
from barovane.operators.series import with_event_time
from barovane.schemas import SERIES_KEY

POINT_COLUMNS = list(geo.AXES)

_GRID_CELL_COLUMNS = ["side", *[f"cube_{axis}" for axis in geo.AXES]]
# A sensor this much farther away can still round to the same distance and win the tie on its id.
_TIE_MARGIN_M = 1.001
_MICROCELL_COLUMNS = [f"huddle_{axis}" for axis in geo.AXES]
# A microcell's diagonal is under 0.5 m, and a 0.5 m radius extends two microcells in each direction.
_MICROCELL_SIDE_M = 0.25


def get_latest_sensor_positions(readings: DataFrame) -> DataFrame:
    """Return the latest reported position ``(x, y, z)`` for each sensor id."""
    series = (
        with_event_time(readings.filter(geo.has_valid_coordinates()))
        .groupBy(*SERIES_KEY)
        .agg(*[max_by(name, "tick").alias(name) for name in ("tick", "lat", "lon")])
    )
    latest = first_per_key(series, ["sensor_id"], [desc("tick"), "type_key"])
    return latest.withColumns(geo.to_cartesian(col("lat"), col("lon"))).select(
        "sensor_id", *POINT_COLUMNS
    )


def bounding_box_aggregates() -> list[Column]:
    """Return the bounding box aggregates ``low_x`` to ``high_z`` for a group of points."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in POINT_COLUMNS]
    return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in POINT_COLUMNS]


def nearest_sensors(
    positions: DataFrame, count: int = 3, within_m: int = 25_000
) -> DataFrame:
    """Find each sensor's exact ``count`` nearest neighbours within ``within_m``; lower ids win ties.

    The cost stays near linear regardless of sensor density. Sensors at the same point form a site,
    and only its lowest ids are neighbour candidates. Each site searches only the radius it needs,
    in a grid with cubes of about that size, so few sites probe any one cube. Sites in a dense
    *microcell*, a cube in which all distances round to 0, search only for ids low enough to
    displace the microcell's own.
    """
    positions = scratch.materialize(positions)
    # Fetch one extra neighbour per site, because a sensor also matches itself.
    k = count + 1
    candidates = top_n_per_key(positions, POINT_COLUMNS, ["sensor_id"], k, "site_rank")
    sides = [2**power for power in range(1, math.ceil(math.log2(within_m + 2)) + 1)]
    gridded = scratch.materialize(
        candidates.withColumn("side", explode(lit(sides))).selectExpr(
            "*", *[f"floor({axis} / side) AS cube_{axis}" for axis in POINT_COLUMNS]
        )
    )
    probes = _compute_search_ranges(
        gridded, k, sides[-1], geo.max_chord_length(within_m)
    )
    dense_sites, dense_candidates = _find_dense_microcells(
        gridded.filter(col("side") == sides[0]), k
    )
    probes = probes.join(dense_sites, POINT_COLUMNS, "left_anti")
    for axis in POINT_COLUMNS:
        cube_range_sql = f"sequence(floor(({axis} - radius) / side), floor(({axis} + radius) / side))"
        probes = probes.withColumn(f"cube_{axis}", explode(expr(cube_range_sql)))
    others = gridded.select(
        *_GRID_CELL_COLUMNS, struct("sensor_id", *POINT_COLUMNS).alias("other")
    )
    distance = geo.chord_to_metres(geo.length("{0} - other.{0}"))
    matches = (
        probes.join(others, _GRID_CELL_COLUMNS)
        .unionByName(
            dense_sites.join(dense_candidates, _MICROCELL_COLUMNS),
            allowMissingColumns=True,
        )
        .select(
            *POINT_COLUMNS,
            expr("other.sensor_id AS neighbour_id"),
            distance.alias("distance_m"),
        )
        .filter(col("distance_m") <= within_m)
    )
    by_distance = ["distance_m", "neighbour_id"]
    nearest = top_n_per_key(matches, POINT_COLUMNS, by_distance, k, "site_place")
    pairs = positions.join(nearest, POINT_COLUMNS).filter("sensor_id != neighbour_id")
    return top_n_per_key(pairs, ["sensor_id"], by_distance, count, "place").select(
        "sensor_id", "place", "neighbour_id", "distance_m"
    )


def _find_dense_microcells(
    candidates: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sites in microcells with over ``k`` sites, and those microcells' candidates.

    A microcell's own lowest ids are at distance 0, so only a lower id within 0.5 m can displace them.
    """
    cell_exprs = {
        name: floor(col(axis) / _MICROCELL_SIDE_M)
        for name, axis in zip(_MICROCELL_COLUMNS, POINT_COLUMNS)
    }
    indexed = candidates.withColumns(cell_exprs)
    sites = indexed.filter(col("site_rank") == 1)
    lowest_ids = top_n_per_key(sites, _MICROCELL_COLUMNS, ["sensor_id"], k + 1, "place")
    id_bounds = scratch.materialize(
        lowest_ids.filter(col("place") > k).select(
            *_MICROCELL_COLUMNS, col("sensor_id").alias("bound")
        )
    )
    probes = id_bounds
    join_keys = [f"near_{name}" for name in _MICROCELL_COLUMNS]
    for name, join_key in zip(_MICROCELL_COLUMNS, join_keys):
        probes = probes.withColumn(
            join_key, explode(sequence(col(name) - 2, col(name) + 2))
        )
    others = indexed.select(
        *_MICROCELL_COLUMNS, struct("sensor_id", *POINT_COLUMNS)
    ).toDF(*join_keys, "other")
    dense_candidates = probes.join(others, join_keys).filter("other.sensor_id < bound")
    dense_sites = sites.join(id_bounds, _MICROCELL_COLUMNS, "left_semi")
    return dense_sites.select(
        *POINT_COLUMNS, *_MICROCELL_COLUMNS
    ), dense_candidates.select(*_MICROCELL_COLUMNS, "other")


def _compute_search_ranges(
    gridded: DataFrame, k: int, max_side: int, max_radius: float
) -> DataFrame:
    """For each site, compute a ``radius`` guaranteed to contain ``k`` sensors and the grid to use.

    Both come from the smallest enclosing cube with at least ``k`` sensors: none of them is farther
    away than the farthest corner of their bounding box. If there is no such cube, the radius is
    ``max_radius``.
    """
    has_enough_sensors = col("sensors") >= k
    cubes = (
        gridded.groupBy(_GRID_CELL_COLUMNS)
        .agg(F.count("*").alias("sensors"), *bounding_box_aggregates())
        .filter(has_enough_sensors | (col("side") == max_side))
    )
    corner_distance = geo.length("greatest({0} - low_{0}, high_{0} - {0})")
    radius = least(
        when(has_enough_sensors, corner_distance + _TIE_MARGIN_M), lit(max_radius)
    )
    sites = gridded.filter(col("site_rank") == 1).join(cubes, _GRID_CELL_COLUMNS)
    return sites.groupBy(POINT_COLUMNS).agg(
        F.min("side").alias("side"), F.min(radius).alias("radius")
    )
