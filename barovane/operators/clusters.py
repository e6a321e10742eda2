"""Single-linkage clustering of sensors by distance."""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    sqrt,
    struct,
    xxhash64,
)

from barovane import scratch
from barovane.functions import geo
from barovane.operators.components import connected_components
from barovane.operators.neighbours import POINT_COLUMNS, bounding_box_aggregates
from barovane.operators.ordering import top_n_per_key

# Maximum number of representative sites sampled per cube when comparing two cubes. A cube with
# more sites is subdivided if the comparison is inconclusive.
MAX_REPRESENTATIVES = 16


def cluster_sensors(
    positions: DataFrame, link_m: int = 3000, witnesses: int = MAX_REPRESENTATIVES
) -> DataFrame:
    """Cluster sensors within ``link_m`` of each other and return each one's cluster id and size.

    The cluster id is the lowest sensor id in the cluster. Space is partitioned into cubes small
    enough that all sensors in a cube are linked. The cubes are the graph's nodes, so its size is
    bounded by the area covered, regardless of sensor density.
    """
    max_chord = geo.max_chord_length(link_m)
    side = 0.999 * max_chord / math.sqrt(3)
    sensors = scratch.materialize(positions.withColumn("node", _cube_index(side)))
    labels = connected_components(
        _find_linked_cubes(sensors, side, max_chord, witnesses)
    )
    cubes = (
        sensors.groupBy("node")
        .agg(F.min("sensor_id").alias("lowest"), count("*").alias("sensors"))
        .join(labels, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    cubes = scratch.materialize(cubes)
    clusters = cubes.groupBy("component").agg(
        F.min("lowest").alias("cluster_id"), F.sum("sensors").alias("cluster_size")
    )
    return sensors.join(cubes.join(clusters, "component"), "node").select(
        "sensor_id", "cluster_id", "cluster_size"
    )


def _find_linked_cubes(
    sensors: DataFrame, side: float, max_chord: float, witnesses: int
) -> DataFrame:
    """Return exactly the cube pairs ``(a, b)`` that have sensors within ``max_chord`` of each other.

    A pair is linked if two of its representatives are in range, and pruned if its bounding boxes
    are too far apart. Unresolved pairs are replaced by the pairs of their half-size cubes until
    none remain.
    """
    sites = sensors.select(*POINT_COLUMNS, "node").distinct()
    cubes = _summarize_cubes(sites, side, witnesses)
    target = struct(
        *[expr(f"a.cube.{axis} + step.{axis} AS {axis}") for axis in POINT_COLUMNS]
    )
    pairs = (
        _nest_as_struct(cubes, "a")
        .withColumn("step", explode(_neighbour_offsets()))
        .join(_nest_as_struct(cubes, "b"), target == col("b.cube"))
    )
    links = []
    while True:
        compared, metrics = scratch.materialize_measured(
            _compare_cube_pairs(pairs, max_chord), open=count_if(~col("linked"))
        )
        links.append(compared.filter("linked").select("a", "b").distinct())
        if not metrics["open"]:
            return reduce(DataFrame.union, links)
        side /= 2
        cubes = _summarize_cubes(sites, side, witnesses)
        pairs = (
            compared.join(links[-1], ["a", "b"], "left_anti")
            .select("cube_a", "cube_b")
            .join(_nest_as_struct(cubes, "a"), col("cube_a") == col("a.parent"))
            .join(_nest_as_struct(cubes, "b"), col("cube_b") == col("b.parent"))
        )


def _summarize_cubes(sites: DataFrame, side: float, witnesses: int) -> DataFrame:
    """Return each non-empty cube with its enclosing cubes, bounding box and representative sites."""
    indexed = sites.withColumns(
        {"cube": _cube_index(side), "parent": _cube_index(2 * side)}
    )
    boxes = indexed.groupBy("node", "parent", "cube").agg(
        count("*").alias("sites"), *bounding_box_aggregates()
    )
    sampled = top_n_per_key(
        indexed,
        ["cube"],
        [xxhash64(*POINT_COLUMNS), *POINT_COLUMNS],
        witnesses,
        "place",
    )
    representatives = sampled.groupBy("cube").agg(
        collect_list(struct(*POINT_COLUMNS)).alias("witnesses")
    )
    return scratch.materialize(
        boxes.join(representatives, "cube").withColumn(
            "complete", col("sites") <= witnesses
        )
    )


def _compare_cube_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Return the cube pairs that are either ``linked`` or still unresolved."""
    box_distance = geo.length(
        "greatest(a.low_{0} - b.high_{0}, b.low_{0} - a.high_{0}, 0d)"
    )

    def is_in_range(left: Column, right: Column) -> Column:
        return (
            sqrt(sum((left[axis] - right[axis]) ** 2 for axis in POINT_COLUMNS))
            < max_chord
        )

    is_linked = exists(
        "a.witnesses", lambda a: exists("b.witnesses", lambda b: is_in_range(a, b))
    )
    return (
        pairs.filter(box_distance < max_chord)
        .withColumn("linked", is_linked)
        .filter("NOT (a.complete AND b.complete) OR linked")
        .selectExpr(
            "a.node AS a",
            "b.node AS b",
            "a.cube AS cube_a",
            "b.cube AS cube_b",
            "linked",
        )
    )


def _neighbour_offsets() -> Column:
    """Return the offsets to all cubes in link range, in one direction only to avoid duplicate pairs."""
    offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    structs = ", ".join(f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets)
    return expr(f"array({structs})")


def _cube_index(side: float) -> Column:
    return struct(*[floor(col(axis) / side).alias(axis) for axis in POINT_COLUMNS])


def _nest_as_struct(cubes: DataFrame, name: str) -> DataFrame:
    return cubes.select(struct("*").alias(name))
