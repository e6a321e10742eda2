"""Tests for nearest-neighbour search and spatial clustering against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from barovane.functions import geo
from barovane.operators.clusters import cluster_sensors
from barovane.operators.neighbours import nearest_sensors
from barovane.scratch import create_literal_df
from tests.builders import collect_sorted_rows

# (latitude, longitude, standard deviation in degrees, sensor count). Covers identical coordinates,
# a dense rooftop, a town, a sparse rural area, the antimeridian, the pole, two dense groups right
# at the link distance threshold, and many distinct positions within a metre or two.
POINT_CLUSTERS = [
    (48.5, 9.2, 0, 150),
    (48.5, 9.2, 0.00003, 80),
    (48.5, 9.2, 0.05, 200),
    (49.0, 10.0, 0.8, 150),
    (-16.0, 180.0, 0.04, 30),
    (90.0, 0.0, 0.03, 20),
    (10.0, 20.0, 0.001, 60),
    (10.0305, 20.0, 0.001, 60),
    (10.0, 20.0335, 0.001, 60),
    (0.001, 0.001, 0.000004, 400),
]


@pytest.fixture(scope="module")
def sensors(spark):
    """Return the sensor positions and their pairwise distance matrix, indexed by sensor ID."""
    rng = np.random.default_rng(0)
    coords = np.concatenate(
        [rng.normal(centre, stddev, (n, 2)) for *centre, stddev, n in POINT_CLUSTERS]
    )
    coords = rng.permutation(coords).astype(np.float32).astype(float)
    lat, lon = np.radians(coords).T[:, :, None]
    haversine = np.sin((lat - lat.T) / 2) ** 2
    haversine += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    distances = np.rint(2 * geo.EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))).astype(
        int
    )
    rows = [
        (sensor_id, *position) for sensor_id, position in enumerate(coords.tolist())
    ]
    coords_df = create_literal_df(
        spark, rows, "sensor_id bigint, lat double, lon double"
    )
    positions_df = coords_df.withColumns(geo.to_cartesian(col("lat"), col("lon"))).drop(
        "lat", "lon"
    )
    return positions_df, distances


@pytest.mark.parametrize("count, within_m", [(3, 25_000), (1, 40)])
def test_nearest_sensors(sensors, count, within_m):
    positions_df, distances = sensors
    expected = []
    for sensor_id, row in enumerate(distances.tolist()):
        candidates = [
            (d, other_id)
            for other_id, d in enumerate(row)
            if other_id != sensor_id and d <= within_m
        ]
        for rank, (distance, other_id) in enumerate(sorted(candidates)[:count], 1):
            expected.append((sensor_id, rank, other_id, distance))
    assert (
        collect_sorted_rows(nearest_sensors(positions_df, count, within_m)) == expected
    )


def test_clusters_match_connected_components_with_single_witness(sensors):
    positions_df, distances = sensors
    labels, previous_labels = np.arange(len(distances)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(distances <= 3000, labels, len(labels)).min(axis=1),
            labels,
        )
    cluster_sizes = np.bincount(labels)
    expected = [
        (sensor_id, label, cluster_sizes[label])
        for sensor_id, label in enumerate(labels)
    ]
    assert (
        collect_sorted_rows(cluster_sensors(positions_df, link_m=3000, witnesses=1))
        == expected
    )
