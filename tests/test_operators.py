"""Test generic operators against brute-force results, with skewed keys and spatial edge cases."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.analytics.spatial import regional_rain_events
from stationlake.operators.components import with_components
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.proximity import nearest_neighbours, with_proximity_groups
from stationlake.operators.running import with_running
from tests.builders import make_observation, observations

STATION_SCHEMA = "station_id string, latitude double, longitude double"


def distances(stations: list[tuple]) -> np.ndarray:
    latitude, longitude = (
        np.radians([station[i] for station in stations]) for i in (1, 2)
    )
    haversine = (
        np.sin((latitude[:, None] - latitude) / 2) ** 2
        + np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    return np.floor(2 * 6_371_000 * np.arcsin(np.minimum(np.sqrt(haversine), 1)) + 0.5)


def collect_groups(pairs) -> set[frozenset]:
    groups: dict = {}
    for member, group in pairs:
        groups.setdefault(group, set()).add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(components.values())


@pytest.fixture(scope="module")
def stations() -> list[tuple]:
    rng = random.Random(5)

    def generate_cluster(
        n: int, latitude: float, longitude: float, spread: float
    ) -> list[tuple]:
        return [
            (latitude + rng.uniform(0, spread), longitude + rng.uniform(0, spread))
            for _ in range(n)
        ]

    positions = [
        *[(48.0, 11.0)] * 150,
        *generate_cluster(120, 48.0, 11.0, 2e-5),
        *generate_cluster(100, 10.0, 20.0, 0.25),
        # Three adjacent clusters: the first two connect only via their closest points, if at all.
        *generate_cluster(60, 0.0, 30.0, 0.004),
        *generate_cluster(60, 0.0, 30.0214, 0.004),
        *generate_cluster(60, 0.0, 30.0436, 0.004),
        *[(-30.0 + i * 0.0175, 100.0) for i in range(40)],
        *[(65.0, longitude) for longitude in (179.99, -179.99, 180.0, -180.0, -179.9)],
        *[
            (latitude, longitude)
            for latitude in (90.0, 89.995)
            for longitude in (-120.0, 0.0, 60.0)
        ],
        *generate_cluster(25, -80.0, -170.0, 100.0),
    ]
    rng.shuffle(positions)
    return [(f"S{i:03d}", *position) for i, position in enumerate(positions)]


def test_running_sum_and_lag_across_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), position, rng.randrange(9))
        for position in range(-200, 900, 3)
    ]
    df = create_local_dataframe(spark, rows, "key string, at bigint, value bigint")
    window_kwargs = {"keys": ["key"], "order": ["at"], "block": F.shiftright("at", 5)}
    df = with_running(df, "total", F.col("value"), **window_kwargs)
    df = with_running(df, "previous", F.col("at"), combine=F.max, **window_kwargs)

    expected = []
    for key, position, value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < position]
        aggregates = (
            (sum(row[2] for row in preceding), preceding[-1][1])
            if preceding
            else (None, None)
        )
        expected.append((key, position, value, *aggregates))
    assert sorted(df.collect(), key=lambda row: row.at) == expected


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    edges = [
        *itertools.pairwise(range(300)),
        *((1000, n) for n in range(1001, 1300)),
        (2000, 2000),
    ]
    nodes = [*range(300), *range(1000, 1300), 2000, 3000]
    actual_df = with_components(
        create_local_dataframe(spark, zip(nodes), "node bigint"),
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint"),
    )
    assert actual_df.count() == len(nodes)
    assert collect_groups(
        actual_df.select("node", "component").collect()
    ) == find_connected_components(nodes, edges)


@pytest.mark.parametrize(
    "n_stations, within_m", [(None, None), (None, 3_000), (4, None), (1, None)]
)
def test_nearest_neighbours(spark, stations, n_stations, within_m):
    stations = stations[:n_stations]
    expected = []
    for (station, *_), distances_m in zip(stations, distances(stations)):
        candidates = sorted(
            (d, other[0])
            for d, other in zip(distances_m, stations)
            if other[0] != station
        )
        nearest = [
            pair for pair in candidates if within_m is None or pair[0] <= within_m
        ][:5]
        expected += [
            (station, rank, other, d) for rank, (d, other) in enumerate(nearest, 1)
        ]
    actual_df = nearest_neighbours(
        create_local_dataframe(spark, stations, STATION_SCHEMA), 5, within_m
    )
    assert sorted(actual_df.collect()) == expected


def test_proximity_groups(spark, stations):
    ids = [station[0] for station in stations]
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(distances(stations) <= 2_000)]
    actual_df = with_proximity_groups(
        create_local_dataframe(spark, stations, STATION_SCHEMA), 2_000
    )
    assert collect_groups(
        actual_df.select("station_id", "component").collect()
    ) == find_connected_components(ids, edges)


def test_rain_event_crosses_antimeridian(spark):
    readings = [
        ("01", 179.5, 30.0),
        ("02", 180.0, 40.0),
        ("03", -178.5, 25.0),
        ("05", -178.5, 99.0),
    ]
    rows = [
        make_observation(
            None,
            f"2016-01-{day}",
            latitude=-0.5,
            longitude=longitude,
            precipitation=rain,
        )
        for day, longitude, rain in readings
    ]
    events = sorted(regional_rain_events(observations(spark, rows)).collect())
    assert [(row.start_latitude, row.start_longitude, *row[4:]) for row in events] == [
        (-1, 179, 3, 3, 40),
        (-1, -179, 1, 1, 99),
    ]
