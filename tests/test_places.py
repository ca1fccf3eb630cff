"""Test neighbour counts, taxi stands and zone assignment against brute-force pairwise comparisons."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from embergrid.operators import crowding, joins
from embergrid.operators.stands import assign_nearest_stand, place_stands
from embergrid.operators.zones import ZoneIndex
from embergrid.plans import places
from embergrid.runtime import create_small_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import make_counts_df, make_points_df, make_unit_grid
from tests.support.tables import at, make_table_df, make_trip, make_zone


def pairwise_distances(a, b):
    return np.sqrt(
        (111000 * (a[:, None, 0] - b[:, 0])) ** 2
        + (84400 * (a[:, None, 1] - b[:, 1])) ** 2
    )


@pytest.mark.parametrize("rows_per_shard", [300, 250_000])
def test_neighbor_counts_with_dense_and_duplicate_coordinates(
    spark, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(crowding, "ROWS_PER_SHARD", rows_per_shard)
    rng = np.random.default_rng(5)
    coords = (40.745, -73.9846) + rng.normal(size=(2500, 2)) * rng.choice(
        [1e-6, 5e-4, 1e-2], (2500, 1)
    )
    coords[:800] = coords[rng.integers(0, 3, 800)]
    coords[-2:] = [(40.6, -74.1), (np.nextafter(40.6, 41), -74.1)]
    seconds = rng.integers(0, 120, 2500) * 10
    seconds[-2:] = 0, 300
    trips = [
        make_trip(at("2015-03-08 01:55") + timedelta(seconds=int(s)), tuple(p))
        for s, p in zip(seconds, coords)
    ]
    distances = pairwise_distances(coords, coords)
    neighbor_mask = (
        (distances <= 100)
        & (abs(seconds[:, None] - seconds) <= 300)
        & ~np.eye(len(trips), dtype=bool)
    )
    min_distances = [
        min(dists[is_neighbor], default=None)
        for dists, is_neighbor in zip(distances, neighbor_mask)
    ]
    expected = zip(
        [row["trip_id"] for row in trips], neighbor_mask.sum(axis=1), min_distances
    )
    assert_same_rows(
        crowding.count_neighbors(make_points_df(spark, trips), "trip_id"), expected
    )


@pytest.mark.parametrize("spread", [0.003, 30.0])
def test_nearest_stand_with_clustered_or_distant_stands(spark, spread):
    rng = np.random.default_rng(6)
    coords = rng.uniform((40.5, -74.25), (40.9, -73.7), (300, 2))
    coords[:2] = (40.5, -74.25), (40.9, -73.7)
    sites = np.tile((40.7, -74.0) + spread * rng.normal(size=(12, 2)), (2, 1))
    trips = [make_trip("2015-01-01", tuple(position)) for position in coords]
    distances = pairwise_distances(coords, sites)
    stands_df = make_table_df(
        spark,
        "taxi_stands",
        [(n, *site) for n, site in enumerate(sites)] + [(-1, None, -74.0)],
    )
    assigned_df = assign_nearest_stand(make_points_df(spark, trips), stands_df).select(
        "trip_id", "stand_id", "distance"
    )
    assert_same_rows(
        assigned_df,
        [
            (row["trip_id"], dists.argmin(), dists.min())
            for row, dists in zip(trips, distances)
        ],
    )


def greedy_cover(counts, occupied, n_new=20):
    cover_offsets = brute_force.offsets(2, 2, 2)
    placements = []
    while len(placements) < n_new:
        gains = brute_force.sum_neighborhood(
            counts * (brute_force.sum_neighborhood(occupied, cover_offsets) == 0),
            cover_offsets,
        )
        site = np.unravel_index(gains.argmax(), gains.shape)
        if not gains[site]:
            break
        placements.append((len(placements) + 1, *site, gains[site]))
        occupied[site] = 1
    return placements


def test_stand_placement(spark, data_dir):
    stands = pd.read_parquet(f"{data_dir}/taxi_stands.parquet").add_prefix("pickup_")
    occupied = brute_force.tally(
        brute_force.squares(stands[brute_force.is_in_bounds(stands)], 0.001), (400, 550)
    )
    expected = greedy_cover(brute_force.build_count_array(data_dir, 0.001), occupied)
    assert_same_rows(places.stand_placement(spark, data_dir), expected)


@pytest.mark.parametrize(("shape", "n_new"), [((5, 6), 20), ((30, 30), 4)])
def test_placement_on_uniform_demand_breaks_ties_and_terminates(spark, shape, n_new):
    counts = np.ones(shape, int)
    sites_df = place_stands(
        make_counts_df(spark, counts),
        make_table_df(spark, "taxi_stands", []),
        make_unit_grid(*shape),
        n_new,
    )
    assert_same_rows(sites_df, greedy_cover(counts, np.zeros(shape), n_new))


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_points_in_concave_and_overlapping_zones(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    concave_zone = make_zone(
        1, (1, 1), (1, 7), (7, 7), (7, 5), (3, 5), (3, 3), (7, 3), (7, 1)
    )
    diamond_zone = make_zone(2, (6, 4), (8, 6), (6, 8), (4, 6))
    index = ZoneIndex.build(
        make_table_df(spark, "zones", [concave_zone, diamond_zone]),
        make_unit_grid(10, 10).envelope,
    )
    expected = {
        (2, 2): 1,
        (1, 1): 1,
        (3, 4): 1,
        (7, 2): 1,
        (6, 6): 1,
        (6, 4): 2,
        (6, 4.5): 2,
        (8, 6): 2,
        (6.5, 7.5): 2,
    }
    outside_points = [
        (4, 4),
        (7, 4),
        (3, 0.5),
        (7, 0),
        (8, 5),
        (6.5, 7.501),
        (0.999, 2),
        (10, 10),
    ]
    points_df = create_small_df(
        spark, [*expected, *outside_points], "lat DOUBLE, lon DOUBLE"
    )
    assert_same_rows(
        index.assign(points_df),
        [(*position, zone_id) for position, zone_id in expected.items()],
    )
