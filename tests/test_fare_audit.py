"""Tests for the fare audit against a brute-force k-nearest-neighbor reference."""

import numpy as np
import pytest

from embergrid.operators import peers
from embergrid.plans.journeys import fare_peer_audit
from tests.support.brute_force import is_in_bounds, read_trips
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import centre, make_trip_between, make_trip, write_tables
from tests.support.work import measured_work


def reference_fare_audit(data_dir):
    trips = read_trips(data_dir).drop_duplicates("trip_id").sort_values("trip_id")
    trips = trips[
        is_in_bounds(trips) & is_in_bounds(trips, "dropoff") & (trips.fare_cents > 0)
    ]
    coords = trips[
        ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
    ].to_numpy()
    fares = trips.fare_cents.to_numpy()
    for idx, trip_id in enumerate(trips.trip_id):
        distances = np.sqrt(
            np.square((coords - coords[idx]) * ([111000, 84400] * 2))
            .reshape(-1, 2, 2)
            .sum(2)
            .sum(1)
        )
        distances[idx] = np.inf
        nearest = sorted(np.flatnonzero(distances <= 2000), key=distances.item)[:10]
        max_distance, median = (
            (distances[nearest].max(), np.median(fares[nearest]))
            if nearest
            else (None, None)
        )
        yield trip_id, fares[idx], len(nearest), max_distance, median, len(
            nearest
        ) >= 5 and fares[idx] > 2 * median


def test_audit_matches_reference(spark, data_dir):
    assert_same_rows(fare_peer_audit(spark, data_dir), reference_fare_audit(data_dir))


def test_handles_skew_ties_and_identical_coordinates_across_partitions(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    coords = rng.normal(
        centre(20, 20), rng.choice([1e-5, 0.004, 0.03], (2400, 1, 1)), (2400, 2, 2)
    )
    coords[:800], coords[800:1300], coords[1300:1700, 0] = (
        centre(20, 20),
        coords[800:1300].round(2),
        centre(20, 20),
    )
    rng.shuffle(coords)
    trips = [
        make_trip_between(
            "2015-01-01", 600, *endpoints, fare_cents=int(rng.lognormal(7, 0.7))
        )
        for endpoints in coords
    ]
    monkeypatch.setattr(peers, "RIDES_PER_PART", 60)
    input_dir = write_tables(tmp_path, trips=trips + trips[:50])
    assert_same_rows(fare_peer_audit(spark, input_dir), reference_fare_audit(input_dir))


def test_peer_lists_are_not_shuffled_or_written(spark, tmp_path):
    coords = (
        np.random.default_rng(1).normal(centre(20, 20), 0.02, (6000, 2, 2)).tolist()
    )
    input_dir = write_tables(
        tmp_path,
        trips=[
            make_trip_between("2015-01-01", 600, *endpoints, fare_cents=900)
            for endpoints in coords
        ],
    )
    with measured_work(spark) as metrics:
        actual = collect_rows(fare_peer_audit(spark, input_dir))
    assert_same_rows(actual, reference_fare_audit(input_dir))
    assert 0 < metrics["moved_bytes"] < 350 * len(coords)


@pytest.mark.parametrize(("crowd", "n_scans"), [(0, 3), (25, 3), (600, 5)])
def test_only_large_hot_keys_trigger_extra_scans(spark, tmp_path, crowd, n_scans):
    rng = np.random.default_rng(2)
    coords = rng.normal(centre(20, 20), 0.01, (3000, 2, 2))
    coords[:crowd], coords[-5:] = centre(20, 20), rng.normal(
        centre(20, 20), 1e-5, (5, 2, 2)
    )
    trips = [
        make_trip_between(
            "2015-01-01", 600, *endpoints, fare_cents=int(rng.lognormal(7, 0.7))
        )
        for endpoints in coords
    ]
    rng.shuffle(trips)
    input_dir = write_tables(tmp_path, trips=trips)
    with measured_work(spark) as metrics:
        actual = collect_rows(fare_peer_audit(spark, input_dir))
    assert_same_rows(actual, reference_fare_audit(input_dir))
    assert (
        metrics["read_rows"] // len(trips) == n_scans
        and metrics["written_rows"] // len(trips) == 1
    )


@pytest.mark.parametrize("crowded_share", [0, 1], ids=["taken out", "searched"])
def test_handles_hot_keys_with_duplicate_and_incomplete_trips(
    spark, tmp_path, monkeypatch, crowded_share
):
    rng = np.random.default_rng(3)
    positions = [
        centre(20, 20 + n)
        for n, size in enumerate((1, 10, 11, 12, 17, 90, 2))
        for _ in range(size)
    ]
    trips = [
        make_trip(None, position, fare_cents=int(rng.lognormal(7, 0.7)))
        for position in positions
    ]
    trips += [
        make_trip(None, positions[-3], fare_cents=fare)
        for fare in (None, 0, -5, 2**31 - 1)
    ]
    trips += [
        make_trip(None, position, fare_cents=900)
        for position in ((None, None), (np.nan, -74.0))
    ]
    rng.shuffle(trips)
    monkeypatch.setattr(peers, "CROWDED_SHARE", crowded_share)
    input_dir = write_tables(tmp_path, trips=trips * 2)
    assert_same_rows(fare_peer_audit(spark, input_dir), reference_fare_audit(input_dir))


@pytest.mark.parametrize("fares", [[], [0, None]])
def test_returns_no_rows_without_valid_trips(spark, tmp_path, fares):
    trips = [make_trip(None, centre(5, 5), fare_cents=fare) for fare in fares]
    assert (
        collect_rows(fare_peer_audit(spark, write_tables(tmp_path, trips=trips))) == []
    )


def test_flag_requires_five_peers_and_fare_above_twice_their_median(spark, tmp_path):
    fares = {
        (5, 5): [100, 100, 100, 100, 200, 201],
        (15, 15): [100, 100, 101, 101, 2**31 - 1],
        (30, 30): [700, 0],
    }
    trips = [
        make_trip(None, centre(*square), fare_cents=fare)
        for square, values in fares.items()
        for fare in values
    ]
    actual = (
        fare_peer_audit(spark, write_tables(tmp_path, trips=trips))
        .filter("fare_cents > 101")
        .drop("trip_id")
    )
    expected = [
        (200, 5, 0.0, 100.0, False),
        (201, 5, 0.0, 100.0, True),
        (2**31 - 1, 4, 0.0, 100.5, False),
    ]
    assert_same_rows(actual, [*expected, (700, 0, None, None, False)])
