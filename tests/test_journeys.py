"""Test ride-level analyses against hand-computed cases and sequential reference implementations."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from embergrid.grid import NEW_YORK
from embergrid.jobs.privacy import anonymize_rides
from embergrid.operators import pooling, sharing, simultaneous, time_slices
from embergrid.operators.rides import get_rides_with_pickup_time
from embergrid.plans import journeys, learning
from embergrid.plans.journeys_sql import RIDES_CTES
from embergrid.plans.study import MAP_GRID
from embergrid.plans.study_sql import metres, square
from embergrid.sources.result_files import read_published_table
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import (
    at,
    centre,
    make_table_df,
    make_trip_between,
    write_tables,
)
from tests.support.work import measured_work


def greedy_pairs(data_dir):
    pickup_gap_sql, dropoff_gap_sql = (
        metres(f"a.{end}_lat - b.{end}_lat", f"a.{end}_lon - b.{end}_lon")
        for end in pooling.ENDS
    )
    candidates_sql = f"""
        WITH {RIDES_CTES}, seated AS (SELECT *, epoch_us(pickup_ts) AS t FROM rides WHERE passenger_count BETWEEN 1 AND 3)
        SELECT a.trip_id, b.trip_id, abs(a.t - b.t) / 1e6, {pickup_gap_sql} AS pickup_m, {dropoff_gap_sql} AS dropoff_m
        FROM seated a JOIN seated b ON b.t BETWEEN a.t - 600000000 AND a.t + 600000000
        WHERE a.trip_id < b.trip_id AND a.passenger_count + b.passenger_count <= 4
          AND pickup_m <= 1000 AND dropoff_m <= 1000 ORDER BY 3, 1, 2"""
    matched_ids = set()
    for pair in query(data_dir, candidates_sql).fetchall():
        if matched_ids.isdisjoint(pair[:2]):
            matched_ids.update(pair[:2])
            yield pair


def test_pooling_matches_sequential_greedy_reference(spark, data_dir):
    assert_same_rows(journeys.ride_pooling(spark, data_dir), greedy_pairs(data_dir))


def test_pooling_dense_rides_across_multiple_bands_and_slices(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(3)
    trips = [
        make_trip_between(
            at("2015-03-07 23:45") + timedelta(seconds=20 * int(rng.integers(120))),
            origin=tuple(rng.normal(centre(20, 20), 0.006)),
            destination=tuple(rng.normal(centre(25, 28), 0.006)),
            passenger_count=int(rng.integers(5)),
        )
        for _ in range(600)
    ]
    input_dir = write_tables(
        tmp_path,
        trips=trips
        + trips[:20]
        + [make_trip_between("2015-03-08 00:00") for _ in range(201)],
    )
    monkeypatch.setattr(pooling, "FIRST_BAND_CROWD", 30)
    monkeypatch.setattr(pooling, "GAPS_PER_SLICE", 4)
    assert_same_rows(journeys.ride_pooling(spark, input_dir), greedy_pairs(input_dir))


@pytest.mark.parametrize(
    ("module", "spread_seconds"), [(pooling, 300), (simultaneous, 0)]
)
def test_citywide_demand_spike_is_balanced_across_partitions(
    spark, tmp_path, monkeypatch, module, spread_seconds
):
    rng = np.random.default_rng(4)
    partition_sizes_per_call = []
    routes = rng.uniform([40.55, -74.2] * 2, [40.85, -73.75] * 2, (40, 4))
    trips = [
        make_trip_between(
            at("2015-03-01 18:00") + timedelta(seconds=rng.uniform(0, spread_seconds)),
            origin=coords[:2],
            destination=coords[2:],
            passenger_count=int(rng.integers(1, 4)),
        )
        for coords in rng.normal(rng.choice(routes, 3000), 0.008).tolist()
    ]

    def spy_by_tile(df, n_rows):
        partition_sizes_per_call.append(
            Counter(tile % 30 for (tile,) in collect_rows(df.select("tile")))
        )
        return sharing.by_tile(df, n_rows)

    monkeypatch.setattr(simultaneous, "RIDES_PER_INSTANT", 100)
    monkeypatch.setattr(module, "by_tile", spy_by_tile)
    input_dir = write_tables(tmp_path, trips=trips)
    assert_same_rows(journeys.ride_pooling(spark, input_dir), greedy_pairs(input_dir))
    largest_call_sizes = max(partition_sizes_per_call, key=Counter.total)
    assert (
        largest_call_sizes.total() >= len(trips)
        and max(largest_call_sizes.values()) < largest_call_sizes.total() / 5
    )


def test_pooling_resolves_dependency_chain_of_simultaneous_rides(
    spark, tmp_path, monkeypatch
):
    chained_trips = [
        make_trip_between("2015-03-01 18:00", origin=(40.501 + 0.008 * step, -74.0))
        for step in range(49)
    ]
    monkeypatch.setattr(simultaneous, "RIDES_PER_INSTANT", 10)
    colocated_trips = [
        make_trip_between("2015-03-02 09:00", passenger_count=1 + n % 3)
        for n in range(99)
    ]
    input_dir = write_tables(tmp_path, trips=chained_trips + colocated_trips)
    assert_same_rows(journeys.ride_pooling(spark, input_dir), greedy_pairs(input_dir))


def make_busy_route_trips(n_rides, span_seconds):
    """Generate synthetic trips around one route, with 1-3 passengers and frequently tied pickup times."""
    rng = np.random.default_rng(5)
    routes = rng.normal(
        [centre(20, 20), centre(25, 28)], 0.008, (n_rides, 2, 2)
    ).tolist()
    start_times = (
        at("2015-03-02") + timedelta(seconds=10 * int(n))
        for n in rng.integers(span_seconds // 10, size=n_rides)
    )
    return [
        make_trip_between(start, 600, *route, passenger_count=int(rng.integers(1, 4)))
        for start, route in zip(start_times, routes)
    ]


def test_pooling_shuffles_each_ride_only_a_few_times(spark, tmp_path):
    input_dir = write_tables(tmp_path, trips=make_busy_route_trips(20_000, 4 * 86_400))
    with measured_work(spark) as metrics:
        pairs = collect_rows(journeys.ride_pooling(spark, input_dir))
    assert_same_rows(pairs, greedy_pairs(input_dir))
    assert 20_000 <= metrics["shuffled_rows"] < 3 * 20_000


def test_pooling_with_repeated_time_slices_and_spike_too_dense_for_one_slice(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        trips=make_busy_route_trips(3000, 18_000)
        + [make_trip_between("2015-03-02 02:10") for _ in range(90)],
    )
    monkeypatch.setattr(time_slices, "RIDES_PER_SLICE", 400)
    monkeypatch.setattr(time_slices, "CANDIDATES_PER_BAND", 900)
    assert_same_rows(journeys.ride_pooling(spark, input_dir), greedy_pairs(input_dir))


def test_rebalancing_clears_every_surplus_at_minimum_distance(spark, data_dir):
    flows_sql = f"WITH {RIDES_CTES} SELECT hour(pickup_ts), {square()}, {square('dropoff', prefix='to_')}, 1 FROM rides"
    moves = np.array(
        collect_rows(journeys.cab_rebalancing(spark, data_dir)), np.int64
    ).reshape(-1, 7)
    balance = Counter()
    for hour, row, col, to_row, to_col, n_cabs in (
        query(data_dir, flows_sql).fetchall() + moves[:, :6].tolist()
    ):
        balance[hour, row, col] -= n_cabs
        balance[hour, to_row, to_col] += n_cabs
    assert not any(balance.values()) and (moves[:, 5] > 0).all()
    assert len(np.unique(moves[:, :5], axis=0)) == len(moves)
    for hour in np.unique(moves[:, 0]):
        hour_moves = moves[moves[:, 0] == hour]
        assert set(map(tuple, hour_moves[:, 1:3])).isdisjoint(
            map(tuple, hour_moves[:, 3:5])
        )
        distances = np.abs(hour_moves[:, None, 1:3] - hour_moves[None, :, 3:5]) @ [
            1110,
            844,
        ]
        assert (distances.diagonal() * hour_moves[:, 5] == hour_moves[:, 6]).all()
        # Bellman-Ford converges only without a negative cycle, i.e. if no cyclic swap of destinations reduces the distance.
        swap_costs = distances - distances.diagonal()
        path_costs = np.zeros(len(hour_moves))
        for _ in range(len(hour_moves) + 1):
            path_costs, prev_costs = (path_costs[:, None] + swap_costs).min(
                axis=0
            ), path_costs
            if (path_costs == prev_costs).all():
                break
        assert (path_costs == prev_costs).all()


def test_congestion_splits_ride_across_cells_and_midnight(spark, tmp_path):
    westbound = make_trip_between(
        "2015-02-01 23:55", 1200, centre(10, 12), centre(10, 10), trip_distance=4.0
    )
    stationary = make_trip_between(
        "2015-03-08 01:59", 120, centre(3, 3), centre(3, 3), trip_distance=1.0
    )
    invalid_trips = [
        make_trip_between("2015-02-01", 59),
        make_trip_between("2015-02-01", 21601),
        make_trip_between("2015-02-01", trip_distance=float("nan")),
    ]
    congestion_df = journeys.route_congestion(
        spark,
        write_tables(
            tmp_path, trips=[westbound, westbound, stationary, *invalid_trips]
        ),
    )
    westbound_rows = [
        (10, 12, 23, 300.0, 1.0, 12.0),
        (10, 11, 0, 600.0, 2.0, 12.0),
        (10, 10, 0, 300.0, 1.0, 12.0),
    ]
    assert_same_rows(
        congestion_df,
        westbound_rows + [(3, 3, hour, 60.0, 0.5, 30.0) for hour in (1, 2)],
    )


def test_travel_matrix_has_exact_percentiles_and_overwrites_on_rerun(spark, tmp_path):
    corners = [centre(0, 0), centre(0, 30), centre(30, 30), centre(30, 0), centre(0, 0)]
    zones = [
        {"zone_id": n, "ring": [{"lat": lat, "lon": lon} for lat, lon in corners]}
        for n in (8, 7)
    ]
    trips = [
        make_trip_between("2015-02-01 09:00", seconds + 0.9)
        for seconds in (60, 60, 70, 80, 90, 100, 100, 110, 120, 130)
    ]
    input_dir = write_tables(
        tmp_path,
        zones=zones,
        trips=[
            *trips,
            make_trip_between("2015-02-01 09:00", destination=centre(35, 35)),
        ],
    )
    for _ in range(2):
        journeys.zone_travel_matrix(spark, input_dir, f"{tmp_path}/matrix")
    assert collect_rows(read_published_table(spark, f"{tmp_path}/matrix")) == [
        (7, 7, 9, 10, 90, 120)
    ]


def test_released_rides_do_not_count_toward_coarser_groups(spark, tmp_path):
    same_hour_trips = [make_trip_between("2015-01-01 00:30") for _ in range(5)]
    multi_hour_trips = [
        make_trip_between(f"2014-12-31 {hour}:59") for hour in (20, 21, 22, 23, 23)
    ]
    isolated_trip = make_trip_between("2015-01-01 01:30")
    input_dir = write_tables(
        tmp_path, trips=same_hour_trips + multi_hour_trips + [isolated_trip] * 5
    )
    released_df = journeys.trip_privacy_release(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(released_df, [(0, 10, 10, 10, 12, 0, 5), (1, 5, 5, 5, 6, -1, 5)])
    assert (
        read_published_table(spark, f"{tmp_path}/out/release").columns
        == released_df.columns
    )
    assert collect_rows(read_published_table(spark, f"{tmp_path}/out/withheld")) == [
        (isolated_trip["trip_id"],)
    ]


def test_unsafe_release_is_not_written(spark, tmp_path):
    rides_df = get_rides_with_pickup_time(
        make_table_df(spark, "trips", [make_trip_between("2015-01-01")]), NEW_YORK
    )
    release = anonymize_rides(
        rides_df, MAP_GRID, at("2015-01-01"), min_rides=1, last_level=0
    )
    with pytest.raises(ValueError, match="fewer than 5"):
        replace(release, min_rides=5).publish(
            f"{tmp_path}/release", f"{tmp_path}/withheld"
        )
    with pytest.raises(ValueError, match="outside the release"):
        release.publish(f"{tmp_path}/release", f"{tmp_path}/release/ids")
    assert not list(tmp_path.iterdir())


def test_duration_model_beats_linear_baseline_and_writes_both_errors(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.01")
    distance_sql = metres("dropoff_lat - pickup_lat", "dropoff_lon - pickup_lon")
    labeled_rides_sql = f"""WITH {RIDES_CTES} SELECT trip_id, {distance_sql} AS d, micros / 1e6 AS seconds, month(pickup_ts) = 6 AS june
                FROM timed WHERE pickup_ts >= '2015-01-01' AND pickup_ts < '2015-07-01' ORDER BY 1"""
    trip_ids, distances, seconds, is_june = (
        query(input_dir, labeled_rides_sql).fetchnumpy().values()
    )
    rows = sorted(
        collect_rows(learning.trip_duration_model(spark, input_dir, str(tmp_path)))
    )
    assert [row[:2] for row in rows] == list(zip(trip_ids[is_june], seconds[is_june]))
    model_mae = np.abs([row[2] for row in rows] - seconds[is_june]).mean()
    baseline_mae = np.abs(
        np.polyval(
            np.polyfit(distances[~is_june], seconds[~is_june], 1), distances[is_june]
        )
        - seconds[is_june]
    ).mean()
    assert model_mae <= 0.9 * baseline_mae
    assert_same_rows(
        read_published_table(spark, str(tmp_path)),
        [(is_june.sum(), model_mae, baseline_mae)],
    )
