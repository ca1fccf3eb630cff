"""Test duty planning against an exact maximum matching, and hotspot isochrones against Dijkstra's algorithm."""

import heapq
import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, permutations
from statistics import median_low

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.operators import duties, matching
from embergrid.plans import journeys
from embergrid.plans.journeys_sql import RIDES_CTES
from embergrid.plans.study_sql import metres, square
from tests.support.brute_force import gi_star
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import at, centre, make_trip_between, write_tables
from tests.support.work import measured_work


def max_matching_size(edges):
    """Return the size of a maximum bipartite matching, using one BFS for an augmenting path per left node."""
    adjacency = defaultdict(list)
    right_to_left = {}
    left_to_right = {}
    for left, right in edges:
        adjacency[left].append(right)
    for start in list(adjacency):
        queue, parents = [start], {}
        for left in queue:
            unvisited = [right for right in adjacency[left] if right not in parents]
            parents.update(dict.fromkeys(unvisited, left))
            if (
                right := next(
                    (node for node in unvisited if node not in right_to_left), None
                )
            ) is not None:
                break
            queue += map(right_to_left.get, unvisited)
        while right is not None:
            left = right_to_left[right] = parents[right]
            left_to_right[left], right = right, left_to_right.get(left)
    return len(right_to_left)


def assert_valid_and_near_optimal(plan_rows, data_dir):
    deadhead_sql = metres(
        "b.pickup_lat - a.dropoff_lat", "b.pickup_lon - a.dropoff_lon"
    )
    links_sql = f"""WITH {RIDES_CTES}
        SELECT a.trip_id, b.trip_id, (epoch_us(b.pickup_ts) - epoch_us(a.dropoff_ts)) / 1e6 AS gap, {deadhead_sql} AS empty
        FROM timed a JOIN timed b ON b.pickup_ts BETWEEN a.dropoff_ts AND a.dropoff_ts + INTERVAL 900 SECOND
        WHERE empty <= 5 * gap"""
    feasible_links = {row[:2]: row[2:] for row in query(data_dir, links_sql).fetchall()}
    trips_by_duty = defaultdict(list)
    assert_same_rows(
        [row[:1] for row in plan_rows],
        query(data_dir, f"WITH {RIDES_CTES} SELECT trip_id FROM timed").fetchall(),
    )
    for trip_id, duty_id, position, *deadhead in plan_rows:
        trips_by_duty[duty_id].append((position, trip_id, deadhead))
    for duty_id, duty in trips_by_duty.items():
        duty.sort()
        assert duty[0] == (1, duty_id, [None, None])
        for (position, prev_id, _), (next_position, next_id, deadhead) in pairwise(
            duty
        ):
            assert next_position == position + 1 and deadhead == pytest.approx(
                feasible_links[prev_id, next_id]
            )
    assert len(plan_rows) - len(trips_by_duty) >= 0.99 * max_matching_size(
        feasible_links
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 31), min_size=5, max_size=5))
def test_partial_matching_is_augmented_to_maximum(adjacency_masks):
    matches = [
        left if adjacency_masks[left] >> left & 1 and left % 2 else -1
        for left in range(5)
    ]
    duties.maximize_bipartite_matching(adjacency_masks, matches)
    pairs = {left: right for right, left in enumerate(matches) if left >= 0}
    max_size = max(
        sum(mask >> right & 1 for mask, right in zip(adjacency_masks, order))
        for order in permutations(range(5))
    )
    assert (
        sum(adjacency_masks[left] >> right & 1 for left, right in pairs.items())
        == 5 - matches.count(-1)
        == max_size
    )


def test_duty_plan_is_valid_and_near_optimal(spark, data_dir):
    assert_valid_and_near_optimal(
        collect_rows(journeys.cab_duty_plan(spark, data_dir)), data_dir
    )


def test_duty_plan_handles_long_duty_suboptimal_greedy_choice_and_boundaries(
    spark, tmp_path
):
    base, remote = centre(10, 10), centre(10, 13)
    long_duty = [
        make_trip_between(
            at("2015-03-07") + timedelta(seconds=4500 * n), 3600, base, base
        )
        for n in range(70)
    ]
    flexible = make_trip_between("2015-05-01 08:50", 600, base, base)
    constrained = make_trip_between("2015-05-01 08:41", 600, base, base)
    near = make_trip_between("2015-05-01 09:00", 3600, base, base)
    far = make_trip_between("2015-05-01 09:10", 3000, remote, remote)
    too_late = make_trip_between("2015-05-01 10:15:00.000001", 60, base, base)
    trips = [
        *long_duty,
        long_duty[3],
        flexible,
        constrained,
        near,
        far,
        too_late,
        make_trip_between("2015-05-01", 59),
    ]
    plan_df = journeys.cab_duty_plan(spark, write_tables(tmp_path, trips=trips)).select(
        "trip_id", "duty_id", "position"
    )
    expected = [
        [trip["trip_id"] for trip in duty]
        for duty in (long_duty, [flexible, far], [constrained, near], [too_late])
    ]
    assert_same_rows(
        plan_df,
        [
            (trip_id, duty[0], position)
            for duty in expected
            for position, trip_id in enumerate(duty, 1)
        ],
    )


def test_duty_plan_with_downsampled_tiles_is_near_optimal_and_deterministic(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    routes = rng.normal(
        centre(20, 25), rng.choice([0.015, 0.05], (1500, 2, 1)), (1500, 2, 2)
    ).tolist()
    start_times = (
        at("2015-02-01 22:00") + timedelta(seconds=int(n))
        for n in rng.integers(14_400, size=1500)
    )
    input_dir = write_tables(
        tmp_path,
        trips=[
            make_trip_between(start, 700, *route)
            for start, route in zip(start_times, routes)
        ],
    )
    monkeypatch.setattr(duties, "TURNS_PER_LOT", 600)
    plan_rows = collect_rows(journeys.cab_duty_plan(spark, input_dir))
    assert_valid_and_near_optimal(plan_rows, input_dir)
    assert_same_rows(
        duties.plan_duties(journeys.read_timed_rides(spark, input_dir).repartition(5)),
        plan_rows,
    )


@pytest.mark.parametrize("seed", range(20))
def test_shortest_augmenting_paths_maximize_matching_with_offset_bitmasks(
    monkeypatch, seed
):
    rng = np.random.default_rng(seed)
    offsets = [left // 16 * 2 for left in range(600)]
    bits = rng.integers(40, size=(600, 3)).tolist()
    edges = {
        (left, 8 * offsets[left] + bit) for left in range(600) for bit in bits[left]
    }
    matches = [-1] * 640
    monkeypatch.setattr(matching, "LEFTS_PER_GAIN", 1)
    matching.maximize_bipartite_matching(
        [sum(1 << bit for bit in set(node_bits)) for node_bits in bits],
        matches,
        offsets,
    )
    pairs = {left: right for right, left in enumerate(matches) if left >= 0}
    assert pairs.items() <= edges and len(pairs) == 640 - matches.count(
        -1
    ) == max_matching_size(edges)


def test_large_table_with_long_duties_is_planned_in_one_pass(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    routes = rng.normal(centre(20, 25), 0.002, (6000, 2, 2)).tolist()
    trips = [
        make_trip_between(at("2015-02-01") + timedelta(seconds=150 * n), 700, *route)
        for n, route in enumerate(routes)
    ]
    input_dir = write_tables(tmp_path, trips=trips)
    monkeypatch.setattr(duties, "TURNS_PER_LOT", 8000)
    with measured_work(spark) as metrics:
        plan_rows = collect_rows(journeys.cab_duty_plan(spark, input_dir))
    assert_valid_and_near_optimal(plan_rows, input_dir)
    assert len(trips) <= metrics["written_rows"] < 5 * len(trips)


def reference_isochrones(data_dir):
    distance_sql = metres("dropoff_lat - pickup_lat", "dropoff_lon - pickup_lon")
    rides_sql = f"""WITH {RIDES_CTES} SELECT {square()}, {square("dropoff", prefix="to_")}, micros FROM timed
                WHERE {distance_sql} / 1609 <= trip_distance AND trip_distance <= 200"""
    counts = np.zeros((40, 55))
    inbound_durations = defaultdict(lambda: defaultdict(list))
    for row, col, *destination, micros in query(data_dir, rides_sql).fetchall():
        counts[row, col] += 1
        inbound_durations[tuple(destination)][row, col].append(micros)
    for hotspot in map(tuple, np.argwhere(gi_star(counts) >= 1.96).tolist()):
        heap, visited = [(0, 0, hotspot)], set()
        while heap:
            seconds, n_legs, cell = heapq.heappop(heap)
            if cell not in visited:
                visited.add(cell)
                yield *cell, *hotspot, seconds, n_legs
                for origin, durations in inbound_durations[cell].items():
                    if len(durations) >= 3:
                        heapq.heappush(
                            heap,
                            (
                                seconds + median_low(durations) // 10**6,
                                n_legs + 1,
                                origin,
                            ),
                        )


def test_isochrones_match_dijkstra(spark, data_dir):
    assert_same_rows(
        journeys.hotspot_isochrones(spark, data_dir), reference_isochrones(data_dir)
    )


def test_isochrones_use_fastest_path_and_break_ties_by_fewest_legs(spark, tmp_path):
    def make_leg_trips(origin, destination, *durations, miles=30.0):
        return [
            make_trip_between(
                "2015-01-05",
                n,
                centre(*origin),
                centre(*destination),
                trip_distance=miles,
            )
            for n in durations
        ]

    hotspot = (20, 20)
    a = (5, 5)
    b = (5, 10)
    c = (5, 15)
    trips = (
        make_leg_trips(hotspot, hotspot, *[60] * 2000)
        + make_leg_trips(a, hotspot, 90, 100.9, 500, 600)
        + make_leg_trips(b, a, 70, 70, 70)
    )
    trips += (
        make_leg_trips(b, hotspot, 171, 171, 171)
        + make_leg_trips(c, b, 60, 60, 60)
        + make_leg_trips(c, hotspot, 230, 230, 230)
    )
    trips += make_leg_trips(hotspot, (9, 9), 60, 60, 60)
    trips += (
        make_leg_trips((30, 30), hotspot, 60, 60)
        + make_leg_trips((30, 30), hotspot, 60, miles=1.0)
        + make_leg_trips((30, 30), hotspot, 60, miles=math.nan)
    )
    expected = [
        (*hotspot, *hotspot, 0, 0),
        (*a, *hotspot, 100, 1),
        (*b, *hotspot, 170, 2),
        (*c, *hotspot, 230, 1),
    ]
    isochrones_df = journeys.hotspot_isochrones(
        spark, write_tables(tmp_path, trips=trips)
    )
    assert_same_rows(
        isochrones_df.filter("hot_lat_idx = 20 AND hot_lon_idx = 20"), expected
    )
