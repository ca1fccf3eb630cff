"""Test scores, trends and drill-downs on a few synthetic trips against hand-computed results."""

import math
from datetime import date, timedelta
from itertools import product

from embergrid.plans.inference import hotspot_peaks
from embergrid.plans.movement import hotspot_destinations
from embergrid.plans.places import hotspot_trip_profile
from embergrid.plans.shapes import kernel_density_surface
from embergrid.plans.timeline import (
    demand_anomalies,
    demand_trends,
    hotspots_rolling_window,
)
from embergrid.plans.variants import (
    hotspots_distance_weighted,
    hotspots_dropoff_passengers,
    hotspots_land_mask,
    zone_hotspots,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    centre,
    make_trip_between,
    make_trip,
    write_tables,
    make_zone,
)

N_CELLS = 40 * 55 * 31
CORNER = ("2015-01-01 00:05", centre(0, 0))


def single_cell_score(block_cells, n_cells=N_CELLS):
    """Return the Gi* z-score of a block that contains the only non-empty cell."""
    return math.sqrt((n_cells - block_cells) / block_cells)


def make_square_zone(zone_id, row, col, size, name=None):
    """Build a zone covering `size` by `size` grid squares."""
    corners = [
        (row, col),
        (row, col + size),
        (row + size, col + size),
        (row + size, col),
    ]
    return make_zone(
        zone_id,
        *(
            (40.5 + lat_idx / 100, -74.25 + lon_idx / 100)
            for lat_idx, lon_idx in corners
        ),
        name=name,
    )


def test_distance_decay_weights_are_truncated_at_grid_boundary(spark, tmp_path):
    def compute_z_score(cell_weight, *weights_by_axis):
        weight_sum, weight_sq_sum = (
            math.prod(sum(w**power for w in axis) for axis in weights_by_axis)
            for power in (1, 2)
        )
        return (cell_weight * N_CELLS - weight_sum) / math.sqrt(
            N_CELLS * weight_sq_sum - weight_sum**2
        )

    edge_weights = (1, 0.5, 0.25)
    near_edge_weights = (0.5, 1, 0.5, 0.25)
    neighbor_z = compute_z_score(0.5, edge_weights, edge_weights, near_edge_weights)
    top_df = hotspots_distance_weighted(
        spark, write_tables(tmp_path, trips=[make_trip(*CORNER)])
    ).filter("rank <= 4")
    expected = [
        (1, 0, 0, 0, compute_z_score(1, *[edge_weights] * 3)),
        (2, 0, 0, 1, neighbor_z),
        (3, 0, 1, 0, neighbor_z),
        (4, 1, 0, 0, neighbor_z),
    ]
    assert_same_rows(top_df, expected)


def test_land_mask_excludes_water_cells_from_scoring(spark, tmp_path):
    trips = [make_trip("2015-01-01", centre(10, 10))] + [
        make_trip("2015-01-01", centre(9, 10))
    ] * 50
    top_df = hotspots_land_mask(
        spark,
        write_tables(tmp_path, trips=trips, zones=[make_square_zone(1, 10, 10, 3)]),
    ).filter("rank <= 2")
    assert_same_rows(
        top_df,
        [
            (1, 10, 10, 0, 8, 279, single_cell_score(8, 279)),
            (2, 10, 10, 1, 12, 279, single_cell_score(12, 279)),
        ],
    )


def test_passengers_are_counted_on_dropoff_day(spark, tmp_path):
    trips = [
        make_trip_between(
            "2015-01-31 23:55", 600, (0.0, 0.0), centre(0, 0), passenger_count=n
        )
        for n in (0, 2, 9, 10, None)
    ]
    top_df = hotspots_dropoff_passengers(
        spark, write_tables(tmp_path, trips=trips)
    ).filter("rank <= 2")
    assert_same_rows(
        top_df,
        [
            (1, 0, 0, 0, 11, single_cell_score(8)),
            (2, 0, 0, 1, 0, single_cell_score(12)),
        ],
    )


def test_scores_adjacent_and_isolated_zones(spark, tmp_path):
    zones = [
        make_square_zone(1, 0, 0, 2, "West"),
        make_square_zone(2, 0, 2, 2),
        make_square_zone(3, 0, 4, 2),
        make_square_zone(4, 20, 20, 2),
    ]
    scores_df = zone_hotspots(
        spark, write_tables(tmp_path, trips=[make_trip(*CORNER)] * 4, zones=zones)
    )
    inv_sqrt3 = math.sqrt(1 / 3)
    expected = [
        (1, "West", 4, 2, 1.0),
        (2, None, 0, 3, inv_sqrt3),
        (3, None, 0, 2, -1.0),
        (4, None, 0, 1, -inv_sqrt3),
    ]
    assert_same_rows(scores_df, expected)


def test_plateau_yields_single_peak_at_first_cell(spark, tmp_path):
    peaks_df = hotspot_peaks(
        spark,
        write_tables(
            tmp_path,
            trips=[make_trip(*CORNER), make_trip("2015-01-11", centre(20, 30))],
        ),
    )
    scale = math.sqrt((N_CELLS - 1) / (2 * N_CELLS - 4))
    corner_z, interior_z = (
        scale * (N_CELLS - 2 * size) / math.sqrt(size * (N_CELLS - size))
        for size in (8, 27)
    )
    assert_same_rows(
        peaks_df, [(1, 0, 0, 0, 1, corner_z), (2, 19, 29, 9, 0, interior_z)]
    )


def test_day_enters_and_exits_rolling_window(spark, tmp_path):
    hotspots_df = hotspots_rolling_window(
        spark, write_tables(tmp_path, trips=[make_trip("2015-03-01", centre(0, 0))])
    )
    day_filter = "end_day IN (DATE '2015-02-28', DATE '2015-03-01', DATE '2015-03-11', DATE '2015-03-31', DATE '2015-04-01')"
    expected = [
        (2, 28, 0, None),
        (3, 1, 30, single_cell_score(8)),
        (3, 11, 19, single_cell_score(12)),
        (3, 31, 0, single_cell_score(8)),
    ]
    top_df = hotspots_df.filter(f"rank = 1 AND {day_filter}").selectExpr(
        "month(end_day)", "day(end_day)", "t_idx", "z"
    )
    assert_same_rows(top_df, [*expected, (4, 1, 0, None)])


def test_trends_for_linear_growth_and_single_early_trip(spark, tmp_path):
    mondays = [at("2015-01-05") + timedelta(weeks=week) for week in range(25)]
    trips = [
        make_trip(monday, centre(1, 1))
        for week, monday in enumerate(mondays)
        for _ in range(2 * week)
    ]
    trends_df = demand_trends(
        spark,
        write_tables(
            tmp_path,
            trips=[*trips, make_trip(mondays[0], centre(2, 2)), make_trip(*CORNER)],
        ),
    )
    rising_z = 299 / math.sqrt(25 * 24 * 55 / 18)
    single_trip_z = -23 / math.sqrt((25 * 24 * 55 - 24 * 23 * 53) / 18)
    assert_same_rows(
        trends_df, [(1, 1, 300, rising_z, 2.0), (2, 2, -24, single_trip_z, 0.0)]
    )


def test_detects_spike_and_outage_against_four_week_baseline(spark, tmp_path):
    trips = [
        make_trip(f"2015-01-{day:02}", centre(1, 1))
        for day in (1, 8, 15, 22)
        for _ in range(24)
    ]
    trips += [make_trip("2015-05-05", centre(2, 2))] * 4 + [
        make_trip("2015-05-06", centre(2, 2))
    ] * 3
    outage_rows = [
        (1, 1, day, 0, 24.0, -4.8) for day in (date(2015, 1, 29), date(2015, 2, 5))
    ]
    anomalies_df = demand_anomalies(spark, write_tables(tmp_path, trips=trips))
    assert_same_rows(
        anomalies_df, [*outage_rows, (2, 2, date(2015, 5, 5), 4, 0.0, 4.0)]
    )


def test_kernel_is_clipped_to_one_quadrant_at_corner_pixel(spark, tmp_path):
    surface_df = kernel_density_surface(
        spark,
        write_tables(
            tmp_path, trips=[make_trip("2015-01-01", centre(0, 0, 0.001))] * 2
        ),
    )
    kernel_terms = {
        (i, j): 1 - (111 * i / 300) ** 2 - (84.4 * j / 300) ** 2
        for i, j in product(range(4), repeat=2)
    }
    expected = [
        (*pixel, 2, 6 / (math.pi * 0.09) * term**2)
        for pixel, term in kernel_terms.items()
        if term > 0
    ]
    assert len(expected) == 11
    assert_same_rows(surface_df, expected)


def test_trip_profile_aggregates_entire_block(spark, tmp_path):
    trip_specs = [
        ("01 09:00", 0, 1, 500),
        ("01 09:30", 0, 1, 900),
        ("02 07:00", 1, 2, -100),
        ("02 07:59", 1, None, None),
    ]
    trips = [
        make_trip(f"2015-01-{time}", centre(n, n), fleet_id=fleet, fare_cents=fare)
        for time, n, fleet, fare in trip_specs
    ]
    profile_df = hotspot_trip_profile(
        spark,
        write_tables(tmp_path, trips=[*trips, make_trip("2015-01-20", centre(30, 30))]),
    )
    assert_same_rows(profile_df.filter("rank = 1"), [(1, 0, 0, 0, 4, 2, 700.0, 7)])


def test_top_five_destination_shares_exclude_out_of_bounds_dropoffs(spark, tmp_path):
    dropoffs = (
        [centre(9, 9)] * 3
        + [centre(20, 20)] * 2
        + [centre(1, col) for col in range(5)]
        + [(0.0, 0.0)] * 4
    )
    trips = [
        make_trip_between("2015-01-01", 600, centre(20, 20), dropoff)
        for dropoff in dropoffs
    ]
    destinations_df = hotspot_destinations(spark, write_tables(tmp_path, trips=trips))
    expected = [
        (1, 9, 9, 3, 0.3),
        (2, 20, 20, 2, 0.2),
        (3, 1, 0, 1, 0.1),
        (4, 1, 1, 1, 0.1),
        (5, 1, 2, 1, 0.1),
    ]
    assert_same_rows(destinations_df, [(20, 20, *row) for row in expected])
