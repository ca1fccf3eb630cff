"""Test trip analyses against hand-computed results for small synthetic datasets."""

import math

from embergrid.operators.autocorrelation import correlogram, local_moran
from embergrid.operators.robustness import compute_alignment_sensitivity
from embergrid.operators.sketches import estimate_destinations
from embergrid.plans.cube import count_slice, zscore_slice
from embergrid.plans.estimates import distinct_destinations
from embergrid.plans.places import stuck_gps_points
from embergrid.plans.study import MAP_GRID
from embergrid.plans.variants import (
    hotspots_cleaned,
    hotspots_per_fleet,
    net_flow_spots,
    tip_rate_spots,
)
from embergrid.streaming.busiest import BusiestSquares
from tests.support.compare import assert_same_rows
from tests.support.frames import make_counts_df, make_lattice, make_points_df
from tests.support.tables import centre, make_table_df, make_trip, write_tables

FIRST_CORNER = ("2015-01-01 00:05", centre(0, 0))
LAST_CORNER = ("2015-01-31 00:05", centre(39, 54))


def single_cell_score(neighbourhood_size):
    """Return the z-score of a neighbourhood that contains the cube's only non-empty cell."""
    return math.sqrt((40 * 55 * 31 - neighbourhood_size) / neighbourhood_size)


def test_slices_pivot_cells_into_lat_rows_and_lon_columns(spark, tmp_path):
    tables = write_tables(
        tmp_path, trips=[make_trip(*FIRST_CORNER), make_trip(*FIRST_CORNER)]
    )

    def select_corner(slice_df):
        return slice_df.filter("lat_idx < 2").select("lat_idx", "lon_0", "lon_1")

    corner_z, adjacent_z, diagonal_z = (
        round(single_cell_score(n_cells), 2) for n_cells in (8, 12, 18)
    )
    assert_same_rows(
        select_corner(count_slice(spark, tables, layer=0)), [(0, 2, 0), (1, 0, 0)]
    )
    assert_same_rows(
        select_corner(zscore_slice(spark, tables, layer=0)),
        [(0, corner_z, adjacent_z), (1, adjacent_z, diagonal_z)],
    )


def test_fleets_are_scored_independently(spark, tmp_path):
    trips = [make_trip(*FIRST_CORNER)] * 9 + [
        make_trip(*LAST_CORNER, fleet_id=2),
        make_trip(*FIRST_CORNER, fleet_id=None),
    ]
    top_hotspots_df = (
        hotspots_per_fleet(spark, write_tables(tmp_path, trips=trips))
        .filter("rank = 1")
        .drop("rank")
    )
    assert_same_rows(
        top_hotspots_df,
        [
            (1, 0, 0, 0, 9, single_cell_score(8)),
            (2, 39, 54, 30, 1, single_cell_score(8)),
        ],
    )


def test_cleaning_ranks_two_distinct_trips_above_cells_inflated_by_duplicates(
    spark, tmp_path
):
    trips = [make_trip(*FIRST_CORNER)] * 5 + [
        make_trip(*FIRST_CORNER, fare_cents=0),
        make_trip(*LAST_CORNER),
        make_trip(*LAST_CORNER),
    ]
    top_hotspot_df = hotspots_cleaned(
        spark, write_tables(tmp_path, trips=trips)
    ).filter("rank = 1")
    assert_same_rows(
        top_hotspot_df.select("lat_idx", "lon_idx", "t_idx", "raw_rank"),
        [(39, 54, 30, 9)],
    )


def test_net_flow_reports_shortage_at_pickup_and_surplus_at_dropoff(spark, tmp_path):
    lat, lon = LAST_CORNER[1]
    spots_df = net_flow_spots(
        spark,
        write_tables(
            tmp_path, trips=[make_trip(*FIRST_CORNER, dropoff_lat=lat, dropoff_lon=lon)]
        ),
    )
    assert_same_rows(
        spots_df.filter("rank = 1").drop("rank", "z"),
        [("shortage", 0, 0, 0, 1), ("surplus", 39, 54, 0, -1)],
    )


def test_tip_rate_excludes_cells_without_card_trips(spark, tmp_path):
    trips = [
        make_trip("2015-01-05", centre(5, 10 * n), tip_cents=100 * n)
        for n in (1, 2, 3)
        for _ in range(30)
    ]
    spots_df = tip_rate_spots(spark, write_tables(tmp_path, trips=trips))
    assert_same_rows(
        spots_df.select("lon_idx", "z"),
        [(10, -math.sqrt(1.5)), (20, 0.0), (30, math.sqrt(1.5))],
    )


def test_stuck_gps_point_requires_five_trips_and_half_of_block_total(spark, tmp_path):
    trips = []
    for lat_idx, n_stuck, n_others in ((0, 5, 5), (10, 5, 6), (20, 4, 0)):
        lat, lon = centre(lat_idx, 0, 0.001)
        trips += [
            make_trip(f"2015-01-0{1 + n % 3}", (lat, lon), fleet_id=n % 2)
            for n in range(n_stuck)
        ] * 2
        trips += [
            make_trip("2015-01-09", (lat + (n + 1) * 1e-5, lon))
            for n in range(n_others)
        ]
    assert_same_rows(
        stuck_gps_points(spark, write_tables(tmp_path, trips=trips)),
        [(*centre(0, 0, 0.001), 5, 10, 3, 2)],
    )


def test_only_hotspot_core_is_hot_under_all_grid_alignments(spark):
    sensitivity_df = compute_alignment_sensitivity(
        make_points_df(spark, [make_trip("2015-01-05", centre(21, 21, 0.005))]),
        MAP_GRID,
    )
    assert_same_rows(
        sensitivity_df.groupBy("hot_alignments").count(), [(4, 25), (2, 20), (1, 4)]
    )


def test_local_moran_classifies_clusters_and_outliers_in_single_row_grid(spark):
    counts = [[4, 4, 0, 4, 0, 0]]
    result_df = local_moran(make_counts_df(spark, counts), make_lattice(counts)).filter(
        "lon_idx NOT IN (1, 4)"
    )
    expected = [(0, 1.0, "HH"), (2, -1.0, "LH"), (3, -1.0, "HL"), (5, 1.0, "LL")]
    assert_same_rows(result_df.select("lon_idx", "local_i", "quadrant"), expected)


def test_correlogram_of_alternating_cells_is_negative_at_lag_one_and_positive_at_lag_two(
    spark,
):
    counts = [[4, 0, 4, 0]]
    result_df = correlogram(
        make_counts_df(spark, counts), make_lattice(counts), max_distance=2
    )
    assert_same_rows(result_df, [(1, 6, -1.0, 1.5, 0.0), (2, 4, 1.0, 0.0, 1.0)])


def test_stored_sketches_merge_across_selected_months(spark, tmp_path):
    dropoff_lat_indices_by_month = {1: (1, 2), 2: (2, 3), 3: (4,)}
    trips = [
        make_trip(
            f"2015-0{month}-05", centre(5, 5), dropoff_lat=centre(lat_idx, 0, 0.001)[0]
        )
        for month, lat_indices in dropoff_lat_indices_by_month.items()
        for lat_idx in lat_indices
    ]
    distinct_destinations(
        spark, write_tables(tmp_path, trips=trips), f"{tmp_path}/sketches"
    )
    winter_sketches_df = spark.read.parquet(f"{tmp_path}/sketches").filter(
        "month < '2015-03-01'"
    )
    assert_same_rows(
        estimate_destinations(winter_sketches_df, "'winter'"), [(5, 5, "winter", 4, 3)]
    )


def test_busiest_squares_are_published_after_each_batch(spark, tmp_path):
    job = BusiestSquares(spark, str(tmp_path))

    def run_batch(batch_id, square, n_trips):
        trips = [make_trip("2015-01-05 08:00", centre(*square)) for _ in range(n_trips)]
        job.store(job.prepare(make_table_df(spark, "trips", trips)), batch_id)
        return job.result().drop("window_start")

    assert_same_rows(run_batch(0, (1, 1), 1), [(1, 1, 1, 1)] * 4)
    assert_same_rows(run_batch(1, (2, 2), 2), [(1, 2, 2, 2), (2, 1, 1, 1)] * 4)
