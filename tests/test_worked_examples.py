"""Test small grids against hand-computed results."""

import math
from datetime import date, timedelta

import numpy as np

from embergrid.grid import Envelope
from embergrid.layers import DateSteps
from embergrid.operators.hexagons import HexGrid, score_hexagons
from embergrid.operators.history import (
    classify_emerging,
    compare_periods,
    find_hot_episodes,
)
from embergrid.operators.robustness import find_critical_distances, compute_hit_rates
from embergrid.operators.scan_statistic import find_strongest_outbreaks
from embergrid.plans.cube import count_pyramid
from embergrid.runtime import create_small_df
from tests.support.compare import assert_same_rows
from tests.support.frames import make_counts_df, make_lattice, make_unit_grid
from tests.support.tables import centre, make_trip, write_tables


def days(n_days):
    return DateSteps(date(2015, 1, 1), date(2015, 1, 1) + timedelta(n_days - 1))


def places(spark, *series):
    """Return the counts and a 40x80 grid, empty except for one time series at each of columns 5, 15, ... of row 5."""
    cube = np.zeros((40, 80, len(series[0])), int)
    cube[5, 5 : 10 * len(series) : 10] = series
    return make_counts_df(spark, cube), make_unit_grid(40, 80, days(cube.shape[2]))


def select_test_squares(df, *columns):
    return df.filter("lat_idx = 5 AND lon_idx % 10 = 5").selectExpr(
        "lon_idx div 10", *columns
    )


def test_classifies_all_seven_emerging_hotspot_categories(spark):
    series_by_category = {
        "new": [0, 0, 0, 50],
        "former": [50, 50, 50, 0],
        "consecutive": [0, 0, 50, 50],
        "sporadic": [50, 0, 0, 50],
        "intensifying": [30, 45, 70, 100],
        "diminishing": [100, 70, 45, 30],
        "persistent": [40, 80, 80, 50],
    }
    classified_df = classify_emerging(
        *places(spark, *series_by_category.values()), steady_layers=4, strong_trend=6
    )
    assert_same_rows(
        select_test_squares(classified_df, "category"), enumerate(series_by_category)
    )


def test_zero_count_day_ends_episode(spark):
    episodes_df = find_hot_episodes(*places(spark, [7, 9, 0, 4]))
    peak_z = math.sqrt((3200 - 9) / 9)
    expected = [(0, 0, 1, 16, peak_z), (0, 3, 3, 4, peak_z)]
    assert_same_rows(
        select_test_squares(episodes_df, "first_t", "last_t", "cnt", "peak_z"), expected
    )


def test_period_comparison_labels_hotspots_gained_lost_and_kept(spark):
    changes_df = compare_periods(*places(spark, [0, 9], [9, 0], [9, 9]))
    assert_same_rows(
        select_test_squares(changes_df, "status"), enumerate(["gained", "lost", "kept"])
    )


def test_hit_rate_and_lift(spark):
    assert_same_rows(
        compute_hit_rates(*places(spark, [9, 3], [0, 9])),
        [(1, 9, 12, 0.25, 0.25 * 3200 / 9)],
    )


def test_critical_distance_differs_for_point_and_area_hotspots(spark):
    counts = np.zeros((40, 80), int)
    counts[5, 5], counts[3:8, 43:48] = 100, 20
    distances_df = find_critical_distances(
        make_counts_df(spark, counts), make_lattice(counts)
    )
    assert_same_rows(
        select_test_squares(distances_df, "reach", "nbr_sum"),
        [(0, 0, 100), (4, 2, 500)],
    )


def test_outbreak_ties_prefer_smallest_and_shortest_window(spark):
    llr = 4 * math.log(4 / 2) + 4 * math.log(4 / 6)
    expected = [
        (start, length, 5, col, 0, 4, 2.0, llr)
        for start, length, col in ((0, 1, 5), (1, 2, 15), (2, 1, 15))
    ]
    assert_same_rows(
        find_strongest_outbreaks(*places(spark, [4, 0, 0], [0, 0, 4])), expected
    )


def test_boundary_hexagons_count_only_adjacent_neighbors(spark):
    grid = HexGrid(Envelope(0, 2.5, 0, 3, 1, 1), width=1, layers=days(1))
    centres = {
        (row, col): (col + row % 2 / 2, row * math.sqrt(3) / 2)
        for row, col in np.ndindex(4, 4)
    }
    counts = {cell: 2**idx for idx, cell in enumerate(centres)}
    rows = [(*cell, 0, cnt) for cell, cnt in counts.items()]
    scores_df = score_hexagons(
        create_small_df(spark, rows, "hex_row INT, hex_col INT, t_idx INT, cnt BIGINT"),
        grid,
    )
    neighborhoods = {
        a: [counts[b] for b in centres if math.dist(centres[a], centres[b]) < 1.01]
        for a in centres
    }
    expected = [
        (*cell, len(neighbor_counts), sum(neighbor_counts))
        for cell, neighbor_counts in neighborhoods.items()
    ]
    assert_same_rows(
        scores_df.select("hex_row", "hex_col", "nbr_cells", "nbr_sum"), expected
    )


def test_pyramid_writes_partition_with_all_pickups_per_zoom_level(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        trips=[make_trip("2015-01-05", centre(row, 0, 0.001)) for row in (0, 1, 2)],
    )
    pyramid_df = count_pyramid(spark, tables_dir, f"{tmp_path}/levels")
    expected = [(0, 1)] * 3 + [(1, 2), (1, 1)] + [(level, 3) for level in range(2, 10)]
    assert_same_rows(pyramid_df.select("zoom_level", "cnt"), expected)
    assert len(list(tmp_path.glob("levels/zoom_level=*"))) == 10
