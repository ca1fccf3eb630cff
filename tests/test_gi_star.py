"""Test the Gi* statistic on boundary cases, closed-form results, and random cubes against a dense NumPy reference."""

import math
from datetime import date
from functools import reduce

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import DataFrame

from embergrid import DateSteps, Envelope, Grid, HourOfWeek, find_hotspots
from embergrid.operators import gi_star, pruning
from embergrid.operators.gi_star import (
    compute_moments,
    score_all_cells,
    score_layers,
    find_top_cells,
)
from embergrid.operators.grid_requests import (
    validate_requests,
    find_hotspots_per_request,
)
from embergrid.operators.points import tag
from embergrid.plans.variants import hotspots_per_fleet
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import (
    AXIS_NAMES,
    make_counts_df,
    make_lattice,
    make_points_df,
    make_unit_grid,
)
from tests.support.tables import centre, make_table_df, make_trip, write_tables
from tests.support.work import measured_work

N_CELLS = 68_200


def collect_ranking(hotspots_df):
    return [
        row[1:]
        for row in sorted(collect_rows(hotspots_df.select("rank", *AXIS_NAMES, "z")))
    ]


def test_default_grid():
    assert Grid().lattice.shape == (40, 55, 31)
    assert Grid().label_offsets == (4050, -7425)
    assert Grid(cell_size=0.02).lattice.shape == (20, 28, 31)
    assert DateSteps(date(2009, 1, 1), date(2015, 6, 30), 7).size == 339


@pytest.mark.parametrize(
    "make",
    [
        lambda: Envelope(1, 0, 0, 1),
        lambda: Envelope(0, 1, math.nan, 1),
        lambda: Grid(cell_size=0),
        lambda: Grid(cell_size=1e-12),
        lambda: DateSteps(date(2015, 1, 2), date(2015, 1, 1)),
        lambda: DateSteps(date(2015, 1, 1), date(2015, 1, 2), 0),
    ],
)
def test_invalid_grid_parameters_raise(make):
    with pytest.raises(ValueError):
        make()


def test_points_on_edges_and_grid_lines(spark):
    cases = [
        ("2015-01-01", (40.50, -74.25), (True, 0, 0, 0)),
        ("2015-01-31", (40.90, -73.70), (True, 39, 54, 30)),
        ("2015-01-01", (40.51, -74.23), (True, 0, 1, 0)),
        ("2015-01-01", (40.52, -74.24), (True, 2, 1, 0)),
        ("2015-01-01", (40.900001, -73.985), (False, None, None, 0)),
        ("2015-01-01", (40.755, -74.250001), (False, None, None, 0)),
        ("2014-06-15", (40.755, -73.985), (True, 25, 26, 14)),
        (None, (math.nan, None), (False, None, None, None)),
    ]
    points_df = make_points_df(
        spark, [make_trip(time, position) for time, position, _ in cases]
    )
    assert collect_rows(tag(points_df, Grid()).select("inside", *AXIS_NAMES)) == [
        cell for _, _, cell in cases
    ]


@pytest.mark.parametrize("weight", [1, 50_000, 4 * 10**12])
def test_single_occupied_cell_matches_closed_form_for_any_weight(spark, weight):
    points_df = make_points_df(spark, [make_trip("2015-01-15", centre(25, 26))])
    ranked = collect_ranking(find_hotspots(points_df, weight=f"{weight}L"))
    neighborhood = [
        (i, j, t) for i in (24, 25, 26) for j in (25, 26, 27) for t in (13, 14, 15)
    ]
    corners = [(i, j, t) for i in (0, 39) for j in (0, 54) for t in (0, 30)]
    assert [row[:3] for row in ranked] == neighborhood + corners + [
        (0, 0, t) for t in range(1, 16)
    ]
    scores = (
        [math.sqrt((N_CELLS - 27) / 27)] * 27
        + [-math.sqrt(8 / (N_CELLS - 8))] * 8
        + [-math.sqrt(12 / (N_CELLS - 12))] * 15
    )
    assert [row[3] for row in ranked] == pytest.approx(scores, abs=1e-9)


def test_smaller_corner_neighborhoods_score_highest(spark):
    ranked = collect_ranking(
        find_hotspots(
            make_points_df(spark, [make_trip("2015-01-01", centre(0, 0))]), k=8
        )
    )
    sizes = [8, 12, 12, 12, 18, 18, 18, 27]
    assert [row[3] for row in ranked] == pytest.approx(
        [math.sqrt((N_CELLS - size) / size) for size in sizes]
    )


def test_empty_grid_returns_first_cells_with_null_scores(spark):
    ranked = collect_ranking(
        find_hotspots(make_points_df(spark, [make_trip("2015-01-01", (0.0, 0.0))]))
    )
    assert ranked == [(0, *divmod(n, 31), None) for n in range(50)]


def test_empty_layer_keeps_its_rows(spark):
    grid = make_unit_grid(1, 4, DateSteps(date(2015, 1, 1), date(2015, 1, 2)))
    scores_df = score_layers(
        make_counts_df(spark, [[[3, 0], [0, 0], [0, 0], [0, 0]]]), grid
    )
    assert_same_rows(
        scores_df.filter("t_idx = 1").select("lon_idx", "cnt", "z"),
        [(j, 0, None) for j in range(4)],
    )


def test_supports_fractional_and_null_weights(spark):
    trips = [
        make_trip("2015-01-15", centre(n, n), trip_distance=miles)
        for n, miles in ((0, None), (9, 0.25), (9, None))
    ]
    hotspots_df = find_hotspots(
        make_points_df(spark, trips), Grid(layers=None), k=10, weight="trip_distance"
    )
    assert [
        row[1] for row in sorted(collect_rows(hotspots_df.select("rank", "nbr_sum")))
    ] == [0.25] * 9 + [0]


def test_hour_of_week_axis_wraps_around(spark):
    sunday_night_df = make_points_df(
        spark, [make_trip("2015-01-04 23:30", centre(5, 5))]
    )
    ranked = collect_ranking(
        find_hotspots(sunday_night_df, Grid(layers=HourOfWeek()), k=28)
    )
    assert [row[2] for row in ranked[:3]] == [0, 166, 167]
    assert ranked[27][:3] == (0, 0, 0)


def test_supports_grid_too_large_to_enumerate(spark):
    points_df = make_points_df(spark, [make_trip("2015-01-15", centre(25, 26))])
    ranked = collect_ranking(find_hotspots(points_df, Grid(cell_size=1e-8), k=29))
    assert [row[:3] for row in ranked[27:]] == [(0, 0, 0), (0, 0, 30)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=3, max_side=7),
        elements=st.integers(0, 9),
    ),
    st.integers(1, 60),
)
@example(np.full((3, 4, 2), 5), 7)
@example(np.arange(6).reshape(1, 1, 6), 9)
@example(np.eye(1, 210, 100, int).reshape(5, 6, 7), 120)
def test_random_cubes_match_dense_reference(spark, counts, k):
    counts_df = make_counts_df(spark, counts)
    lattice = make_lattice(counts)
    z = brute_force.gi_star(counts)
    expected = [
        (*cell, None if np.isnan(z[cell]) else z[cell])
        for cell in brute_force.rank_cells(z)
    ]
    assert_same_rows(
        score_all_cells(counts_df, lattice).select(*lattice.names, "z"), expected
    )
    top_k_df = find_top_cells(counts_df, lattice, k).select("rank", *lattice.names, "z")
    assert_same_rows(
        top_k_df, [(rank, *row) for rank, row in enumerate(expected[:k], start=1)]
    )


@pytest.mark.parametrize("k", [1, 6, 40])
def test_pruning_preserves_top_k(spark, monkeypatch, k):
    monkeypatch.setattr(pruning, "PRUNE_FROM_CELLS", 0)
    counts = np.random.default_rng(k).poisson(0.4, (22, 20, 12))
    counts[4:13, 5:11, 3:9] += 20
    counts[-2:, -2:, -2:] += 45
    counts[17, 2, 6] += 700
    counts_df = make_counts_df(spark, counts)
    lattice = make_lattice(counts)
    z = brute_force.gi_star(counts)
    expected = [
        (rank, *cell, z[cell])
        for rank, cell in enumerate(brute_force.rank_cells(z)[:k], start=1)
    ]
    assert_same_rows(
        find_top_cells(counts_df, lattice, k).select("rank", *AXIS_NAMES, "z"), expected
    )
    n_candidates = pruning.prune_to_top_k_candidates(
        counts_df, compute_moments(counts_df, lattice), lattice, k
    ).count()
    assert (n_candidates < np.count_nonzero(counts)) == (k < 40)


def make_grouped_counts_df(spark, cubes):
    fleet_dfs = (
        make_counts_df(spark, cube).selectExpr("*", f"{n} AS fleet_id")
        for n, cube in enumerate(cubes)
    )
    return reduce(DataFrame.union, fleet_dfs).coalesce(2)


def test_many_small_groups_are_shuffled_once_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(pruning, "PRUNE_FROM_CELLS", 0)
    cubes = np.random.default_rng(11).poisson(0.4, (6, 22, 20, 12))
    cubes[::2, 4:13, 5:11, 3:9] += 20
    cubes[::3, -2:, -2:, -2:] += 45
    inputs = (
        make_grouped_counts_df(spark, cubes),
        make_lattice(cubes[0]),
        6,
        ["fleet_id"],
    )
    with measured_work(spark) as metrics:
        actual = collect_rows(
            find_top_cells(*inputs).select("fleet_id", "rank", *AXIS_NAMES, "z")
        )
    expected = [
        (fleet_id, rank, *cell, z[cell])
        for fleet_id, z in enumerate(map(brute_force.gi_star, cubes))
        for rank, cell in enumerate(brute_force.rank_cells(z)[:6], start=1)
    ]
    assert_same_rows(actual, expected)
    assert 0 < metrics["shuffled_rows"] < 1.2 * np.count_nonzero(cubes)
    monkeypatch.setattr(gi_star, "CELLS_PER_TASK", 20_000)
    assert find_top_cells(*inputs).rdd.getNumPartitions() == math.ceil(
        27 * np.count_nonzero(cubes) / 20_000
    )


def test_prepartitioned_groups_are_pruned_to_same_candidates(spark):
    cubes = np.random.default_rng(12).poisson(0.3, (3, 22, 20, 12))
    cubes[0, 4:13, 5:11, 3:9] += 20
    cubes[1, :6, :6, :6] = 9
    counts_df = make_grouped_counts_df(spark, cubes)
    lattice = make_lattice(cubes[0])
    group_cols = ["fleet_id"]
    inputs = (
        counts_df.repartition(*group_cols),
        compute_moments(counts_df, lattice, group_cols),
        lattice,
        6,
        group_cols,
    )
    candidates = collect_rows(pruning.prune_to_top_k_candidates(*inputs))
    assert_same_rows(
        pruning.prune_to_top_k_candidates(*inputs, gathered=True), candidates
    )
    assert len(candidates) < np.count_nonzero(cubes)


def test_partitioning_by_fleet_preserves_top_k_with_tiny_fleets_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    trips = [make_trip("2015-01-15", centre(25, 26))] * 3 + [
        make_trip("2015-01-31", (40.9, -73.7), fleet_id=-2)
    ]
    trips += [
        make_trip("2015-01-15", centre(3, 3), fleet_id=None),
        make_trip(None, centre(3, 3), fleet_id=3),
    ]
    input_dir = write_tables(
        tmp_path, trips=[*trips, make_trip("2015-01-15", (math.nan, None), fleet_id=4)]
    )
    expected = collect_rows(hotspots_per_fleet(spark, input_dir))
    monkeypatch.setattr(pruning, "PRUNE_FROM_CELLS", 0)
    assert_same_rows(hotspots_per_fleet(spark, input_dir), expected, tolerance=0)
    assert len(expected) == 100


def test_pruning_is_independent_per_request(spark, monkeypatch):
    rng = np.random.default_rng(10)
    trips = [
        make_trip(f"2015-01-{rng.integers(1, 10):02}", rng.normal((40.7, -74.0), 0.02))
        for _ in range(4000)
    ]
    specs = [
        (n, 40.5, 40.9, -74.25, -73.7, size, 3 + n)
        for n, size in enumerate((0.001, 0.01, 0.03, 0.3))
    ]
    inputs = make_points_df(spark, trips), make_table_df(
        spark, "grid_specs", [*specs, (9, 0.0, 1.0, 0.0, 1.0, 0.5, 2)]
    )
    unpruned = collect_rows(find_hotspots_per_request(*inputs))
    monkeypatch.setattr(pruning, "PRUNE_FROM_CELLS", 0)
    assert_same_rows(find_hotspots_per_request(*inputs), unpruned, tolerance=0)


@pytest.mark.parametrize("prune_from", [0, pruning.PRUNE_FROM_CELLS])
def test_supports_request_whose_cell_count_overflows_int64(
    spark, monkeypatch, prune_from
):
    monkeypatch.setattr(pruning, "PRUNE_FROM_CELLS", prune_from)
    specs_df = make_table_df(
        spark, "grid_specs", [(1, 0.0, 1.0, 0.0, 4.0, 2.0**-60, 2)]
    )
    hotspots_df = find_hotspots_per_request(
        make_points_df(spark, [make_trip("2015-01-01", (1.0, 4.0))]), specs_df
    )
    last_row = 2**60 - 1
    last_column = 2**62 - 1
    n_cells = 2**122 * 31
    corner_z, edge_z = (
        math.sqrt(n_cells / neighborhood_size) for neighborhood_size in (8, 12)
    )
    assert_same_rows(
        hotspots_df,
        [
            (1, 1, last_row, last_column, 0, 1, corner_z),
            (1, 2, last_row - 1, last_column, 0, 0, edge_z),
        ],
    )


def test_validation_reports_error_for_each_invalid_request(spark):
    expected_errors = {
        (0, 1, 0, 1, 0.5, 1): None,
        (0, 1, None, 1, 0.5, 1): "a bound, cell_size or top_k is missing or not finite",
        (
            0,
            1,
            0,
            1,
            math.nan,
            1,
        ): "a bound, cell_size or top_k is missing or not finite",
        (1, 1, 0, 1, 0.5, 1): "an upper bound is not above its lower bound",
        (0, 1, 0, 1, 0, 1): "cell_size is not positive",
        (0, 1, 0, 1, 0.5, -3): "top_k is not positive",
        (0, 1, 0, 1, 1e-12, 1): None,
        (0, 1, 0, 1, 2.0**-63, 1): "cell_size is too small for 64-bit indices",
    }
    specs_df = make_table_df(
        spark, "grid_specs", [(n, *spec) for n, spec in enumerate(expected_errors)]
    )
    assert_same_rows(
        validate_requests(specs_df).select("spec_id", "problem"),
        enumerate(expected_errors.values()),
    )
