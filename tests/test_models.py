"""Test that models beat their baselines, report correct fit metrics, are deterministic and do not leak future data."""

from datetime import date

import numpy as np
import pytest

from embergrid import DateSteps, HourOfDay
from embergrid.models.centres import cluster_by_temporal_profile, find_waiting_points
from embergrid.models.forecasts import forecast_counts, predict_hot
from embergrid.models.mixture import fit_mixture
from embergrid.models.patterns import factorise
from embergrid.plans import learning
from embergrid.sources.result_files import read_published_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import make_counts_df, make_points_df, make_unit_grid
from tests.support.tables import centre, make_trip, write_tables

JUNE_START_DAY = 151
PLANS = [
    learning.pickup_centres,
    learning.pickup_mixture_model,
    learning.rhythm_clusters,
    learning.demand_patterns,
]


@pytest.fixture(scope="module")
def tables(request, data_root):
    """Return the input directory, using sf0.001 in place of edge-case datasets so accuracy is measured on unmodified data."""
    dataset = request.config.getoption("--tables")
    return str(
        data_root
        / ("sf0.001" if dataset in ("awkward", "sparse", "empty") else dataset)
    )


@pytest.fixture(scope="module")
def fitted(spark, tables):
    cache = {}

    def get_result(plan):
        if plan not in cache:
            cache[plan] = sorted(collect_rows(plan(spark, tables)))
        return cache[plan]

    return get_result


def mean_squared_error(predicted, actual):
    return np.mean(np.square(predicted - actual.astype(float)))


def test_forecast_beats_both_baselines_and_reports_all_errors(
    spark, tables, tmp_path, caplog
):
    counts = brute_force.build_count_array(tables, layer="date")
    output_dir = str(tmp_path)
    has_history = counts[:, :, :JUNE_START_DAY].any(axis=2)
    rows = sorted(collect_rows(learning.demand_forecast(spark, tables, output_dir)))
    days = [date(2015, 6, day) for day in range(1, 31)]
    assert [row[:3] for row in rows] == [
        (*cell, day) for cell in brute_force.cells_where(has_history) for day in days
    ]
    actual, predicted = np.array([row[3:] for row in rows]).T
    assert (actual == counts[has_history][:, JUNE_START_DAY:].ravel()).all() and (
        predicted >= 0
    ).all()
    week_ago = counts[has_history][:, JUNE_START_DAY - 7 : -7].ravel()
    assert mean_squared_error(predicted, actual) < min(
        mean_squared_error(0, actual), mean_squared_error(week_ago, actual)
    )
    errors = [
        mean_squared_error(forecast, actual) for forecast in (predicted, 0, week_ago)
    ]
    assert_same_rows(read_published_table(spark, output_dir), [errors])
    assert "mean squared errors" in caplog.text


def test_hotspot_probabilities_beat_three_baselines(tables, fitted):
    counts = brute_force.build_count_array(tables, layer="date")
    hot_mask = np.dstack(
        [brute_force.gi_star(counts[:, :, day]) >= 1.96 for day in range(181)]
    )
    is_hot, probability = np.array(
        [row[3:] for row in fitted(learning.hotspot_prediction)]
    ).T
    assert (is_hot == hot_mask[:, :, JUNE_START_DAY:].ravel()).all() and (
        (probability > 0) & (probability < 1)
    ).all()
    baselines = (
        0,
        hot_mask[:, :, JUNE_START_DAY - 1 : -1].ravel(),
        hot_mask[:, :, :JUNE_START_DAY].mean(axis=2).repeat(30),
    )
    assert mean_squared_error(probability, is_hot) < min(
        mean_squared_error(baseline, is_hot) for baseline in baselines
    )


@pytest.mark.parametrize(
    ("model", "column"), [(forecast_counts, "predicted"), (predict_hot, "probability")]
)
def test_predictions_do_not_leak_same_day_or_future_data(spark, model, column):
    rng = np.random.default_rng(8)
    grid = make_unit_grid(8, 8, DateSteps(date(2015, 1, 1), date(2015, 2, 19)))
    counts = rng.poisson(rng.pareto(2, (8, 8, 1)) + 0.5, (8, 8, 50))
    altered_counts = np.concatenate(
        [counts[:, :, :45], rng.poisson(9, (8, 8, 5))], axis=2
    )
    prediction_dfs = (
        model(make_counts_df(spark, cube), grid, 40).filter("t_idx <= 45")
        for cube in (counts, altered_counts)
    )
    assert_same_rows(
        *(df.select(*grid.lattice.names, column) for df in prediction_dfs), tolerance=0
    )


def test_cluster_centres_match_assigned_pickups(tables, fitted):
    coords = brute_force.read_pickups(tables)[["x", "y"]].to_numpy()
    rows = fitted(learning.pickup_centres)
    assert [row[0] for row in rows] == list(range(1, 51)) and rows == sorted(
        rows, key=lambda row: row[1:3]
    )
    sq_distances = np.square(coords[:, None] - np.array(rows)[:, 1:3]).sum(axis=2)
    nearest = sq_distances.argmin(axis=1)
    for cluster_idx, (_, x, y, cnt, sum_sq) in enumerate(rows):
        in_cluster = nearest == cluster_idx
        assert cnt == in_cluster.sum() > 0 and sum_sq == pytest.approx(
            sq_distances[in_cluster, cluster_idx].sum()
        )
        assert np.linalg.norm(coords[in_cluster].mean(axis=0) - (x, y)) <= 100
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.02 * np.square(coords - coords.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_positions", [1, 4, 9])
def test_clustering_handles_few_tightly_packed_positions(spark, n_positions):
    trips = [
        make_trip("2015-01-01", (40.7 + n * 1e-6, -74.0))
        for n in range(n_positions)
        for _ in range(1 + 20 * (n == 0))
    ]
    rows = collect_rows(find_waiting_points(make_points_df(spark, trips), k=6))
    assert len({row[1:3] for row in rows}) == len(rows) == min(n_positions, 6)
    assert sum(row[3] for row in rows) == len(trips) and all(row[3] for row in rows)


def assert_valid_mixture(rows, coords):
    density = 0
    for _, weight, x, y, var_x, var_y, cov_xy, _ in rows:
        covariance = np.array([[var_x, cov_xy], [cov_xy, var_y]])
        offset = coords - (x, y)
        assert weight > 0 and np.linalg.eigvalsh(covariance).min() >= 100
        sq_mahalanobis = (offset @ np.linalg.inv(covariance) * offset).sum(axis=1)
        density = density + weight * np.exp(-sq_mahalanobis / 2) / (
            2 * np.pi * np.sqrt(np.linalg.det(covariance))
        )
    weights = [row[1] for row in rows]
    assert (
        len(rows) == 20
        and weights == sorted(weights, reverse=True)
        and sum(weights) == pytest.approx(1, abs=1e-12)
    )
    assert [row[-1] for row in rows] == pytest.approx(
        [np.log(density).mean()] * 20, abs=1e-8
    )


def test_mixture_beats_single_gaussian(tables, fitted):
    coords = brute_force.read_pickups(tables)[["x", "y"]].to_numpy()
    rows = fitted(learning.pickup_mixture_model)
    assert_valid_mixture(rows, coords)
    baseline_log_likelihood = -1 - np.log(
        2 * np.pi * np.sqrt(np.linalg.det(np.cov(coords.T, bias=True)))
    )
    assert rows[0][-1] >= baseline_log_likelihood + 1


def test_identical_positions_do_not_collapse_mixture_covariance(spark):
    rows = sorted(
        collect_rows(
            fit_mixture(
                make_points_df(spark, [make_trip("2015-01-01", centre(0, 0))] * 30)
            )
        )
    )
    assert_valid_mixture(rows, np.array([[422.0, 555.0]]))


def test_temporal_profile_clusters_are_converged_and_compact(tables, fitted):
    pickups = brute_force.read_pickups(tables)
    hourly_counts = brute_force.tally(
        [pickups.i, pickups.j, pickups.pickup_ts.dt.hour], (40, 55, 24)
    )
    is_busy = hourly_counts.sum(axis=2) >= max(10, len(pickups) / 1000)
    rows = fitted(learning.rhythm_clusters)
    assert [row[:3] for row in rows] == [
        (*cell, hourly_counts[cell].sum()) for cell in brute_force.cells_where(is_busy)
    ]
    profiles = hourly_counts[is_busy] / hourly_counts[is_busy].sum(
        axis=1, keepdims=True
    )
    labels = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        profiles[:, None] - [profiles[labels == n].mean(axis=0) for n in range(1, 6)],
        axis=2,
    )
    assigned_distances = distances[range(len(rows)), labels - 1]
    np.testing.assert_allclose([row[4] for row in rows], assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (
        np.square(assigned_distances).sum()
        <= 0.7 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_identical_temporal_profiles_share_a_cluster(spark):
    counts = np.zeros((1, 4, 24), int)
    counts[0, :, 8], counts[0, :, 22] = (10, 0, 30, 1), (10, 15, 30, 0)
    clusters_df = cluster_by_temporal_profile(
        make_counts_df(spark, counts), make_unit_grid(1, 4, HourOfDay())
    )
    assert_same_rows(
        clusters_df, [(0, 0, 20, 1, 0.0), (0, 1, 15, 2, 0.0), (0, 2, 60, 1, 0.0)]
    )


def factors(rows):
    """Extract and validate the spatial and temporal factor matrices (one row per pattern) from sorted result rows."""
    spatial, temporal = (
        [row[3] for row in rows if (row[1] == "square") == is_spatial]
        for is_spatial in (True, False)
    )
    spatial = np.reshape(spatial, (4, -1))
    temporal = np.reshape(temporal, (4, -1))
    assert spatial.min() >= 0 and temporal.min() >= 0
    np.testing.assert_allclose(temporal.sum(axis=1), 1, atol=1e-12)
    return spatial, temporal


def test_factorisation_is_close_to_best_rank_four_approximation(tables, fitted):
    pickups = brute_force.read_pickups(tables)
    rows = fitted(learning.demand_patterns)
    hour_of_week = 24 * pickups.pickup_ts.dt.weekday + pickups.pickup_ts.dt.hour
    counts = brute_force.tally([55 * pickups.i + pickups.j, hour_of_week], (2200, 168))
    occupied = np.flatnonzero(counts.any(axis=1))
    factor_keys = [("hour", n) for n in range(168)] + [("square", n) for n in occupied]
    assert [row[:3] for row in rows] == [
        (pattern, *key) for pattern in range(1, 5) for key in factor_keys
    ]
    spatial, temporal = factors(rows)
    sq_singular_values = np.linalg.svd(counts[occupied], compute_uv=False) ** 2
    assert (
        np.square(spatial.T @ temporal - counts[occupied]).sum()
        <= sq_singular_values[4:].sum() + sq_singular_values[1:4].sum() / 4
    )


def test_factorisation_reconstructs_single_cell(spark):
    counts = np.arange(24).reshape(1, 1, 24)
    spatial, temporal = factors(
        sorted(
            collect_rows(
                factorise(
                    make_counts_df(spark, counts), make_unit_grid(1, 1, HourOfDay())
                )
            )
        )
    )
    np.testing.assert_allclose(spatial.T @ temporal, counts[0], atol=1e-4)


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_refitting_on_repartitioned_trips_gives_same_model(
    spark, tables, fitted, tmp_path, plan
):
    spark.read.parquet(f"{tables}/trips.parquet").repartition(5).write.parquet(
        f"{tmp_path}/trips.parquet"
    )
    assert_same_rows(plan(spark, str(tmp_path)), fitted(plan))


@pytest.mark.parametrize(
    "plan", [*PLANS, learning.demand_forecast], ids=lambda plan: plan.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert collect_rows(plan(spark, write_tables(tmp_path))) == []


def test_empty_input_gives_zero_hotspot_probability(spark, tmp_path):
    predictions_df = learning.hotspot_prediction(spark, write_tables(tmp_path))
    assert collect_rows(predictions_df.groupBy("is_hot", "probability").count()) == [
        (False, 0.0, 66_000)
    ]
