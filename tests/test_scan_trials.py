"""Test the scan statistic's Monte Carlo trials against exact permutations and a brute-force window scan."""

import itertools
import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from embergrid.layers import DateSteps
from embergrid.operators import scan_trials
from embergrid.operators.scan_trials import (
    CubeScanner,
    sample_permuted_cube,
    compute_outbreak_p_values,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import make_counts_df, make_unit_grid


def max_likelihood_ratio(cube, max_radius, max_layers):
    max_llr, total = -1.0, cube.sum()
    for (start_layer, row, col), radius, extra_layers in itertools.product(
        np.ndindex(cube.shape), range(max_radius + 1), range(max_layers)
    ):
        block = cube[
            :,
            max(row - radius, 0) : row + radius + 1,
            max(col - radius, 0) : col + radius + 1,
        ]
        days = slice(start_layer, start_layer + extra_layers + 1)
        c = block[days].sum()
        e = block.sum() * cube[days].sum() / total
        if c > e:
            max_llr = max(
                max_llr,
                c * math.log(c / e) + (total - c) * math.log((total - c) / (total - e)),
            )
    return max_llr


def all_permuted_cubes(cube):
    layers, *squares = np.repeat(np.argwhere(cube), cube[cube > 0], axis=0).T
    for permuted_layers in sorted(set(itertools.permutations(layers))):
        permuted = np.zeros_like(cube)
        np.add.at(permuted, (permuted_layers, *squares), 1)
        yield permuted


def test_sampled_cubes_match_exact_permutation_distribution():
    cube = np.array([[[2, 0, 0]], [[1, 1, 0]], [[0, 1, 1]]])
    rng = np.random.default_rng(0)
    exact = Counter(tuple(permuted.ravel()) for permuted in all_permuted_cubes(cube))
    sampled = Counter(
        tuple(sample_permuted_cube(cube.sum(0), cube.sum((1, 2)), rng).ravel())
        for _ in range(5000)
    )
    assert sampled.keys() == exact.keys()
    assert all(
        abs(sampled[key] / 5000 - exact[key] / exact.total()) < 0.02 for key in exact
    )


def test_sampling_preserves_marginal_totals_beyond_32_bits():
    square_totals = np.array([[7, 0], [2, 1]]) * 10**10
    layer_totals = np.array([4, 0, 6]) * 10**10
    cube = sample_permuted_cube(square_totals, layer_totals, np.random.default_rng(1))
    assert (cube.sum(0) == square_totals).all() and (
        cube.sum((1, 2)) == layer_totals
    ).all()


@pytest.mark.parametrize("rate", [0.05, 2, 900])
def test_pruning_keeps_windows_that_reach_llr_threshold(rate):
    cube = np.random.default_rng(2).poisson(rate, (9, 5, 6))
    max_llr = max_likelihood_ratio(cube, 2, 7)
    for threshold in (0, max_llr * (1 - 1e-6)):
        assert CubeScanner(cube.sum(0), cube.sum((1, 2)), 2, 7, threshold).highest(
            cube
        ) == pytest.approx(max_llr)


def test_p_values_match_exact_permutations_for_any_task_count(spark, monkeypatch):
    cube = np.array([[[3, 0, 0]], [[0, 2, 1]], [[0, 1, 1]]])
    grid = make_unit_grid(1, 3, DateSteps(date(2015, 1, 1), date(2015, 1, 3)))
    results = []
    counts_df = make_counts_df(spark, cube.transpose(1, 2, 0))
    for n_tasks in (1, 3):
        monkeypatch.setattr(
            scan_trials, "task_count", lambda _, n_tasks=n_tasks: n_tasks
        )
        outbreaks_df = compute_outbreak_p_values(
            counts_df, grid, max_radius=1, max_layers=2
        )
        results.append(collect_rows(outbreaks_df.select("llr", "p_value")))
    assert_same_rows(*results, tolerance=0)
    max_llrs = np.array(
        [max_likelihood_ratio(permuted, 1, 2) for permuted in all_permuted_cubes(cube)]
    )
    assert len(results[0]) == 3
    for llr, p_value in results[0]:
        assert p_value == pytest.approx((max_llrs >= llr - 1e-9).mean(), abs=0.05)
