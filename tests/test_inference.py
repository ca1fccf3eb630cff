"""Test statistical significance and secondary hotspot detection against brute-force references."""

import itertools
import math

import numpy as np
import pytest

from embergrid.operators.peaks import find_secondary_hotspots
from embergrid.operators.significance import control_false_discoveries, permutation_test
from embergrid.plans import inference
from embergrid.runtime import create_small_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import make_counts_df, make_lattice


def benjamini_hochberg(z):
    p = np.maximum([math.erfc(abs(value) / math.sqrt(2)) for value in z], 1e-300)
    order, q = np.argsort(p), np.empty(len(p))
    q[order] = np.minimum.accumulate(
        (len(p) * p[order] / np.arange(1, len(p) + 1))[::-1]
    )[::-1]
    return (
        p,
        q,
        np.where(z < 0, -1, 1)
        * np.select([q <= 0.01, q <= 0.05, q <= 0.1], [99, 95, 90]),
    )


def test_significance_matches_benjamini_hochberg(spark, data_dir):
    z = brute_force.gi_star(
        brute_force.build_count_array(data_dir, layer="day")
    ).ravel()
    actual = np.array(
        sorted(collect_rows(inference.hotspot_significance(spark, data_dir))), float
    )
    np.testing.assert_allclose(
        actual[:, 3:], np.column_stack([z, *benjamini_hochberg(z)]), rtol=1e-8
    )


def test_fdr_correction_handles_cold_spots_ties_and_extreme_scores(spark):
    z = np.array([-50.0, 45.0, 30.0, -2.4, 2.4, 2.4, 1.85, -0.5, 0.0, 0.0])
    corrected_df = control_false_discoveries(
        create_small_df(spark, list(enumerate(z)), "id INT, z DOUBLE"), len(z)
    )
    expected = np.column_stack([range(len(z)), z, *benjamini_hochberg(z)])
    np.testing.assert_allclose(sorted(collect_rows(corrected_df)), expected, rtol=1e-10)
    assert set(expected[:, -1]) == {-99, 99, -95, 95, 90, 0}


def test_permutation_test_approximates_exact_p_value_excluding_focal_cell(spark):
    counts = np.array([[50, 9, 0, 0], [3, 0, 1, 0], [0, 2, 0, 7]])
    n_permutations = 19_999
    neighborhood_sizes = brute_force.sum_neighborhood(np.ones_like(counts)).astype(int)
    rows = collect_rows(
        permutation_test(
            make_counts_df(spark, counts), make_lattice(counts), n_permutations
        )
    )
    assert len(rows) == counts.size
    for i, j, cnt, nbr_sum, p_value in rows:
        draws = itertools.combinations(
            np.delete(counts, 4 * i + j), neighborhood_sizes[i, j] - 1
        )
        exact_p = np.mean([sum(draw) >= nbr_sum - cnt for draw in draws])
        assert p_value == pytest.approx(
            exact_p, abs=5 * math.sqrt(exact_p * (1 - exact_p) / n_permutations) + 1e-4
        )


def test_permutation_test_on_full_cube_matches_monte_carlo_reference(spark, data_dir):
    counts = brute_force.build_count_array(data_dir, layer="day")
    rows = sorted(collect_rows(inference.hotspot_permutation_test(spark, data_dir)))
    cnt, nbr_sum, p_value = np.array(rows)[:, 3:].T
    assert (cnt == counts.ravel()).all() and (
        nbr_sum == brute_force.sum_neighborhood(counts).ravel()
    ).all()
    assert (p_value[nbr_sum == cnt] == 1).all()
    neighborhood_sizes = brute_force.sum_neighborhood(np.ones_like(counts)).ravel()
    for size in (8, 12, 18, 27):
        sampled_sums = np.sort(
            np.random.default_rng(size).choice(cnt, (200_000, size - 1)).sum(axis=1)
        )
        expected_p = 1 - np.searchsorted(
            sampled_sums, (nbr_sum - cnt)[neighborhood_sizes == size]
        ) / len(sampled_sums)
        assert (
            abs(p_value[neighborhood_sizes == size] - expected_p)
            <= 6 * np.sqrt(expected_p * (1 - expected_p) / 999) + 0.005
        ).all()


def test_secondary_hotspots_match_brute_force(spark, data_dir):
    assert_same_rows(
        inference.secondary_hotspots(spark, data_dir),
        brute_force.select_non_overlapping_hotspots(
            brute_force.build_count_array(data_dir)
        ),
    )


@pytest.mark.parametrize("shortlist_size", [2, 12, 500])
def test_secondary_hotspots_are_exact_for_any_shortlist_size(spark, shortlist_size):
    counts = np.random.default_rng(1).pareto(0.7, (14, 15)).astype(int)
    hotspots_df = find_secondary_hotspots(
        make_counts_df(spark, counts), make_lattice(counts), 7, 1.0, shortlist_size
    )
    assert_same_rows(
        hotspots_df, brute_force.select_non_overlapping_hotspots(counts, 7, 1.0)
    )


def test_secondary_hotspot_search_stops_when_no_candidates_remain(spark):
    counts = np.array([[900, 0, 0, 40, 0, 0, 5, 0]])
    hotspots_df = find_secondary_hotspots(
        make_counts_df(spark, counts), make_lattice(counts), threshold=0.1
    )
    assert_same_rows(
        hotspots_df, brute_force.select_non_overlapping_hotspots(counts, threshold=0.1)
    )
