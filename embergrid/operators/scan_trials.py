"""Monte Carlo p-values for the space-time permutation scan.

Permuting the dates among all points preserves the marginal totals per square and per layer. Each trial therefore
samples its cube from those totals alone, at a cost that depends on the grid size and barely on the number of points.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.joins import join_summary
from embergrid.operators.scan_statistic import (
    log_likelihood_ratio,
    find_strongest_outbreaks,
)
from embergrid.runtime import materialize, materialize_with_metric, task_count

# Tolerance factor, so that a trial that ties with an outbreak counts as reaching it despite floating-point error.
_TIE = 1 - 1e-12
_TIGHTENING_STEPS = 3


def compute_outbreak_p_values(
    counts: DataFrame,
    grid: Grid,
    trials: int = 999,
    seed: int = 0,
    max_radius: int = 2,
    max_layers: int = 7,
) -> DataFrame:
    """Return the rows of `find_strongest_outbreaks` with a Monte Carlo `p_value`.

    The p-value estimates how often a permuted cube contains any window with at least the same `llr`. Trials are
    distributed across the executors and seeded by trial ID, so the result does not depend on the cluster.
    """
    counts, spark = materialize(counts), counts.sparkSession
    outbreaks, min_llr = materialize_with_metric(
        find_strongest_outbreaks(counts, grid, max_radius, max_layers), "min(llr)"
    )
    if min_llr is None:
        return outbreaks.selectExpr("*", "1D AS p_value")
    square_totals = _marginal_totals(counts, SQUARE_KEYS, (grid.n_lat, grid.n_lon))
    layer_totals = _marginal_totals(counts, ["t_idx"], (grid.layers.size,))

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = CubeScanner(
            square_totals, layer_totals, max_radius, max_layers, max(min_llr, 0) * _TIE
        )
        for batch in batches:
            generators = (
                np.random.default_rng([seed, trial])
                for trial in batch["id"].to_pylist()
            )
            maxima = [
                scanner.highest(sample_permuted_cube(square_totals, layer_totals, rng))
                for rng in generators
            ]
            yield pa.record_batch({"highest": pa.array(maxima, pa.float64())})

    trial_ids = spark.range(trials, numPartitions=min(trials, task_count(spark)))
    maxima = trial_ids.mapInArrow(run_trials, "highest DOUBLE").agg(
        expr("collect_list(highest) AS maxima")
    )
    exceedances = f"size(filter(maxima, highest -> highest >= llr * {double(_TIE)}))"
    with_maxima = join_summary(outbreaks, materialize(maxima, as_table=True))
    return with_maxima.selectExpr(
        *outbreaks.columns, f"(1 + {exceedances}) / {trials + 1} AS p_value"
    )


def sample_permuted_cube(
    square_totals: np.ndarray, layer_totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts by layer and square under a uniform permutation of the layers among all points.

    Each layer draws a binomial sample of the remaining points, then removes or adds random points to match its
    total. Every point is equally likely to be selected, so the sampling is exact.
    """
    occupied = np.flatnonzero(square_totals)
    remaining = square_totals.ravel()[occupied]
    cube = np.zeros(
        (len(layer_totals), square_totals.size), np.min_scalar_type(remaining.sum() + 1)
    )
    for layer in np.flatnonzero(layer_totals):
        sampled = rng.binomial(remaining, layer_totals[layer] / remaining.sum())
        if shortfall := layer_totals[layer] - sampled.sum():
            cumulative_counts = np.cumsum(
                remaining - sampled if shortfall > 0 else sampled
            )
            points = rng.choice(
                cumulative_counts[-1], abs(shortfall), replace=False, shuffle=False
            )
            np.add.at(
                sampled,
                cumulative_counts.searchsorted(points, "right"),
                np.sign(shortfall),
            )
        cube[layer, occupied] = sampled
        remaining -= sampled
    return cube.reshape(-1, *square_totals.shape)


class CubeScanner:
    """Finds the maximum log-likelihood ratio of a cube with the given marginal totals, if it is at least `min_llr`.

    The totals determine each window's expected count, and hence a lower bound on the count needed to reach `min_llr`.
    Logarithms are computed only for the few windows that meet that bound.
    """

    def __init__(
        self,
        square_totals: np.ndarray,
        layer_totals: np.ndarray,
        max_radius: int,
        max_layers: int,
        min_llr: float,
    ) -> None:
        self._total = total = float(layer_totals.sum())
        lengths = range(1, min(max_layers, len(layer_totals)) + 1)
        self._times = [
            np.convolve(layer_totals, np.ones(length), "valid") for length in lengths
        ]
        self._places = [
            _block_sums(square_totals[None], radius)[0]
            for radius in range(max_radius + 1)
        ]
        self._least = [
            [
                self._least_counts(
                    np.outer(period_totals, block_totals) / total, min_llr
                )
                for period_totals in self._times
            ]
            for block_totals in self._places
        ]

    def highest(self, cube: np.ndarray) -> float:
        """Return the maximum ratio over windows with an excess, or a value below `min_llr` if none reaches it."""
        max_llr = -1.0
        for radius, block_totals in enumerate(self._places):
            observed = block_sums = _block_sums(cube, radius)
            for extra_layers, (period_totals, min_counts) in enumerate(
                zip(self._times, self._least[radius])
            ):
                observed = (
                    observed[:-1] + block_sums[extra_layers:]
                    if extra_layers
                    else block_sums
                )
                start, centre = np.divmod(
                    np.flatnonzero(observed >= min_counts), len(block_totals)
                )
                expected = period_totals[start] * block_totals[centre] / self._total
                ratios = log_likelihood_ratio(
                    observed[start, centre].astype(float), expected, self._total
                )
                max_llr = ratios.max(initial=max_llr)
        return float(max_llr)

    def _least_counts(self, expected: np.ndarray, min_llr: float) -> np.ndarray:
        """Return a lower bound on the count that each window needs to reach `min_llr`.

        An excess x over an expected count e has a ratio of at most x * x * (1 / 2e + 1 / (total - e)). The
        resulting bound is then tightened in unit increments.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            excess = np.sqrt(
                min_llr / (0.5 / expected + 1 / np.maximum(self._total - expected, 0))
            )
            min_counts = np.maximum(np.floor(expected + excess), np.floor(expected) + 1)
            for _ in range(_TIGHTENING_STEPS):
                min_counts += (
                    log_likelihood_ratio(min_counts, expected, self._total) < min_llr
                )
        return np.minimum(min_counts, self._total + 1).astype(
            np.min_scalar_type(int(self._total) + 1)
        )


def _block_sums(cube: np.ndarray, radius: int) -> np.ndarray:
    """For each layer and centre, sum the squares within `radius` on both axes."""
    n_layers, n_lat, n_lon = cube.shape
    padded = np.pad(cube, [(0, 0), (radius, radius), (radius, radius)])
    lat_sums = sum(
        padded[:, offset : offset + n_lat] for offset in range(2 * radius + 1)
    )
    return sum(
        lat_sums[:, :, offset : offset + n_lon] for offset in range(2 * radius + 1)
    ).reshape(n_layers, -1)


def _marginal_totals(
    counts: DataFrame, index_columns: list[str], shape: tuple[int, ...]
) -> np.ndarray:
    totals = np.zeros(shape, np.int64)
    for *index, total in counts.groupBy(*index_columns).sum("cnt").collect():
        totals[tuple(index)] = total
    return totals
