"""A Gaussian mixture model that represents demand as overlapping elliptical hot spots.

MLlib's implementation has no variance floor, so one stuck GPS receiver can collapse a component onto a point. This
expectation-maximization (EM) implementation enforces a floor and runs the E-step on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from embergrid.grid import NEW_YORK, Envelope
from embergrid.models.centres import init_centroids
from embergrid.models.fitting import (
    aggregate_to_patches,
    project_points,
    round_to_float32,
    sum_over_rows,
)
from embergrid.runtime import (
    materialize,
    materialize_with_metric,
    repartition_if_small,
    create_small_df,
)

_SCHEMA = """
    component INT, weight DOUBLE, x DOUBLE, y DOUBLE, var_x DOUBLE, var_y DOUBLE, cov_xy DOUBLE, mean_loglik DOUBLE"""
_PATCH_METRES = 100.0
_INIT_METRES = 500.0
# Pseudocount added to every component so that no weight reaches zero.
_PRIOR_WEIGHT = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Weights (k), means (k, 2) and covariance matrices (k, 2, 2) of bivariate Gaussian components."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def explain(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log density and the component responsibilities for each position."""
        (var_x, cov_xy), (_, var_y) = self.covariances.T
        determinant = var_x * var_y - cov_xy**2
        dx = positions[:, :1] - self.means[:, 0]
        dy = positions[:, 1:] - self.means[:, 1]
        mahalanobis_sq = (
            var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy
        ) / determinant
        log_probs = (
            np.log(self.weights / (2 * np.pi * np.sqrt(determinant)))
            - mahalanobis_sq / 2
        )
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_probs - max_log_prob)
        normalizer = scaled_probs.sum(axis=1, keepdims=True)
        return (max_log_prob + np.log(normalizer)).ravel(), scaled_probs / normalizer

    def expect(self, patches: np.ndarray) -> np.ndarray:
        """E-step: return the log-likelihood of `patches`, then each component's moments about its current mean."""
        weight, x, y, var_x, var_y, cov_xy = patches.T[:, :, None]
        log_density, responsibilities = self.explain(patches[:, 1:3])
        mass = weight * responsibilities
        dx = x - self.means[:, 0]
        dy = y - self.means[:, 1]
        moments = (1, dx, dy, dx * dx + var_x, dy * dy + var_y, dx * dy + cov_xy)
        return np.concatenate(
            [log_density @ weight, *((mass * moment).sum(axis=0) for moment in moments)]
        )

    def maximise(self, moments: np.ndarray, min_variance: float) -> "Mixture":
        """M-step: refit the mixture to the moments from `expect`, with at least `min_variance` in every direction."""
        mass, *sums = moments.reshape(6, -1)
        mass = round_to_float32(mass + _PRIOR_WEIGHT)
        dx, dy, xx, yy, xy = np.round(sums / mass, 3)
        raw_covariances = np.array(
            [[xx - dx * dx, xy - dx * dy], [xy - dx * dy, yy - dy * dy]]
        ).T
        eigenvalues, eigenvectors = np.linalg.eigh(raw_covariances)
        floored_eigenvalues = np.maximum(eigenvalues, min_variance * (1 + 1e-6))
        covariances = (
            eigenvectors
            * floored_eigenvalues[:, None, :]
            @ eigenvectors.transpose(0, 2, 1)
        )
        return Mixture(
            mass / mass.sum(), self.means + np.column_stack([dx, dy]), covariances
        )


def fit_mixture(
    points: DataFrame,
    k: int = 20,
    envelope: Envelope = NEW_YORK,
    min_variance: float = 100.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Fit a Gaussian mixture and return each `component`'s `weight`, mean and covariance in metres, and `mean_loglik`.

    Components are ordered by descending weight. Cheap EM iterations over 100-metre patches provide a warm start. EM
    then runs on all points until the log-likelihood improves by less than `tolerance` per point. The variance floor
    bounds the likelihood, which guarantees convergence.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    projected_df = materialize(
        repartition_if_small(project_points(points, envelope)), as_table=True
    )
    patches_df, n_points = materialize_with_metric(
        aggregate_to_patches(projected_df, _PATCH_METRES), "sum(weight)"
    )
    if not n_points:
        return create_small_df(points.sparkSession, [], _SCHEMA)
    means = np.resize(init_centroids(patches_df, ["x", "y"], k, _INIT_METRES), (k, 2))
    mixture = Mixture(
        np.full(k, 1 / k), means, np.tile(_INIT_METRES**2 * np.eye(2), (k, 1, 1))
    )
    for rows in (
        patches_df,
        projected_df.selectExpr(
            "1 AS weight", "x", "y", "0 AS var_x", "0 AS var_y", "0 AS cov_xy"
        ),
    ):
        mixture, loglik = _run_em(mixture, rows, min_variance, tolerance * n_points)
    components = np.column_stack(
        [
            mixture.weights,
            mixture.means,
            mixture.covariances.reshape(k, 4)[:, [0, 3, 1]],
        ]
    )
    sorted_components = components[np.argsort(-mixture.weights, kind="stable")]
    rows = [
        (rank, *values, round(loglik / n_points, 10))
        for rank, values in enumerate(sorted_components, start=1)
    ]
    return create_small_df(points.sparkSession, rows, _SCHEMA)


def _run_em(
    mixture: Mixture, patches_df: DataFrame, min_variance: float, min_gain: float
) -> tuple[Mixture, float]:
    """Run EM until an iteration improves by less than `min_gain`, and return the mixture and its log-likelihood."""
    prev_loglik = -np.inf
    while (stats := sum_over_rows(patches_df, mixture.expect))[
        0
    ] - prev_loglik >= min_gain:
        mixture = mixture.maximise(stats[1:], min_variance)
        prev_loglik = stats[0]
    return mixture, stats[0]
