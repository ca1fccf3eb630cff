"""Non-negative matrix factorization (NMF) of demand into patterns, each a spatial factor times a temporal factor."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, posexplode

from embergrid.grid import Grid
from embergrid.models.fitting import round_to_float32, sum_over_rows
from embergrid.operators.cube import series
from embergrid.runtime import materialize_with_metric, create_small_df

_SCHEMA = "pattern INT, axis STRING, position INT, weight DOUBLE"


def factorise(
    counts: DataFrame, grid: Grid, k: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Return the `weight` of every non-empty grid square and every time layer in each of `k` patterns, strongest first.

    `axis` is 'square' (`position` is the square ID) or 'layer'; each pattern's layer weights sum to 1. Uses alternating
    least squares: executors solve for the spatial factors and return k-by-layers sums, from which the driver updates
    the temporal factors. Iteration stops once the relative gain in explained sum of squares is at most `tolerance`.
    That sum is bounded, which guarantees convergence.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    spark = counts.sparkSession
    n_layers = grid.layers.size
    series_df = series(counts, n_layers).selectExpr(
        "*", f"int({grid.squares.cell_id()}) AS position"
    )
    series_df, n_squares = materialize_with_metric(series_df)
    if not n_squares:
        return create_small_df(spark, [], _SCHEMA)

    pooled_series = sum_over_rows(series_df.select("series"), _pool_by_peak).reshape(
        n_layers, n_layers
    )
    pooled_series = round_to_float32(pooled_series[pooled_series.any(axis=1)])
    temporal_factors, explained_ss = (
        _init_temporal_factors(
            pooled_series / np.sqrt(pooled_series.sum(axis=1, keepdims=True)), k
        ),
        0.0,
    )
    while True:
        sums = round_to_float32(
            sum_over_rows(
                series_df.select("series"),
                partial(_normal_equations, rhythms=temporal_factors),
            )
        )
        gram, cross = np.split(sums.reshape(k, k + n_layers), [k], axis=1)
        prev_explained_ss = explained_ss
        explained_ss = 2 * np.sum(cross * temporal_factors) - np.sum(
            gram * (temporal_factors @ temporal_factors.T)
        )
        temporal_factors = _normalize_factors(
            _solve_non_negative(gram, cross, temporal_factors)
        )[np.argsort(-np.diag(gram), kind="stable")]
        if explained_ss - prev_explained_ss <= tolerance * explained_ss:
            break

    @pandas_udf("ARRAY<DOUBLE>")
    def spatial_factors_udf(rows: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                round_to_float32(
                    _fit_spatial_factors(
                        np.array(rows.tolist(), float), temporal_factors
                    ).round(9)
                ).T
            )
        )

    spatial_df = series_df.select(
        "position", posexplode(spatial_factors_udf("series")).alias("place", "weight")
    )
    temporal_rows = [
        (pattern + 1, "layer", layer, weight)
        for (pattern, layer), weight in np.ndenumerate(temporal_factors)
    ]
    return create_small_df(spark, temporal_rows, _SCHEMA).union(
        spatial_df.selectExpr("place + 1", "'square'", "position", "weight")
    )


def _pool_by_peak(rows: np.ndarray) -> np.ndarray:
    """Sum the time series in `rows` by peak layer, weighting each series by its total.

    Once divided by the square root of its own total, a pooled series carries the same weight in a least-squares fit
    as its members combined.
    """
    pooled_series = np.zeros((rows.shape[1], rows.shape[1]))
    np.add.at(
        pooled_series, rows.argmax(axis=1), rows * rows.sum(axis=1, keepdims=True)
    )
    return pooled_series.ravel()


def _init_temporal_factors(
    rows: np.ndarray, k: int, n_iterations: int = 100
) -> np.ndarray:
    """Initialize temporal factors by greedily selecting the pooled series with the largest residual, then refine on all."""
    residuals, selected = rows, []
    for _ in range(k):
        pivot = (residuals * residuals).sum(axis=1).argmax()
        selected.append(rows[pivot])
        residuals = residuals - np.outer(
            residuals @ residuals[pivot], residuals[pivot]
        ) / max(residuals[pivot] @ residuals[pivot], 1e-12)
    temporal_factors = _normalize_factors(np.array(selected))
    spatial_factors = _fit_spatial_factors(rows, temporal_factors)
    for _ in range(n_iterations):
        temporal_factors = _solve_non_negative(
            spatial_factors @ spatial_factors.T,
            spatial_factors @ rows,
            temporal_factors,
            sweeps=3,
        )
        spatial_factors = _solve_non_negative(
            temporal_factors @ temporal_factors.T,
            temporal_factors @ rows.T,
            spatial_factors,
            sweeps=3,
        )
    return _normalize_factors(temporal_factors)


def _fit_spatial_factors(rows: np.ndarray, rhythms: np.ndarray) -> np.ndarray:
    return _solve_non_negative(
        rhythms @ rhythms.T, rhythms @ rows.T, np.zeros((len(rhythms), len(rows)))
    )


def _normal_equations(rows: np.ndarray, rhythms: np.ndarray) -> np.ndarray:
    spatial_factors = _fit_spatial_factors(rows, rhythms)
    return (spatial_factors @ np.hstack([spatial_factors.T, rows])).ravel()


def _solve_non_negative(
    gram: np.ndarray, cross: np.ndarray, initial: np.ndarray, sweeps: int = 100
) -> np.ndarray:
    """Solve non-negative least squares from the normal equations by coordinate descent, vectorized over columns."""
    solution = initial.copy()
    for _ in range(sweeps):
        for row in np.flatnonzero(np.diag(gram)):
            solution[row] = np.maximum(
                solution[row] + (cross[row] - gram[row] @ solution) / gram[row, row], 0
            )
    return solution


def _normalize_factors(rhythms: np.ndarray) -> np.ndarray:
    """Scale each temporal factor in `rhythms` to sum to 1. An all-zero factor becomes uniform."""
    rhythms = np.where(rhythms.any(axis=1, keepdims=True), rhythms, 1)
    return rhythms / rhythms.sum(axis=1, keepdims=True)
