"""The space-time permutation scan statistic (Kulldorff et al., PLoS Medicine 2(3), 2005)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.neighborhoods import nested_block_sums
from embergrid.operators.ranking import top
from embergrid.runtime import materialize

_WINDOW_SCHEMA = """
    first_t INT, n_layers INT, lat_idx INT, lon_idx INT, radius INT, observed BIGINT, expected DOUBLE, llr DOUBLE"""


def find_strongest_outbreaks(
    counts: DataFrame, grid: Grid, max_radius: int = 2, max_layers: int = 7
) -> DataFrame:
    """For each starting layer `first_t`, return the window whose excess has the highest log-likelihood ratio `llr`.

    A window is a block of squares over `n_layers` layers. Its `expected` count is its squares' overall share
    of those layers' total. Ties are broken by smaller radius, then shorter duration, then centre.

    Spark computes the block sums per layer. A pandas UDF then evaluates sliding windows of every length for each
    grid column of centres and keeps the best per starting layer, so the full set of windows never becomes rows.
    """
    counts = materialize(counts)
    layer_totals = np.zeros(grid.layers.size)
    for t_idx, total in counts.groupBy("t_idx").sum("cnt").collect():
        layer_totals[t_idx] = total

    def scan_column(block_sums: pd.DataFrame) -> pd.DataFrame:
        centres, row = np.unique(block_sums["lat_idx"], return_inverse=True)
        results = []
        for radius in range(max_radius + 1):
            series = np.zeros((len(centres), len(layer_totals)))
            series[row, block_sums["t_idx"]] = block_sums[f"within_{radius}"]
            for n_layers in range(1, min(max_layers, len(layer_totals)) + 1):
                first_t, best_rows, *stats = _best_window_per_start(
                    series, layer_totals, n_layers
                )
                window = (
                    first_t,
                    n_layers,
                    centres[best_rows],
                    block_sums["lon_idx"].iloc[0],
                    radius,
                )
                results.append(np.column_stack(np.broadcast_arrays(*window, *stats)))
        windows = np.concatenate(results)
        windows = windows[np.argsort(-windows[:, -1], kind="stable")]
        return pd.DataFrame(windows[np.unique(windows[:, 0], return_index=True)[1]])

    block_sums = nested_block_sums(counts, grid.squares, max_radius, by=["t_idx"])
    candidates = block_sums.groupBy("lon_idx").applyInPandas(
        scan_column, _WINDOW_SCHEMA
    )
    return top(
        candidates, [desc("llr"), "radius", "n_layers", *SQUARE_KEYS], 1, ["first_t"]
    ).drop("rank")


def log_likelihood_ratio(
    observed: np.ndarray, expected: np.ndarray, total: float
) -> np.ndarray:
    """Return the Poisson log-likelihood ratio of the `observed` counts against the `expected` counts."""
    outside_log_ratio = np.log1p((expected - observed) / (total - expected))
    return (
        observed * np.log(observed / expected) + (total - observed) * outside_log_ratio
    )


def _best_window_per_start(
    series: np.ndarray, layer_totals: np.ndarray, n_layers: int
) -> tuple[np.ndarray, ...]:
    """Return (start, best row, observed, expected, llr) arrays for the starts at which any row has an excess."""
    total = layer_totals.sum()
    observed = _sliding_sums(series, n_layers)
    marginal_products = np.outer(
        series.sum(axis=1), _sliding_sums(layer_totals, n_layers)
    )
    expected = marginal_products / total
    has_excess = observed * total > marginal_products
    llr = np.full(observed.shape, -np.inf)
    llr[has_excess] = log_likelihood_ratio(
        observed[has_excess], expected[has_excess], total
    )
    starts = np.flatnonzero(has_excess.any(axis=0))
    best_rows = llr.argmax(axis=0)[starts]
    return (
        starts,
        best_rows,
        observed[best_rows, starts],
        expected[best_rows, starts],
        llr[best_rows, starts],
    )


def _sliding_sums(values: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = np.cumsum(np.insert(values, 0, 0, axis=-1), axis=-1)
    return prefix_sums[..., length:] - prefix_sums[..., :-length]
