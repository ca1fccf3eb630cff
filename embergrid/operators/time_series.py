"""Trend tests and anomaly detection on each square's time series of counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array, double
from embergrid.functions.statistics import (
    mann_kendall,
    mann_kendall_variance,
    middle,
    sorted_pairwise_slopes,
)
from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS, series
from embergrid.operators.neighborhoods import scatter_to_neighbors


def compute_trend_tests(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return each non-empty square's Mann-Kendall `trend`, its z-score `trend_z`, and Theil-Sen `slope` per layer."""
    stats = series(counts, grid.layers.size).selectExpr(
        *SQUARE_KEYS,
        f"{mann_kendall('series')} AS trend",
        f"{mann_kendall_variance('series')} AS variance",
        f"{sorted_pairwise_slopes('series')} AS slopes",
    )
    trend_z = "coalesce(try_divide(trend - sign(trend), sqrt(variance)), 0) AS trend_z"
    return stats.selectExpr(
        *SQUARE_KEYS, "trend", trend_z, f"{middle('slopes')} AS slope"
    )


def detect_seasonal_anomalies(
    counts: DataFrame,
    grid: Grid,
    season: int = 7,
    n_seasons: int = 4,
    threshold: float = 4.0,
) -> DataFrame:
    """Return cells that deviate from their `baseline`, the median of the same phase in the last `n_seasons` seasons.

    `score` is the deviation in Poisson standard deviations. Each count is replicated to the later cells whose
    baseline depends on it, so an empty cell is scored exactly when its history contains a count.
    """
    lags = [season * seasons_back for seasons_back in range(n_seasons + 1)]
    lagged = scatter_to_neighbors(
        counts, grid.lattice.axes[-1:], [(lag,) for lag in lags]
    ).filter(f"t_idx >= {lags[-1]}")
    current, *history = (f"sum(if(t_idx_step = {lag}, cnt, 0))" for lag in lags)
    cells = lagged.groupBy(*grid.lattice.names).agg(
        expr(f"{current} AS cnt"), expr(f"sort_array({array(history)}) AS history")
    )
    scored = cells.selectExpr(
        "* EXCEPT (history)", f"{middle('history')} AS baseline"
    ).selectExpr("*", "(cnt - baseline) / sqrt(baseline + 1) AS score")
    return scored.filter(f"abs(score) >= {double(threshold)}")
