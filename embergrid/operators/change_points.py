"""Change point detection for demand in each grid square, using optimal partitioning (Jackson et al., 2005)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS, series
from embergrid.runtime import materialize, task_count

_PERIOD_COLUMNS = [*SQUARE_KEYS, "first_t", "last_t", "observed", "expected"]
_PERIOD_SCHEMA = "lat_idx INT, lon_idx INT, first_t INT, last_t INT, observed BIGINT, expected DOUBLE"


@dataclass(frozen=True)
class SegmentationConfig:
    """Parameters for segmenting a time series into periods of at least `min_layers` layers.

    A period with observed count `c` and expected count `e` scores `c ln(c / e) - penalty`. Segmentations within
    `tolerance` of the best total score are tied. Ties go to the earliest start of the last period, then of the
    preceding period, and so on.
    """

    min_layers: int = 7
    penalty: float = 10.0
    tolerance: float = 1e-6

    def best_bounds(self, observed: np.ndarray, expected: np.ndarray) -> list[int]:
        """Return the start layer of each period in the optimal segmentation, followed by the number of layers."""
        prefix_sums = (
            np.concatenate([[0], np.cumsum(values)]) for values in (observed, expected)
        )
        observed_sums, expected_sums = (
            prefix_sum[:, None] - prefix_sum for prefix_sum in prefix_sums
        )
        ratios = np.divide(
            observed_sums,
            expected_sums,
            np.ones_like(expected_sums),
            where=observed_sums > 0,
        )
        scores = observed_sums * np.log(ratios) - self.penalty
        scores[~np.tri(len(scores), k=-self.min_layers, dtype=bool)] = -np.inf
        best_scores = np.zeros(len(scores))
        for end in range(1, len(scores)):
            best_scores[end] = (best_scores + scores[end]).max()
        bounds, slack = [len(observed)], self.tolerance
        while end := bounds[-1]:
            losses = best_scores[end] - (best_scores + scores[end])
            bounds.append(int(np.argmax(losses <= slack)))
            slack -= losses[bounds[-1]]
        return bounds[::-1]


def detect_change_points(
    counts: DataFrame,
    grid: Grid,
    config: SegmentationConfig = SegmentationConfig(),
    season_length: int = 7,
) -> DataFrame:
    """Segment each non-empty square's time series into constant-level periods from `first_t` to `last_t`.

    A square's expected count is the layer total times the square's share across all layers in the same phase of
    `season_length`. Weekly seasonality and citywide events such as storms are therefore not reported as change points.
    Each period has `observed` and `expected` counts and their `ratio`, which is null if `expected` is zero. Only the
    per-layer totals are collected to the driver.
    """
    n_layers = grid.layers.size
    counts = materialize(counts)
    if not 1 <= config.min_layers <= n_layers:
        raise ValueError(
            f"min_layers must lie between 1 and the {n_layers} layers of the grid"
        )
    layer_totals = np.zeros(n_layers)
    phases = np.arange(n_layers) % season_length
    for layer, total in counts.groupBy("t_idx").sum("cnt").collect():
        layer_totals[layer] = total

    def segment_series(
        square_key: tuple[int, int], observed: np.ndarray
    ) -> Iterator[tuple]:
        expected = (
            np.bincount(phases, observed)[phases]
            * layer_totals
            / np.maximum(np.bincount(phases, layer_totals), 1)[phases]
        )
        for start, end in pairwise(config.best_bounds(observed, expected)):
            yield *square_key, start, end - 1, observed[start:end].sum(), expected[
                start:end
            ].sum()

    def segment_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keyed_series = zip(
                batch[SQUARE_KEYS].itertuples(index=False), batch["series"]
            )
            yield pd.DataFrame(
                [
                    period
                    for record in keyed_series
                    for period in segment_series(*record)
                ],
                columns=_PERIOD_COLUMNS,
            )

    series_df = series(
        counts.repartition(task_count(counts.sparkSession), *SQUARE_KEYS), n_layers
    )
    return series_df.mapInPandas(segment_partition, _PERIOD_SCHEMA).selectExpr(
        "*", "try_divide(observed, expected) AS ratio"
    )
