"""Ride duration prediction from pickup time and pickup and dropoff locations.

Log duration is modelled as the sum of distance, time-of-day and location effects. The fit uses Huber loss so that
outliers, such as a meter left running, do not inflate every prediction. Each iteration aggregates the normal
equations over all rides, and predictions are plain SQL expressions.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from embergrid.functions.clock import MICROS_PER_SECOND
from embergrid.functions.literals import array, double
from embergrid.grid import Envelope
from embergrid.models.fitting import round_to_float32, sum_over_rows
from embergrid.operators.rides import LONGEST_SECONDS, SHORTEST_SECONDS
from embergrid.runtime import materialize_with_metric

PLACE_KNOTS = 6
DAILY_HARMONICS = 4
# Log-scale residuals above this threshold are penalized linearly instead of quadratically.
HUBER_DELTA = 0.2
# Ridge penalty on the time and location effects, equivalent to this many rides with zero effect.
SHRINKAGE = 5.0
MAX_ITERATIONS = 100

_DISTANCE_TERMS = [
    "1D",
    "ln(km + 0.1D)",
    "ln(km + 1)",
    "ln(km + 5)",
    "ln(street_km + 0.5D)",
]
_TIME_TERMS = [
    f"{trig_fn}({k} * day_angle)"
    for k in range(1, DAILY_HARMONICS + 1)
    for trig_fn in ("sin", "cos")
]
_PLACE_TERMS = [
    f"greatest(0D, 1 - abs(knot_row - {row})) * greatest(0D, 1 - abs(knot_col - {col}))"
    for row, col in np.ndindex(PLACE_KNOTS, PLACE_KNOTS)
]
_TERMS = [*_DISTANCE_TERMS, *_TIME_TERMS, *_PLACE_TERMS]
_RIDGE_PENALTIES = np.where(
    np.arange(len(_TERMS)) < len(_DISTANCE_TERMS), 0.01, SHRINKAGE
)


@dataclass(frozen=True)
class DurationModel:
    """Fitted term `weights`, plus a baseline least-squares regression of seconds on kilometres."""

    envelope: Envelope
    weights: np.ndarray
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, rides: DataFrame, envelope: Envelope, tolerance: float = 0.003
    ) -> "DurationModel":
        """Fit on all `rides` with durations, iterating until the RMS change in log predictions is below `tolerance`.

        If `rides` is empty, the model predicts the minimum duration.
        """
        baseline_expr = "struct(count(1), avg(km), avg(actual_seconds), regr_slope(actual_seconds, km))"
        features_df, (n_rides, mean_km, mean_seconds, slope) = materialize_with_metric(
            _extract_features(rides, envelope), baseline_expr, as_table=True
        )
        weights = np.zeros(len(_TERMS))
        slope = slope or 0.0
        if not n_rides:
            return cls(envelope, weights, SHORTEST_SECONDS, slope)
        train_df = features_df.selectExpr(
            f"{array(_TERMS)} AS terms", "ln(actual_seconds) AS target"
        )
        for iteration in range(MAX_ITERATIONS):
            sums = sum_over_rows(
                train_df, partial(_normal_equations, weights if iteration else None)
            )
            gram, moments = np.split(sums.reshape(len(_TERMS), -1), [-1], axis=1)
            prev_weights = weights
            weights = round_to_float32(
                np.linalg.solve(gram + np.diag(_RIDGE_PENALTIES), moments.ravel())
            )
            if (weights - prev_weights) @ gram @ (
                weights - prev_weights
            ) < tolerance**2 * gram[0, 0]:
                return cls(envelope, weights, mean_seconds - slope * mean_km, slope)
        raise RuntimeError(
            f"the duration model did not settle in {MAX_ITERATIONS} passes"
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Return `trip_id`, `actual_seconds`, `predicted_seconds` and `baseline_seconds` for rides with durations."""
        log_duration_expr = " + ".join(
            f"{double(weight)} * {term}" for weight, term in zip(self.weights, _TERMS)
        )
        return _extract_features(rides, self.envelope).selectExpr(
            "trip_id",
            "actual_seconds",
            f"least(greatest(exp({log_duration_expr}), {SHORTEST_SECONDS}D), {LONGEST_SECONDS}D) AS predicted_seconds",
            f"{double(self.intercept)} + {double(self.slope)} * km AS baseline_seconds",
        )


def duration_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of `rides` and the mean absolute errors of the `model` and the `baseline`."""
    return predictions.selectExpr(
        "count(1) AS rides",
        "avg(abs(predicted_seconds - actual_seconds)) AS model",
        "avg(abs(baseline_seconds - actual_seconds)) AS baseline",
    )


def _extract_features(rides: DataFrame, envelope: Envelope) -> DataFrame:
    delta_lat = "dropoff_lat - pickup_lat"
    delta_lon = "dropoff_lon - pickup_lon"

    def knot_position_expr(axis: str, low: float, high: float) -> str:
        return f"((pickup_{axis} + dropoff_{axis}) / 2 - {double(low)}) * {double((PLACE_KNOTS - 1) / (high - low))}"

    return rides.selectExpr(
        "trip_id",
        f"duration_micros / {MICROS_PER_SECOND} AS actual_seconds",
        f"{envelope.metres(delta_lat, delta_lon)} / 1000 AS km",
        f"({envelope.metres(delta_lat, '0')} + {envelope.metres('0', delta_lon)}) / 1000 AS street_km",
        f"(hour(pickup_ts) + minute(pickup_ts) / 60) * {double(math.tau / 24)} AS day_angle",
        f"{knot_position_expr('lat', envelope.lat_min, envelope.lat_max)} AS knot_row",
        f"{knot_position_expr('lon', envelope.lon_min, envelope.lon_max)} AS knot_col",
    )


def _normal_equations(weights: np.ndarray | None, examples: np.ndarray) -> np.ndarray:
    """Return the flattened `[X'WX | X'Wy]`, where `W` downweights rides with large residuals under `weights`."""
    terms = examples[:, :-1]
    if weights is not None:
        abs_residuals = np.abs(terms @ weights - examples[:, -1])
        terms = terms * (HUBER_DELTA / np.maximum(abs_residuals, HUBER_DELTA))[:, None]
    return (terms.T @ examples).ravel()
