"""Shared helpers for iterative fitting: pre-aggregation, distributed sufficient statistics and reproducible rounding."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import Envelope
from embergrid.operators.points import clip_to_envelope
from embergrid.runtime import task_count

# Rounding steps per metre for patch statistics. A non-round value keeps decimal coordinates off rounding boundaries.
_ROUNDING_SCALE = 99.7319


def project_points(points: DataFrame, envelope: Envelope) -> DataFrame:
    """Clip points to the envelope and project them to `x` and `y`, in metres from its south-west corner."""
    return clip_to_envelope(points, envelope).selectExpr(
        f"{envelope.east()} AS x", f"{envelope.north()} AS y"
    )


def aggregate_to_patches(projected_df: DataFrame, patch_metres: float) -> DataFrame:
    """Bin points into square patches, returning `weight`, mean `x` and `y`, `var_x`, `var_y` and `cov_xy` per patch.

    Models iterate over the non-empty patches instead of the points, since their number is bounded by the map area.
    Values are rounded to about a centimetre so that they do not depend on summation order.
    """
    patch_keys = [
        expr(f"floor({axis} / {double(patch_metres)}) AS patch_{axis}") for axis in "xy"
    ]
    moments = {
        "x": "avg(x)",
        "y": "avg(y)",
        "var_x": "var_pop(x)",
        "var_y": "var_pop(y)",
        "cov_xy": "covar_pop(x, y)",
    }
    scale = double(_ROUNDING_SCALE)
    rounded_moments = (
        expr(f"rint({moment} * {scale}) / {scale} AS {name}")
        for name, moment in moments.items()
    )
    return (
        projected_df.groupBy(*patch_keys)
        .agg(expr("count(1) AS weight"), *rounded_moments)
        .drop("patch_x", "patch_y")
    )


def sum_over_rows(
    df: DataFrame, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of `stats_fn` over all batches of `df`, each passed as a matrix with array columns expanded.

    Each task returns a single vector, and the number of tasks is capped in proportion to the cluster size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            flat_columns = (
                column.flatten() if pa.types.is_list(column.type) else column
                for column in batch.columns
            )
            batch_stats = stats_fn(
                np.hstack(
                    [
                        column.to_numpy().reshape(len(batch), -1)
                        for column in flat_columns
                    ],
                    dtype=float,
                )
            )
            total = batch_stats if total is None else total + batch_stats
        if total is not None:
            yield pa.record_batch({"total": [total]})

    partial_sums_df = df.coalesce(4 * task_count(df.sparkSession)).mapInArrow(
        sum_partition, "total ARRAY<DOUBLE>"
    )
    return np.sum([row.total for row in partial_sums_df.collect()], axis=0)


def round_to_float32(values: np.ndarray) -> np.ndarray:
    """Round fitted values to single precision so that they do not depend on summation order across tasks."""
    return np.asarray(values, dtype=np.float32).astype(float)
