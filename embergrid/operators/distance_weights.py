"""Getis-Ord Gi* over a wide neighbourhood with distance-decay weights."""

from pyspark.sql import DataFrame

from embergrid.functions.literals import double
from embergrid.lattice import Lattice
from embergrid.operators.cube import generate_all_cells
from embergrid.operators.gi_star import compute_moments, add_z_scores
from embergrid.operators.neighborhoods import apply_separable_kernel


def score_with_distance_decay(
    counts: DataFrame, lattice: Lattice, radius: int = 2, decay: float = 0.5
) -> DataFrame:
    """Compute each cell's Gi* z-score over the cells within `radius`, weighted by `decay` per step on each axis."""
    zeros = generate_all_cells(counts.sparkSession, lattice).selectExpr(
        "*", "0L AS cnt"
    )
    sums = apply_separable_kernel(
        counts.unionByName(zeros).withColumnRenamed("cnt", "nbr_sum"),
        lattice,
        radius,
        lambda step: [
            f"sum(nbr_sum * {_decay_weights_sql(decay, radius)}[abs({step})]) AS nbr_sum"
        ],
    )
    weighted = sums.selectExpr(
        "*",
        f"{_weight_sum_sql(lattice, radius, decay)} AS nbr_cells",
        f"{_weight_sum_sql(lattice, radius, decay * decay)} AS squared_weights",
    )
    return add_z_scores(
        weighted, compute_moments(counts, lattice), squared_weights="squared_weights"
    )


def _decay_weights_sql(decay: float, radius: int) -> str:
    return f"array({', '.join(double(decay**step) for step in range(radius + 1))})"


def _weight_sum_sql(lattice: Lattice, radius: int, decay: float) -> str:
    """Return SQL for the total weight of a cell's in-bounds neighbours, as a product of per-axis sums."""
    steps = range(-radius, radius + 1)
    axis_sums = (
        " + ".join(
            f"if({axis.holds(axis.moved(str(step)))}, {double(decay ** abs(step))}, 0)"
            for step in steps
        )
        for axis in lattice.axes
    )
    return " * ".join(f"({axis_sum})" for axis_sum in axis_sums)
