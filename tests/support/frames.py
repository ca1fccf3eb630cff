"""Helpers for building operator inputs from arrays and short lists."""

import numpy as np

from embergrid.grid import Envelope, Grid
from embergrid.lattice import Axis, Lattice
from embergrid.operators.points import pickups
from embergrid.runtime import create_small_df
from tests.support.tables import make_table_df

AXIS_NAMES = ("lat_idx", "lon_idx", "t_idx")


def make_lattice(counts):
    return Lattice(
        tuple(Axis(name, size) for name, size in zip(AXIS_NAMES, np.shape(counts)))
    )


def make_unit_grid(n_lat, n_lon, layers=None):
    """Build a grid of one-degree squares starting at the origin, so that coordinates equal indices."""
    return Grid(Envelope(0, n_lat, 0, n_lon), 1.0, layers)


def make_counts_df(spark, counts):
    """Convert a dense count array to a sparse DataFrame with one row per non-zero cell."""
    counts = np.asarray(counts)
    rows = [(*cell, int(counts[tuple(cell)])) for cell in np.argwhere(counts).tolist()]
    return create_small_df(
        spark,
        rows,
        "".join(f"{name} INT, " for name in AXIS_NAMES[: counts.ndim]) + "cnt BIGINT",
    )


def make_points_df(spark, trips):
    return pickups(make_table_df(spark, "trips", trips))
