"""Spatial autocorrelation: local Moran's I per cell, and global statistics by distance."""

import math

from pyspark.sql import DataFrame

from embergrid.functions.literals import array
from embergrid.lattice import Lattice
from embergrid.operators.gi_star import score_all_cells
from embergrid.operators.neighborhoods import nested_block_sums


def local_moran(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Compute `spatial_lag`, `local_i` and `quadrant` for every cell (Anselin 1995).

    HH and LL mark clusters. HL marks a high-count cell with low-count neighbors, and LH the reverse.
    """
    standardized_df = score_all_cells(counts, lattice).selectExpr(
        *lattice.names,
        "cnt",
        "try_divide(cnt - mean, stddev) AS own",
        "try_divide(try_divide(nbr_sum - cnt, nbr_cells - 1) - mean, stddev) AS spatial_lag",
    )
    return standardized_df.selectExpr(
        "* EXCEPT (own)",
        "own * spatial_lag AS local_i",
        "if(own IS NULL, NULL, if(own > 0, 'H', 'L') || if(spatial_lag > 0, 'H', 'L')) AS quadrant",
    )


def correlogram(
    counts: DataFrame, lattice: Lattice, max_distance: int = 5
) -> DataFrame:
    """Compute Moran's I, Geary's C and General G over the ordered pairs of cells at each Chebyshev `distance`.

    Pairs are never materialized: the sum over a cell's neighbors at each distance is the difference of two nested
    block sums.
    """
    distances = range(1, max_distance + 1)
    block_sums_df = nested_block_sums(counts, lattice, max_distance)
    nonzero_df = block_sums_df.filter("within_0 != 0").selectExpr(
        "*", "double(within_0) AS x"
    )
    ring_exprs = []
    for distance in distances:
        ring_size_expr = (
            f"({lattice.block_size(distance)} - {lattice.block_size(distance - 1)})"
        )
        ring_exprs.append(f"""struct(
            {distance} AS distance,
            {_count_pairs_within(lattice, distance) - _count_pairs_within(lattice, distance - 1)}L AS n_pairs,
            sum(x * (within_{distance} - within_{distance - 1})) AS sum_ab,
            sum(x * {ring_size_expr}) AS sum_a,
            sum(x * x * {ring_size_expr}) AS sum_aa)""")
    n = lattice.volume()
    sums_df = nonzero_df.selectExpr(
        "sum(x) AS total", "sum(x * x) AS squares", f"{array(ring_exprs)} AS rings"
    ).selectExpr(
        "total",
        "squares",
        f"total / {n} AS mean",
        f"squares - total * total / {n} AS variation",
        "inline(rings)",
    )
    return sums_df.selectExpr(
        "distance",
        "n_pairs",
        f"try_divide({n} * (sum_ab - 2 * mean * sum_a + mean * mean * n_pairs), n_pairs * variation) AS moran_i",
        f"try_divide(({n} - 1) * (sum_aa - sum_ab), n_pairs * variation) AS geary_c",
        "try_divide(sum_ab, total * total - squares) AS general_g",
    )


def _count_pairs_within(lattice: Lattice, radius: int) -> int:
    """Count the ordered pairs of cells, including self-pairs, that are at most `radius` apart on every axis."""
    return math.prod(
        (
            size * min(2 * radius + 1, size)
            if axis.wraps
            else sum(max(size - abs(d), 0) for d in range(-radius, radius + 1))
        )
        for axis, size in zip(lattice.axes, lattice.shape)
    )
