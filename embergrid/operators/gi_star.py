"""The Getis-Ord Gi* statistic (Ord and Getis, Geographical Analysis 27(4), 1995).

A cell's score `z` is the number of standard errors by which its neighbourhood sum exceeds the sum expected
if values were randomly distributed over the study area. Empty cells count as zeros and are also scored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.lattice import Lattice
from embergrid.operators import pruning
from embergrid.operators.cube import (
    CELLS_PER_TASK,
    generate_all_cells,
    count_cells,
    label,
)
from embergrid.operators.joins import Lookup, join_summary
from embergrid.operators.neighborhoods import block_sums, block_sums_within
from embergrid.operators.ranking import order_by_score_desc, top
from embergrid.runtime import materialize, materialize_with_metric, task_count

# Minimum z-score of a hot cell: the two-sided 95% critical value of the normal distribution.
HOT_Z = 1.96
TOP_K = 50


def find_hotspots(
    points: DataFrame, grid: Grid = Grid(), k: int = TOP_K, weight: str | None = None
) -> DataFrame:
    """Return the `k` most significant cells for `points` (`ts`, `lat`, `lon`), ranked and labelled.

    `weight` is a non-negative SQL expression to sum instead of counting rows. Each output row has `rank`, the indices,
    the labels, `z`, the cell's own `cnt`, the terms of its score, and the cube's `total`, `mean` and `stddev`.
    """
    return label(
        find_top_cells(count_cells(points, grid, weight=weight), grid.lattice, k), grid
    )


def compute_moments(
    counts: DataFrame, lattice: Lattice, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_cells`, `total`, `mean` and population `stddev` over all lattice cells, including empty ones."""
    sums = counts.groupBy(*by).agg(
        expr("coalesce(sum(cnt), 0) AS total"),
        expr("coalesce(sum(double(cnt) * cnt), 0) AS squares"),
    )
    return moments_from_sums(sums, lattice)


def moments_from_sums(sums: DataFrame, lattice: Lattice) -> DataFrame:
    """Derive the `compute_moments` columns from the sum (`total`) and sum of squares (`squares`) of the counts."""
    n = lattice.volume()
    return sums.selectExpr(
        "* EXCEPT (squares)",
        f"{n} AS n_cells",
        f"total / {n} AS mean",
        f"sqrt(greatest(squares / {n} - (total / {n}) * (total / {n}), 0)) AS stddev",
    )


def compute_row_moments(df: DataFrame, value: str) -> DataFrame:
    """Compute `n_cells`, `mean` and `stddev` for a study area consisting of only the given rows."""
    return df.selectExpr(
        "double(count(1)) AS n_cells",
        f"avg({value}) AS mean",
        f"stddev_pop({value}) AS stddev",
    )


def add_z_scores(
    sums: DataFrame,
    moments: DataFrame | Lookup,
    by: Sequence[str] = (),
    squared_weights: str = "nbr_cells",
) -> DataFrame:
    """Join `moments` to the neighbourhood sums and add `numerator`, `denominator` and `z`.

    `nbr_cells` is the sum of the neighbourhood's weights; for binary weights it is also the sum of their
    squares. `z` is NULL when all values are equal or the neighbourhood is the whole study area.
    """
    variance_term = f"(n_cells * {squared_weights} - double(nbr_cells) * nbr_cells)"
    terms = join_summary(sums, moments, by).selectExpr(
        "*",
        "nbr_sum - mean * nbr_cells AS numerator",
        f"stddev * sqrt(try_divide({variance_term}, n_cells - 1)) AS denominator",
    )
    return terms.selectExpr("*", "try_divide(numerator, denominator) AS z")


def z_score(
    nbr_sum: float, nbr_cells: float, n_cells: float, mean: float, stddev: float
) -> float:
    """Return the Gi* score of one set of cells, or -inf if undefined. Used by searches that compare sets."""
    if stddev == 0 or not 0 < nbr_cells < n_cells:
        return -math.inf
    variance_factor = (n_cells * nbr_cells - nbr_cells * nbr_cells) / (n_cells - 1)
    return (nbr_sum - mean * nbr_cells) / (stddev * math.sqrt(variance_factor))


def score(
    counts: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    include: DataFrame | None = None,
) -> DataFrame:
    """Score the cells with a non-empty 3-wide block, plus those in `include`, independently per `by` group."""
    return add_z_scores(
        block_sums(counts, lattice, by, include),
        compute_moments(counts, lattice, by),
        by,
    )


def score_all_cells(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Score every cell of the lattice."""
    return score(
        counts, lattice, include=generate_all_cells(counts.sparkSession, lattice)
    )


def score_irregular_area(
    cells: DataFrame, lattice: Lattice, value: str = "cnt"
) -> DataFrame:
    """Score an irregular study area that consists of exactly the given cells."""
    cells = materialize(cells)
    return add_z_scores(
        block_sums_within(cells, lattice, value), compute_row_moments(cells, value)
    )


def score_layers(counts: DataFrame, grid: Grid) -> DataFrame:
    """Score every square independently within each time layer; `z` is NULL in an empty layer."""
    return score(
        counts,
        grid.squares,
        ["t_idx"],
        generate_all_cells(counts.sparkSession, grid.lattice),
    )


def find_hot_cells(
    counts: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    threshold: float = HOT_Z,
) -> DataFrame:
    """Return `cnt` and `z` for cells scoring at least `threshold`. Cells with an empty block never qualify."""
    if threshold <= 0:
        raise ValueError(f"threshold must be positive, not {threshold}")
    return (
        score(counts, lattice, by)
        .filter(f"z >= {double(threshold)}")
        .select(*by, *lattice.names, "cnt", "z")
    )


def find_top_cells(
    counts: DataFrame, lattice: Lattice, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` cells per `by` group without building the dense cube. Counts must be non-negative.

    On a small lattice even the largest group fits in one task, so large inputs are shuffled only once, by group, then
    pruned, summed and ranked within each partition. Otherwise each group is distributed across tasks by slice.
    """
    n_occupied = 0
    if by or lattice.n_cells > pruning.PRUNE_FROM_CELLS:
        counts, n_occupied = materialize_with_metric(counts)
    should_prune = n_occupied > pruning.PRUNE_FROM_CELLS
    colocated = should_prune and bool(by) and _fits_in_one_task(lattice)
    moments = (
        materialize(compute_moments(counts, lattice, by))
        if colocated
        else compute_moments(counts, lattice, by)
    )
    groups = moments if by else counts.sparkSession.range(1, numPartitions=1)
    include = pruning.generate_empty_candidates(groups.select(*by), lattice, k)
    if colocated:
        n_exploded_rows = n_occupied * 3 ** len(lattice.axes)
        n_partitions = max(
            task_count(counts.sparkSession), math.ceil(n_exploded_rows / CELLS_PER_TASK)
        )
        counts = counts.unionByName(include.selectExpr("*", "0L AS cnt")).repartition(
            n_partitions, *by
        )
        include = None
        # With a shuffle hash join, each task holds only its own groups' moments and avoids sorting its sums.
        moments = moments.hint("shuffle_hash")
    if should_prune:
        counts = pruning.prune_to_top_k_candidates(
            counts, moments, lattice, k, by, gathered=colocated
        )
    sums = block_sums(counts, lattice, by, include, colocated)
    return top(add_z_scores(sums, moments, by), order_by_score_desc(lattice), k, by)


def _fits_in_one_task(lattice: Lattice) -> bool:
    return (
        not any(isinstance(axis.size, str) for axis in lattice.axes)
        and lattice.n_cells <= CELLS_PER_TASK
    )
