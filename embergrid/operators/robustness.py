"""Robustness checks for hot spots: sensitivity to grid alignment and neighbourhood size, and stability over time."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from embergrid.functions.literals import array, double
from embergrid.grid import Grid
from embergrid.lattice import Axis, Lattice
from embergrid.operators.cube import SQUARE_KEYS, generate_all_cells, count_cells
from embergrid.operators.gi_star import (
    HOT_Z,
    find_hot_cells,
    compute_moments,
    score,
    add_z_scores,
)
from embergrid.operators.neighborhoods import nested_block_sums, scatter_to_neighbors
from embergrid.operators.ranking import top
from embergrid.runtime import materialize

_HALF_CELL_OFFSETS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def compute_alignment_sensitivity(
    points: DataFrame, grid: Grid, threshold: float = HOT_Z
) -> DataFrame:
    """Score the grid in four alignments, shifted by half a square on neither, either or both axes.

    Returns every quarter square (indexed on the half-size grid) that is hot in at least one alignment, with its
    number of `hot_alignments`, `min_z` and `max_z`. A quarter that is not hot in all four is sensitive to where
    the grid lines fall. The points are aggregated only once, per quarter.
    """
    quarter_grid = replace(grid, cell_size=grid.cell_size / 2, layers=None)
    shift_columns = [f"{name}_shift" for name in SQUARE_KEYS]
    shifted_lattice = Lattice(
        tuple(
            Axis(axis.name, f"(({axis.size} + {axis.name}_shift + 1) div 2)")
            for axis in quarter_grid.squares.axes
        )
    )

    def explode_alignments(df: DataFrame) -> DataFrame:
        for name in SQUARE_KEYS:
            df = df.selectExpr("*", f"explode(array(0, 1)) AS {name}_shift")
            df = df.withColumn(name, expr(f"shiftright({name} + {name}_shift, 1)"))
        return df

    counts = (
        explode_alignments(count_cells(points, quarter_grid))
        .groupBy(*shift_columns, *SQUARE_KEYS)
        .agg(expr("sum(cnt) AS cnt"))
    )
    scores = score(
        counts,
        shifted_lattice,
        shift_columns,
        include=explode_alignments(
            generate_all_cells(points.sparkSession, quarter_grid.squares)
        ),
    )
    first_quarters = scores.selectExpr(
        *(f"2 * {name} - {name}_shift AS {name}" for name in SQUARE_KEYS), "z"
    )
    aggregates = (
        f"int(count_if(z >= {double(threshold)})) AS hot_alignments",
        "min(z) AS min_z",
        "max(z) AS max_z",
    )
    by_quarter = scatter_to_neighbors(
        first_quarters, quarter_grid.squares.axes, _HALF_CELL_OFFSETS
    ).groupBy(*SQUARE_KEYS)
    return by_quarter.agg(*map(expr, aggregates)).filter("hot_alignments > 0")


def find_critical_distances(
    counts: DataFrame, lattice: Lattice, max_reach: int = 5, threshold: float = HOT_Z
) -> DataFrame:
    """Return the highest-scoring `reach` and its `z` for each cell that is hot at any reach from 0 to `max_reach`.

    That reach measures the extent of the cluster around the cell: 0 for an isolated venue, more in a busy district.
    """
    block_structs = array(
        f"struct({reach} AS reach, within_{reach} AS nbr_sum, {lattice.block_size(reach)} AS nbr_cells)"
        for reach in range(max_reach + 1)
    )
    block_sums = nested_block_sums(counts, lattice, max_reach).selectExpr(
        *lattice.names, f"inline({block_structs})"
    )
    hot_cells = add_z_scores(block_sums, compute_moments(counts, lattice)).filter(
        f"z >= {double(threshold)}"
    )
    return top(hot_cells, [desc("z"), "reach"], 1, lattice.names).select(
        *lattice.names, "reach", "nbr_sum", "z"
    )


def compute_hit_rates(
    counts: DataFrame, grid: Grid, threshold: float = HOT_Z
) -> DataFrame:
    """Measure how well the previous layer's hot squares predict each occupied layer after the first.

    `hit_rate` is the share of the layer's `cnt` that falls in the previous layer's `hot_squares`. `lift` divides
    it by their share of the grid, giving the predictive accuracy index of Chainey, Tompson and Uhlig (2008).
    """
    counts = materialize(counts)
    predictions = find_hot_cells(counts, grid.squares, ["t_idx"], threshold).selectExpr(
        *SQUARE_KEYS, "t_idx + 1 AS t_idx", "true AS was_hot"
    )
    layer_stats = (
        counts.join(predictions, grid.lattice.names, "full")
        .groupBy("t_idx")
        .agg(
            expr("count(was_hot) AS hot_squares"),
            expr("sum(cnt) AS cnt"),
            expr("coalesce(sum(if(was_hot, cnt, 0)), 0) / sum(cnt) AS hit_rate"),
        )
    )
    lift = f"try_divide(hit_rate * {grid.squares.volume()}, hot_squares) AS lift"
    return layer_stats.filter("t_idx > 0 AND cnt > 0").selectExpr("*", lift)
