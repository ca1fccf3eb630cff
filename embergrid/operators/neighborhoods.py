"""Neighborhood sums over grid cells.

Looking up neighbors would require a range join, so each occupied cell is instead scattered to its neighbors and
aggregated with a group-by. The cost scales with the number of occupied cells, not with points or empty space.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array
from embergrid.lattice import Axis, Lattice
from embergrid.operators.joins import Lookup
from embergrid.runtime import task_count

Offsets = list[tuple[int, ...]]


def block(n_axes: int, radius: int = 1) -> Offsets:
    """Return all offsets within `radius` on every axis, including the zero offset."""
    return list(itertools.product(range(-radius, radius + 1), repeat=n_axes))


def disc_offsets(radius: int, n_axes: int = 2) -> Offsets:
    """Return the offsets within Euclidean distance `radius`. Radius 1 gives a cell and its edge-adjacent neighbors."""
    return [
        offset
        for offset in block(n_axes, radius)
        if sum(step * step for step in offset) <= radius**2
    ]


def scatter_to_neighbors(
    cells: DataFrame, axes: Sequence[Axis], offsets: Offsets, stays: str = "false"
) -> DataFrame:
    """Replicate each row to the in-bounds cells at `offsets` from it.

    In the result, the index columns identify the target cell and `<axis>_step` holds the applied offset. Rows
    matching the SQL predicate `stays` are not replicated and remain in their own cell.
    """
    step_cols = [f"{axis.name}_step" for axis in axes]
    zero = (0,) * len(axes)
    offsets_sql, zero_sql = (
        array(f"struct({', '.join(map(str, offset))})" for offset in group)
        for group in (offsets, [zero])
    )
    exploded = cells.selectExpr(
        "*",
        f"inline(if({stays}, {zero_sql}, {offsets_sql})) AS ({', '.join(step_cols)})",
    )
    shifted = exploded.withColumns(
        {
            axis.name: expr(axis.moved(step_col))
            for axis, step_col in zip(axes, step_cols)
        }
    )
    return shifted.filter(" AND ".join(axis.holds(axis.name) for axis in axes))


def zero_offset_sql(axes: Sequence[Axis]) -> str:
    """Return a SQL predicate matching the rows that `scatter_to_neighbors` left in their source cell."""
    return f"({' AND '.join(f'{axis.name}_step = 0' for axis in axes)})"


def scatter_block_counts(
    counts: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    include: DataFrame | None = None,
    is_partitioned: bool = False,
) -> DataFrame:
    """Scatter counts over their 3-wide block, and add a zero count for each cell in `include`.

    Only the copies along the longest axis are shuffled, three per occupied cell. This co-locates each slice of the
    lattice with all rows that contribute to it, so grouping the result by cell needs no further shuffle. A finer
    grid has more slices and therefore more parallelism. Set `is_partitioned` if `counts` is already partitioned by
    the `by` columns, to skip the shuffle entirely.
    """
    longest_axis, *other_axes = lattice.longest_first()
    if include is not None:
        counts = counts.unionByName(include.selectExpr("*", "0L AS cnt"))
    scattered = scatter_to_neighbors(counts, [longest_axis], block(1), stays="cnt = 0")
    if not is_partitioned:
        scattered = scattered.repartition(
            task_count(counts.sparkSession), *by, longest_axis.name
        )
    return scatter_to_neighbors(
        scattered, other_axes, block(len(other_axes)), stays="cnt = 0"
    )


def sum_scattered_counts(
    scattered: DataFrame, lattice: Lattice, by: Sequence[str] = ()
) -> DataFrame:
    """Return each target cell's own `cnt` and the sum `nbr_sum` of all counts scattered to it."""
    own_count_sql = f"sum(if({zero_offset_sql(lattice.axes)}, cnt, 0)) AS cnt"
    return scattered.groupBy(*by, *lattice.names).agg(
        expr(own_count_sql), expr("sum(cnt) AS nbr_sum")
    )


def block_sums(
    counts: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    include: DataFrame | None = None,
    is_partitioned: bool = False,
) -> DataFrame:
    """Return each cell's own `cnt`, and the size `nbr_cells` and sum `nbr_sum` of the 3-wide block centered on it.

    The result contains the cells with a non-empty block, plus those in `include`. For `is_partitioned`, see
    `scatter_block_counts`.
    """
    sums = sum_scattered_counts(
        scatter_block_counts(counts, lattice, by, include, is_partitioned), lattice, by
    )
    return sums.selectExpr("*", f"{lattice.block_size()} AS nbr_cells")


def block_sums_within(cells: DataFrame, lattice: Lattice, value_col: str) -> DataFrame:
    """Add `nbr_cells` and `nbr_sum` to `cells`, excluding missing cells instead of counting them as zero."""
    is_center = zero_offset_sql(lattice.axes)
    passthrough_cols = [name for name in cells.columns if name not in lattice.names]
    aggregated = (
        scatter_to_neighbors(cells, lattice.axes, block(len(lattice.axes)))
        .groupBy(*lattice.names)
        .agg(
            *(
                expr(f"max(if({is_center}, {name}, NULL)) AS {name}")
                for name in passthrough_cols
            ),
            expr(f"bool_or({is_center}) AS is_present"),
            expr("count(1) AS nbr_cells"),
            expr(f"sum({value_col}) AS nbr_sum"),
        )
    )
    return aggregated.filter("is_present").drop("is_present")


def apply_separable_kernel(
    cells: DataFrame,
    lattice: Lattice,
    radius: int,
    build_aggs: Callable[[str], list[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply a separable kernel one axis at a time, in a single shuffle.

    `build_aggs` takes the name of the offset column and returns the aggregate expressions for one axis. A cube of
    width 11 then needs 33 copies of each cell instead of 1331.
    """
    for i, axis in enumerate(lattice.longest_first()):
        cells = scatter_to_neighbors(cells, [axis], block(1, radius))
        if i == 0:
            cells = cells.repartition(task_count(cells.sparkSession), axis.name)
        cells = cells.groupBy(*by, *lattice.names).agg(
            *map(expr, build_aggs(f"{axis.name}_step"))
        )
    return cells


def nested_block_sums(
    counts: DataFrame, lattice: Lattice, max_radius: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `within_0` to `within_<max_radius>`, the sums over the cells within that distance on every axis."""
    radii = range(max_radius + 1)
    return apply_separable_kernel(
        counts.selectExpr(
            *by, *lattice.names, *(f"cnt AS within_{radius}" for radius in radii)
        ),
        lattice,
        max_radius,
        lambda step_col: [
            f"sum(if(abs({step_col}) <= {radius}, within_{radius}, 0)) AS within_{radius}"
            for radius in radii
        ],
        by,
    )


def join_neighbors(
    cells: DataFrame, neighbors: Lookup, lattice: Lattice, offsets: Offsets
) -> DataFrame:
    """Join each cell to the rows of `neighbors` at `offsets` from it. The join key is the cell id `other_id`."""
    repartitioned = cells.repartition(task_count(cells.sparkSession), lattice.names[0])
    probes = scatter_to_neighbors(repartitioned, lattice.axes, offsets).selectExpr(
        "*", f"{lattice.cell_id()} AS other_id"
    )
    source_indices = {
        axis.name: expr(axis.moved(f"-{axis.name}_step")) for axis in lattice.axes
    }
    return neighbors.join_to(probes, ["other_id"], skewed=False).withColumns(
        source_indices
    )
