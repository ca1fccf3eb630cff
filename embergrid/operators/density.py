"""Street-level demand analysis: kernel density estimation, DBSCAN clustering and density peak catchments."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.lattice import Lattice
from embergrid.operators.components import label_adjacent_cells
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.joins import Lookup
from embergrid.operators.neighborhoods import (
    block,
    block_sums,
    disc_offsets,
    join_neighbors,
    scatter_to_neighbors,
    zero_offset_sql,
)
from embergrid.operators.points import assign_cells
from embergrid.runtime import materialize, materialize_with_metric, repartition_if_small

_ROW_BYTES = 48
_JUMPS_PER_PASS = 4


def estimate_kernel_density(
    points: DataFrame, pixel_grid: Grid, bandwidth: float = 300.0
) -> DataFrame:
    """Estimate the quartic kernel `density` per square kilometre at each pixel centre from the `cnt` points in range.

    Exact positions are used. Each task pre-aggregates its points by pixel, so only per-pixel sums are shuffled.
    """
    envelope = pixel_grid.envelope
    height = envelope.metres_per_lat * pixel_grid.cell_size
    width = envelope.metres_per_lon * pixel_grid.cell_size
    offsets = [
        (d_lat, d_lon)
        for d_lat, d_lon in block(2, math.ceil(bandwidth / min(height, width)) + 1)
        if math.hypot(
            max(abs(d_lat) - 0.501, 0) * height, max(abs(d_lon) - 0.501, 0) * width
        )
        < bandwidth
    ]
    binned = repartition_if_small(
        assign_cells(points, pixel_grid).select("lat", "lon", *SQUARE_KEYS)
    )
    distance_sql = envelope.metres(
        f"lat - {pixel_grid.centre_lat()}", f"lon - {pixel_grid.centre_lon()}"
    )
    distances = scatter_to_neighbors(
        binned, pixel_grid.squares.axes, offsets
    ).selectExpr(*SQUARE_KEYS, f"{distance_sql} AS distance")
    kernel_term_sql = f"(1 - distance * distance / {double(bandwidth**2)})"
    normalization = double(3 / (math.pi * (bandwidth / 1000) ** 2))
    return (
        distances.filter(f"distance < {double(bandwidth)}")
        .groupBy(*SQUARE_KEYS)
        .agg(
            expr("count(1) AS cnt"),
            expr(
                f"{normalization} * sum({kernel_term_sql} * {kernel_term_sql}) AS density"
            ),
        )
    )


def find_dense_clusters(
    counts: DataFrame,
    lattice: Lattice,
    radius: int = 5,
    min_count: int = 5,
    min_share_divisor: int = 2000,
) -> DataFrame:
    """Run DBSCAN over occupied cells and return each cluster's first core cell, `core_cells`, `n_cells` and `cnt`.

    A cell is core if the cells within `radius` hold at least `min_count` points and `1 / min_share_divisor` of all
    points. Border cells are assigned to the nearest core cell in range. Points are counted per cell first, so a cell
    has a fixed number of possible neighbours however dense the data is.
    """
    counts, (n_occupied, n_points) = materialize_with_metric(
        counts, "struct(count(1), coalesce(sum(cnt), 0))"
    )
    offsets = disc_offsets(radius, len(lattice.axes))
    counts_by_id = counts.selectExpr(
        f"{lattice.cell_id()} AS other_id", "cnt AS other_cnt"
    )
    count_lookup = Lookup(counts_by_id, n_occupied * _ROW_BYTES)
    is_core_sql = f"sum(other_cnt) >= {max(min_count, -(-n_points // min_share_divisor))} AS is_core"
    cells = (
        join_neighbors(counts, count_lookup, lattice, offsets)
        .groupBy(*lattice.names, "cnt")
        .agg(expr(is_core_sql))
    )
    cells = materialize(cells)

    core_cells = label_adjacent_cells(cells.filter("is_core"), lattice, offsets)
    core_cells = Lookup.of(
        core_cells.selectExpr("cell_id AS other_id", "component", "cnt AS other_cnt"),
        str(_ROW_BYTES),
    )
    squared_distance_sql = " + ".join(
        f"{name}_step * {name}_step" for name in lattice.names
    )
    border_cells = (
        join_neighbors(cells.filter("NOT is_core"), core_cells, lattice, offsets)
        .groupBy(*lattice.names, "cnt")
        .agg(
            expr(
                f"min(struct({squared_distance_sql}, other_id, component)).component AS component"
            )
        )
    )
    members = core_cells.table.selectExpr(
        "component", "other_cnt AS cnt", "true AS is_core"
    ).unionByName(border_cells.selectExpr("component", "cnt", "false AS is_core"))
    clusters = members.groupBy("component").agg(
        expr("count_if(is_core) AS core_cells"),
        expr("count(1) AS n_cells"),
        expr("sum(cnt) AS cnt"),
    )
    return clusters.selectExpr(*lattice.indices_of("component"), "* EXCEPT (component)")


def assign_density_peaks(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """Assign each occupied cell to the peak (`peak_<axis>`) reached by hill climbing, with the number of `moves` taken.

    A cell's density is the sum over its neighbourhood block; ties go to the lowest cell id. Paths are resolved by
    pointer jumping: each pass self-joins them, which multiplies the path length covered.
    """
    densities = block_sums(counts, lattice).selectExpr(
        "*", f"{lattice.cell_id()} AS sender"
    )
    pointers = (
        scatter_to_neighbors(densities, lattice.axes, block(len(lattice.axes)))
        .groupBy(expr(f"{lattice.cell_id()} AS cell_id"))
        .agg(
            expr(f"max(if({zero_offset_sql(lattice.axes)}, cnt, NULL)) AS cnt"),
            expr("min(struct(-nbr_sum, sender)).sender AS reached"),
        )
    )
    paths = pointers.filter("cnt IS NOT NULL").selectExpr(
        "*", "int(reached != cell_id) AS moves"
    )
    paths, n_paths = materialize_with_metric(paths)
    moves_covered = max_moves = 1
    while max_moves == moves_covered:
        paths_by_start = paths.selectExpr(
            "cell_id AS reached", "reached AS further", "moves AS more"
        )
        for _ in range(_JUMPS_PER_PASS - 1):
            extended = Lookup(paths_by_start, n_paths * _ROW_BYTES).join_to(
                paths, ["reached"]
            )
            paths = extended.selectExpr(
                "cell_id", "cnt", "further AS reached", "moves + more AS moves"
            )
        paths, max_moves = materialize_with_metric(paths, "max(moves)", as_table=True)
        moves_covered *= _JUMPS_PER_PASS
    return paths.filter("cnt > 0").selectExpr(
        *lattice.indices_of("cell_id"),
        "cnt",
        *lattice.indices_of("reached", "peak_"),
        "moves",
    )
