"""Gi* on a hexagonal grid, where each cell has six equidistant neighbours."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import double
from embergrid.grid import NEW_YORK, Envelope
from embergrid.lattice import Axis, Lattice
from embergrid.layers import DayOfMonth, TimeLayers
from embergrid.operators.cube import generate_all_cells
from embergrid.operators.gi_star import compute_moments, add_z_scores
from embergrid.operators.neighborhoods import scatter_block_counts, sum_scattered_counts
from embergrid.operators.points import clip_to_envelope, assign_layers


@dataclass(frozen=True)
class HexGrid:
    """Rows of hexagons with centres `width` metres apart; odd rows are shifted east by half a width."""

    envelope: Envelope = NEW_YORK
    width: float = 500.0
    layers: TimeLayers = DayOfMonth()

    @property
    def row_height(self) -> float:
        return self.width / 2 * math.sqrt(3)

    @property
    def lattice(self) -> Lattice:
        bbox = self.envelope
        n_rows = (
            math.ceil(
                (bbox.lat_max - bbox.lat_min) * bbox.metres_per_lat / self.row_height
            )
            + 1
        )
        n_cols = (
            math.ceil((bbox.lon_max - bbox.lon_min) * bbox.metres_per_lon / self.width)
            + 1
        )
        time_axis = Axis("t_idx", self.layers.size, self.layers.wraps)
        return Lattice((Axis("hex_row", n_rows), Axis("hex_col", n_cols), time_axis))


def count_hexagons(points: DataFrame, grid: HexGrid) -> DataFrame:
    """Count points by nearest hexagon centre, which is in the row just below or above; ties go to the lowest index."""
    width = double(grid.width)
    height = double(grid.row_height)
    projected = assign_layers(
        clip_to_envelope(points, grid.envelope), grid.layers
    ).selectExpr(
        "t_idx", f"{grid.envelope.east()} AS x", f"{grid.envelope.north()} AS y"
    )
    row_below = f"int(floor(y / {height}))"
    projected = projected.selectExpr(
        "*", f"{row_below} AS row_0", f"{row_below} + 1 AS row_1"
    )
    nearest_in_row = (
        f"greatest(ceil(x / {width} - (1 + row_{n} % 2) / 2), 0) AS col_{n}"
        for n in (0, 1)
    )
    projected = projected.selectExpr("*", *nearest_in_row)
    sq_dists = [
        f"pow(x - {width} * (col_{n} + row_{n} % 2 / 2), 2) + pow(y - {height} * row_{n}, 2)"
        for n in (0, 1)
    ]
    nearest = projected.selectExpr(
        "*", f"{sq_dists[0]} <= {sq_dists[1]} AS is_below"
    ).selectExpr(
        "coalesce(if(is_below, row_0, row_1), 0) AS hex_row",
        "int(if(is_below, col_0, col_1)) AS hex_col",
        "t_idx",
    )
    return nearest.groupBy(*grid.lattice.names).agg(expr("count(1) AS cnt"))


def score_hexagons(counts: DataFrame, grid: HexGrid) -> DataFrame:
    """Score every cell over a neighbourhood of its own and adjacent hexagons, in its own and adjacent layers."""
    lattice = grid.lattice
    row, col, time = lattice.axes
    # Of the four diagonal neighbours in index space, only the two on the side its row is shifted to touch a hexagon.
    row_shift = "if(hex_row % 2 = 1, 1, -1)"
    scattered = scatter_block_counts(
        counts, lattice, include=generate_all_cells(counts.sparkSession, lattice)
    )
    adjacent = scattered.filter(f"hex_row_step = 0 OR hex_col_step != {row_shift}")
    spatial_size = f"{col.span()} + ({row.span()} - 1) * (1 + int({col.holds(col.moved(row_shift))}))"
    sums = sum_scattered_counts(adjacent, lattice).selectExpr(
        "*", f"bigint({spatial_size}) * {time.span()} AS nbr_cells"
    )
    return add_z_scores(sums, compute_moments(counts, lattice))
