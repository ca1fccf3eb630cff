"""Dissolve sets of grid squares into GeoJSON polygons."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array
from embergrid.grid import Grid
from embergrid.operators.components import label_adjacent_cells
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.neighborhoods import disc_offsets
from embergrid.runtime import materialize

Corner = tuple[int, int]

# The headings east, north, west and south as (x, y) steps, and the corner of a square at which the edge
# with that heading starts. With this orientation, the square is always to the left of its edge.
HEADINGS = ((1, 0), (0, 1), (-1, 0), (0, -1))
SIDE_STARTS = ((0, 0), (1, 0), (1, 1), (0, 1))
DECIMALS = 11


def dissolve_squares(squares: DataFrame, grid: Grid) -> DataFrame:
    """Return `n_squares`, `cnt`, `border_sides` and `outline` per edge-connected component, keyed by its first square.

    Edges shared by two squares are dropped in Spark, so each task only receives a component's boundary.
    """
    squares = materialize(
        label_adjacent_cells(
            squares.select(*SQUARE_KEYS, "cnt"), grid.squares, disc_offsets(1)
        )
    )
    edges_sql = array(
        f"struct(lon_idx + {x} AS x, lat_idx + {y} AS y, {heading} AS heading,"
        f" 2L * lon_idx + {2 * x + dx} AS middle_x, 2L * lat_idx + {2 * y + dy} AS middle_y)"
        for heading, ((x, y), (dx, dy)) in enumerate(zip(SIDE_STARTS, HEADINGS))
    )
    boundary_edges = (
        squares.selectExpr("component", f"inline({edges_sql})")
        .groupBy("component", "middle_x", "middle_y")
        .agg(
            *(expr(f"min({name}) AS {name}") for name in ("x", "y", "heading")),
            expr("count(1) AS n_owners"),
        )
        .where("n_owners = 1")
    )
    west = grid.envelope.lon_min
    south = grid.envelope.lat_min
    cell_size = grid.cell_size

    def build_polygon(edges: pd.DataFrame) -> pd.DataFrame:
        rings = [
            [
                [
                    round(west + x * cell_size, DECIMALS),
                    round(south + y * cell_size, DECIMALS),
                ]
                for x, y in ring
            ]
            for ring in _trace_rings(
                set(map(tuple, edges[["x", "y", "heading"]].to_numpy().tolist()))
            )
        ]
        outline = json.dumps(
            {"type": "Polygon", "coordinates": rings}, separators=(",", ":")
        )
        return pd.DataFrame([(edges["component"].iloc[0], len(edges), outline)])

    outlines = boundary_edges.groupBy("component").applyInPandas(
        build_polygon, "component BIGINT, border_sides BIGINT, outline STRING"
    )
    totals = squares.groupBy("component").agg(
        expr("count(1) AS n_squares"), expr("sum(cnt) AS cnt")
    )
    return totals.join(outlines, "component").selectExpr(
        *grid.squares.indices_of("component"), "* EXCEPT (component)"
    )


def _trace_rings(edges: set[tuple[int, int, int]]) -> Iterator[list[Corner]]:
    """Chain boundary edges into closed rings of corners: the counterclockwise exterior ring first, then the holes.

    Where a component touches itself at a corner, the traversal turns right. This keeps it along the same hole or
    exterior, so no ring passes through a point twice.
    """
    visited = set()
    for edge in sorted(edges):
        corners = []
        while edge not in visited:
            visited.add(edge)
            x, y, heading = edge
            x, y = x + HEADINGS[heading][0], y + HEADINGS[heading][1]
            edge = next(
                next_edge
                for turn in (-1, 0, 1)
                if (next_edge := (x, y, (heading + turn) % 4)) in edges
            )
            if edge[2] != heading:
                corners.append((x, y))
        if corners:
            yield [corners[-1], *corners]
