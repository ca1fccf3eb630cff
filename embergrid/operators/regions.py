"""Merge hot cells into space-time regions and track hot areas across layers."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.grid import Grid
from embergrid.operators.components import connected_components, label_adjacent_cells
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.gi_star import HOT_Z, find_hot_cells
from embergrid.operators.neighborhoods import block
from embergrid.runtime import materialize


def find_hot_regions(
    counts: DataFrame, grid: Grid, threshold: float = HOT_Z
) -> DataFrame:
    """Return one row per connected component of hot cells: its peak cell, `peak_z`, `n_cells`, `cnt`, `first_t`, `last_t`."""
    lattice = grid.lattice
    cells = label_adjacent_cells(
        find_hot_cells(counts, lattice, threshold=threshold), lattice, block(3)
    )
    regions = cells.groupBy("component").agg(
        expr("min(struct(-z, cell_id)).cell_id AS peak"),
        expr("max(z) AS peak_z"),
        expr("count(1) AS n_cells"),
        expr("sum(cnt) AS cnt"),
        expr("min(t_idx) AS first_t"),
        expr("max(t_idx) AS last_t"),
    )
    return regions.selectExpr(*lattice.indices_of("peak"), "* EXCEPT (component, peak)")


def track_areas(counts: DataFrame, grid: Grid, threshold: float = HOT_Z) -> DataFrame:
    """Return one row per connected hot area in each layer, identified by its first cell.

    `parents` and `children` count the overlapping areas in the previous and next layers. `age` is the length
    of the longest chain of ancestors, including the area itself.
    """
    spatial_offsets = [(*offset, 0) for offset in block(2)]
    hot_cells = find_hot_cells(counts, grid.squares, ["t_idx"], threshold).select(
        *grid.lattice.names
    )
    cells = materialize(label_adjacent_cells(hot_cells, grid.lattice, spatial_offsets))
    previous_cells = cells.selectExpr(
        *SQUARE_KEYS, "t_idx + 1 AS t_idx", "component AS src"
    )
    overlaps = previous_cells.join(cells, grid.lattice.names)
    links = materialize(
        overlaps.selectExpr("src", "component AS dst", "t_idx").distinct()
    )

    # Age propagates only along links, so each connected component of areas (`family`) is processed independently.
    # A component has at most one link per hot cell, regardless of the number of input points.
    labeled_links = links.join(
        connected_components(links).selectExpr("node AS src", "component AS family"),
        "src",
    )
    lineage = labeled_links.groupBy("family").applyInPandas(
        _propagate_ages, "component BIGINT, parents INT, children INT, age INT"
    )
    areas = (
        cells.groupBy("component")
        .agg(expr("count(1) AS n_squares"))
        .join(lineage, "component", "left")
    )
    return areas.fillna({"parents": 0, "children": 0, "age": 1}).selectExpr(
        *grid.lattice.indices_of("component"), "* EXCEPT (component)"
    )


def _propagate_ages(links: pd.DataFrame) -> pd.DataFrame:
    """Propagate ages from parents to children in layer order, and count each area's parents and children."""
    age: dict[int, int] = {}
    for parent, child in links.sort_values("t_idx")[["src", "dst"]].to_numpy().tolist():
        age[child] = max(age.get(child, 1), age.setdefault(parent, 1) + 1)
    lineage = {
        "parents": links["dst"].value_counts(),
        "children": links["src"].value_counts(),
        "age": pd.Series(age),
    }
    return pd.DataFrame(lineage).fillna(0).astype(int).reset_index(names="component")
