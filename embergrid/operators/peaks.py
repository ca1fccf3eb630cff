"""Find distinct hotspots, so that a single busy area does not dominate the ranking."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from embergrid.lattice import Cell, Lattice
from embergrid.operators.cube import fill_empty_cells
from embergrid.operators.gi_star import HOT_Z, find_hot_cells, z_score
from embergrid.operators.neighborhoods import (
    block,
    scatter_to_neighbors,
    zero_offset_sql,
)
from embergrid.operators.ranking import order_by_score_desc, add_global_rank, top
from embergrid.runtime import materialize_with_metric, create_small_df

# Maps each block's center cell to the counts of the block's cells that have not been removed.
Blocks = dict[Cell, dict[Cell, int]]


def find_peaks(
    counts: DataFrame, lattice: Lattice, threshold: float = HOT_Z
) -> DataFrame:
    """Return the hot cells that are local maxima of their block, with `rank`.

    Only hot cells are compared, since no other cell can outrank a hot one.
    """
    hot_cells = find_hot_cells(counts, lattice, threshold=threshold).selectExpr(
        "*", f"{lattice.cell_id()} AS sender"
    )
    block_maxima = (
        scatter_to_neighbors(hot_cells, lattice.axes, block(len(lattice.axes)))
        .groupBy(*lattice.names)
        .agg(expr("min(struct(-z, sender, z, cnt)) AS leader"))
    )
    peaks = block_maxima.filter(f"leader.sender = {lattice.cell_id()}").select(
        *lattice.names, "leader.cnt", "leader.z"
    )
    return add_global_rank(peaks, order_by_score_desc(lattice))


def find_secondary_hotspots(
    counts: DataFrame,
    lattice: Lattice,
    n_picks: int = 20,
    threshold: float = HOT_Z,
    shortlist_size: int = 256,
) -> DataFrame:
    """Repeatedly select the top-scoring cell, remove its block from the study area and rescore the rest.

    Returns `pick_no`, the cell indices, `nbr_sum` and `z`, stopping after `n_picks` or when no hot cell remains.
    Spark sums all blocks and collects the top `shortlist_size` by sum for each block size. Cells are selected from
    this shortlist until an unlisted cell could score highest, and only then are the sums recomputed, so the result
    is exact for any `shortlist_size`.
    """
    cells, (total, sum_of_squares) = materialize_with_metric(
        fill_empty_cells(counts, lattice),
        "struct(sum(cnt), sum(CAST(cnt AS DECIMAL(19)) * cnt))",
    )
    area = _StudyArea(lattice, lattice.n_cells, total, int(sum_of_squares))
    hotspots = takewhile(
        lambda selected: selected.z >= threshold,
        _select_hotspots(cells, area, threshold, shortlist_size),
    )
    rows = [
        (pick_no, *cell, nbr_sum, z)
        for pick_no, (cell, nbr_sum, z) in enumerate(islice(hotspots, n_picks), start=1)
    ]
    index_schema = ", ".join(f"{name} INT" for name in lattice.names)
    return create_small_df(
        counts.sparkSession,
        rows,
        f"pick_no INT, {index_schema}, nbr_sum BIGINT, z DOUBLE",
    )


class _SelectedCell(NamedTuple):
    cell: Cell
    nbr_sum: int
    z: float


@dataclass
class _StudyArea:
    """Tracks the exact moments of the cells that have not been removed."""

    lattice: Lattice
    n_cells: int
    total: int
    squares: int
    removed: set[Cell] = field(default_factory=set)

    def z(self, nbr_sum: int, nbr_cells: int) -> float:
        mean = self.total / self.n_cells
        stddev = math.sqrt(max(self.squares / self.n_cells - mean * mean, 0))
        return z_score(nbr_sum, nbr_cells, self.n_cells, mean, stddev)

    def remove(self, counts: dict[Cell, int]) -> None:
        self.removed.update(counts)
        self.n_cells -= len(counts)
        self.total -= sum(counts.values())
        self.squares -= sum(cnt * cnt for cnt in counts.values())

    def around(self, cell: Cell, radius: int) -> set[Cell]:
        return set(self.lattice.around(cell, block(len(cell), radius))) - self.removed


def _select_hotspots(
    cells: DataFrame, area: _StudyArea, threshold: float, shortlist_size: int
) -> Iterator[_SelectedCell]:
    """Yield successive top-scoring cells, rebuilding the shortlist whenever it may no longer contain the best one."""
    while True:
        yield from _select_from_shortlist(
            area, *_shortlist_top_blocks(cells, area, shortlist_size), threshold
        )


def _shortlist_top_blocks(
    cells: DataFrame, area: _StudyArea, shortlist_size: int
) -> tuple[Blocks, dict[int, int]]:
    """Return the shortlisted blocks with their counts, and the lowest listed sum for each block size at the limit."""
    lattice = area.lattice
    removed_cells = create_small_df(
        cells.sparkSession,
        sorted(area.removed),
        ", ".join(f"{name} INT" for name in lattice.names),
    )
    active_cells = cells.join(removed_cells, lattice.names, "left_anti").withColumn(
        "member", struct(*lattice.names)
    )
    blocks = (
        scatter_to_neighbors(active_cells, lattice.axes, block(len(lattice.axes)))
        .groupBy(*lattice.names)
        .agg(
            expr(f"bool_or({zero_offset_sql(lattice.axes)}) AS is_active"),
            expr("count(1) AS nbr_cells"),
            expr("sum(cnt) AS nbr_sum"),
            expr("collect_list(struct(member, cnt)) AS members"),
        )
    )
    rows = top(
        blocks.filter("is_active"),
        order_by_score_desc(lattice, "nbr_sum"),
        shortlist_size,
        ["nbr_cells"],
    ).collect()
    shortlist = {
        tuple(row[name] for name in lattice.names): {
            tuple(m): cnt for m, cnt in row.members
        }
        for row in rows
    }
    return shortlist, {
        row.nbr_cells: row.nbr_sum for row in rows if row["rank"] == shortlist_size
    }


def _select_from_shortlist(
    area: _StudyArea, blocks: Blocks, cutoffs: dict[int, int], threshold: float
) -> Iterator[_SelectedCell]:
    """Yield the top-scoring cell and remove its block, for as long as no unlisted cell could outscore it.

    A score below `threshold` means no hot cell remains. `upper_bounds` holds (sum, size) pairs that bound the unlisted
    blocks: their sums cannot exceed the cutoff, but a block that overlaps a removed one has fewer cells and may score
    higher with the same sum. `shrunk_centers` tracks those blocks.
    """
    upper_bounds: list[tuple[int, int]] = []
    shrunk_centers: set[Cell] = set()
    while True:
        scores = {
            cell: area.z(sum(counts.values()), len(counts))
            for cell, counts in sorted(blocks.items())
        }
        best_cell = max(scores, key=scores.__getitem__, default=())
        best_score = scores.get(best_cell, -math.inf)
        if any(area.z(*bound) >= max(best_score, threshold) for bound in upper_bounds):
            return
        best_block = blocks.get(best_cell, {})
        yield _SelectedCell(best_cell, sum(best_block.values()), best_score)

        area.remove(best_block)
        blocks = {
            cell: {
                member: cnt
                for member, cnt in counts.items()
                if member not in best_block
            }
            for cell, counts in blocks.items()
            if cell not in best_block
        }
        if cutoffs and area.n_cells:
            shrunk_centers = (
                (shrunk_centers | area.around(best_cell, 2))
                - area.removed
                - blocks.keys()
            )
            upper_bounds = [
                (nbr_sum, nbr_cells) for nbr_cells, nbr_sum in cutoffs.items()
            ]
            upper_bounds += [
                (max(cutoffs.values()), len(area.around(cell, 1)))
                for cell in shrunk_centers
            ]
        else:
            upper_bounds = []
