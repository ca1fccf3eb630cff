"""Irregularly shaped hot spots by region growing (AMOEBA: Aldstadt and Getis, Geographical Analysis 38(4), 2006)."""

from collections.abc import Callable
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.functions.literals import array, double
from embergrid.lattice import Cell, Lattice
from embergrid.operators.gi_star import HOT_Z, compute_moments, z_score
from embergrid.operators.joins import Lookup
from embergrid.operators.neighborhoods import (
    disc_offsets,
    scatter_to_neighbors,
    zero_offset_sql,
)
from embergrid.runtime import materialize, materialize_with_metric, task_count

# Computes the joint score of a set of cells from (total count, number of cells).
JointScore = Callable[[int, int], float]

_TILE = 4
_FIRST_MARGIN, _MARGIN_GROWTH = 8, 4
_REGION_SCHEMA = """
    seed BIGINT, low ARRAY<INT>, high ARRAY<INT>, is_whole BOOLEAN, region_cnt BIGINT, z DOUBLE,
    members ARRAY<STRUCT<cell_id: BIGINT, cnt: BIGINT, ring: INT>>"""


def grow_hotspots(
    counts: DataFrame, lattice: Lattice, seed_z: float = HOT_Z, alpha: float = 0.05
) -> DataFrame:
    """Return the cells of significant, non-overlapping regions, each with its region's seed, size, total and score.

    A seed is a local maximum among its orthogonal neighbours that scores at least `seed_z` by itself. A region grows
    ring by ring, adding above-mean neighbours in descending count order while each raises its joint Gi*. Regions are
    then selected greedily by descending score, skipping any that overlap a selected region or are not significant at
    level `alpha` after a Bonferroni correction for all cells. Shapes are chosen to maximize their score, so `alpha`
    is a screening threshold, not a true error rate.

    Columns: `seed_<axis>`, the cell indices, `cnt`, `ring` (0 at the seed), `region_cells`, `region_cnt`, `z`.
    """
    if any(axis.wraps for axis in lattice.axes):
        raise ValueError("regions cannot grow along a time axis that wraps")
    counts = materialize(counts)
    moments = compute_moments(counts, lattice).first()
    joint_z = partial(
        z_score, n_cells=moments.n_cells, mean=moments.mean, stddev=moments.stddev
    )
    above_mean = counts.where(f"cnt > {double(moments.mean)}")
    seeds = _find_local_maxima(
        above_mean.where(f"cnt >= {double(moments.mean + seed_z * moments.stddev)}"),
        lattice,
    )
    min_z = -NormalDist().inv_cdf(alpha / moments.n_cells)
    regions = _remove_overlapping_regions(
        _grow_regions(seeds, above_mean, lattice, joint_z).where(
            f"z >= {double(min_z)}"
        )
    )
    cells = regions.selectExpr("*", "bigint(size(members)) AS region_cells").selectExpr(
        "*", "inline(members)"
    )
    indices = *lattice.indices_of("seed", "seed_"), *lattice.indices_of("cell_id")
    return cells.selectExpr(*indices, "cnt", "ring", "region_cells", "region_cnt", "z")


def _find_local_maxima(counts: DataFrame, lattice: Lattice) -> DataFrame:
    is_maximum = (
        f"max(if({zero_offset_sql(lattice.axes)}, cnt, NULL)) = max(cnt) AS is_maximum"
    )
    by_cell = scatter_to_neighbors(
        counts, lattice.axes, disc_offsets(1, len(lattice.axes))
    ).groupBy(*lattice.names)
    return by_cell.agg(expr(is_maximum)).where("is_maximum")


def _grow_regions(
    seeds: DataFrame, candidates: DataFrame, lattice: Lattice, joint_z: JointScore
) -> DataFrame:
    """Grow a region from each seed independently, using only the candidate cells in a window around it.

    A region that reaches the edge of its window is regrown with a wider margin around its current bounding box.
    Region size is unbounded, but a task holds only one region's window at a time, and few passes are needed.
    """
    names = lattice.names
    tile_keys = [f"{name}_tile" for name in lattice.names]
    cell_lookup = Lookup.of(
        candidates.selectExpr(
            "*", *(f"{name} div {_TILE} AS {name}_tile" for name in names)
        )
    )
    pending = seeds.selectExpr(
        f"{lattice.cell_id()} AS seed",
        f"{array(names)} AS low",
        f"{array(names)} AS high",
    )
    completed, margin = [], _FIRST_MARGIN
    while True:
        for dim, axis in enumerate(lattice.axes):
            first = f"greatest(low[{dim}] - {margin}, 0)"
            last = f"least(high[{dim}] + {margin}, {axis.size} - 1)"
            tiles = f"explode(sequence({first} div {_TILE}, {last} div {_TILE})) AS {axis.name}_tile"
            pending = pending.selectExpr(
                "*",
                f"{first} AS {axis.name}_first",
                f"{last} AS {axis.name}_last",
                tiles,
            )
        windows = cell_lookup.join_to(pending.drop("low", "high"), tile_keys).drop(
            *tile_keys
        )
        windows = windows.where(
            " AND ".join(
                f"{name} BETWEEN {name}_first AND {name}_last" for name in names
            )
        )
        by_seed = windows.repartition(task_count(seeds.sparkSession), "seed").groupBy(
            "seed"
        )
        regions = by_seed.applyInPandas(
            lambda window: _grow_in_window(window, lattice, joint_z), _REGION_SCHEMA
        )
        regions, n_truncated = materialize_with_metric(
            regions, "count_if(NOT is_whole)"
        )
        completed.append(regions.where("is_whole"))
        if not n_truncated:
            return reduce(DataFrame.union, completed)
        pending = regions.where("NOT is_whole").select("seed", "low", "high")
        margin = margin * _MARGIN_GROWTH


def _grow_in_window(
    window: pd.DataFrame, lattice: Lattice, joint_z: JointScore
) -> pd.DataFrame:
    names = lattice.names
    shape = lattice.shape
    seed = window["seed"].iloc[0]
    counts = dict(
        zip(map(tuple, window[names].to_numpy().tolist()), window["cnt"].tolist())
    )
    rings = _grow_region_rings(
        tuple(map(int, np.unravel_index(seed, shape))), counts, lattice, joint_z
    )
    cells = np.array(list(rings))
    total = sum(map(counts.get, rings))
    low, high = cells.min(axis=0), cells.max(axis=0)
    first, last = (
        window[[f"{name}_{bound}" for name in names]].to_numpy()[0]
        for bound in ("first", "last")
    )
    is_complete = (
        ((low > first) | (first == 0)) & ((high < last) | (last + 1 == shape))
    ).all()
    members = [
        {"cell_id": cell_id, "cnt": counts[cell], "ring": ring}
        for cell_id, (cell, ring) in zip(
            np.ravel_multi_index(cells.T, shape).tolist(), rings.items()
        )
    ]
    return pd.DataFrame(
        [
            (
                seed,
                low.tolist(),
                high.tolist(),
                is_complete,
                total,
                joint_z(total, len(rings)),
                members,
            )
        ]
    )


def _grow_region_rings(
    seed: Cell, counts: dict[Cell, int], lattice: Lattice, joint_z: JointScore
) -> dict[Cell, int]:
    """Grow a region and map each cell to the ring in which it was added. Rejected neighbours are not revisited."""
    offsets = disc_offsets(1, len(seed))
    rings, total, visited, outer_ring = {seed: 0}, counts[seed], {seed}, [seed]
    while outer_ring:
        ring = rings[outer_ring[0]] + 1
        frontier = {
            nbr
            for cell in outer_ring
            for nbr in lattice.around(cell, offsets)
            if nbr in counts
        } - visited
        visited |= frontier
        outer_ring = []
        for cell in sorted(frontier, key=lambda cell: (-counts[cell], cell)):
            if joint_z(total + counts[cell], len(rings) + 1) <= joint_z(
                total, len(rings)
            ):
                break
            rings[cell] = ring
            total += counts[cell]
            outer_ring.append(cell)
    return rings


def _remove_overlapping_regions(regions: DataFrame) -> DataFrame:
    """Select non-overlapping regions in parallel rounds, equivalent to a greedy pass in descending score order.

    Each round keeps the regions that rank highest in every one of their cells and drops those that overlap them.
    """
    selected = []
    while True:
        region_cells = regions.selectExpr(
            "seed", "z", "explode(members.cell_id) AS cell_id"
        )
        owners = region_cells.groupBy("cell_id").agg(
            expr("min(struct(-z, seed)).seed AS seed")
        )
        with_owned_counts = regions.join(
            owners.groupBy("seed").agg(expr("count(1) AS n_owned")), "seed", "left"
        )
        flagged = materialize(
            with_owned_counts.selectExpr(
                *regions.columns, "n_owned <=> size(members) AS wins"
            )
        )
        winners = flagged.where("wins").drop("wins")
        others = flagged.where("NOT wins").drop("wins")
        selected.append(winners)
        winner_cells = winners.selectExpr("explode(members.cell_id) AS cell_id")
        overlapping = others.selectExpr(
            "seed", "explode(members.cell_id) AS cell_id"
        ).join(winner_cells, "cell_id")
        remaining = others.join(
            overlapping.select("seed").distinct(), "seed", "left_anti"
        )
        regions, n_remaining = materialize_with_metric(remaining, as_table=True)
        if not n_remaining:
            return reduce(DataFrame.union, selected)
