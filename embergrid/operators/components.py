"""Connected components, computed by labelling bounded partitions in parallel and merging labels that share a node.

The number of Spark passes is logarithmic in the graph size and does not depend on the length of the longest path.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.lattice import Lattice
from embergrid.operators.neighborhoods import Offsets
from embergrid.runtime import materialize, materialize_with_metric, task_count

LINKS_PER_TASK = 1_000_000
CELLS_PER_TILE = 4096

_LABELS = "node BIGINT, component BIGINT"


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node in the component of each node from 0 to `n_nodes - 1`, computed within one task."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def connected_components(links: DataFrame, min_parts: int | None = None) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component`, the lowest node connected to it.

    Edges are counted and then labelled in partitions of up to `LINKS_PER_TASK`, by default at least one per core.
    """
    links, n_partitions = _materialize_edges(links)
    n_partitions = max(n_partitions, min_parts or task_count(links.sparkSession))
    return (
        _label_partitioned(links, n_partitions)
        if n_partitions > 1
        else links.coalesce(1).mapInPandas(_label_partition, _LABELS)
    )


def label_adjacent_cells(
    cells: DataFrame, lattice: Lattice, offsets: Offsets
) -> DataFrame:
    """Add `cell_id` and `component`, the lowest cell id in the connected component, with adjacency given by `offsets`.

    Tiles of the lattice overlap by the largest offset on each axis, so any two adjacent cells share a tile.
    """
    max_offsets = np.abs(offsets).max(axis=0)
    if any(
        axis.wraps and max_offset for axis, max_offset in zip(lattice.axes, max_offsets)
    ):
        raise ValueError("cells cannot be linked along a time axis that wraps")
    tile_size = max(
        int(CELLS_PER_TILE ** (1 / len(lattice.axes))), int(max_offsets.max())
    )
    cells = cells.selectExpr("*", f"{lattice.cell_id()} AS cell_id")
    tiled = cells
    tile_cols = [f"{name}_tile" for name in lattice.names]
    for name, max_offset in zip(lattice.names, max_offsets):
        tile_range_sql = (
            f"sequence({name} div {tile_size}, ({name} + {max_offset}) div {tile_size})"
        )
        tiled = tiled.selectExpr("*", f"explode({tile_range_sql}) AS {name}_tile")
    is_home_sql = " AND ".join(
        f"{name}_tile = {name} div {tile_size}" for name in lattice.names
    )
    tiled = tiled.selectExpr("*", f"{is_home_sql} AS is_home")
    index_cols, shape = lattice.names, lattice.shape

    def label_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cell_id")
        root = local_connected_components(
            len(pdf), *find_adjacent_pairs(pdf[index_cols].to_numpy(), shape, offsets)
        )
        return pdf.drop(columns=tile_cols).assign(piece=pdf["cell_id"].to_numpy()[root])

    schema = tiled.drop(*tile_cols).selectExpr("*", "cell_id AS piece").schema
    by_tile = tiled.repartition(task_count(cells.sparkSession), *tile_cols).groupBy(
        *tile_cols
    )
    partial_labels = materialize(by_tile.applyInPandas(label_tile, schema))
    home_cells = partial_labels.where("is_home").drop("is_home")
    halo_cells = partial_labels.where("NOT is_home").selectExpr(
        "cell_id", "piece AS src"
    )
    return _merge_partial_components(
        home_cells,
        halo_cells.join(home_cells.selectExpr("cell_id", "piece AS dst"), "cell_id"),
    )


def find_adjacent_pairs(
    indices: np.ndarray, shape: tuple[int, ...], offsets: Offsets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row numbers of each distinct pair of adjacent cells. `indices` must be sorted by cell id."""
    ids = np.ravel_multi_index(indices.T, shape)
    left = [np.empty(0, int)]
    right = [np.empty(0, int)]
    for offset in offsets:
        if offset > (0,) * len(offset):
            shifted = indices + offset
            rows = np.flatnonzero(((shifted >= 0) & (shifted < shape)).all(axis=1))
            neighbor_ids = np.ravel_multi_index(shifted[rows].T, shape)
            positions = np.minimum(np.searchsorted(ids, neighbor_ids), len(ids) - 1)
            left.append(rows[ids[positions] == neighbor_ids])
            right.append(positions[ids[positions] == neighbor_ids])
    return np.concatenate(left), np.concatenate(right)


def _materialize_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the edges, each directed to its lower node, and return them with the number of partitions needed."""
    links, n_edges = materialize_with_metric(
        links.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    )
    return links, math.ceil(n_edges / LINKS_PER_TASK)


def _label_partitioned(links: DataFrame, n_partitions: int) -> DataFrame:
    """Label each range partition independently and merge the labels. The partition count does not affect the result."""
    partitioned = links.repartitionByRange(n_partitions, "src", "dst")
    labels = materialize(
        partitioned.mapInPandas(_label_partition, _LABELS), as_table=True
    )
    min_labels = labels.groupBy("node").agg(expr("min(component) AS piece"))
    merge_edges = (
        labels.join(min_labels, "node")
        .where("component != piece")
        .selectExpr("component AS src", "piece AS dst")
    )
    return _merge_partial_components(min_labels, merge_edges)


def _label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    yield pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[
                local_connected_components(len(nodes), endpoints[0::2], endpoints[1::2])
            ],
        }
    )


def _merge_partial_components(df: DataFrame, merge_edges: DataFrame) -> DataFrame:
    """Replace each partial label (`piece`) with its final `component`, given the pairs of labels that share a node."""
    merged = connected_components(
        merge_edges.select("src", "dst").distinct(), min_parts=1
    )
    joined = df.join(merged.withColumnRenamed("node", "piece"), "piece", "left")
    return joined.selectExpr(
        "* EXCEPT (piece, component)", "coalesce(component, piece) AS component"
    )
