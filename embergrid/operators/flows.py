"""Origin-destination graph of trips between squares: top destinations, PageRank and community detection.

Trips are first aggregated into one weighted edge per pair of squares. The iterative algorithms keep those edges
distributed on the executors at any input size: each pass sends and collects only a few values per square.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from embergrid.functions.literals import double
from embergrid.grid import Grid
from embergrid.operators.components import local_connected_components
from embergrid.operators.cube import SQUARE_KEYS, count_cells
from embergrid.operators.gi_star import HOT_Z, find_hot_cells
from embergrid.operators.graphs import EdgeBlock, DistributedGraph
from embergrid.operators.joins import Lookup
from embergrid.operators.ranking import top
from embergrid.runtime import materialize, create_small_df


def count_flows(trips: DataFrame, grid: Grid) -> DataFrame:
    """Count trips from square id `src` to square id `dst` as `cnt`, for trips with both endpoints in bounds."""
    endpoints = {
        "src": ("pickup_lat", "pickup_lon"),
        "dst": ("dropoff_lat", "dropoff_lon"),
    }
    in_bounds = trips.filter(
        " AND ".join(grid.envelope.contains(*cols) for cols in endpoints.values())
    )
    id_exprs = (
        f"{grid.square_id(*cols)} AS {name}" for name, cols in endpoints.items()
    )
    return (
        in_bounds.selectExpr(*id_exprs).groupBy(*endpoints).agg(expr("count(1) AS cnt"))
    )


def rank_hotspot_destinations(
    pickups: DataFrame, grid: Grid, k: int = 5, threshold: float = HOT_Z
) -> DataFrame:
    """Return the top `k` in-bounds destinations of each hotspot square, with `rank`, `cnt` and `share`.

    Trips that end out of bounds still count towards hotspot detection, so they are kept under a NULL destination.
    """
    dropoff_cols = ("dropoff_lat", "dropoff_lon")
    trips = pickups.selectExpr(
        "*",
        f"if({grid.envelope.contains(*dropoff_cols)}, {grid.square_id(*dropoff_cols)}, NULL) AS dst",
    )
    flows = materialize(count_cells(trips, grid.with_layers(None), by=["dst"]))
    hotspots = find_hot_cells(
        flows.groupBy(*SQUARE_KEYS).agg(expr("sum(cnt) AS cnt")),
        grid.squares,
        threshold=threshold,
    )
    outflows = flows.filter("dst IS NOT NULL").join(hotspots, SQUARE_KEYS, "left_semi")
    shares = outflows.selectExpr(
        "*", "cnt / sum(cnt) OVER (PARTITION BY lat_idx, lon_idx) AS share"
    )
    ranked = top(shares, [desc("cnt"), "dst"], k, SQUARE_KEYS)
    return ranked.selectExpr(
        *SQUARE_KEYS, "rank", *grid.squares.indices_of("dst", "to_"), "cnt", "share"
    )


def centrality(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, for a random walk that follows a trip with probability `damping`.

    Solves `visits = 1 + damping * inflow(visits)` with the generalised conjugate residual method. That takes one
    distributed matrix-vector product per iteration, and far fewer iterations than power iteration.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    transitions = flows.selectExpr(
        "src",
        "dst",
        f"{double(damping)} * cnt / sum(cnt) OVER (PARTITION BY src) AS share",
    )
    # Add a zero-weight self-loop to each origin so that it is a node even if no trip ends there.
    graph = DistributedGraph(
        transitions.selectExpr(
            "stack(2, dst, src, share, src, src, 0D) AS (node, other, weight)"
        )
    )
    inflow = graph.multiplier()
    visits = np.zeros(len(graph.ids))
    residual = np.ones(len(graph.ids))
    basis = []
    stalled = False
    while np.abs(residual).sum() > tolerance * (1 - damping) * visits.sum():
        if len(basis) > 2 * math.log(tolerance * (1 - damping)) / math.log(damping):
            raise RuntimeError(f"centrality did not reach a tolerance of {tolerance}")
        direction = basis[-1][1] if stalled else residual
        matvec = direction - inflow(direction)
        for prev_direction, prev_matvec in basis:
            projection = prev_matvec @ matvec
            direction = direction - projection * prev_direction
            matvec = matvec - projection * prev_matvec
        direction, matvec = np.array([direction, matvec]) / np.linalg.norm(matvec)
        basis.append((direction, matvec))
        # Detect stagnation: a residual that barely shrinks would produce the same search direction again.
        stalled = abs(matvec @ residual) < 0.1 * np.linalg.norm(residual)
        visits = visits + (matvec @ residual) * direction
        residual = residual - (matvec @ residual) * matvec
    scores = zip(graph.ids.tolist(), visits / (visits.sum() or 1))
    return create_small_df(
        flows.sparkSession, list(scores), "node BIGINT, score DOUBLE"
    )


def _compute_inflow(visits: np.ndarray, links: EdgeBlock) -> tuple[np.ndarray]:
    return (np.bincount(links.row, links.weight * visits[links.other]),)


def communities(flows: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Detect connected communities in the trip graph with a parallel Louvain method (Blondel et al. 2008).

    Returns each `node` with its `degree`, its `community` (the lowest node id in it) and the final `modularity`.
    Nodes move between communities until the estimated modularity gain drops to `tolerance`; Spark then contracts
    each community into one node, and this repeats until nothing merges. Edge direction and self-loops are ignored.
    """
    spark = flows.sparkSession
    schema = "node BIGINT, degree BIGINT, community BIGINT, modularity DOUBLE"
    symmetric_edges_sql = (
        "stack(2, src, dst, cnt, dst, src, cnt) AS (node, other, weight)"
    )
    graph = DistributedGraph(flows.filter("src != dst").selectExpr(symmetric_edges_sql))
    if not len(graph.ids):
        return create_small_df(spark, [], schema)
    nodes = community = graph.ids
    (degrees,) = graph.per_node(partial(_compute_inflow, np.ones(len(nodes))))
    while True:
        supernode_idx = np.searchsorted(graph.ids, community)
        groups, initial_modularity = _optimize_modularity(
            graph, np.bincount(supernode_idx, degrees), tolerance
        )
        labels = graph.ids[_find_connected_components(graph, groups)]
        if np.array_equal(labels, graph.ids):
            rows = np.column_stack(
                [nodes, degrees.astype(np.int64), community]
            ).tolist()
            return create_small_df(
                spark, [(*row, initial_modularity) for row in rows], schema
            )
        community = labels[supernode_idx]
        links = graph.links()
        for endpoint in ("node", "other"):
            label_mapping = create_small_df(
                spark, list(zip(graph.ids, labels)), f"{endpoint} BIGINT, name BIGINT"
            )
            links = (
                Lookup(label_mapping, 48 * len(labels))
                .join_to(links, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("name", endpoint)
            )
        graph = DistributedGraph(links)


def _optimize_modularity(
    graph: DistributedGraph, degrees: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Run the Louvain local moving phase. Return the groups and the modularity of the initial singleton groups.

    In each round every node evaluates all its neighbours' groups. Simultaneous moves can cancel out, so they are
    selected in descending order of gain, with no group both gaining and losing nodes. If modularity still does not
    improve, only the better half of the moves is retried.
    """

    def evaluate_groups(groups: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        totals = np.bincount(groups, degrees, len(groups)) / degrees.sum()
        internal_weight, best_group, gain = graph.per_node(
            partial(_find_best_moves, groups, totals, degrees)
        )
        return (
            float(internal_weight.sum() / degrees.sum() - totals @ totals),
            best_group.astype(int),
            gain / degrees.sum(),
        )

    groups = np.arange(len(degrees))
    modularity, best_group, gain = evaluate_groups(groups)
    initial_modularity = modularity
    while gain.sum() > tolerance:
        nodes_to_move = []
        target_groups = set()
        source_groups = set()
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if (
                groups[node] not in target_groups
                and best_group[node] not in source_groups
            ):
                nodes_to_move.append(node)
                target_groups.add(best_group[node])
                source_groups.add(groups[node])
        while True:
            trial_groups = groups.copy()
            trial_groups[nodes_to_move] = best_group[nodes_to_move]
            if (evaluation := evaluate_groups(trial_groups))[0] > modularity or len(
                nodes_to_move
            ) == 1:
                break
            nodes_to_move = nodes_to_move[: len(nodes_to_move) // 2]
        groups, (modularity, best_group, gain) = trial_groups, evaluation
    return groups, initial_modularity


def _find_best_moves(
    groups: np.ndarray, totals: np.ndarray, degrees: np.ndarray, links: EdgeBlock
) -> tuple[np.ndarray, ...]:
    """Return each node's intra-group edge weight, its best neighbouring group, and the gain from moving there."""
    current_group = groups[links.nodes]
    degree = degrees[links.nodes]
    is_self_loop = links.nodes[links.row] == links.other
    internal_weight = np.bincount(
        links.row, links.weight * (groups[links.other] == current_group[links.row])
    )
    removal_cost = (
        internal_weight
        - np.bincount(links.row, links.weight * is_self_loop)
        - degree * (totals[current_group] - degree / degrees.sum())
    )
    candidates, candidate_idx = np.unique(
        links.row * len(groups) + groups[links.other], return_inverse=True
    )
    row, group = np.divmod(candidates, len(groups))
    gain = (
        np.bincount(candidate_idx, links.weight)
        - degree[row] * totals[group]
        - removal_cost[row]
    ) * (group != current_group[row])
    best_idx = np.lexsort((-gain, row))[
        np.searchsorted(row, np.arange(len(current_group)))
    ]
    return internal_weight, group[best_idx], np.maximum(gain[best_idx], 0)


def _find_connected_components(
    graph: DistributedGraph, groups: np.ndarray
) -> np.ndarray:
    """Return, for each node, the lowest node reachable through edges within its group."""
    components = np.arange(len(groups))
    while len(np.unique(components)) > len(np.unique(groups)):
        min_labels = graph.per_node(
            partial(_min_neighbor_component, groups, components)
        )[0].astype(int)
        if np.array_equal(min_labels, components):
            break
        components = local_connected_components(
            len(components), components, min_labels
        )[components]
    return components


def _min_neighbor_component(
    groups: np.ndarray, parts: np.ndarray, links: EdgeBlock
) -> tuple[np.ndarray]:
    min_labels = parts[links.nodes]
    is_same_group = groups[links.nodes[links.row]] == groups[links.other]
    np.minimum.at(
        min_labels, links.row[is_same_group], parts[links.other[is_same_group]]
    )
    return (min_labels,)
