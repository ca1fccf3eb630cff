"""Brute-force reference implementations of the statistics on dense arrays, independent of the library."""

import itertools

import numpy as np
import pandas as pd


def is_in_bounds(trips, end="pickup"):
    return trips[f"{end}_lat"].between(40.5, 40.9) & trips[f"{end}_lon"].between(
        -74.25, -73.7
    )


def squares(trips, cell_size=0.01, end="pickup"):
    """Return the grid row and column of the pickup or dropoff location of in-bounds trips."""
    offsets = trips[f"{end}_lat"] - 40.5, trips[f"{end}_lon"] + 74.25
    return tuple(np.floor(offset / cell_size).astype(int) for offset in offsets)


def read_trips(data_dir):
    return pd.read_parquet(f"{data_dir}/trips.parquet")


def read_pickups(data_dir, cell_size=0.01):
    """Read valid pickups, adding grid indices `i`, `j`, time indices `day`, `date`, and `x`, `y` in metres."""
    trips = read_trips(data_dir)
    trips = trips[is_in_bounds(trips) & trips.pickup_ts.notna()]
    return trips.assign(
        **dict(zip("ij", squares(trips, cell_size))),
        day=trips.pickup_ts.dt.day - 1,
        date=(trips.pickup_ts - pd.Timestamp("2015-01-01")).dt.days,
        x=84400 * (trips.pickup_lon + 74.25),
        y=111000 * (trips.pickup_lat - 40.5),
    )


def tally(indices, shape):
    """Count index occurrences into a dense array, ignoring out-of-bounds indices."""
    cells = np.column_stack(indices).astype(int)
    counts = np.zeros(shape, int)
    np.add.at(counts, tuple(cells[((cells >= 0) & (cells < shape)).all(axis=1)].T), 1)
    return counts


def build_count_array(data_dir, cell_size=0.01, layer=None):
    """Count pickups per grid square, optionally with a time axis of `day` (of the month) or `date`."""
    pickups = read_pickups(data_dir, cell_size)
    shape = (round(0.4 / cell_size), round(0.55 / cell_size))
    if layer is None:
        return tally([pickups.i, pickups.j], shape)
    return tally(
        [pickups.i, pickups.j, pickups[layer]],
        (*shape, {"day": 31, "date": 181}[layer]),
    )


def offsets(n_axes, max_offset=1, radius=np.inf):
    candidates = itertools.product(range(-max_offset, max_offset + 1), repeat=n_axes)
    return [offset for offset in candidates if np.square(offset).sum() <= radius**2]


def sum_neighborhood(values, neighbor_offsets=None):
    """Sum the in-bounds values at the given offsets from each cell, by default over a window of width 3."""
    neighbor_offsets = neighbor_offsets or offsets(values.ndim)
    pad = np.abs(neighbor_offsets).max()
    padded = np.pad(values, pad).astype(float)
    return sum(
        padded[tuple(slice(pad + d, pad + d + n) for d, n in zip(offset, values.shape))]
        for offset in neighbor_offsets
    )


def gi_star(counts, active=None):
    """Return the Getis-Ord Gi* z-score of each cell, or NaN where it is undefined or the cell is inactive."""
    active = np.ones(counts.shape, bool) if active is None else active
    n = active.sum()
    size = sum_neighborhood(active)
    total = sum_neighborhood(counts * active)
    with np.errstate(all="ignore"):
        z = (total - counts[active].mean() * size) / (
            counts[active].std() * np.sqrt((n * size - size**2) / (n - 1))
        )
    return np.where(active & np.isfinite(z), z, np.nan)


def rank_cells(scores):
    """Return all cells sorted by descending score, with NaNs last and ties broken by cell index."""
    order = np.argsort(-scores, axis=None, kind="stable")
    return list(zip(*(axis.tolist() for axis in np.unravel_index(order, scores.shape))))


def cells_where(mask):
    return list(map(tuple, np.argwhere(mask).tolist()))


def find_connected_components(nodes, neighbors):
    """Return the connected components of `nodes`, each as a sorted list."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(neighbors(node))
            unvisited -= new_nodes
            component += new_nodes
        components.append(sorted(component))
    return components


def group_adjacent_cells(cells, neighbor_offsets):
    return find_connected_components(
        cells,
        lambda cell: [
            tuple(map(sum, zip(cell, offset))) for offset in neighbor_offsets
        ],
    )


def select_non_overlapping_hotspots(counts, max_hotspots=20, threshold=1.96):
    """Greedily select the top-scoring cell, masking its neighborhood and rescoring after each selection."""
    active, hotspots = np.ones(counts.shape, bool), []
    while len(hotspots) < max_hotspots and active.any():
        z = gi_star(counts, active)
        cell = rank_cells(z)[0]
        if not z[cell] >= threshold:
            break
        hotspots.append(
            (
                len(hotspots) + 1,
                *cell,
                int(sum_neighborhood(counts * active)[cell]),
                z[cell],
            )
        )
        active[tuple(slice(max(index - 1, 0), index + 2) for index in cell)] = False
    return hotspots


def build_flow_matrix(data_dir):
    """Return the origin-destination matrix of trip counts, indexed by square id."""
    trips = read_trips(data_dir)
    trips = trips[is_in_bounds(trips) & is_in_bounds(trips, "dropoff")]
    return tally(
        [
            55 * i + j
            for i, j in (squares(trips, end=end) for end in ("pickup", "dropoff"))
        ],
        (2200, 2200),
    )


def stationary_distribution(flows, damping=0.85):
    """Return the PageRank of each node with at least one trip, as (node, probability) pairs."""
    nodes = np.flatnonzero(flows.sum(axis=0) + flows.sum(axis=1))
    flows, n = flows[np.ix_(nodes, nodes)], len(nodes)
    flows = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transitions = flows / flows.sum(axis=1, keepdims=True)
    return list(
        zip(
            nodes.tolist(),
            np.linalg.solve(
                np.eye(n) - damping * transitions.T, np.full(n, 1 - damping) / n
            ),
        )
    )


def modularity(flows, labels):
    """Return the modularity of the community `labels` on the undirected trip graph, excluding self-loops."""
    adjacency = flows + flows.T
    np.fill_diagonal(adjacency, 0)
    degree_shares = np.bincount(labels, adjacency.sum(axis=1)) / adjacency.sum()
    return (
        adjacency[labels[:, None] == labels].sum() / adjacency.sum()
        - np.square(degree_shares).sum()
    )
