"""Fleet rebalancing: minimum-distance moves of empty cabs from squares with a surplus to squares with a deficit.

Spark aggregates the rides to one net surplus per hour and square. Each hour is then an independent transportation
problem whose size is bounded by the grid. Distances are Manhattan distances, so it is solved as a min-cost flow on
the edges between neighbouring squares, without enumerating source-destination pairs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.grid import Grid
from embergrid.operators.cube import SQUARE_KEYS
from embergrid.operators.rides import ENDS, square_indices_sql
from embergrid.runtime import task_count

_MOVES_SCHEMA = "hour_of_day INT, lat_idx INT, lon_idx INT, to_lat_idx INT, to_lon_idx INT, cabs BIGINT"


def compute_hourly_surpluses(rides: DataFrame, grid: Grid) -> DataFrame:
    """Compute the non-zero `surplus` (dropoffs minus pickups) per square and pickup `hour_of_day`."""
    endpoints = (
        f"struct({', '.join(square_indices_sql(end, grid))}, {change} AS change)"
        for end, change in zip(ENDS, (-1, 1))
    )
    changes = rides.selectExpr(
        "hour(pickup_ts) AS hour_of_day", f"inline(array({', '.join(endpoints)}))"
    )
    return (
        changes.groupBy("hour_of_day", *SQUARE_KEYS)
        .agg(expr("sum(change) AS surplus"))
        .where("surplus != 0")
    )


def plan_moves(surpluses: DataFrame, grid: Grid) -> DataFrame:
    """Compute how many `cabs` to move between squares each hour to clear all surpluses at minimum total `metres`.

    The sides of a square are rounded to whole metres. The plan does not depend on the input row order.
    """
    envelope = grid.envelope
    height, width = (
        max(1, round(grid.cell_size * scale))
        for scale in (envelope.metres_per_lat, envelope.metres_per_lon)
    )

    def plan_hour(squares: pd.DataFrame) -> pd.DataFrame:
        (rows, row), (cols, col) = (
            np.unique(squares[name].astype(np.int64), return_inverse=True)
            for name in SQUARE_KEYS
        )
        surplus = np.zeros((len(rows), len(cols)), np.int64)
        surplus[row, col] = squares["surplus"]
        solver = _NetworkSimplex(surplus, rows * height, cols * width)
        solver.optimise()
        source, destination, cabs = (
            np.array(list(solver.moves()), np.int64).reshape(-1, 3).T
        )
        square_indices = [
            index
            for node in (source, destination)
            for index in (rows[node // len(cols)], cols[node % len(cols)])
        ]
        return pd.DataFrame(
            np.column_stack(
                np.broadcast_arrays(
                    squares["hour_of_day"].iloc[0], *square_indices, cabs
                )
            )
        )

    by_hour = surpluses.repartition(
        task_count(surpluses.sparkSession), "hour_of_day"
    ).groupBy("hour_of_day")
    distance = (
        f"{height}L * abs(lat_idx - to_lat_idx) + {width}L * abs(lon_idx - to_lon_idx)"
    )
    return by_hour.applyInPandas(plan_hour, _MOVES_SCHEMA).selectExpr(
        "*", f"cabs * ({distance}) AS metres"
    )


class _NetworkSimplex:
    """Network simplex solver for a grid with rows at `north_offsets` and columns at `east_offsets` from an origin.

    Cabs flow along a spanning tree from high node prices (potentials) to low ones; `_flow` holds the flow from each
    node to its parent. Supplies are perturbed so that every node also sends a fraction of a cab to the root. No flow
    is then ever zero, which prevents degenerate pivots and cycling.
    """

    def __init__(
        self, surplus: np.ndarray, north_offsets: np.ndarray, east_offsets: np.ndarray
    ) -> None:
        if surplus.sum():
            raise ValueError("the surpluses of an hour must add up to zero")
        nodes = np.arange(surplus.size).reshape(surplus.shape)
        root_distance = np.add.outer(north_offsets, east_offsets).ravel()
        self._near = np.concatenate([nodes[:-1].ravel(), nodes[:, :-1].ravel()])
        self._far = np.concatenate([nodes[1:].ravel(), nodes[:, 1:].ravel()])
        self._lengths = root_distance[self._far] - root_distance[self._near]
        self._surplus = surplus.ravel().tolist()
        self._parent = [
            node - len(east_offsets) if node >= len(east_offsets) else node - 1
            for node in range(surplus.size)
        ]
        self._children = [set() for _ in self._parent]
        self._flow = [cabs * surplus.size + 1 for cabs in self._surplus]
        self._price = np.zeros(surplus.size, np.int64)
        for node in range(surplus.size - 1, 0, -1):
            self._children[self._parent[node]].add(node)
            self._flow[self._parent[node]] += self._flow[node]
        for node, parent in enumerate(self._parent[1:], 1):
            length = root_distance[node] - root_distance[parent]
            self._price[node] = self._price[parent] + (
                length if self._flow[node] > 0 else -length
            )

    def optimise(self) -> None:
        """Pivot on the edge with the largest saving until no edge is shorter than the price difference across it."""
        while (
            savings := np.abs(self._price[self._near] - self._price[self._far])
            - self._lengths
        ).max(initial=0) > 0:
            entering_edge = savings.argmax()
            destination, source = sorted(
                (int(self._near[entering_edge]), int(self._far[entering_edge])),
                key=self._price.item,
            )
            self._pivot(source, destination, savings[entering_edge])

    def moves(self) -> Iterator[tuple[int, int, int]]:
        """Yield (source, destination, cabs) by matching supply to demand within each subtree, from the leaves up."""
        supply = [
            [[node, cabs]] if cabs > 0 else []
            for node, cabs in enumerate(self._surplus)
        ]
        demand = [
            [[node, -cabs]] if cabs < 0 else []
            for node, cabs in enumerate(self._surplus)
        ]
        for node in reversed(self._subtree(0)):
            while supply[node] and demand[node]:
                (source, available), (destination, needed) = (
                    supply[node].pop(),
                    demand[node].pop(),
                )
                yield source, destination, min(available, needed)
                if available > needed:
                    supply[node].append([source, available - needed])
                elif needed > available:
                    demand[node].append([destination, needed - available])
            if node:
                supply[self._parent[node]] += supply[node]
                demand[self._parent[node]] += demand[node]

    def _pivot(self, source: int, destination: int, saving: int) -> None:
        """Push flow over the entering edge until a tree edge on the resulting cycle reaches zero, then swap the two."""
        paths = {1: self._ancestry(source), -1: self._ancestry(destination)}
        while paths[1][-1:] == paths[-1][-1:]:
            del paths[1][-1], paths[-1][-1]
        cycle_edges = [
            (sign * self._flow[node], sign, node)
            for sign, path in paths.items()
            for node in path
        ]
        amount, side, leaving_node = min(edge for edge in cycle_edges if edge[0] > 0)
        for _, sign, node in cycle_edges:
            self._flow[node] -= sign * amount
        self._price[self._subtree(leaving_node)] -= side * saving
        parent = destination if side == 1 else source
        flow = side * amount
        for node in paths[side][: paths[side].index(leaving_node) + 1]:
            self._children[self._parent[node]].remove(node)
            self._children[parent].add(node)
            self._parent[node], parent = parent, node
            self._flow[node], flow = flow, -self._flow[node]

    def _ancestry(self, node: int) -> list[int]:
        path = [node]
        while node:
            path.append(node := self._parent[node])
        return path

    def _subtree(self, root: int) -> list[int]:
        nodes = [root]
        for node in nodes:
            nodes.extend(self._children[node])
        return nodes
