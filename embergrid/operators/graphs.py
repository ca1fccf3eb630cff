"""A distributed graph of squares. Edges stay on the executors while an algorithm iterates over one value per node.

The node count is bounded by the grid size regardless of the number of trips; the edge count can be quadratic in it.
"""

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from embergrid.runtime import materialize, task_count


class EdgeBlock(NamedTuple):
    """All outgoing edges of a batch of `nodes`: edge `i` goes from `nodes[row[i]]` to `other[i]` (0-based indices)."""

    nodes: np.ndarray
    row: np.ndarray
    other: np.ndarray
    weight: np.ndarray


class DistributedGraph:
    """Edges (`node`, `other`, `weight`) stored as adjacency lists, partitioned by `node`.

    Every `other` must also appear as a `node`. The weights of parallel edges are summed.
    """

    def __init__(self, links: DataFrame) -> None:
        edges = links.groupBy("node", "other").agg(
            expr("DOUBLE(sum(weight)) AS weight")
        )
        by_node = edges.repartition(task_count(links.sparkSession), "node").groupBy(
            "node"
        )
        self._rows = materialize(
            by_node.agg(
                expr("sort_array(collect_list(struct(other, weight))) AS links")
            )
        )
        self.ids = np.sort(self._rows.select("node").toArrow()["node"].to_numpy())

    def links(self) -> DataFrame:
        """Return the edge list, with parallel edges summed."""
        return self._rows.selectExpr("node", "inline(links)")

    def multiplier(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies the weighted adjacency matrix by a vector with one value per node.

        Each call makes one pass over the edges, like `per_node`, but runs in the JVM.
        """
        steps = [2**power for power in reversed(range(len(self.ids).bit_length()))]
        can_advance = (
            f"get({_array_literal_sql(self.ids, 'BIGINT')}, low + step) <= link.other"
        )
        node_index = f"aggregate({_array_literal_sql(np.array(steps), 'INT')}, 0, (low, step) -> if({can_advance}, low + step, low))"
        links_expr = f"transform(links, link -> struct({node_index} AS other, link.weight)) AS links"
        indexed = materialize(self._rows.selectExpr("node", links_expr))

        def multiply(values: np.ndarray) -> np.ndarray:
            term = f"link.weight * {_array_literal_sql(values, 'DOUBLE')}[link.other]"
            sums = indexed.selectExpr(
                "node",
                f"aggregate(links, 0D, (total, link) -> total + {term}) AS total",
            )
            return sums.toArrow().sort_by("node")["total"].to_numpy()

        return multiply

    def per_node(
        self, reduce_fn: Callable[[EdgeBlock], tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Make one pass over the edges, using `reduce_fn` to reduce each batch to vectors with one value per node.

        Returns those vectors for all nodes. Each node's edges are stored together and sorted, so the result does not
        depend on partitioning.
        """
        ids = self.ids

        def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = np.searchsorted(ids, batch["node"].to_numpy())
                other, weight = (
                    column.to_numpy() for column in batch["links"].flatten().flatten()
                )
                row = np.repeat(
                    np.arange(len(nodes)), batch["links"].value_lengths().to_numpy()
                )
                reduced = np.column_stack(
                    [
                        nodes,
                        *reduce_fn(
                            EdgeBlock(nodes, row, np.searchsorted(ids, other), weight)
                        ),
                    ]
                )
                yield pa.record_batch({"value": reduced.astype(float).ravel()})

        result = (
            self._rows.mapInArrow(reduce_edges, "value DOUBLE")
            .toArrow()["value"]
            .to_numpy()
            .reshape(len(ids), -1)
        )
        return result[np.argsort(result[:, 0]), 1:].T


def _array_literal_sql(values: np.ndarray, kind: str) -> str:
    """Build SQL for a constant array. The JSON is parsed once, which is much faster than one literal per element."""
    return f"from_json('{json.dumps(values.tolist())}', 'ARRAY<{kind}>')"
