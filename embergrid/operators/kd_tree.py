"""A k-d tree with vectorized queries, used to partition a table and to split each partition into leaves in a task."""

import numpy as np

# Prevents floating-point rounding from excluding a box that lies exactly at the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


class KdTree:
    """A partition of all space into boxes, each split at the median of its points' widest axis.

    Splitting stops when a node has at most `leaf_size` points or all of its points coincide.
    `scale` is the length of one unit on each axis. Node `i` holds the points `order[spans[i, 0] : spans[i, 1]]`.
    Points keep their input order within a leaf.
    """

    def __init__(self, points: np.ndarray, scale: np.ndarray, leaf_size: int) -> None:
        self.order = np.arange(len(points))
        self._scale = scale
        spans = [(0, len(points))]
        boxes = [np.outer([-np.inf, np.inf], np.ones(len(scale)))]
        splits = []
        # Breadth-first construction: child nodes are appended to both lists during iteration.
        for (start, end), box in zip(spans, boxes):
            indices = self.order[start:end]
            if (
                len(indices) <= leaf_size
                or not (extents := np.ptp(points[indices], axis=0) * scale).any()
            ):
                splits.append((0, 0, 0.0))
                continue
            axis = extents.argmax()
            values = points[indices, axis]
            threshold = max(
                np.sort(values)[len(values) // 2], values[values > values.min()].min()
            )
            mid = start + np.count_nonzero(values < threshold)
            indices[:] = indices[np.argsort(values >= threshold, kind="stable")]
            splits.append((len(spans), axis, threshold))
            spans += [(start, mid), (mid, end)]
            boxes += [box.copy(), box.copy()]
            boxes[-2][1, axis] = boxes[-1][0, axis] = threshold
        self.spans = np.array(spans)
        self._boxes = np.array(boxes)
        self._children, self._axes, self._thresholds = map(np.array, zip(*splits))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose box contains each point."""
        nodes = np.zeros(len(points), int)
        pending = np.arange(len(points))
        while len(pending := pending[self._children[nodes[pending]] > 0]):
            parents = nodes[pending]
            nodes[pending] = self._children[parents] + (
                points[pending, self._axes[parents]] >= self._thresholds[parents]
            )
        return nodes

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and leaf indices for every leaf within a point's radius, sorted by point."""
        query_ids = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        matches = [np.empty((2, 0), int)]
        while len(query_ids):
            is_leaf = self._children[nodes] == 0
            matches.append([query_ids[is_leaf], nodes[is_leaf]])
            query_ids = np.repeat(query_ids[~is_leaf], 2)
            nodes = (self._children[nodes[~is_leaf], None] + [0, 1]).ravel()
            coords = points[query_ids]
            boxes = self._boxes[nodes]
            deltas = (coords - np.clip(coords, boxes[:, 0], boxes[:, 1])) * self._scale
            in_radius = np.einsum("ij,ij->i", deltas, deltas) <= np.square(
                radii[query_ids] * _TOLERANCE_FACTOR
            )
            query_ids = query_ids[in_radius]
            nodes = nodes[in_radius]
        pairs = np.hstack(matches)
        return tuple(pairs[:, np.argsort(pairs[0], kind="stable")])
