"""The per-task step of `crowding`: range counts and nearest-neighbour search within one group of shards."""

from typing import NamedTuple

import numpy as np
import pandas as pd

_QUERY_BATCH_SIZE = 10_000
_SITES_PER_LEAF = 12


class SearchRange(NamedTuple):
    """The maximum distance and time gap between neighbours, and the scale factors from degrees to metres."""

    metres: float
    micros: int
    metres_per_lat: float
    metres_per_lon: float

    def length(self, degrees: np.ndarray) -> np.ndarray:
        """Return the length in metres of each (lat, lon) offset."""
        return np.sqrt(
            (self.metres_per_lat * degrees[:, 0]) ** 2
            + (self.metres_per_lon * degrees[:, 1]) ** 2
        )


class _Level:
    """One quadtree level: sites grouped into minimum bounding boxes and sorted by time within each box.

    `codes` encodes each site's box as `4 * parent box index + quadrant`.
    """

    def __init__(
        self, codes: np.ndarray, position: np.ndarray, weight: np.ndarray
    ) -> None:
        self.sites = np.argsort(codes, kind="stable")
        unique_codes, box_starts, box = np.unique(
            codes[self.sites], return_index=True, return_inverse=True
        )
        self.parent = unique_codes // 4
        self.low = np.minimum.reduceat(position[self.sites], box_starts)
        self.high = np.maximum.reduceat(position[self.sites], box_starts)
        self.weight_before = np.append(0, weight[self.sites].cumsum())
        self._keys = box * len(codes) + self.sites
        self._box_of_site = np.empty_like(box)
        self._box_of_site[self.sites] = box

    def child_codes(self, position: np.ndarray) -> np.ndarray:
        box = self._box_of_site
        in_upper_half = position - self.low[box] > self.high[box] - position
        return 4 * box + 2 * in_upper_half[:, 0] + in_upper_half[:, 1]

    def place_of(self, box: np.ndarray, site: np.ndarray) -> np.ndarray:
        """Return the offset in `sites` of each box's first entry with a site index of at least `site`."""
        return np.searchsorted(self._keys, box * len(self.sites) + site)


class SiteQuadtree:
    """One quadtree per `root` over sites (`micros`, `lat`, `lon`, `weight`), with levels built lazily."""

    def __init__(self, sites: pd.DataFrame, search_range: SearchRange) -> None:
        sites = sites.sort_values("micros")
        self.within = search_range
        self.position = sites[["lat", "lon"]].to_numpy()
        self.time = sites["micros"].to_numpy()
        self.weight = sites["weight"].to_numpy()
        self._levels = [
            _Level(4 * sites["root"].to_numpy(), self.position, self.weight)
        ]

    def search(self, queries: pd.DataFrame) -> pd.DataFrame:
        """Run a range count and a nearest-neighbour search under the root of each query, identified by `asker`.

        `in_range` is the total weight in range, including the query's own. `nearest` is the distance to the
        nearest other point.
        """
        queries = queries.sort_values(["root", "micros"])
        in_range = np.zeros(len(queries), np.int64)
        nearest = np.full(len(queries), np.inf)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._descend(queries.iloc[batch], in_range[batch], nearest[batch])
        return pd.DataFrame(
            {
                "asker": queries["asker"].to_numpy(),
                "in_range": in_range,
                "nearest": nearest,
            }
        )

    def _level(self, depth: int) -> _Level:
        if depth == len(self._levels):
            self._levels.append(
                _Level(
                    self._levels[-1].child_codes(self.position),
                    self.position,
                    self.weight,
                )
            )
        return self._levels[depth]

    def _descend(
        self, queries: pd.DataFrame, in_range: np.ndarray, nearest: np.ndarray
    ) -> None:
        """Update `in_range` and `nearest` in place by a breadth-first traversal over (query, box) pairs."""
        radius = self.within.metres
        length = self.within.length
        query_position = queries[["lat", "lon"]].to_numpy()
        query_time = queries["micros"].to_numpy()
        window_start = np.searchsorted(self.time, query_time - self.within.micros)
        window_end = np.searchsorted(
            self.time, query_time + self.within.micros, "right"
        )
        query = np.arange(len(queries))
        box = queries["root"].to_numpy()
        uncounted = np.ones(len(queries), bool)
        depth = 0
        while len(query):
            level = self._level(depth)
            parent_pair, box = _expand_ranges(
                np.searchsorted(level.parent, box),
                np.searchsorted(level.parent, box, "right"),
            )
            query = query[parent_pair]
            uncounted = uncounted[parent_pair]
            start = level.place_of(box, window_start[query])
            end = level.place_of(box, window_end[query])
            below = level.low[box] - query_position[query]
            above = query_position[query] - level.high[box]
            min_dist = length(np.maximum(np.maximum(below, above), 0))
            max_dist = length(np.minimum(below, above))
            is_candidate = (min_dist <= radius) & (
                uncounted | (min_dist < nearest[query])
            )

            # Treat a box with few sites in the query's time window as a leaf and check each site directly.
            leaves = np.flatnonzero(is_candidate & (end - start <= _SITES_PER_LEAF))
            leaf, site_offset = _expand_ranges(start[leaves], end[leaves])
            leaf_query = query[leaves[leaf]]
            site = level.sites[site_offset]
            distance = length(self.position[site] - query_position[leaf_query])
            np.add.at(
                in_range,
                leaf_query,
                self.weight[site] * (uncounted[leaves[leaf]] & (distance <= radius)),
            )
            is_self = (
                (distance == 0)
                & (self.time[site] == query_time[leaf_query])
                & (self.weight[site] == 1)
            )
            np.minimum.at(nearest, leaf_query, np.where(is_self, np.inf, distance))

            # Count a larger box in one step if it lies entirely within the radius. Expand it if it does not, or if
            # it may contain a point closer than the current nearest distance, which its farthest corner already bounds.
            is_internal = is_candidate & (end - start > _SITES_PER_LEAF)
            contained = is_internal & uncounted & (max_dist <= radius)
            np.add.at(
                in_range,
                query[contained],
                level.weight_before[end[contained]]
                - level.weight_before[start[contained]],
            )
            np.minimum.at(nearest, query[is_internal], max_dist[is_internal])
            uncounted &= ~contained
            to_expand = is_internal & (uncounted | (min_dist < nearest[query]))
            query = query[to_expand]
            box = box[to_expand]
            uncounted = uncounted[to_expand]
            depth = depth + 1


def _expand_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the index of the source range, and each integer in it."""
    sizes = end - start
    range_index = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_index,
        np.arange(len(range_index)) + (end - sizes.cumsum())[range_index],
    )
