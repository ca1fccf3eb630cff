"""Maximum bipartite matching within a single task, using bitset adjacency lists."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

LEFTS_PER_GAIN = 4096


def maximize_bipartite_matching(
    adjacency: list[int], partners: list[int], offsets: list[int] | None = None
) -> None:
    """Extend `partners` in place to a maximum bipartite matching, using phases of disjoint augmenting paths.

    Bit `j` of `adjacency[i]` marks an edge from left vertex `i` to right vertex `8 * offsets[i] + j`, and `partners[j]`
    is the left vertex matched to right vertex `j`, or -1. DFS phases (Pothen and Fan, 1990) run while they add more
    than one pair per `LEFTS_PER_GAIN` left vertices. In a large graph their long paths soon block each other, so BFS
    phases finish the matching with shortest paths.
    """
    matcher = _BipartiteMatcher(adjacency, partners, offsets or [0] * len(adjacency))
    while matcher.depth_first() > len(adjacency) // LEFTS_PER_GAIN:
        pass
    while matcher.breadth_first():
        pass


class _BipartiteMatcher:
    """Augments `partners` in phases. Each returns the number of pairs added, which is 0 only for a maximum matching."""

    def __init__(
        self, adjacency: list[int], partners: list[int], offsets: list[int]
    ) -> None:
        self._options = adjacency
        self._partners = partners
        self._offsets = offsets
        self._idle = sorted(set(range(len(adjacency))).difference(partners))
        self._may_end = [True] * len(adjacency)

    def depth_first(self) -> int:
        adjacency = self._options
        partners = self._partners
        offsets = self._offsets
        may_end_path = self._may_end
        unmatched = bytearray(np.packbits(np.array(partners) < 0, bitorder="little"))
        unvisited, roots, self._idle = (
            bytearray(b"\xff" * len(unmatched)),
            self._idle,
            [],
        )
        for root in roots:
            path = [(root, -1)]
            while path:
                left = path[-1][0]
                neighbors, start = adjacency[left], offsets[left]
                end = start + (neighbors.bit_length() >> 3) + 1
                if may_end_path[left]:
                    if free_neighbors := neighbors & int.from_bytes(
                        unmatched[start:end], "little"
                    ):
                        break
                    may_end_path[left] = False
                if candidates := neighbors & int.from_bytes(
                    unvisited[start:end], "little"
                ):
                    right = 8 * start + candidates.bit_length() - 1
                    unvisited[right >> 3] ^= 1 << (right & 7)
                    path.append((partners[right], right))
                else:
                    path.pop()
            if not path:
                self._idle.append(root)
                continue
            right = 8 * start + (free_neighbors & -free_neighbors).bit_length() - 1
            unmatched[right >> 3] ^= 1 << (right & 7)
            for left, prev_right in reversed(path):
                partners[right], right = left, prev_right
        return len(roots) - len(self._idle)

    def breadth_first(self) -> int:
        (layers, free_rights), newly_matched = self._layers(), set()
        for depth, free_right in free_rights:
            rights = [free_right]
            lefts = []
            stack = [self._takers(layers[depth], free_right)]
            while stack and len(lefts) <= depth:
                left, prev_right = next(stack[-1], (None, None))
                if left is None:
                    del stack[-1], rights[-1], lefts[-1:]
                    continue
                lefts.append(left)
                if prev_right >= 0:
                    rights.append(prev_right)
                    stack.append(self._takers(layers[depth - len(lefts)], prev_right))
            for left, right in zip(lefts, rights):
                self._partners[right] = left
            newly_matched.update(lefts[-1:])
        self._idle = [left for left in self._idle if left not in newly_matched]
        return len(newly_matched)

    def _layers(self) -> tuple[list[dict], list[tuple[int, int]]]:
        """Return the BFS layers of left vertices, and `(depth, right)` for each reachable unmatched right vertex.

        The search starts from the unmatched left vertices. Within a layer, vertices that share an offset form a group:
        the offset, the union of their adjacency bitsets, and each one's current match. A layer indexes a group under
        every bucket of 256 right vertices that its bitset spans.
        """
        adjacency = self._options
        offsets = self._offsets
        partners = np.array(self._partners, int)
        unvisited = np.packbits(np.ones(len(partners), bool), bitorder="little")
        frontier = dict.fromkeys(self._idle, -1)
        layers, free_rights = [], []
        while frontier:
            groups = defaultdict(dict)
            layer = defaultdict(list)
            reached = np.zeros_like(unvisited)
            for left, right in frontier.items():
                groups[offsets[left]][left] = right
            for offset, members in groups.items():
                bits = 0
                for left in members:
                    bits |= adjacency[left]
                end = offset + (bits.bit_length() + 7) // 8
                group = [offset, bits, members]
                reached[offset:end] |= np.frombuffer(
                    bits.to_bytes(end - offset, "little"), np.uint8
                )
                for bucket in range(offset // 32, end // 32 + 1):
                    layer[bucket].append(group)
            rights = np.flatnonzero(
                np.unpackbits(reached & unvisited, bitorder="little").view(bool)
            )
            unvisited &= ~reached
            free_rights += (
                (len(layers), right) for right in rights[partners[rights] < 0].tolist()
            )
            layers.append(layer)
            rights = rights[partners[rights] >= 0]
            frontier = dict(zip(partners[rights].tolist(), rights.tolist()))
        return layers, free_rights

    def _takers(self, layer: dict, right: int) -> Iterator[tuple[int, int]]:
        """Lazily pop the left vertices in `layer` adjacent to `right`, yielding each with its current match."""
        adjacency = self._options
        for group in layer[right // 256]:
            offset, bits, members = group
            if right >= 8 * offset and bits & (bit := 1 << (right - 8 * offset)):
                bits = 0
                for left in list(members):
                    if adjacency[left] & bit:
                        yield left, members.pop(left)
                    else:
                        bits |= adjacency[left]
                group[1] = bits
