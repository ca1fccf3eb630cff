"""Vectorized galloping search (Bentley and Yao, 1976) over many pairs of sorted lists within a task.

Each value in a short list is searched for in the long list, starting from the previous value's position. The stride
doubles until it passes the target, then a binary search finds the exact position. The short lists are split into
lanes that advance in lockstep.
"""

import numpy as np

from embergrid.llm.words import counts_to_offsets, expand_runs

LANE_LENGTH = 48


def galloping_search(
    queries: np.ndarray,
    counts: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """For each query, return the index in `values` of the first element of its long list that is >= the query.

    `queries` is the concatenation of the short lists, whose lengths are `counts`. Long list `i` is
    `values[starts[i] : ends[i]]`, and its last value must be >= all its queries. All lists must be strictly increasing.
    """
    offsets = counts_to_offsets(counts)
    ranks = np.empty(len(queries), np.int64)
    pair_idx, lane_idx = expand_runs(-(-counts // LANE_LENGTH))
    query_idx, cursors, last_idx = (
        offsets[pair_idx] + lane_idx * LANE_LENGTH,
        starts[pair_idx],
        ends[pair_idx] - 1,
    )
    lane_ends = np.minimum(query_idx + LANE_LENGTH, offsets[pair_idx + 1])
    while len(query_idx):
        targets = queries[query_idx]
        ranks[query_idx] = positions = _search(values, targets, cursors, last_idx)
        has_next = query_idx + 1 < lane_ends
        query_idx, cursors, last_idx, lane_ends = (
            array[has_next]
            for array in (
                query_idx + 1,
                positions + (values[positions] == targets),
                last_idx,
                lane_ends,
            )
        )
    return ranks


def _search(
    values: np.ndarray, targets: np.ndarray, cursors: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    low = cursors.copy()
    high = cursors.copy()
    stride = 1
    pending = np.flatnonzero(values[cursors] < targets)
    while len(pending):
        low[pending] = high[pending] + 1
        high[pending] = probe_idx = np.minimum(
            high[pending] + stride, last_idx[pending]
        )
        pending = pending[values[probe_idx] < targets[pending]]
        stride = 2 * stride
    pending = np.flatnonzero(low < high)
    while len(pending):
        mid = (low[pending] + high[pending]) // 2
        is_below = values[mid] < targets[pending]
        low[pending[is_below]], high[pending[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        pending = pending[low[pending] < high[pending]]
    return low
