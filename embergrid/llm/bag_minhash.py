"""Vectorized BagMinHash signatures (Ertl, KDD 2018) for batches of weighted bags.

An element of weight w has one unit-rate Poisson process per weight level 1 to w, seeded by element and level. Each
point is assigned to a random slot, and each slot keeps its earliest point. Two bags match in a slot exactly when the
earliest point of their union comes from a shared level. The probability of that is their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one higher-rate process and is bisected only
while its first point is early enough to affect the result, so the cost is roughly logarithmic in the weight.
"""

import math

import numpy as np

from embergrid.llm.words import GOLDEN_GAMMA, expand_runs, mix64

_EMPTY_SLOT = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return a signature matrix with one row of `n_slots` values per bag.

    Bag `i` spans `offsets[i]:offsets[i + 1]` and must not be empty. Its `elements` must be distinct 64-bit hashes,
    with `weights` discretised to positive integers.
    """
    bag_ids = expand_runs(np.diff(offsets))[0]
    slot_minima = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    # About 95% of bags fill every slot within this time horizon. The rest are retried with the horizon doubled.
    horizon = (
        n_slots
        * (math.log(n_slots) + 3)
        / np.bincount(bag_ids, weights, len(slot_minima))
    )
    while (pending := (slot_minima == _EMPTY_SLOT).any(axis=1)[bag_ids]).any():
        _update_slots(
            *_find_active_levels(
                bag_ids[pending], elements[pending], weights[pending], horizon
            ),
            horizon,
            slot_minima,
        )
        horizon *= 2
    return slot_minima & _LOW_HALF_MASK


def _find_active_levels(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the bag id, seed and first arrival time of each level with a point before its bag's horizon.

    Bisection starts from the ranges (0, 1], (1, 2], (2, 4] and so on. When a range is split, one half inherits its
    first point and the other draws an additional waiting time. Draws do not depend on the weight, so they are
    consistent across bags.
    """
    element_idx, exponent = expand_runs(np.frexp(weights - 1)[1] + 1)
    high = 1 << exponent
    low = high >> 1
    seeds = mix64(elements[element_idx] + exponent.astype(np.uint64) * GOLDEN_GAMMA)
    times = _exponential_wait_times(seeds) / (high - low)
    active_levels = []
    while len(element_idx):
        is_active = (times < horizon[bag_ids[element_idx]]) & (
            low < weights[element_idx]
        )
        is_leaf = is_active & (high - low == 1)
        active_levels.append(
            (bag_ids[element_idx[is_leaf]], seeds[is_leaf], times[is_leaf])
        )
        element_idx, low, high, seeds, times = (
            values[is_active & ~is_leaf]
            for values in (element_idx, low, high, seeds, times)
        )
        middle, draws = (low + high) // 2, mix64(seeds)
        in_upper = (draws & np.uint64(1)).astype(bool)
        next_times = times + _exponential_wait_times(draws) / (middle - low)
        times = np.concatenate(
            [
                np.where(in_upper, next_times, times),
                np.where(in_upper, times, next_times),
            ]
        )
        seeds = np.concatenate([mix64(draws), mix64(~draws)])
        element_idx, low, high = (
            np.tile(element_idx, 2),
            np.concatenate([low, middle]),
            np.concatenate([middle, high]),
        )
    return [np.concatenate(parts) for parts in zip(*active_levels)]


def _update_slots(
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizon: np.ndarray,
    slot_minima: np.ndarray,
) -> None:
    """Simulate each level up to the horizon. A slot packs a point's time in its high bits and its id in the low bits."""
    n_slots = slot_minima.shape[1]
    flat_slots = slot_minima.reshape(-1)
    n_drawn = 0
    while len(bag_ids):
        counters = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        draws = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        arrivals = np.cumsum(np.vstack([times, _exponential_wait_times(draws)]), axis=0)
        in_horizon = arrivals < horizon[bag_ids]
        point_ids = draws[in_horizon[:-1]] & _LOW_HALF_MASK
        slot_idx = (point_ids * np.uint64(n_slots) >> _HALF_BITS).astype(np.int64)
        time_bits = (
            arrivals[:-1][in_horizon[:-1]]
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        np.minimum.at(
            flat_slots,
            np.broadcast_to(bag_ids, draws.shape)[in_horizon[:-1]] * n_slots + slot_idx,
            time_bits << _HALF_BITS | point_ids,
        )
        bag_ids = bag_ids[in_horizon[-1]]
        seeds = seeds[in_horizon[-1]]
        times = arrivals[-1][in_horizon[-1]]
        n_drawn = n_drawn + len(counters)


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of each draw to an exponentially distributed waiting time with mean 1."""
    return -np.log(((draws >> _HALF_BITS) + 0.5) / 2**32)
