"""A minimal perfect hash function using cascading bit arrays (Limasset et al., SEA 2017), for use within a task.

Each level hashes the remaining keys into a bit array with two bits per key. A key with no collision sets its bit, and
colliding keys move to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
The structure uses 3.3 bits per key.
"""

from itertools import pairwise

import numpy as np

from embergrid.llm.words import counts_to_offsets, mix64

_KEYS_PER_WORD = 32
_MAX_LEVELS = 256


class PerfectHash:
    """Level `i` is stored in `words[bounds[i]:bounds[i + 1]]`. Each key is a row of two unsigned 64-bit integers."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray) -> None:
        self.words, self.bounds = words, bounds
        self._set_bits_so_far = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function that maps n distinct keys to slots 0 through n - 1."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            n_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            positions = _places(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            counts_to_offsets([len(level) for level in levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            word_idx, bit_idx = np.divmod(
                64 * start + _places(keys[pending], level, 64 * (end - start)), 64
            )
            shifted_words = self.words[word_idx] >> bit_idx.astype(np.uint64)
            is_set = (shifted_words & np.uint64(1)).astype(bool)
            slots[pending[is_set]] = (
                self._set_bits_so_far[word_idx] - np.bitwise_count(shifted_words)
            )[is_set]
            pending = pending[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) + keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)
