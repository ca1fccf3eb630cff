"""Bags (multisets) of word shingles and their exact Jaccard similarity, computed locally within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embergrid.llm.words import (
    GOLDEN_GAMMA,
    Words,
    counts_to_offsets,
    expand_runs,
    mix64,
    texts_to_bytes,
    window_hashes,
)

_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class Bags:
    """Distinct shingle hashes and their counts for a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Bags":
        """Shingle the lowercased, whitespace-split words. Texts under `n_words`, even empty ones, give one shingle."""
        words = Words.between_spaces(pc.utf8_lower(texts))
        padded_counts = np.maximum(words.counts, n_words)
        offsets = counts_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1], np.uint64)
        text_idx, position = expand_runs(words.counts)
        padded[offsets[text_idx] + position] = words.hashes()
        text_idx, position = expand_runs(padded_counts - n_words + 1)
        shingles = window_hashes(padded, n_words)[offsets[text_idx] + position]
        bounds = counts_to_offsets(padded_counts - n_words + 1)
        for bag in np.split(shingles, bounds[1:-1]):
            bag.sort()
        return cls._of_sorted(shingles, bounds)

    @classmethod
    def unpacked(cls, packed: pa.Array | pa.ChunkedArray) -> "Bags":
        """Deserialize bags produced by `packed`."""
        data, offsets = texts_to_bytes(packed)
        return cls._of_sorted(data.view("<u8"), offsets // 8)

    @classmethod
    def _of_sorted(cls, shingles: np.ndarray, bounds: np.ndarray) -> "Bags":
        is_run_start = shingles != np.roll(shingles, 1)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, bounds),
        )

    def packed(self) -> list[bytes]:
        """Serialize each bag as its sorted hashes, each repeated once per occurrence."""
        shingles = np.repeat(self.shingles, self.weights).astype("<u8")
        return [
            bag.tobytes() for bag in np.split(shingles, np.cumsum(self.totals())[:-1])
        ]

    def elements(self) -> np.ndarray:
        """Return the bags as concatenated sets, treating each occurrence of a shingle as a distinct element."""
        shingle_idx, occurrence = expand_runs(self.weights)
        return self.shingles[shingle_idx] + occurrence.astype(np.uint64) * GOLDEN_GAMMA

    def totals(self) -> np.ndarray:
        """Return the total shingle count of each bag."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest for each bag. Equal bags have equal digests."""
        entry_hashes = mix64(mix64(self.shingles) + self.weights.astype(np.uint64))
        sums = np.add.reduceat(
            np.stack([entry_hashes, mix64(entry_hashes)]), self.bounds[:-1], axis=1
        )
        return [pair.tobytes() for pair in sums.T]

    def similarities(self) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarities: the sum of minimum weights over the sum of maximums.

        Intersection sizes are computed as a product of bag-by-element incidence matrices, in which `elements` that
        occur in the same set of bags share one column.
        """
        totals, elements = self.totals(), self.elements()
        order = np.argsort(elements)
        elements = elements[order]
        bag_idx = expand_runs(totals)[0][order]
        run_starts = np.flatnonzero(
            np.concatenate([[True], elements[1:] != elements[:-1]])
        )
        n_bags = np.diff(run_starts, append=len(order))
        bag_set_hashes = np.add.reduceat(mix64(bag_idx.view(np.uint64)), run_starts)
        shared = np.flatnonzero(n_bags > 1)
        _, unique_idx, multiplicity = np.unique(
            bag_set_hashes[shared], return_index=True, return_counts=True
        )
        overlaps = np.zeros((len(totals), len(totals)))
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(totals))
        for start in range(0, len(unique_idx), chunk_size):
            columns = shared[unique_idx[start : start + chunk_size]]
            column_idx, position = expand_runs(n_bags[columns])
            incidence = np.zeros((len(totals), len(columns)))
            incidence[
                bag_idx[run_starts[columns][column_idx] + position], column_idx
            ] = 1
            overlaps += (
                incidence * multiplicity[start : start + chunk_size]
            ) @ incidence.T
        np.fill_diagonal(overlaps, totals)
        return overlaps / (totals + totals[:, None] - overlaps)
