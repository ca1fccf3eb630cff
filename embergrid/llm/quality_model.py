"""Text quality classifier: logistic regression on a piecewise linear expansion of document-level statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from embergrid.llm.shingles import Bags
from embergrid.llm.words import (
    Words,
    counts_to_offsets,
    lookup_byte_flags,
    texts_to_bytes,
)

# One ratio feature per class: uppercase, digits, terminal punctuation, clause punctuation, symbols, newlines.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?!",
    ",;:",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
N_STATISTICS = len(_CHARACTER_CLASSES) + 8


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, word count, word lengths and n-gram repetition."""
    data, offsets = texts_to_bytes(texts)
    words = Words.between_spaces(texts)

    def segment_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[bounds]) / np.maximum(
            np.diff(bounds), 1
        )

    lookup_tables = (
        bytes(chr(byte) in char_class for byte in range(256))
        for char_class in _CHARACTER_CLASSES
    )
    word_lengths = words.ends - words.starts
    columns = [
        segment_mean(lookup_byte_flags(data, table), offsets) for table in lookup_tables
    ]
    columns += [
        np.log1p(words.counts),
        np.log1p(segment_mean(word_lengths, words.bounds)),
    ]
    columns += [
        segment_mean(word_lengths <= 3, words.bounds),
        segment_mean(word_lengths > 20, words.bounds),
    ]
    for bags in (Bags.of(texts, 1), Bags.of(texts, 3)):
        totals = bags.totals()
        columns += [
            np.diff(bags.bounds) / totals,
            (np.maximum.reduceat(bags.weights, bags.bounds[:-1]) - 1) / totals,
        ]
    return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Piecewise linear logistic model. `knots` holds each feature's quantiles, with one weight per knot interval."""

    knots: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    @classmethod
    def fit(
        cls, statistics: np.ndarray, labels: np.ndarray, ridge: float = 0.3
    ) -> "QualityModel":
        """Minimise the L2-regularised log loss by Newton's method with step halving. Empty input gives zero weights."""
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        knot_samples = statistics if len(labels) else np.zeros((1, N_STATISTICS))
        knots = np.quantile(
            knot_samples, [0, 0.02, 0.1, 0.3, 0.7, 0.9, 0.98, 1], axis=0
        )
        design = _piecewise_linear_basis(statistics, knots)

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(
                    0, (1 - 2 * labels) * (base_log_odds + design @ weights)
                ).sum()
                + ridge * weights @ weights / 2
            )

        weights, step = np.zeros(design.shape[1]), np.ones(1)
        while np.abs(step).max() > 1e-7:
            probs = 0.5 + 0.5 * np.tanh((base_log_odds + design @ weights) / 2)
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - ridge * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights = weights + step
        return cls(knots, weights, base_log_odds)

    def evidence(self, statistics: np.ndarray) -> np.ndarray:
        """Return each text's log likelihood ratio of good to bad, which can be added to any prior log odds."""
        return _piecewise_linear_basis(statistics, self.knots) @ self.weights


def _piecewise_linear_basis(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    ramps = np.clip(
        (statistics[:, None] - knots[:-1]) / np.maximum(np.diff(knots, axis=0), 1e-6),
        0,
        1,
    )
    return np.column_stack(
        [
            np.ones(len(statistics)),
            ramps.reshape(len(statistics), knots[:-1].size) - 0.5,
        ]
    )
