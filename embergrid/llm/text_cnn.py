"""A convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

A word's embedding is the sum of the embedding rows for the hashed word and its stems. Filters of several widths are
convolved over the embeddings, max pooling keeps each filter's highest activations across the text, and a logistic
output layer combines them. Also keeping the second highest (k-max pooling) lets the network distinguish a one-off
match from a recurring pattern.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from embergrid.llm.words import Words, counts_to_offsets, expand_runs, mix64

STEM_BYTES = (5, 7, 9)
POSITIONS_PER_STEP = 2**15


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. Word dropout masks the whole-word embedding but keeps the stem embeddings.

    Label smoothing penalises overconfident scores, which keeps the decision boundary midway between the two classes.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima_per_filter: int = 2
    epochs: int = 6
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.1
    word_dropout: float = 0.3
    label_smoothing: float = 0.01
    seed: int = 0


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hash buckets of every word and its stems, and the word count of each text."""
    words = Words.normalised(texts)
    hashes = [
        mix64(words.hashes(size) + np.uint64(size or 0)).astype(np.uint32)
        for size in (None, *STEM_BYTES)
    ]
    return np.column_stack(hashes), words.counts


class TextCnn:
    """Binary text CNN. Buckets seen in at least two training texts get an embedding; the rest share a zero last row."""

    def __init__(
        self, buckets: np.ndarray, log_ratios: np.ndarray, config: TextCnnConfig
    ) -> None:
        """Initialise the first embedding dimension from `log_ratios`, so max pooling selects rare words immediately."""
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.span = max(config.widths)
        self.n_maxima = config.maxima_per_filter
        self.buckets = pd.Index(buckets)
        self.embeddings = np.zeros((len(buckets) + 1, config.dimensions), np.float32)
        self.embeddings[:-1] = rng.normal(0, 0.03, self.embeddings[:-1].shape)
        self.embeddings[:-1, 0] = 2 * log_ratios / (1 + len(STEM_BYTES))
        self.taps = np.repeat(np.arange(self.span), config.dimensions) < widths[:, None]
        filters = rng.normal(0, 0.3, self.taps.shape)
        filters[:, :: config.dimensions] = 0.5 / widths[:, None]
        self.filters = (filters * self.taps).astype(np.float32)
        self.offsets = np.zeros(len(widths), np.float32)
        self.weights = np.full(
            (self.n_maxima, len(widths)), 2 / len(widths) / self.n_maxima, np.float32
        )
        self.bias = np.full(1, -2, np.float32)

    @classmethod
    def fit(
        cls, batches: Iterable[pa.RecordBatch], config: TextCnnConfig = TextCnnConfig()
    ) -> "TextCnn":
        """Train on batches of `text` and `label` using Adagrad with class-balanced minibatches."""
        texts, labels = [], []
        for batch in batches:
            buckets, counts = hash_words_to_buckets(batch["text"])
            texts += np.split(buckets, counts_to_offsets(counts)[1:-1])
            labels += batch["label"].to_pylist()
        classes = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
        if not all(map(len, classes)):
            return cls(np.empty(0, np.uint32), np.empty(0), config)
        model = cls(
            *_log_count_ratios([[texts[i] for i in indices] for indices in classes]),
            config
        )
        for i, buckets in enumerate(texts):
            texts[i] = model._rows(buckets)
        rng = np.random.default_rng(config.seed)
        accumulators = [
            np.full_like(param, 0.1) for param in (model.embeddings, *model._dense)
        ]
        targets = np.repeat(
            [config.label_smoothing, 1 - config.label_smoothing], config.batch_size // 2
        )
        for _ in range(
            max(config.min_steps, config.epochs * len(texts) // config.batch_size)
        ):
            minibatch = [
                texts[i]
                for indices in classes
                for i in rng.choice(indices, len(targets) // 2)
            ]
            token_ids = np.concatenate(minibatch)
            token_ids[rng.random(len(token_ids)) < config.word_dropout, 0] = -1
            model._learn(
                *model._spaced(token_ids, np.array(list(map(len, minibatch)))),
                targets,
                accumulators,
                config.learning_rate
            )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Long texts are processed in full, in bounded chunks."""
        buckets, counts = hash_words_to_buckets(texts)
        token_ids, bounds = self._spaced(self._rows(buckets), counts)
        maxima = np.full(
            (self.n_maxima, len(self.filters), len(counts)), -np.inf, np.float32
        )
        for start in range(0, bounds[-1], POSITIONS_PER_STEP):
            end = min(start + POSITIONS_PER_STEP, bounds[-1])
            activations = (
                self.filters @ self._windows(token_ids[start : end + self.span - 1]).T
            )
            text_slice = slice(
                np.searchsorted(bounds, start, "right") - 1,
                np.searchsorted(bounds, end),
            )
            chunk_maxima, _ = self._pool(
                activations,
                np.clip(bounds[text_slice.start : text_slice.stop + 1], start, end)
                - start,
            )
            maxima[:, :, text_slice] = -np.sort(
                -np.concatenate([maxima[:, :, text_slice], chunk_maxima]), axis=0
            )[: self.n_maxima]
        return self._head(maxima)[1]

    @property
    def _dense(self) -> tuple[np.ndarray, ...]:
        return self.filters, self.offsets, self.weights, self.bias

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self.buckets.get_indexer(buckets.ravel())
            .astype(np.int32)
            .reshape(buckets.shape)
        )

    def _spaced(
        self, token_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so that no window spans two of them. Returns the padded ids and each text's window offset."""
        bounds = counts_to_offsets(counts + self.span)
        padded = np.full((bounds[-1] + self.span - 1, token_ids.shape[1]), -1)
        text_idx, position = expand_runs(counts)
        padded[bounds[text_idx] + self.span + position] = token_ids
        return padded, bounds

    def _windows(self, token_ids: np.ndarray) -> np.ndarray:
        embedded = sum(self.embeddings.take(column, axis=0) for column in token_ids.T)
        return np.hstack(
            [
                embedded[tap : len(token_ids) - self.span + 1 + tap]
                for tap in range(self.span)
            ]
        )

    def _pool(
        self, activations: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k activations and their positions by rank, filter and text. Sets them to -inf in place."""
        maxima, peaks = [], []
        for _ in range(self.n_maxima):
            peaks.append(
                np.column_stack(
                    [
                        start + activations[:, start:end].argmax(1)
                        for start, end in pairwise(bounds)
                    ]
                )
            )
            maxima.append(np.take_along_axis(activations, peaks[-1], axis=1))
            np.put_along_axis(activations, peaks[-1], -np.inf, axis=1)
        return np.stack(maxima), np.stack(peaks)

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(maxima + self.offsets[:, None], 0)
        return features, 0.5 + 0.5 * np.tanh(
            (np.tensordot(self.weights.astype(float), features) + self.bias) / 2
        )

    def _learn(
        self,
        token_ids: np.ndarray,
        bounds: np.ndarray,
        targets: np.ndarray,
        accumulators: list,
        rate: float,
    ) -> None:
        """Take one Adagrad step on the log loss. Gradients flow only through the windows selected by max pooling."""
        windows = self._windows(token_ids)
        maxima, peaks = self._pool(self.filters @ windows.T, bounds)
        features, scores = self._head(maxima)
        errors = (scores - targets) / np.sqrt(len(targets))
        peak_grads = (features > 0) * self.weights[..., None] * errors
        tap_grads = (peak_grads[..., None] * self.filters[:, None]).reshape(
            -1, self.embeddings.shape[1]
        )
        unique_ids, inverse = np.unique(
            token_ids[peaks[..., None] + np.arange(self.span)].ravel(),
            return_inverse=True,
        )
        embedding_grads = np.column_stack(
            [
                np.bincount(inverse, np.repeat(column, token_ids.shape[1]))
                for column in tap_grads.T
            ]
        )
        filter_grads = np.einsum("kft,kftw->fw", peak_grads, windows[peaks]) * self.taps
        gradients = (
            embedding_grads[unique_ids >= 0],
            filter_grads,
            peak_grads.sum(axis=(0, 2)),
            features @ errors,
            errors.sum(),
        )
        indices = unique_ids[unique_ids >= 0], *[slice(None)] * len(self._dense)
        for param, accumulator, idx, gradient in zip(
            (self.embeddings, *self._dense), accumulators, indices, gradients
        ):
            accumulator[idx] += gradient**2
            param[idx] -= rate * gradient / np.sqrt(accumulator[idx])


def _log_count_ratios(classes: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in at least two texts and their log document frequency ratios of label 1 to label 0.

    The ratios are conservative: they are smoothed, reduced by log 2 and clipped at zero.
    """
    doc_freqs = [
        np.unique(
            np.concatenate([pd.unique(text.ravel()) for text in texts]),
            return_counts=True,
        )
        for texts in classes
    ]
    buckets = np.union1d(doc_freqs[0][0], doc_freqs[1][0])
    counts = np.zeros((2, len(buckets)))
    for label, (class_buckets, n_texts) in enumerate(doc_freqs):
        counts[label, np.searchsorted(buckets, class_buckets)] = n_texts
    expected = counts[0] * len(classes[1]) / len(classes[0])
    in_vocab = counts.sum(axis=0) > 1
    return (
        buckets[in_vocab],
        np.maximum(np.log((counts[1] + 1) / (expected + 1)) - np.log(2), 0)[in_vocab],
    )
