"""A convolutional text classifier over hashed words, based on Kim (2014).

Filters of several widths are convolved with the word embeddings, max-pooled and passed to a
logistic output layer. Each text is an array of the embedding row indices of its words, in order,
and may be empty or of any length. Row 0 is used to pad both ends of a text.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BUCKETS = 1 << 20
EMBEDDING_DIM = 4
ROWS_PER_WORD = 2
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4

# Learning rates for the filters, filter biases, output weights and intercept.
LAYER_LEARNING_RATES = (0.003, 0.003, 0.02, 0.02)
EMBEDDING_LEARNING_RATE = 0.001
# Embedding rows used by fewer training texts than this stay zero, to prevent overfitting.
MIN_TEXTS = 3
# z-score for the Wilson lower bound on a word's positive rate.
WILSON_Z = 2.5

# Number of positions for which activations are computed at a time.
BLOCK_SIZE = 1 << 15
# Matrix products this small run on one core. In training, more threads mostly add sync overhead.
TRAINING_BLOCK_SIZE = 768

Texts = Sequence[np.ndarray]


class TextNetwork:
    """A text CNN with about 17 MB of weights. Untrained embedding rows are omitted when pickled."""

    def __init__(self, seed: int):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters read the widest window, and the narrower ones are masked beyond their width.
        positions = np.repeat(
            np.arange(max(FILTER_WIDTHS)), ROWS_PER_WORD * EMBEDDING_DIM
        )
        self._reach = positions < widths[:, None]
        self.embeddings = np.zeros((BUCKETS, EMBEDDING_DIM), np.float32)
        self.filters = self._random.normal(0, 0.2, self._reach.shape).astype(np.float32)
        self.filters[:, ::EMBEDDING_DIM] = 1 / widths[:, None]
        self.filters *= self._reach
        self.biases = -np.tile(
            np.linspace(0, 1, FILTERS_PER_WIDTH, dtype=np.float32), len(FILTER_WIDTHS)
        )
        self.weights = np.full(len(widths), 0.3)
        self.intercept = np.zeros(1)

    def __getstate__(self) -> dict:
        nonzero_rows = np.flatnonzero(self.embeddings.any(axis=1)).astype(np.int32)
        sparse = self.embeddings.shape, nonzero_rows, self.embeddings[nonzero_rows]
        return vars(self) | {"embeddings": sparse}

    def __setstate__(self, state: dict) -> None:
        shape, nonzero_rows, values = state["embeddings"]
        vars(self).update(state, embeddings=np.zeros(shape, values.dtype))
        self.embeddings[nonzero_rows] = values

    def fit(
        self, texts: Texts, labels: np.ndarray, steps: int = 400, batch_size: int = 64
    ) -> Self:
        """Minimise log loss with Adam, initialising embeddings from each word's positive rate."""
        if not texts:
            return self
        trainable_rows, excess_rates = _select_embedding_rows(texts, labels)
        self.embeddings[trainable_rows] = self._random.normal(
            0, 0.05, (len(trainable_rows), EMBEDDING_DIM)
        )
        self.embeddings[trainable_rows, 0] = 2 * excess_rates
        self.intercept[:] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
        layers = (self.filters, self.biases, self.weights, self.intercept)
        optimisers = [
            _Adam(layer.shape, rate)
            for layer, rate in zip(layers, LAYER_LEARNING_RATES)
        ]
        embedding_optimiser = _Adam(
            (len(trainable_rows), EMBEDDING_DIM), EMBEDDING_LEARNING_RATE
        )
        bucket_to_index = np.full(BUCKETS, len(trainable_rows))
        bucket_to_index[trainable_rows] = np.arange(len(trainable_rows))

        batches = np.resize(self._random.permutation(len(texts)), (steps, batch_size))
        for batch_indices in batches:
            *gradients, windows, word_grads = self.gradients(
                [texts[i] for i in batch_indices], labels[batch_indices]
            )
            for layer, optimiser, gradient in zip(layers, optimisers, gradients):
                layer -= optimiser.step(gradient)
            embedding_grads = np.zeros((len(trainable_rows) + 1, EMBEDDING_DIM))
            np.add.at(embedding_grads, bucket_to_index[windows], word_grads)
            self.embeddings[trainable_rows] -= embedding_optimiser.step(
                embedding_grads[:-1]
            )
        return self

    def predict(self, texts: Texts) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return self._forward(self._best_windows(texts))[-1]

    def gradients(self, texts: Texts, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients for the filters, biases, weights and intercept.

        These are followed by the embedding row indices of the windows selected by max pooling, and
        the gradient for each of those rows.
        """
        windows = self._best_windows(texts, TRAINING_BLOCK_SIZE)
        inputs, pooled, probabilities = self._forward(windows)
        logit_grads = (probabilities - labels) / len(texts)
        activation_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        return (
            np.einsum("tf,tfi->fi", activation_grads, inputs) * self._reach,
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
            windows,
            (activation_grads[:, :, None] * self.filters).reshape(
                *windows.shape, EMBEDDING_DIM
            ),
        )

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (
            self.embeddings[windows]
            .reshape(len(windows), *self.filters.shape)
            .astype(float)
        )
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.biases, 0)
        logits = (pooled * self.weights).sum(axis=1) + self.intercept
        return inputs, pooled, np.exp(-np.logaddexp(0, -logits))

    def _best_windows(self, texts: Texts, block_size: int = BLOCK_SIZE) -> np.ndarray:
        """Return the window with the highest activation for each text and filter."""
        padding = np.zeros(ROWS_PER_WORD * (max(FILTER_WIDTHS) - 1), np.int32)
        padded = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding]
        )
        windows = sliding_window_view(padded, ROWS_PER_WORD * max(FILTER_WIDTHS))[
            ::ROWS_PER_WORD
        ]
        activations = np.empty((len(self.filters), len(windows)), np.float32)
        for start in range(0, len(windows), block_size):
            inputs = self.embeddings.take(windows[start : start + block_size], axis=0)
            activations[:, start : start + block_size] = (
                self.filters @ inputs.reshape(len(inputs), -1).T
            )
        bounds = (
            np.cumsum([0, *(len(text) + len(padding) for text in texts)])
            // ROWS_PER_WORD
        )
        best_indices = [
            lo + activations[:, lo:hi].argmax(axis=1)
            for lo, hi in zip(bounds, bounds[1:])
        ]
        return windows[np.array(best_indices)]


class _Adam:
    def __init__(self, shape: tuple[int, ...], learning_rate: float):
        self._rate, self._steps = learning_rate, 0
        self._mean = np.zeros(shape)
        self._square = np.zeros(shape)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-4
        return self._rate * self._mean / (1 - 0.9**self._steps) / denominator


def _select_embedding_rows(
    texts: Texts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trainable embedding rows and how far each positive rate exceeds the base rate.

    Uses the lower bound of the Wilson score interval for each row's rate, and clips the excess at
    zero. Duplicate texts count once.
    """
    counts = np.zeros(BUCKETS)
    positives = np.zeros(BUCKETS)
    for text, label in {
        text.tobytes(): (text, y) for text, y in zip(texts, labels)
    }.values():
        counts[text] += 1
        positives[text] += label
    rows = np.flatnonzero(counts >= MIN_TEXTS)
    n, k = counts[rows], positives[rows]
    margin = WILSON_Z * np.sqrt(k * (n - k) / n + WILSON_Z**2 / 4)
    lower_bound = (k + WILSON_Z**2 / 2 - margin) / (n + WILSON_Z**2)
    return rows, np.maximum(lower_bound - labels.mean(), 0)
