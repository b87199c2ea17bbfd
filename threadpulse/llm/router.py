"""Learned routing of vectors to partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

Graph partitioning and training run on a bounded-size sample and its k-nearest-neighbour graph.
"""

from __future__ import annotations

import numpy as np

_SMOOTHING_STEPS = 20
_TRAINING_STEPS = 300
_TRAINING_BATCH_SIZE = 512
_LEARNING_RATE = 0.05


def partition_graph(neighbours: np.ndarray, n_levels: int, rng: np.random.Generator):
    """Split the k-NN graph into ``2 ** n_levels`` balanced partitions with a small edge cut.

    Uses recursive spectral bisection: neighbour averaging smooths a random signal along the edges
    of each partition, and the partition is then split at the signal's median.
    """
    n = len(neighbours)
    src = np.repeat(np.arange(n), neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    partitions = np.zeros(n, np.int64)
    for _ in range(n_levels):
        sizes = np.bincount(partitions)
        degrees = np.bincount(src, minlength=n)
        signal = rng.standard_normal(n)
        for _ in range(_SMOOTHING_STEPS):
            signal = (signal + np.bincount(src, signal[dst], n)) / (1 + degrees)
            signal -= (np.bincount(partitions, signal) / sizes)[partitions]
        ranks = np.empty(n, np.int64)
        ranks[np.lexsort((signal, partitions))] = np.arange(n)
        partitions = 2 * partitions + (
            ranks >= (np.cumsum(sizes) - sizes // 2)[partitions]
        )
        is_uncut = partitions[src] == partitions[dst]
        src, dst = src[is_uncut], dst[is_uncut]
    return partitions


class PartitionRouter:
    """A softmax classifier that predicts which partitions contain a vector's neighbours.

    Inputs are normalized, since a vector's magnitude does not affect its inner-product ranking.
    """

    def __init__(
        self, sample: np.ndarray, neighbours: np.ndarray, n_levels: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        partitions = partition_graph(neighbours, n_levels, rng)
        self.n_parts = 2**n_levels
        self.n_dimensions = sample.shape[1]
        self._centre = normalize_vectors(sample).mean(axis=0)
        self._scale = max((normalize_vectors(sample) - self._centre).std(), 1e-6)
        self._weights = np.zeros((self.n_dimensions + 1, self.n_parts))
        self._train(
            self._features(sample),
            np.column_stack([partitions, partitions[neighbours]]),
            rng,
        )

    def _features(self, vectors: np.ndarray) -> np.ndarray:
        standardized = (normalize_vectors(vectors) - self._centre) / self._scale
        return np.column_stack([standardized, np.ones(len(vectors))])

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy with RMSProp, using each row's and its neighbours' partitions."""
        mean_square = np.zeros_like(self._weights)
        for step in range(_TRAINING_STEPS):
            batch_indices = rng.integers(len(features), size=_TRAINING_BATCH_SIZE)
            logits = features[batch_indices] @ self._weights
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            for targets in labels[batch_indices].T:
                errors[np.arange(len(batch_indices)), targets] -= 1 / labels.shape[1]
            gradient = features[batch_indices].T @ errors
            mean_square = 0.9 * mean_square + 0.1 * gradient**2
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            self._weights -= learning_rate * gradient / (np.sqrt(mean_square) + 1e-9)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (self._features(vectors) @ self._weights).argmax(axis=1)

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(self._features(vectors) @ self._weights), axis=1, kind="stable"
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm. Zero vectors are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
