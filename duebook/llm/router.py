"""Learn a partitioning of the vector space from a bounded sample of unit vectors.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (ICLR 2020): split the sample's k-NN graph into balanced partitions with a small edge cut,
then train a small classifier to assign any vector to a partition.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_GRAPH_BATCH_SIZE = 256
_MAX_IMBALANCE = 1.05
_REFINEMENT_ITERATIONS = 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A single-hidden-layer classifier that predicts the partitions of a vector's neighbours."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.weights[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each unit vector."""
        _, logits = _forward(self.weights, (vectors - self.centre) * self.scale)
        return np.argsort(-logits, axis=1, kind="stable")


def train_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of ``sample`` and train a classifier on the result."""
    rng = np.random.default_rng(seed)
    sample = sample.astype(np.float32)
    graph = build_knn_graph(sample)
    labels = partition_graph(sample, graph, num_partitions, rng)
    # Soft targets: the distribution of each vector's neighbours (including itself) over partitions.
    targets = _count_votes(
        np.arange(len(sample))[:, None], labels[graph], len(sample), num_partitions
    )
    centre = sample.mean(axis=0)
    scale = 1 / max(float((sample - centre).std()), 1e-6)
    return Router(
        centre, scale, _train((sample - centre) * scale, targets / graph.shape[1], rng)
    )


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by cosine similarity."""
    degree = min(_GRAPH_DEGREE + 1, len(vectors))
    batches = np.array_split(vectors, len(vectors) // _GRAPH_BATCH_SIZE + 1)
    neighbours = (
        np.argpartition(batch @ vectors.T, -degree)[:, -degree:].copy()
        for batch in batches
    )
    return np.vstack(list(neighbours))


def partition_graph(
    vectors: np.ndarray,
    graph: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each vector to a partition using size-constrained label propagation."""
    num_rows = len(vectors)
    rows = np.arange(len(vectors))[:, None]
    capacity = int(np.ceil(num_rows / num_partitions * _MAX_IMBALANCE))
    centroids = vectors[rng.choice(num_rows, num_partitions, replace=False)]
    for _ in range(_REFINEMENT_ITERATIONS):
        labels = _assign_partitions(vectors @ centroids.T, capacity)
        centroids = (
            _count_votes(rows[:, 0], labels, num_rows, num_partitions).T @ vectors
        )
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)

    # Centroid similarity set the initial labels; from here on it only breaks near-ties in votes.
    similarity = vectors @ centroids.T
    best_labels = labels
    for _ in range(_REFINEMENT_ITERATIONS):
        votes = _count_votes(rows, labels[graph], num_rows, num_partitions)
        labels = _assign_partitions(
            votes
            + _count_votes(graph, labels[rows], num_rows, num_partitions)
            + similarity,
            capacity,
        )
        best_labels = max(
            best_labels,
            labels,
            key=lambda candidate: (candidate[graph] == candidate[rows]).sum(),
        )
    return best_labels


def _count_votes(
    rows: np.ndarray, labels: np.ndarray, num_rows: int, num_partitions: int
) -> np.ndarray:
    votes = np.bincount(
        (rows * num_partitions + labels).ravel(), minlength=num_rows * num_partitions
    )
    return votes.reshape(num_rows, num_partitions).astype(np.float32)


def _assign_partitions(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign rows to their best partition with spare capacity, highest affinity first."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores = np.where(free_slots > 0, affinity[unassigned], -np.inf)
        order = np.lexsort((-scores.max(axis=1), scores.argmax(axis=1)))
        preferred = scores.argmax(axis=1)[order]
        accepted = (
            np.arange(len(order)) - np.searchsorted(preferred, preferred)
            < free_slots[preferred]
        )
        labels[unassigned[order[accepted]]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Minimise cross-entropy loss with Adam, decaying the learning rate to zero."""
    weights = []
    for shape in ((inputs.shape[1], _HIDDEN_UNITS), (_HIDDEN_UNITS, targets.shape[1])):
        weights += [rng.normal(0, shape[0] ** -0.5, shape), np.zeros(shape[1])]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(inputs), size=_TRAINING_BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch_idx])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logits_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch_idx]
        )
        hidden_grad = (logits_grad @ weights[2].T) * (hidden > 0)
        grads = (
            inputs[batch_idx].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        )
        learning_rate = (
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * (1 - 0.99**step) ** 0.5
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
