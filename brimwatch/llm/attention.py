"""Attention-based multiple-instance learning (Ilse, Tomczak and Welling 2018), in NumPy.

Each bag of instances has one label. The network embeds each instance, weights the embeddings by gated attention,
and classifies their weighted mean:

    h = tanh(x W)        a = softmax((tanh(h V) * sigmoid(h U)) w)        score = sigmoid(sum(a h) c)
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from brimwatch.llm.arrays import sizes_to_offsets

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero (Kingma and Ba 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for backpropagation. `pooled` and `scores` have one row per bag."""

    inputs: np.ndarray
    bag_of: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Network weights and input normalization parameters. A bag is a non-empty matrix with one row per instance."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(
        self, bags: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each bag's probability of label 1 and the attention weights of its instances."""
        cache = self._forward(bags)
        return cache.scores, np.split(
            cache.attention, sizes_to_offsets(list(map(len, bags)))[1:-1]
        )

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights, cache = self.weights, self._forward(bags)
        grad_logit = ((cache.scores - labels) / len(bags)).astype(cache.scores.dtype)
        grad_pooled = np.outer(grad_logit, weights["classifier"])[cache.bag_of]
        grad_energy = cache.attention * (
            grad_pooled * (cache.embedded - cache.pooled[cache.bag_of])
        ).sum(axis=1)
        grad_gated = np.outer(grad_energy, weights["energy"])
        grad_content = grad_gated * cache.gate * (1 - cache.content**2)
        grad_gate = grad_gated * cache.content * cache.gate * (1 - cache.gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_embedding = (
            grad_pooled * cache.attention[:, None] + grad_via_attention
        ) * (1 - cache.embedded**2)
        return {
            "embedding": cache.inputs.T @ grad_embedding,
            "embedding_bias": grad_embedding.sum(axis=0),
            "content": cache.embedded.T @ grad_content,
            "gate": cache.embedded.T @ grad_gate,
            "energy": (cache.content * cache.gate).T @ grad_energy,
            "classifier": cache.pooled.T @ grad_logit,
            "classifier_bias": grad_logit.sum(keepdims=True),
        }

    def _forward(self, bags: Sequence[np.ndarray]) -> _ForwardCache:
        weights = self.weights
        sizes = list(map(len, bags))
        starts = sizes_to_offsets(sizes)[:-1]
        bag_indices = np.repeat(np.arange(len(bags)), sizes)
        inputs = (np.concatenate(bags) - self.centre) / self.scale
        embedded = np.tanh(inputs @ weights["embedding"] + weights["embedding_bias"])
        content = np.tanh(embedded @ weights["content"])
        gate = _sigmoid(embedded @ weights["gate"])
        energy = (content * gate) @ weights["energy"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_indices])
        attention = exp_energy / np.add.reduceat(exp_energy, starts)[bag_indices]
        pooled = np.add.reduceat(embedded * attention[:, None], starts)
        scores = _sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])
        return _ForwardCache(
            inputs, bag_indices, embedded, content, gate, attention, pooled, scores
        )


def fit_gated_attention(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    embedding_size: int = 32,
    attention_size: int = 16,
    steps: int = 1000,
    batch_size: int = 64,
    learning_rate: float = 0.003,
    seed: int = 0,
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags. If `bags` is empty, the model always predicts 0.5.

    The weights have a standard normal prior (L2 regularization), which has more effect with fewer bags.
    """
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    weights = {
        "embedding": init_weights(n_features, embedding_size),
        "embedding_bias": np.zeros(embedding_size, np.float32),
        "content": init_weights(embedding_size, attention_size),
        "gate": init_weights(embedding_size, attention_size),
        "energy": init_weights(attention_size),
        "classifier": np.zeros(embedding_size, np.float32),
        "classifier_bias": np.zeros(1, np.float32),
    }
    if not len(bags):
        return GatedAttention(
            np.zeros(n_features, np.float32), np.ones(n_features, np.float32), weights
        )

    # Add a constant to the scale so that features that are rare in training do not dominate at inference.
    bag_means = np.stack([bag.mean(axis=0) for bag in bags])
    model = GatedAttention(
        bag_means.mean(axis=0), bag_means.std(axis=0) + 0.05, weights
    )
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(bags), size=batch_size)
        step_size = learning_rate * (1 - step / (steps + 1))
        for name, gradient in model.gradients(
            [bags[index] for index in batch_indices], labels[batch_indices]
        ).items():
            gradient += weights[name] / len(bags)
            first_moment[name] = (
                _MEAN_DECAY * first_moment[name] + (1 - _MEAN_DECAY) * gradient
            )
            second_moment[name] = (
                _SQUARE_DECAY * second_moment[name] + (1 - _SQUARE_DECAY) * gradient**2
            )
            denominator = (
                np.sqrt(second_moment[name] / (1 - _SQUARE_DECAY**step)) + _GUARD
            )
            weights[name] -= (
                step_size * first_moment[name] / (1 - _MEAN_DECAY**step) / denominator
            )
    return model
