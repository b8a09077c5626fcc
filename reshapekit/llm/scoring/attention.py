"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance in a bag is encoded as ``h = tanh(x E + e)`` and gets an attention weight proportional
to ``exp(w . (tanh(h V) * logistic(h U)))``. The bag's score is a logistic regression on the
attention-weighted mean of its encodings. Only bags have labels.
"""

from typing import NamedTuple

import numpy as np

from reshapekit.llm.common import arrays
from reshapekit.llm.scoring.logistic import logistic


class Bags(NamedTuple):
    """A batch of non-empty bags, concatenated into a matrix with one row per instance."""

    sizes: np.ndarray
    instances: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        rows = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return Bags(self.sizes[indices], self.instances[rows])


class ForwardPass(NamedTuple):
    """Network activations. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Weights of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, bags: Bags) -> ForwardPass:
        """Run a forward pass and return the bag scores and intermediate activations."""
        bag_starts = arrays.lengths_to_offsets(bags.sizes)[:-1]
        encoded = np.tanh(bags.instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = logistic(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        attention = np.exp(
            attn_logits
            - np.maximum.reduceat(attn_logits, bag_starts).repeat(bags.sizes)
        )
        attention /= np.add.reduceat(attention, bag_starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = logistic(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean log loss by backpropagation."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        bag_ids = arrays.owners(bags.sizes)
        d_logit = (scores - labels) / len(labels)
        d_instance_logits = attention * d_logit[bag_ids]
        d_attn_logits = d_instance_logits * ((encoded - pooled[bag_ids]) @ self.output)
        d_gated = np.outer(d_attn_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_instance_logits, self.output)
        d_encoded += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded *= 1 - encoded**2
        return AttentionNetwork(
            encoder=bags.instances.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=(content * gate).T @ d_attn_logits,
            output=pooled.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )


def train_network(
    bags: Bags,
    labels: np.ndarray,
    width: int = 24,
    steps: int = 1200,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 3e-4,
) -> AttentionNetwork:
    """Train a network with Adam and a fixed seed. With no training bags, it always predicts 0.5."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    network = AttentionNetwork(
        encoder=init_weights(bags.instances.shape[1], width),
        encoder_bias=np.zeros(width),
        content=init_weights(width, width // 2),
        gate=init_weights(width, width // 2),
        attention=init_weights(width // 2),
        output=np.zeros(width),
        output_bias=np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=batch_size)
        grads = network.gradient(bags.take(batch), labels[batch])
        bias_correction = np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += weight_decay * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                learning_rate
                * (1 - step / steps)
                * bias_correction
                * m
                / (np.sqrt(v) + 1e-8)
            )
    return network
