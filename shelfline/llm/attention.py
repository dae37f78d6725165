"""Gated attention over bags of passages (Ilse et al., "Attention-based Deep Multiple Instance Learning").

A passage's features and learned word weights are encoded as ``h``. Its attention weight is the
softmax of ``w @ (tanh(V h) * sigmoid(U h))`` within its document, and the weighted sum of the encodings
is classified. Labels are per document; the model learns which passages matter.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfline.llm.batches import lengths_to_offsets, concat_ranges
from shelfline.llm.passages import NUM_FEATURES, WORD_HASH_BUCKETS

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
# Word weights use plain SGD. Adam would update a word seen once as much as an informative one.
WORD_LEARNING_RATE = 5.0
# Noise on the standardised features keeps the network from memorising individual documents.
JITTER = 0.25
# Floor on the standard deviation, so that near-constant training features are not over-amplified.
MIN_FEATURE_STD = 0.05


class Weights(NamedTuple):
    """Trainable parameters of the network."""

    words: np.ndarray
    word_encoder: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A trained network, with the means and standard deviations used to standardise its input."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    def predict(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight."""
        result = forward(
            self.weights,
            (passages["features"] - self.mean) / self.spread,
            passages["words"],
            bag_sizes,
        )
        return result.scores, result.attention


def fit_attention(
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> AttentionModel:
    """Minimise bag-level cross-entropy with Adam. If a class is missing, the model predicts the smoothed prior."""
    rng = np.random.default_rng(seed)
    features = passages["features"]
    num_positives = int(labels.sum())
    weights = init_weights((num_positives + 1) / (len(labels) + 2), rng)
    if num_positives in (0, len(labels)):
        return AttentionModel(weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))

    mean = features.mean(axis=0)
    std = np.maximum([feature.std() for feature in features.T], MIN_FEATURE_STD)
    offsets = lengths_to_offsets(bag_sizes)
    momenta, variances = (
        [np.zeros_like(weight) for weight in weights[1:]] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bags = rng.integers(len(labels), size=BAGS_PER_BATCH)
        batch = passages[concat_ranges(offsets[bags], bag_sizes[bags])]
        lr_scale = 1 - step / (steps + 1)
        jitter = np.repeat(
            rng.normal(0, JITTER, (BAGS_PER_BATCH, NUM_FEATURES)),
            bag_sizes[bags],
            axis=0,
        )
        jittered = (batch["features"] - mean) / std + jitter
        grads = compute_gradients(
            weights, jittered, batch["words"], bag_sizes[bags], labels[bags]
        )
        weights.words[1:] -= lr_scale * WORD_LEARNING_RATE * grads.words[1:]
        for weight, grad, momentum, variance in zip(
            weights[1:], grads[1:], momenta, variances
        ):
            momentum += 0.1 * (grad - momentum)
            variance += 0.001 * (grad**2 - variance)
            update = (
                momentum
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
            )
            weight -= lr_scale * LEARNING_RATE * (update + WEIGHT_DECAY * weight)
    return AttentionModel(weights, mean, std)


def init_weights(prior: float, rng: np.random.Generator) -> Weights:
    """Initialise random weights such that every bag scores ``prior``."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        words=np.zeros(WORD_HASH_BUCKETS),
        word_encoder=init_layer(ENCODING_SIZE),
        encoder=init_layer(NUM_FEATURES, ENCODING_SIZE),
        encoder_bias=np.zeros(ENCODING_SIZE),
        content=init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        gate=init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        attention=init_layer(ATTENTION_SIZE),
        classifier=np.zeros(ENCODING_SIZE),
        classifier_bias=np.log([prior / (1 - prior)]),
    )


def forward(
    weights: Weights, features: np.ndarray, words: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on consecutive bags, which must be non-empty."""
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    word_encoding = np.outer(weights.words[words].sum(axis=1), weights.word_encoder)
    encoded = np.tanh(features @ weights.encoder + word_encoding + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    energy = (content * gate) @ weights.attention
    attention = np.exp(
        energy - np.repeat(np.maximum.reduceat(energy, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = _sigmoid(pooled @ weights.classifier + weights.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights,
    features: np.ndarray,
    words: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, words, bag_sizes
    )
    d_logit = (scores - labels) / len(labels)
    d_passage = attention * np.repeat(d_logit, bag_sizes)
    d_energy = d_passage * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights.classifier
    )
    d_product = np.outer(d_energy, weights.attention)
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_passage, weights.classifier)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return Weights(
        words=np.bincount(
            words.ravel(),
            np.repeat(d_encoder @ weights.word_encoder, words.shape[1]),
            WORD_HASH_BUCKETS,
        ),
        word_encoder=weights.words[words].sum(axis=1) @ d_encoder,
        encoder=features.T @ d_encoder,
        encoder_bias=d_encoder.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=(content * gate).T @ d_energy,
        classifier=pooled.T @ d_logit,
        classifier_bias=d_logit.sum(keepdims=True),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
