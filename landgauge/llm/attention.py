"""Gated attention over the passages of a document, trained on document-level labels only.

Follows Ilse, Tomczak and Welling, *Attention-based deep multiple instance learning*, ICML 2018. A passage's input
``x`` concatenates its standardised features with the sum of the learned embeddings of its distinct words. It is
encoded as ``h = tanh(x E + e)``, and its attention weight within the document is
``softmax((tanh(h V) * sigmoid(h U)) w)``. The weighted sum of the encodings feeds a logistic output unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from landgauge.llm.passages import NUM_FEATURES, WORD_BUCKETS, PassageBags
from landgauge.llm.words import offsets_to_segment_ids, sizes_to_offsets

Weights = dict[str, np.ndarray]

EMBEDDING_SIZE = 2
ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_BAGS_PER_BATCH = 48
_LEARNING_RATE, _WEIGHT_DECAY = 4e-3, 1e-4

# Step size of the word embedding with the largest gradient, relative to that of the non-embedding weights.
_EMBEDDING_LR_MULTIPLIER = 10

# Lower bound on the standardisation scale, so that low-variance features such as rare bytes aren't amplified.
_MIN_FEATURE_SCALE = 16.0


@dataclass(frozen=True)
class AttentionModel:
    """Fixed-size model weights, plus the mean (``centre``) and scale (``spread``) used to standardise features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def predict(self, bags: PassageBags) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's predicted probability and each passage's attention weight within its document."""
        result = ForwardPass(self, bags)
        return result.probabilities, result.attention


def fit_attention(
    bags: Sequence[PassageBags], labels: np.ndarray, steps: int
) -> AttentionModel:
    """Train the model by minimising cross-entropy with Adam on seeded minibatches.

    Each element of ``bags`` holds one document. With no training data, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    model = AttentionModel(_init_weights(rng), *_fit_standardisation(bags))
    first_moments, second_moments = (
        dict.fromkeys(model.weights, 0.0) for _ in range(2)
    )
    for step in range(1, steps + 1 if len(bags) else 0):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_BATCH)
        gradients = ForwardPass(
            model, PassageBags.joined(bags[i] for i in batch_indices)
        ).gradients(labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, weight in model.weights.items():
            grad = gradients[name] + _WEIGHT_DECAY * weight
            first_moments[name] += 0.1 * (grad - first_moments[name])
            # Embeddings share one step size. With per-parameter steps, rare words would update fastest and overfit.
            squared_grad = (
                np.abs(grad).max() ** 2 / _EMBEDDING_LR_MULTIPLIER**2
                if name == "embeddings"
                else grad**2
            )
            second_moments[name] += 0.001 * (squared_grad - second_moments[name])
            weight -= (
                step_size / (np.sqrt(second_moments[name]) + 1e-8) * first_moments[name]
            )
    return model


class ForwardPass:
    """A forward pass over a batch of documents, retaining the activations needed for backpropagation."""

    def __init__(self, model: AttentionModel, bags: PassageBags) -> None:
        weights = model.weights
        offsets = sizes_to_offsets(bags.sizes)
        self.weights = weights
        self.words = bags.words
        self.starts = offsets[:-1]
        self.bag = offsets_to_segment_ids(offsets)
        self.passage_of = offsets_to_segment_ids(sizes_to_offsets(bags.word_counts))
        embedded = (
            np.bincount(self.passage_of, component[bags.words], offsets[-1])
            for component in weights["embeddings"]
        )
        self.inputs = np.column_stack(
            [(bags.features - model.centre) / model.spread, *embedded]
        )
        self.encoded = np.tanh(
            self.inputs @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content, self.gate = np.tanh(self.encoded @ weights["content"]), _sigmoid(
            self.encoded @ weights["gate"]
        )
        logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, self.starts)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, self.starts)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, self.starts
        )
        self.probabilities = _sigmoid(
            self.pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        grad_output = (self.probabilities - labels) / len(labels)
        grad_pooled = np.outer(grad_output, weights["output"])[self.bag]
        grad_logits = self.attention * (
            grad_pooled * (self.encoded - self.pooled[self.bag])
        ).sum(axis=1)
        grad_gated = np.outer(grad_logits, weights["attention"])
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            self.attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        ) * (1 - self.encoded**2)
        grad_embedded = weights["encoder"][NUM_FEATURES:] @ grad_encoded.T
        grad_words = (
            np.bincount(self.words, component[self.passage_of], WORD_BUCKETS)
            for component in grad_embedded
        )
        return {
            "embeddings": np.stack(list(grad_words)),
            "encoder": self.inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": (self.content * self.gate).T @ grad_logits,
            "output": self.pooled.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_scaled_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) * 0.5 / np.sqrt(shape[0])

    return {
        "embeddings": np.zeros((EMBEDDING_SIZE, WORD_BUCKETS)),
        "encoder": sample_scaled_normal(NUM_FEATURES + EMBEDDING_SIZE, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": sample_scaled_normal(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": sample_scaled_normal(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": sample_scaled_normal(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


def _fit_standardisation(bags: Sequence[PassageBags]) -> tuple[np.ndarray, np.ndarray]:
    """Estimate feature means and scales from each bag's middle passage, so that long documents don't dominate."""
    samples = np.array(
        [bag.features[bag.sizes[0] // 2] for bag in bags] or [np.zeros(NUM_FEATURES)],
        np.float32,
    )
    return samples.mean(axis=0, dtype=np.float64), np.maximum(
        samples.std(axis=0), _MIN_FEATURE_SCALE
    ).astype(np.float64)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
