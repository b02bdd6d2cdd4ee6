"""A convolutional text classifier in NumPy (Kim, 2014) using hashed word embeddings.

Filters of several widths are convolved over the word embeddings of the full text. Their outputs are
max-pooled and passed through a ReLU into a single logistic unit.

Following Bojanowski et al. (2017), a word's embedding is the sum of two hashed rows: one for the
word and one for its stem. Unseen inflections and compounds therefore stay close to related words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from feedsieve.llm.slabs import NOT_ALPHANUMERIC, Words, offsets, concat_ranges

# Embedding index used to pad the end of a text. Its vector is always zero.
_PADDING = 0
# Truncating words acts as a language-independent stemmer.
_STEM_CHARACTERS = 5
_WINDOWS_PER_BATCH = 1 << 14
_TEXTS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. These fully determine the model size."""

    hash_buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


class Network(NamedTuple):
    """Model weights. All filters are zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, texts: Sequence[bytes]) -> list[float]:
        encoded = encode_words(texts, len(self.embeddings), self.filters.shape[1])
        return [self._head(self._pool(words)[0])[1] for words in encoded]

    def gradients(
        self, words: np.ndarray, label: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding indices of each filter's argmax window and the log loss gradients."""
        pooled, starts = self._pool(words)
        features, log_odds = self._head(pooled)
        error = np.exp(-np.logaddexp(0, -log_odds)) - label
        bias_grad = error * self.output * (features > 0)
        indices = words[starts[:, None] + np.arange(self.filters.shape[1])]
        pool_grad = bias_grad[:, None, None]
        conv_grads = [
            (pool_grad * self.filters)[:, :, None],
            pool_grad * self._embed(indices),
        ]
        return indices, [*conv_grads, bias_grad, error * features, np.array([error])]

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(words[..., 0], 0) + self.embeddings.take(
            words[..., 1], 0
        )

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the text and its window's start index."""
        n_filters, width, dimensions = self.filters.shape
        pooled = np.full(n_filters, -np.inf)
        starts = np.zeros(n_filters, np.int64)
        for offset in range(0, len(words) - width + 1, _WINDOWS_PER_BATCH):
            vectors = self._embed(
                words[offset : offset + _WINDOWS_PER_BATCH + width - 1]
            )
            windows = np.hstack(
                [vectors[i : len(vectors) - width + 1 + i] for i in range(width)]
            )
            activations = (
                self.filters.reshape(n_filters, width * dimensions) @ windows.T
            )
            argmax = activations.argmax(axis=1)
            maxima = activations[np.arange(n_filters), argmax]
            pooled, starts = np.maximum(maxima, pooled), np.where(
                maxima > pooled, offset + argmax, starts
            )
        return pooled, starts

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, float]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, float(features @ self.output + self.output_bias[0])


def encode_words(
    texts: Sequence[bytes], n_buckets: int, width: int
) -> list[np.ndarray]:
    """Encode each text as (word, stem) embedding indices, padded so every word starts a window."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    vocabulary, word_ids = words.distinct()
    stems = (word[:_STEM_CHARACTERS] + "-" for word in vocabulary)
    hashes = [
        np.fromiter(map(_hash, forms), np.uint64) for forms in (vocabulary, stems)
    ]
    bounds = offsets(np.maximum(words.counts, 1) + width - 1)
    indices = np.full((bounds[-1], 2), _PADDING, np.int32)
    indices[concat_ranges(bounds[:-1], words.counts)] = (
        1 + np.column_stack(hashes) % (n_buckets - 1)
    )[word_ids]
    return np.split(indices, bounds[1:-1])


def train(
    negatives: Sequence[bytes], positives: Sequence[bytes], settings: NetworkSettings
) -> Network:
    """Train a network on mini-batches, using Adam for dense weights and SGD for embeddings."""
    rng = np.random.default_rng(settings.seed)
    encode_args = settings.hash_buckets, max(settings.widths)
    texts = [encode_words([text], *encode_args)[0] for text in (*negatives, *positives)]
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    network, filter_mask = _initialize_network(texts, labels, settings, rng)
    dense_weights = network[1:]
    moments1, moments2 = (
        [np.zeros_like(weights) for weights in dense_weights] for _ in range(2)
    )

    order = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(settings.epochs)]
    )
    for step, offset in enumerate(range(0, len(order), _TEXTS_PER_BATCH), start=1):
        batch = [
            network.gradients(texts[i], labels[i])
            for i in order[offset:][:_TEXTS_PER_BATCH]
        ]
        for indices, (embedding_grad, *_) in batch:
            np.subtract.at(
                network.embeddings, indices, settings.embedding_rate * embedding_grad
            )
        network.embeddings[_PADDING] = 0
        for index, (weights, m, v) in enumerate(
            zip(dense_weights, moments1, moments2), start=1
        ):
            gradient = np.mean([gradients[index] for _, gradients in batch], axis=0)
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            weights -= settings.learning_rate * m / (1 - 0.9**step) / scale
        network.filters[~filter_mask] = 0
    return network


def _hash(form: str) -> int:
    return xxhash.xxh64_intdigest(form.encode())


def _initialize_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> tuple[Network, np.ndarray]:
    """Return a network with small random weights and a mask of each filter's active positions.

    Max pooling backpropagates to only one window per filter, so purely random initialization rarely
    finds the few predictive words among thousands. The first embedding dimension is therefore set
    to each word's probability of being predictive, and the filters are initialized to respond to it.
    """
    widths = np.repeat(settings.widths, settings.filters_per_width)
    mask = np.arange(widths.max()) < widths[:, None]
    shape = settings.hash_buckets, settings.dimensions
    embeddings = 0.01 * rng.standard_normal(shape, np.float32)
    embeddings[:, 0] = _marker_posterior(texts, labels, settings.hash_buckets)
    embeddings[_PADDING] = 0
    filters = 0.1 * rng.standard_normal((*mask.shape, settings.dimensions), np.float32)
    filters[:, 0, 0] = 1
    filters[~mask] = 0
    output = np.full(len(widths), 8 / len(widths))
    return (
        Network(embeddings, filters, np.zeros(len(widths)), output, np.array([-4.0])),
        mask,
    )


def _marker_posterior(
    texts: Sequence[np.ndarray], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each word's posterior of being a positive-class marker, given 1:10,000 prior odds."""
    counts = np.zeros((2, n_buckets), np.int32)
    for words, label in zip(texts, labels):
        counts[label, words] += 1
    p_base = (counts[1].sum() + 1) / (counts.sum() + 2)
    p_marker = 100 * p_base / (100 * p_base + 1 - p_base)
    log_ratio = counts[1] * np.log(p_marker / p_base) + counts[0] * np.log(
        (1 - p_marker) / (1 - p_base)
    )
    return np.exp(-np.logaddexp(0, np.log(10_000) - log_ratio))
