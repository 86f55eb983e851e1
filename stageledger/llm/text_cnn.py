"""A small CNN text classifier, based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014).

A word's embedding is the sum of four rows of a hashed embedding table: two indexed by the whole word, to limit the
impact of a single collision, and two by its stems, to generalize to unseen word forms. Filters of several widths are
convolved over the whole text, and a logistic output layer combines their top activations. Each filter keeps its top k
(k-max pooling, Kalchbrenner et al., 2014), since the maximum alone cannot distinguish one isolated word from repeated
insults.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stageledger.llm.arrays import mix64
from stageledger.llm.texts import WordSequences

_EMBEDDING_HASH_BITS = 19
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_POOLING_TOP_K = 4
_STEM_BYTES = (5, 7)
_WORDS_AT_ONCE = 1 << 15

_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# The extra row after the hashed rows stays zero and is used to pad the end of each text.
_PADDING_INDEX = 1 << _EMBEDDING_HASH_BITS
_FILTER_MASK = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)[
    :, None
] * _EMBEDDING_DIM > np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)


def to_embedding_indices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the embedding indices of each text's normalized words, padded so that a filter can start at every word."""
    words = WordSequences.plain(texts)
    word_hashes = words.symbols()
    hashes = [
        word_hashes,
        word_hashes >> _EMBEDDING_HASH_BITS,
        *(mix64(words.stems(length) + length) for length in _STEM_BYTES),
    ]
    indices = (np.stack(hashes) & _PADDING_INDEX - 1).astype(np.int32)
    padding = np.full((len(hashes), _MAX_FILTER_WIDTH), _PADDING_INDEX, np.int32)
    return (
        np.hstack([indices[:, start:end], padding])
        for start, end in pairwise(words.bounds.tolist())
    )


class TextCnn:
    """A binary CNN text classifier. Before it is fitted, it gives every text the same low score."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.table = np.zeros((_PADDING_INDEX + 1, _EMBEDDING_DIM), np.float32)
        self.filters = (
            self._random.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
        ).astype(np.float32)
        self.weights = np.zeros((len(_FILTER_MASK), _POOLING_TOP_K), np.float32)
        self.bias = np.full(1, -4, np.float32)

    def score(self, text: np.ndarray) -> float:
        """Return the probability of label 1 for one text from `to_embedding_indices`, assuming balanced classes."""
        return float(
            _sigmoid(np.vdot(self._pool(text)[0], self.weights) + self.bias)[0]
        )

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int = 32,
    ) -> None:
        """Minimize the log loss with Adagrad on class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return
        self._start_from_counts(texts, labels)
        dense_params = [(self.filters, 0.02), (self.weights, 0.02), (self.bias, 0.5)]
        accumulators = [np.full_like(param, 1e-4) for param, _ in dense_params]
        for _ in range(steps):
            batch = np.concatenate(
                [
                    self._random.choice(indices, batch_size // 2)
                    for indices in class_indices
                ]
            )
            (embedding_indices, embedding_grads), *dense_grads = self.gradients(
                [texts[row] for row in batch], labels[batch]
            )
            # Use plain SGD for the embeddings: Adagrad's larger steps for rare words would overfit.
            for dimension, grad in zip(self.table.T, embedding_grads.T):
                np.subtract.at(dimension, embedding_indices, grad)
            self.table[_PADDING_INDEX] = 0
            for (param, learning_rate), accumulator, grad in zip(
                dense_params, accumulators, dense_grads
            ):
                accumulator += grad**2
                param -= learning_rate * grad / np.sqrt(accumulator)

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Return the mean log loss gradients for the embeddings (as indices and values), filters, weights and bias."""
        pooled, positions = map(np.stack, zip(*map(self._pool, texts)))
        probabilities = _sigmoid(np.tensordot(pooled, self.weights) + self.bias)
        logit_grads = ((probabilities - labels) / len(texts)).astype(np.float32)
        activation_grads = np.multiply.outer(logit_grads, self.weights)[..., None]

        # Only words in a filter's top-k windows receive a gradient. Axes: hash, text, filter, activation, word.
        indices = np.stack(
            [
                text[:, starts[..., None] + np.arange(_MAX_FILTER_WIDTH)]
                for text, starts in zip(texts, positions)
            ],
            axis=1,
        )
        windows = (
            self.table.take(indices, axis=0).sum(axis=0).reshape(*pooled.shape, -1)
        )
        word_grads = (activation_grads * self.filters[:, None]).reshape(
            -1, _EMBEDDING_DIM
        )
        embedding_grads = indices.ravel(), np.tile(word_grads, (len(indices), 1))
        filter_grads = (activation_grads * windows).sum(axis=(0, 2)) * _FILTER_MASK
        return (
            embedding_grads,
            filter_grads,
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
        )

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations, descending, and their start positions. Padding has activation 0."""
        top_k = np.zeros_like(self.weights)
        positions = np.full(self.weights.shape, text.shape[1] - _MAX_FILTER_WIDTH)
        filter_indices = np.arange(len(_FILTER_MASK))
        top_k_indices = np.empty_like(positions)
        for chunk_start in range(0, text.shape[1] - _MAX_FILTER_WIDTH, _WORDS_AT_ONCE):
            embeddings = self.table.take(
                text[
                    :,
                    chunk_start : chunk_start + _WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1,
                ],
                axis=0,
            ).sum(axis=0)
            windows = np.hstack(
                [
                    embeddings[shift : len(embeddings) - _MAX_FILTER_WIDTH + 1 + shift]
                    for shift in range(_MAX_FILTER_WIDTH)
                ]
            )
            activations = np.hstack([top_k, self.filters @ windows.T])
            for rank in range(_POOLING_TOP_K):
                top_k_indices[:, rank] = max_indices = activations.argmax(axis=1)
                top_k[:, rank] = activations[filter_indices, max_indices]
                activations[filter_indices, max_indices] = -np.inf
            previous_positions = positions[
                filter_indices[:, None], top_k_indices % _POOLING_TOP_K
            ]
            positions = np.where(
                top_k_indices < _POOLING_TOP_K,
                previous_positions,
                chunk_start + top_k_indices - _POOLING_TOP_K,
            )
        return top_k, positions

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize the first embedding dimension with each row's score for label 1, and upweight it in every filter.

        Pooling propagates gradients to only a few words, which in a long text would rarely be the informative ones
        under random initialization. The score is the log ratio of the row's class frequencies minus its standard error.
        It is re-estimated from only the top-scoring words of each positive text, since these explain the label and the
        rest are noise.
        """
        negatives, positives = (
            [texts[row] for row in np.flatnonzero(labels == label)] for label in (0, 1)
        )
        counts = np.stack(
            [_document_frequencies(negatives), _document_frequencies(positives)]
        )
        class_priors = counts.sum(axis=1, keepdims=True) / counts.sum()
        for _ in range(4):
            smoothed = counts + 4 * class_priors
            feature_scores = np.diff(np.log(smoothed / class_priors), axis=0)[
                0
            ] - np.sqrt((1 / smoothed).sum(axis=0))
            self.table[:_PADDING_INDEX, 0] = np.maximum(
                feature_scores[:_PADDING_INDEX], 0
            )
            word_scores = (self.table[text, 0].sum(axis=0) for text in positives)
            counts[1] = _document_frequencies(
                text[:, scores >= 0.75 * scores.max()]
                for text, scores in zip(positives, word_scores)
            )
        self.filters[:, 0] += 1
        # Halve the initial weight at each pooling rank so that random hash collisions in long texts do not add up.
        rank_weights = 0.5 ** np.arange(_POOLING_TOP_K)
        self.weights += rank_weights / rank_weights.sum() / len(self.weights)


def _document_frequencies(texts: Iterable[np.ndarray]) -> np.ndarray:
    """Count the texts that contain each embedding index."""
    counts = np.zeros(_PADDING_INDEX + 1)
    for text in texts:
        counts[text.ravel()] += 1
    return counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))
