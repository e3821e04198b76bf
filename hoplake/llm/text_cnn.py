"""NumPy training and inference for a convolutional network over hashed word embeddings.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (2014):
convolution filters of several widths, max-over-time pooling and a logistic output unit. A word's
vector is the sum of the embeddings of its own hash and its stem hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hoplake.llm import arrays

# Stems are fixed-length byte prefixes. They let the model generalize to unseen inflections.
_STEM_BYTES = (5, 7)
HASHES_PER_WORD = 1 + len(_STEM_BYTES)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WIDE_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_WORD_BATCH_SIZE = 8_192
_QUANTIZATION_BITS = 8
_NO_HASHES = np.zeros(0, np.int64)

_NOISY_OR_EM_STEPS = 40
_PRIOR_NEGATIVES = 2
_LABEL_NOISE_RATE = 0.01


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings."""

    dimension: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.1
    seed: int = 0


def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Return a list per text with ``HASHES_PER_WORD`` hashes for each lowercased word, in order."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    data, offsets = arrays.bytes_and_offsets(normalized)
    starts, lengths, word_offsets = arrays.word_spans(data, offsets, _SEPARATORS)
    stems = [
        arrays.hash_prefixes(data, starts, np.minimum(lengths, n)) + n
        for n in _STEM_BYTES
    ]
    hashes = np.column_stack([arrays.hash_spans(data, starts, lengths), *stems])
    return arrays.to_list_array(
        hashes.ravel().view(np.int64), HASHES_PER_WORD * word_offsets
    )


@dataclass(frozen=True)
class TextCNN:
    """Binary text classifier whose ``embeddings`` cover only hashes seen in training.

    Out-of-vocabulary hashes share a final row of zeros. A small hash table would let neutral words
    collide with predictive ones, and with max pooling one collision can decide the prediction.
    ``filters[lag]`` holds the weights for the word ``lag`` positions back, for every filter wider
    than ``lag``.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, offsets = self.embedding_rows(word_hashes(texts))
        text_indices = arrays.row_indices(offsets)
        max_width = len(self.filters)
        pooled = np.zeros((len(texts), len(self.weights)), np.float32)
        for start in range(0, len(rows), _WORD_BATCH_SIZE):
            overlap = min(start, max_width)
            end = start + _WORD_BATCH_SIZE
            responses = self.convolve(self.embed(rows[start - overlap : end]))[
                :, overlap:
            ]
            text_starts = arrays.run_offsets(text_indices[start:end])[:-1]
            batch_indices = text_indices[start + text_starts]
            pooled[batch_indices] = np.maximum(
                pooled[batch_indices],
                np.maximum.reduceat(responses, text_starts, axis=1).T,
            )
        return self.decide(pooled)[1]

    def embedding_rows(self, hashed: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word embedding indices and text offsets, padding so no filter spans texts."""
        max_width = len(self.filters)
        word_offsets = arrays.list_offsets(hashed) // HASHES_PER_WORD
        rows = self.hashes.get_indexer(hashed.flatten().to_numpy()).astype(np.int32)
        padded = np.insert(
            rows.reshape(-1, HASHES_PER_WORD),
            np.repeat(word_offsets[1:], max_width),
            -1,
            0,
        )
        return padded, word_offsets + max_width * np.arange(len(word_offsets))

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a causal convolution, returning a row per filter and a column per word position."""
        responses = self.filters[0] @ vectors.T
        for lag, taps in enumerate(self.filters[1:], start=1):
            responses[: len(taps), lag:] += taps @ vectors[:-lag].T
        return responses

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the positive-class probability."""
        features = np.maximum(pooled.astype(np.float64) + self.filter_bias, 0)
        return features, 1 / (
            1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50))
        )


def train(texts: pa.Array, labels: np.ndarray, hparams: Hyperparameters) -> TextCNN:
    """Train a model on texts with binary (0 or 1) labels.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(hparams.seed)
    model = _initialize_network(texts, labels, hparams, rng)
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        return replace(model, weights=0 * model.weights, bias=np.log([odds]))

    sequences = []
    for hashed in _hashed_slices(texts):
        rows, offsets = model.embedding_rows(hashed)
        sequences += np.split(rows, offsets[1:-1])
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    dense_params = [*model.filters, model.filter_bias, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    for step in range(1, hparams.steps + 1):
        batch_indices = rng.choice(
            len(labels), hparams.texts_per_step, p=sampling_probs
        )
        input_ids = np.concatenate([sequences[i] for i in batch_indices])
        input_ids[rng.random(len(input_ids)) < hparams.word_dropout] = -1
        batch_offsets = arrays.lengths_to_offsets(
            [len(sequences[i]) for i in batch_indices]
        )
        dense_grads, word_grads = compute_gradients(
            model, input_ids, batch_offsets, labels[batch_indices]
        )

        lr_decay = 1 - (step - 1) / hparams.steps
        nonzero_rows = np.flatnonzero(word_grads.any(axis=1))
        embedding_updates = (
            lr_decay * hparams.embedding_rate * word_grads[nonzero_rows, None]
        )
        np.subtract.at(model.embeddings, input_ids[nonzero_rows], embedding_updates)
        model.embeddings[-1] = 0
        for param, grad, m, v in zip(
            dense_params, dense_grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            adam_update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
            param -= lr_decay * hparams.learning_rate * adam_update

    for param in (model.embeddings, *dense_params):
        param[:] = arrays.quantize(param, _QUANTIZATION_BITS)
    return model


def compute_gradients(
    model: TextCNN, input_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the mean cross-entropy gradients for the dense parameters and the word vectors.

    Dense gradients are ordered as filters, filter bias, output weights and output bias.
    """
    vectors = model.embed(input_ids)
    responses = model.convolve(vectors)
    max_positions = np.array(
        [
            start + responses[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    features, probabilities = model.decide(
        responses[np.arange(len(responses)), max_positions]
    )
    logit_grads = (probabilities - labels) / len(labels)
    pooled_grads = (logit_grads[:, None] * model.weights * (features > 0)).astype(
        vectors.dtype
    )

    filter_grads = []
    word_grads = np.zeros_like(vectors)
    for lag, taps in enumerate(model.filters):
        positions = max_positions[:, : len(taps)] - lag
        grads = pooled_grads[:, : len(taps), None]
        filter_grads.append((grads * vectors[positions]).sum(axis=0))
        np.add.at(word_grads, positions, grads * taps)
    return [
        *filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ features,
        logit_grads.sum(),
    ], word_grads


def _hashed_slices(texts: pa.Array) -> Iterator[pa.ListArray]:
    return map(word_hashes, arrays.iter_slices(texts, arrays.SLICE_SIZE))


def _initialize_network(
    texts: pa.Array,
    labels: np.ndarray,
    hparams: Hyperparameters,
    rng: np.random.Generator,
) -> TextCNN:
    """Seed embedding dimension 0 with noisy-OR probabilities and weight random filters toward it.

    Max pooling backpropagates only to the argmax words. With purely random initialization, those
    are rarely the few predictive words of a long text, and the model overfits the training sample.
    """
    hashes_per_text = [
        pd.unique(row.values.to_numpy())
        for rows in _hashed_slices(texts)
        for row in rows
    ]
    hashes, doc_freqs = np.unique(
        np.concatenate([_NO_HASHES, *hashes_per_text]), return_counts=True
    )
    noisy_or_probs = _fit_noisy_or(
        list(compress(hashes_per_text, labels)), hashes, doc_freqs
    )

    vocab_indices = np.flatnonzero(doc_freqs > 1)
    embeddings = np.zeros((len(vocab_indices) + 1, hparams.dimension), np.float32)
    embeddings[:-1, 0] = noisy_or_probs[vocab_indices]
    widths = np.repeat(sorted(hparams.widths, reverse=True), hparams.filters_per_width)
    filters = [
        rng.normal(0, 0.1, ((widths > lag).sum(), hparams.dimension)).astype(np.float32)
        for lag in range(widths[0])
    ]
    filters[0][:, 0] += 1
    weights = np.full(len(widths), 8 / len(widths))
    return TextCNN(
        pd.Index(hashes[vocab_indices]),
        embeddings,
        filters,
        0 * weights,
        weights,
        np.array([-3.0]),
    )


def _fit_noisy_or(
    positives: list[np.ndarray], hashes: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by EM and return each hash's probability of causing a positive label.

    Each hash is smoothed with a few negative pseudo-counts. This shifts attribution from incidental
    words to those that also explain other positive texts, or to label noise.
    """
    codes, candidates = pd.factorize(np.concatenate([_NO_HASHES, *positives]))
    candidates = np.searchsorted(hashes, candidates)
    text_indices = arrays.row_indices(
        arrays.lengths_to_offsets(np.array([len(row) for row in positives], int))
    )
    probs = np.full(len(candidates), 1e-3)
    for _ in range(_NOISY_OR_EM_STEPS):
        negative_probs = (1 - _LABEL_NOISE_RATE) * np.exp(
            np.bincount(text_indices, np.log1p(-probs)[codes])
        )
        inverse_likelihood_sums = np.bincount(
            codes, 1 / (1 - negative_probs[text_indices])
        )
        probs *= inverse_likelihood_sums / (doc_freqs[candidates] + _PRIOR_NEGATIVES)
    return np.bincount(candidates, probs, minlength=len(doc_freqs))
