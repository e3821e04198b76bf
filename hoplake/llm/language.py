"""Language identification by kernel ridge regression on a string kernel.

Uses the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "Can characters reveal
your native language?" (2014): the number of character n-grams, up to a maximum length, shared by
two texts, normalised to 1 for identical texts. The Nyström method approximates the kernel
matrix from a few landmarks, and a one-vs-rest regression is fitted for each language.

A book-length text contains nearly every hashed n-gram, regardless of language. Long texts are
therefore split into passages, and their kernel is the passage mean, weighted by letter count.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from hoplake.functions.columns import ColumnOrName
from hoplake.llm.arrays import to_list_array, lengths_to_offsets, quantize
from hoplake.llm.model_files import load_arrays, save_arrays
from hoplake.llm.tasks import map_texts, sanitize_text, broadcast_model
from hoplake.llm.training_sample import (
    SampleLimits,
    sample_balanced_by_label,
    text_summary,
)
from hoplake.sources.scratch import materialize

UNDETERMINED = "und"

SAMPLE_LIMITS = SampleLimits(texts=6_000, bytes=32 * 2**20)

_PASSAGE_BATCH_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_QUANTIZATION_BITS = 13
_WEIGHT_WITHOUT_LETTERS = 2.0**-20
# Inverse softmax temperature. Regression outputs are near 1 for a text's language, else near 0.
_SHARPNESS = 8


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes lowercased n-grams of 1 to ``longest`` code points into ``2 ** bits`` features.

    ``passage`` is the maximum passage length in code points, small enough to keep features sparse.
    """

    longest: int = 4
    bits: int = 16
    passage: int = 4_096

    def passages(self, texts: pa.Array) -> Iterator[list[str]]:
        """Lowercase each non-empty text and split it into passages of roughly equal length."""
        for text in pc.utf8_lower(texts).to_pylist():
            size, n_parts = len(text), -(-len(text) // self.passage)
            yield [
                text[i * size // n_parts : (i + 1) * size // n_parts]
                for i in range(n_parts)
            ]

    def presence(self, passages: list[str]) -> Iterator[np.ndarray]:
        """Yield a binary passage-by-n-gram presence matrix for each batch of passages."""
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            batch = passages[start : start + _PASSAGE_BATCH_SIZE]
            matrix = np.zeros((len(batch), 1 << self.bits), np.float32)
            for row, passage in zip(matrix, batch, strict=True):
                self._mark(row, _code_points(f" {passage} "))
            yield matrix

    def mean(
        self, texts: pa.Array, score_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``score_fn`` to the presence matrices and return the weighted mean per text."""
        split_texts = list(self.passages(texts))
        passages = [*chain(*split_texts)]
        starts = lengths_to_offsets([len(parts) for parts in split_texts])[:-1]
        values = np.concatenate(
            [score_fn(matrix) for matrix in self.presence(passages)]
        )
        weights = np.array(
            [
                [_count_letters(passage) or _WEIGHT_WITHOUT_LETTERS]
                for passage in passages
            ]
        )
        return np.add.reduceat(values * weights, starts) / np.add.reduceat(
            weights, starts
        )

    def _mark(self, row: np.ndarray, code_points: np.ndarray) -> None:
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> (32 - self.bits)).astype(np.intp)] = 1


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose ``weights`` are the landmark features times per-language coefficients.

    Precomputing this product leaves one multiplication per batch, regardless of the landmark
    count. A final column of ones counts each passage's n-grams for kernel normalisation.
    """

    spectrum: NgramFeaturizer
    languages: list[str]
    weights: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = self.outputs(texts.filter(has_letter))
            odds = np.exp(_SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True)))
            label_ids[has_letter], scores[has_letter] = outputs.argmax(
                axis=1
            ), 1 / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the regression outputs, with one row per text and one column per language."""
        return self.spectrum.mean(texts, self._regress)

    def _regress(self, presence: np.ndarray) -> np.ndarray:
        sums = presence @ self.weights
        return sums[:, :-1] / np.sqrt(sums[:, -1:], dtype=np.float64)


def fit(
    docs: DataFrame,
    limits: SampleLimits = SAMPLE_LIMITS,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramFeaturizer = NgramFeaturizer(),
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text`` on a class-balanced sample within ``limits``.

    Rows with a null language or no text are ignored. If no rows remain, the model has no languages
    and labels every text undetermined. Raises ``ValueError`` if there are more languages than
    ``landmarks``, which also bounds the model size.
    """
    labelled = docs.select(*text_summary(), col("lang").alias("label"))
    sample = materialize(sample_balanced_by_label(docs, labelled, limits))
    rank_in_label = row_number().over(Window.partitionBy("label").orderBy("text_hash"))
    landmark_texts = (
        sample.withColumn("turn", rank_in_label)
        .orderBy("turn", "label")
        .limit(landmarks)
    )
    landmark_texts = (
        landmark_texts.select(sanitize_text("text")).toArrow()[0].combine_chunks()
    )
    if not len(landmark_texts):
        return LanguageModel(spectrum, [], np.ones((1 << spectrum.bits, 1), np.float32))

    landmark_passages = [
        max(passages, key=_count_letters)
        for passages in spectrum.passages(landmark_texts)
    ]
    landmark_features = np.concatenate(
        [matrix > 0 for matrix in spectrum.presence(landmark_passages)]
    )
    train = sample.select(
        "text_hash",
        "label",
        _kernel("text", spectrum, landmark_features).alias("kernel"),
    )
    train = train.toArrow().sort_by("text_hash")
    kernel = (
        pc.list_flatten(train["kernel"])
        .to_numpy()
        .reshape(len(train), len(landmark_features))
    )
    languages, label_ids = np.unique(train["label"].to_numpy(), return_inverse=True)
    if len(languages) > landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {landmarks} landmarks"
        )
    targets = label_ids[:, None] == np.arange(len(languages))

    active_mask = landmark_features.any(axis=0)
    unit_features = landmark_features[:, active_mask] / np.sqrt(
        landmark_features.sum(axis=1, keepdims=True)
    )
    normal_matrix = kernel.T @ kernel + ridge * (unit_features @ unit_features.T)
    coefficients = np.linalg.lstsq(normal_matrix, kernel.T @ targets)[0]
    weights = np.zeros((len(active_mask), len(languages) + 1), np.float32)
    weights[active_mask, :-1] = quantize(
        unit_features.T @ coefficients, _QUANTIZATION_BITS
    )
    weights[:, -1] = 1
    return LanguageModel(spectrum, languages.tolist(), weights)


def save(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a fitted model to a new directory."""
    save_arrays(spark, path, vars(model) | {"spectrum": astuple(model.spectrum)})


def load(spark: SparkSession, path: str) -> LanguageModel:
    arrays = load_arrays(spark, path)
    spectrum = NgramFeaturizer(*arrays["spectrum"].tolist())
    return LanguageModel(spectrum, arrays["languages"].tolist(), arrays["weights"])


def identify(text: ColumnOrName, model: LanguageModel) -> Column:
    """Predict each text's ``language`` with a confidence ``score`` between 0 and 1.

    Null text or text with no letters gets ``und`` with score 0. Ties go to the language that sorts
    first. Long texts are not truncated. Rows are scored independently, so duplicates, extra
    columns and empty inputs need no special handling.
    """
    model_bc = broadcast_model(model)
    return_type = "struct<language: string, score: double>"
    return map_texts(text, lambda texts: model_bc.value.identify(texts), return_type)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    If the model has no languages, only the letter check applies.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        identify("text", model)["score"] >= max(min_score, 1 / len(model.languages))
    )


def _kernel(
    text: str, spectrum: NgramFeaturizer, landmark_features: np.ndarray
) -> Column:
    """Compute the kernel between each text and each landmark (a row of ``landmark_features``)."""
    active_cols = np.flatnonzero(landmark_features.any(axis=0))
    landmarks_bc = broadcast_model((active_cols, landmark_features[:, active_cols].T))

    def compute_batch(texts: pa.Array) -> pa.ListArray:
        active_cols, landmarks = landmarks_bc.value
        landmarks = landmarks.astype(np.float32)
        sizes = landmarks.sum(axis=0, dtype=np.float64)

        def kernel(presence: np.ndarray) -> np.ndarray:
            return (
                presence[:, active_cols]
                @ landmarks
                / np.sqrt(np.outer(presence.sum(axis=1), sizes))
            )

        return to_list_array(
            spectrum.mean(texts, kernel).ravel(), len(sizes) * np.arange(len(texts) + 1)
        )

    return map_texts(text, compute_batch, "array<double>")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _count_letters(text: str) -> int:
    return np.count_nonzero(np.char.isalpha(_code_points(text).view("<U1")))
