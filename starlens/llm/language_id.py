"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalized by the geometric mean of their distinct n-gram counts.
The classifier is one-vs-rest kernel ridge regression. The Nyström method restricts it to the
span of a few hundred landmark texts (Williams and Seeger, 2001).

A text's outputs are ``K(text, landmarks) @ coefficients``. The kernel is itself a product of
presence matrices, so the landmark side is precomputed once after training, and scoring a batch
of texts takes a single matrix product.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import sizes_to_parent_indices, ranges, softmax
from starlens.llm.texts import char_ngram_hashes, normalize_characters, slice_by_bytes
from starlens.llm.training import collect_training_sample
from starlens.llm.workers import PortableBroadcast, release_memory, use_small_batches

UNDETERMINED = "und"
# Accepts texts that mix two or three known languages, but rejects texts that resemble none.
MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 16 * 2**20

NUM_LANDMARKS = 256
RIDGE_PENALTY = 0.01
MAX_NGRAM_LENGTH = 4
# Outputs are about 1 for the correct language and 0 for the others; this scales them to logits.
LOGIT_SCALE = 10.0
# Fixed output for the "unknown language" class in the softmax.
UNKNOWN_OUTPUT = 0.1
# The n-gram hash and the text's index within its batch are packed into 32 bits.
NGRAM_HASH_BITS = 22
BATCH_TEXTS = 64
BATCH_BYTES = 2**16
MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, landmark n-gram hashes, and a weight per n-gram and language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted ``lang`` and its softmax probability as ``score``."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts)
            outputs = kernel_product(texts.filter(has_letter), self.grams, self.weights)
            outputs = np.pad(outputs, ((0, 0), (0, 1)), constant_values=UNKNOWN_OUTPUT)
            probs = softmax(LOGIT_SCALE * outputs)[:, :-1]
            best[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang", "score"])


def train_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    num_landmarks: int = NUM_LANDMARKS,
) -> LanguageModel:
    """Train on rows that have a ``lang`` label and at least one letter in ``text``.

    Samples up to ``max_rows`` full texts totalling about ``max_bytes`` by ``doc_id``, balanced
    across languages. Increase these limits and ``num_landmarks`` with the number of languages.
    Other columns are ignored. Without training data, the model predicts ``und`` for every text.
    """
    labelled = docs.select("doc_id", F.col("lang").alias("label"), "text")
    examples = collect_training_sample(labelled, max_rows, max_bytes)
    examples = examples.filter(_has_letter(examples["text"].combine_chunks()))
    model = fit(
        examples["text"].combine_chunks(), examples["label"].to_pylist(), num_landmarks
    )
    release_memory()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace ``output_col`` with a struct of ``lang`` and ``score`` for the full ``text``.

    Predictions depend only on the text. Null texts and texts without letters get ``und`` with
    score 0. Ties are broken alphabetically. All rows are kept; empty input gives empty output.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_model.load().predict, batches)

    return docs.withColumn(output_col, predict("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with at least ``min_score``, schema unchanged.

    Defaults to all of the model's languages. If the model has none, no rows are filtered out.
    """
    if not model.languages:
        return docs
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    is_allowed = F.col("language.lang").isin(
        *(model.languages if languages is None else languages)
    )
    return scored.filter(is_allowed & (F.col("language.score") >= min_score)).select(
        "row.*"
    )


def fit(
    texts: pa.Array, labels: list[str], num_landmarks: int = NUM_LANDMARKS
) -> LanguageModel:
    """Solve ``(Knm' Knm + ridge * Kmm) a = Knm' Y``, picking landmarks round-robin by language."""
    if not labels:
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0), np.float32))
    languages, label_ids = np.unique(labels, return_inverse=True)
    round_robin = np.argsort(ranges(0, np.bincount(label_ids)), kind="stable")
    landmarks = np.argsort(label_ids, kind="stable")[
        round_robin[: max(num_landmarks, len(languages))]
    ]
    landmark_ngrams = [
        _distinct_ngram_hashes(texts.take([row]))[1] for row in landmarks
    ]
    ngrams = np.unique(np.concatenate(landmark_ngrams))
    presence = np.zeros((len(ngrams), len(landmarks)), bool)
    for landmark, hashes in enumerate(landmark_ngrams):
        presence[np.searchsorted(ngrams, hashes), landmark] = True
    norms = np.sqrt([len(hashes) for hashes in landmark_ngrams])
    kernel = kernel_product(texts, ngrams, presence) / norms
    system = kernel.T @ kernel + RIDGE_PENALTY * kernel[landmarks]
    coefficients = np.linalg.lstsq(
        system, kernel.T @ np.eye(len(languages))[label_ids], 1e-10
    )[0]
    weights = np.zeros((len(ngrams), len(languages)), np.float32)
    for ngram_mask, landmark_weights in zip(presence.T, coefficients / norms[:, None]):
        weights[ngram_mask] += landmark_weights
    return LanguageModel(tuple(languages.tolist()), ngrams, weights)


def kernel_product(
    texts: pa.Array, ngrams: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram."""
    hash_to_column = np.full(2**NGRAM_HASH_BITS, len(ngrams), np.int32)
    hash_to_column[ngrams] = np.arange(len(ngrams))
    product = np.zeros((len(texts), matrix.shape[1]))
    for rows in slice_by_bytes(texts, BATCH_BYTES, BATCH_BYTES // BATCH_TEXTS):
        sizes, hashes = _distinct_ngram_hashes(texts[rows])
        presence = np.zeros((len(sizes), len(ngrams) + 1), bool)
        presence[sizes_to_parent_indices(sizes), hash_to_column[hashes]] = True
        active = np.flatnonzero(presence[:, :-1].any(axis=0))
        for columns in np.array_split(
            active, 1 + len(active) * matrix.shape[1] // MAX_MATRIX_CELLS
        ):
            block = presence.take(columns, axis=1).astype(float)
            product[rows] += block @ matrix[columns].astype(float)
        product[rows] /= np.sqrt(sizes)[:, None]
    return product


def _distinct_ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count, and the hashes concatenated in text order."""
    codepoints, offsets = normalize_characters(texts, "LM")
    prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << NGRAM_HASH_BITS, np.diff(offsets)
    )
    keys = []
    for shift, hashes in enumerate(
        char_ngram_hashes(codepoints, MAX_NGRAM_LENGTH, NGRAM_HASH_BITS)
    ):
        end_prefixes = prefixes[shift:]
        keys.append(
            (hashes[: len(end_prefixes)] | end_prefixes)[
                prefixes[: len(end_prefixes)] == end_prefixes
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    keys = keys.take(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])))
    sizes = np.diff(np.searchsorted(keys, prefixes[offsets[:-1]]), append=len(keys))
    return sizes, keys & np.uint32(2**NGRAM_HASH_BITS - 1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
