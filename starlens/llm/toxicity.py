"""A bag-of-subwords toxicity classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Each word is represented by its character n-grams, so an unseen misspelling still shares
embeddings with the original word. Embeddings are averaged over a window of words and passed to a
linear softmax layer; both are trained jointly. A document's score is the maximum over its windows,
since averaging over a long text would dilute a few toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import (
    find_sorted,
    sizes_to_parent_indices,
    run_offsets,
    softmax,
)
from starlens.llm.texts import (
    SPACE,
    char_ngram_hashes,
    normalize_characters,
    slice_by_bytes,
)
from starlens.llm.training import balanced_sample, collect_training_sample
from starlens.llm.workers import PortableBroadcast, release_memory, use_small_batches

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 24 * 2**20

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
WINDOW_WORDS = 256
# A subword gets an embedding if it is at least this many times as common in toxic texts as in clean
# ones, and the likelihood-ratio test is significant. All other subwords map to the zero vector.
MIN_LIFT = 2.0
MIN_G_STATISTIC = 12.0
PREFILTER_BITS = 20

EMBEDDING_DIM = 8
TRAINING_STEPS = 200
LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-7
# Fraction of subwords dropped at each step, so the model learns to recognize partial words.
DROPOUT = 0.3


class SubwordBags(NamedTuple):
    """The text index, window within that text and embedding row of each known subword occurrence."""

    texts: np.ndarray
    windows: np.ndarray
    subwords: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted subword hashes, their embeddings, and the softmax layer for (clean, toxic)."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        max_margins = np.zeros(len(texts))
        for rows in slice_by_bytes(texts):
            bags = _build_subword_bags(texts[rows], self.subwords)
            window_starts = run_offsets(bags.texts, bags.windows)[:-1]
            means = (
                np.add.reduceat(self.vectors[bags.subwords], window_starts)
                / WINDOW_WORDS
            )
            np.maximum.at(
                max_margins[rows],
                bags.texts[window_starts],
                np.diff(means @ self.weights)[:, 0],
            )
        return softmax(self.bias + np.outer(max_margins, [0, 1]))[:, 1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_rows`` untruncated texts totaling about ``max_bytes``, up to half from
    each class. An id with both labels is toxic. Null ids, null labels and other columns are
    ignored. With only one class every text is scored as that class, and with no labels as 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.max("toxic").cast("int").alias("label")
    ).withColumn("size", F.lit(1))
    sampled_labels = F.broadcast(
        balanced_sample(valid_labels, max_rows, max_rows).select("doc_id", "label")
    )
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = collect_training_sample(labeled_docs, max_rows, max_bytes)
    model = fit(examples["text"].combine_chunks(), examples["label"].to_numpy())
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or overwrite ``output_col`` with the probability that the full ``text`` is toxic.

    The score depends only on the text. Null and empty texts score the same as texts with no known
    subwords. All rows are preserved, including duplicates, and empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.load()
        return (pa.array(local_model.score(texts)) for texts in batches)

    return docs.withColumn(output_col, score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Minimize the cross-entropy of each text's highest-scoring window with full-batch Adam.

    The gradient is distributed over a text's windows by a softmax of their scores, which starts
    uniform and concentrates on the toxic window as training progresses. With two classes only the
    logit difference matters, so each embedding is projected onto that direction before averaging.
    """
    rng = np.random.default_rng(0)
    vocab = _select_toxic_subwords(texts, labels)
    subword_ids, window_sizes, text_indices = _training_windows(texts, vocab)
    window_indices = sizes_to_parent_indices(window_sizes)
    embeddings = rng.normal(0, 0.01, (len(vocab), EMBEDDING_DIM))
    bias = np.zeros(2)
    weights = rng.normal(0, 1 / np.sqrt(EMBEDDING_DIM), (EMBEDDING_DIM, 2))
    moments = [
        np.zeros((2, *parameter.shape)) for parameter in (embeddings, weights, bias)
    ]
    for step in range(1, TRAINING_STEPS + 1):
        scaled_mask = (
            (rng.random(len(subword_ids)) >= DROPOUT) / (1 - DROPOUT) / WINDOW_WORDS
        )
        direction = weights[:, 1] - weights[:, 0]
        margins = np.bincount(
            window_indices,
            (embeddings @ direction)[subword_ids] * scaled_mask,
            len(text_indices),
        )
        max_margins = np.zeros(len(texts))
        np.maximum.at(max_margins, text_indices, margins)
        errors = (softmax(bias + np.outer(max_margins, [0, 1]))[:, 1] - labels) / max(
            len(texts), 1
        )
        attention = np.exp(margins - max_margins[text_indices])
        attention /= np.maximum(np.bincount(text_indices, attention, len(texts)), 1)[
            text_indices
        ]
        subword_grads = np.bincount(
            subword_ids,
            (errors[text_indices] * attention)[window_indices] * scaled_mask,
            len(vocab),
        )
        gradients = (
            np.outer(subword_grads, direction) + WEIGHT_DECAY * embeddings,
            np.outer(subword_grads @ embeddings, [-1, 1]) + WEIGHT_DECAY * weights,
            errors.sum() * np.array([-1, 1]),
        )
        for parameter, gradient, moment in zip(
            (embeddings, weights, bias), gradients, moments
        ):
            parameter -= LEARNING_RATE * _adam_step(moment, gradient, step)
    return ToxicityModel(vocab, embeddings, weights, bias)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the first and second moments in place and return the bias-corrected Adam update."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )


def _extract_subwords(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield per-text word offsets and each subword's word index and hash.

    A word includes its surrounding spaces, which act as prefix and suffix markers.
    """
    code_points, offsets = normalize_characters(texts, "LMN")
    spaces = np.flatnonzero(code_points == SPACE)
    word_indices = np.repeat(
        np.arange(len(spaces), dtype=np.int32), np.diff(spaces, append=len(code_points))
    )
    word_offsets = np.searchsorted(spaces, offsets)
    for length, hashes in enumerate(
        char_ngram_hashes(code_points, LONGEST_GRAM, 32), 1
    ):
        if length >= SHORTEST_GRAM:
            in_word = word_indices[length - 2 :] == word_indices[: 2 - length]
            yield word_offsets, word_indices[: len(in_word)][in_word], hashes[
                : len(in_word)
            ][in_word]


def _build_subword_bags(texts: pa.Array, vocab: np.ndarray) -> SubwordBags:
    """Return all occurrences of the subwords in ``vocab``, ordered by text and window."""
    shift = 32 - PREFILTER_BITS
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    prefilter[vocab >> shift] = True
    matches = []
    for word_offsets, word_indices, hashes in _extract_subwords(texts):
        is_candidate = prefilter[hashes >> shift]
        subword_ids = find_sorted(vocab, hashes[is_candidate])
        matches.append(
            np.stack([word_indices[is_candidate], subword_ids])[:, subword_ids >= 0]
        )
    matches = np.hstack(matches)
    word_indices, subword_ids = matches[:, np.argsort(matches[0], kind="stable")]
    text_indices = np.searchsorted(word_offsets, word_indices, side="right") - 1
    return SubwordBags(
        text_indices,
        (word_indices - word_offsets[text_indices]) // WINDOW_WORDS,
        subword_ids,
    )


def _training_windows(texts: pa.Array, vocab: np.ndarray) -> list[np.ndarray]:
    """Return the subword ids of all non-empty windows, plus each window's size and text index."""
    parts = [[np.empty(0, np.int64)] * 3]
    for rows in slice_by_bytes(texts):
        bags = _build_subword_bags(texts[rows], vocab)
        offsets = run_offsets(bags.texts, bags.windows)
        parts.append(
            [bags.subwords, np.diff(offsets), rows.start + bags.texts[offsets[:-1]]]
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all subwords and the number of texts containing each."""
    partial_counts = [np.empty((2, 0), np.uint32)]
    for rows in slice_by_bytes(texts):
        for word_offsets, word_indices, hashes in _extract_subwords(texts[rows]):
            pairs = np.sort(
                sizes_to_parent_indices(np.diff(word_offsets))[word_indices] << 32
                | hashes
            )
            distinct_per_text = pairs[run_offsets(pairs)[:-1]].astype(np.uint32)
            partial_counts.append(
                np.array(np.unique(distinct_per_text, return_counts=True), np.uint32)
            )
    hashes, counts = np.hstack(partial_counts)
    order = np.argsort(hashes)
    group_starts = run_offsets(hashes[order])[:-1]
    return hashes[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _select_toxic_subwords(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return sorted hashes of subwords associated with toxicity, by lift and Dunning's G-test."""
    class_counts = np.bincount(labels, minlength=2)[:, None]
    if not class_counts.all():
        return np.empty(0, np.uint32)
    (clean_hashes, clean_freqs), (hashes, toxic_freqs) = (
        _document_frequencies(texts.filter(labels == c)) for c in (0, 1)
    )
    doc_freqs = np.stack(
        [np.append(clean_freqs, 0)[find_sorted(clean_hashes, hashes)], toxic_freqs]
    )
    g_statistic = np.zeros(len(hashes))
    for observed in (doc_freqs, class_counts - doc_freqs):
        expected = observed.sum(axis=0) * class_counts / len(labels)
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    rates = doc_freqs / class_counts
    return hashes[(rates[1] >= MIN_LIFT * rates[0]) & (g_statistic >= MIN_G_STATISTIC)]
