"""Vectorized extraction of words, shingles and character n-grams, for use inside tasks.

Null texts are always treated as empty. Batches are processed in slices of bounded size, so a
task's memory usage depends on its longest text rather than on the number of texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlens.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    ranges,
    run_offsets,
)
from starlens.llm.workers import release_memory

SLICE_BYTES = 2**20
SPACE = ord(" ")
# The 32-bit counterpart of the golden-ratio multiplier.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Byte ranges of the words in ``data``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def keys(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values)])
        return mix64(np.diff(prefix_sums[self.offsets])).view(np.int64)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.values[ranges(self.offsets[indices], sizes)], sizes_to_offsets(sizes)
        )

    def first_of_each(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct non-empty set."""
        indices = np.unique(self.keys(), return_index=True)[1]
        return np.sort(indices[self.sizes[indices] > 0])


# Maps an array of texts to one shingle set per text.
Shingler = Callable[[pa.Array], ShingleSets]


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, min_row_bytes: int = 64
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes``, counting each row as at least ``min_row_bytes``."""
    row_sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), min_row_bytes
    )
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(row_sizes)[:-1] // target_bytes).tolist()
    ):
        yield slice(start, stop)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into slices with about ``target_bytes`` in the ``text`` column."""
    release_memory()
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], target_bytes):
            yield batch[rows]
    release_memory()


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, each prefixed with a space."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    return from_binary_array(pc.binary_join_element_wise(b"", raw, b" "), np.uint8)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_space_prefixed_bytes(texts)
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), append=True)) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word, ignoring ASCII case and reading eight-byte chunks."""
    data = np.append(words.data, np.zeros(8, np.uint8))
    data |= ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(ord("a") - ord("A"))
    uint64_view = np.ndarray(len(words.data), "<u8", data, strides=(1,))

    def load_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return uint64_view[starts] << (8 * np.maximum(starts + 8 - ends, 0)).view(
            np.uint64
        )

    lengths = words.ends - words.starts
    hashes = mix64(load_chunks(words.starts, words.ends)) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_tail_chunks)
    chunk_idx = ranges(1, num_tail_chunks)
    tail_hashes = mix64(
        load_chunks(words.starts[word_idx] + 8 * chunk_idx, words.ends[word_idx])
        ^ mix64(chunk_idx)
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_chunks)[:-1]
    )
    return mix64(hashes)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a polynomial hash of each span of ``hashes``, using a single prefix-sum pass."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix[1:])
    return mix64(
        (prefix[stops] - prefix[starts])
        * np.cumprod(np.full(len(hashes), inverse))[starts]
    )


def shingle_sets(texts: pa.Array, width: int, min_words: int = 1) -> ShingleSets:
    """Return the hashes of each text's distinct shingles of ``width`` words.

    A shorter text forms a single shingle. A text with fewer than ``min_words`` words has none.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    counts = np.where(lengths >= min_words, np.maximum(lengths - width + 1, 1), 0)
    starts = ranges(words.offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(lengths, width), counts)
    shingles = span_hashes(word_hashes(words), starts, stops)
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(np.unique(offsets).tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return ShingleSets(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def normalize_characters(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lowercase code points, along with their offsets.

    Each run of characters outside the major Unicode ``categories`` becomes one space, and every
    text starts and ends with a space.
    """
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    char_map = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            char_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = char_map[code_points]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points[keep_indices], np.searchsorted(keep_indices, offsets)


def char_ngram_hashes(
    code_points: np.ndarray, max_length: int, num_bits: int
) -> Iterator[np.ndarray]:
    """Yield ``num_bits``-bit n-gram hashes at every position, for n from 1 to ``max_length``."""
    padded = np.append(code_points, np.zeros(max_length, np.uint32))
    state = np.zeros(len(code_points), np.uint32)
    for offset in range(max_length):
        state ^= state >> 15
        state += padded[offset : offset + len(code_points)]
        state *= NGRAM_HASH_MULTIPLIER
        yield state >> (32 - num_bits)
