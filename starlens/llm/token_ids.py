"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching each word's encoding."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starlens.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from starlens.llm.texts import is_whitespace, to_space_prefixed_bytes

MAX_MEMO_BYTES = 48 * 2**20
WORDS_PER_CALL = 512
# Tokenizers that preserve whitespace or merge across it encode this differently word by word.
PROBE_TEXT = "It's  a probe, of\ttwo\n\nlines. Größe 12.5, e.g. in the (end)... "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as token ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids.
    These are cached, up to ``MAX_MEMO_BYTES``, so most of a corpus is encoded from the cache.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.binary())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Null texts produce no tokens."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode(t, add_special_tokens=False).ids
            for t in _decode_texts(texts)
        ]
        sizes = np.array([len(token_ids) for token_ids in ids])
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(sizes)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode by word, splitting off a period or comma after a-z to reduce distinct words."""
        data, offsets = to_space_prefixed_bytes(texts)
        is_boundary = is_whitespace(data)
        is_punct = (data == ord(".")) | (data == ord(","))
        is_lower = (data - ord("a")) < 26
        is_boundary[1:] |= is_punct[1:] & is_lower[:-1]
        boundaries = np.append(np.flatnonzero(is_boundary), len(data))
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > MAX_MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self.words) // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *map(self._encode_words, batches)]
        )
        self.words = pa.concat_arrays([self.words, misses])
        return self.word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return to_list_array(np.array(encoded.ids, np.uint32), sizes_to_offsets(sizes))


def _decode_texts(texts: pa.Array) -> list[str]:
    raw = texts.cast(pa.binary()).fill_null(b"")
    return [text.decode(errors="replace") for text in raw.to_pylist()]
