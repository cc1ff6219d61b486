"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each n-gram of ``k`` words, and the minimum of every ``window``
consecutive hashes is selected with its position. Texts that share ``k + window - 1`` consecutive
words are guaranteed to share a selected hash. Uses only built-in, per-row array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.expressions import let, drop_first

NGRAM_WORDS = 5
WINDOW_SIZE = 8
MAX_NGRAM_WORDS = 32
# Mask for the low bits of a sort key, wide enough to encode any array index.
POSITION_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, k: int = NGRAM_WORDS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one.

    Rows are independent, so duplicates, null ids and empty input need no special handling.
    """
    return docs.withColumn("fingerprint", winnow(F.col("text"), k, window))


def winnow(text: Column, k: int = NGRAM_WORDS, window: int = WINDOW_SIZE) -> Column:
    """Return the full text's fingerprint as an array of (``position``, ``hash``) in text order.

    Text is lowercased and split on whitespace; positions are zero-based word indices. Hashes are
    compared by their upper 33 bits, with ties going to the rightmost. Fewer than ``k`` words form one
    n-gram, and fewer than ``window`` n-grams form one window. Null or blank text gives an empty array.
    """
    if not (1 <= k <= MAX_NGRAM_WORDS and window >= 1):
        raise ValueError(
            f"k must be from 1 to {MAX_NGRAM_WORDS}, and the window at least 1"
        )
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), "")
    ngram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _ngram_hashes(hashes, k),
    )
    return let(ngram_hashes, lambda hashes: _select_window_minima(hashes, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")


def _ngram_hashes(word_hashes: Column, k: int) -> Column:
    return _complete(_rolling_hashes(word_hashes, k), word_hashes, k)


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Hash the ``k`` words starting at each position, zero-padding past the end.

    A word is appended with ``hash << 1 ^ word``. This is linear, so an n-gram can be appended with
    ``hash << n ^ ngram``: each pass updates all positions at once and doubles the n-gram length.
    """
    zero = F.lit(0).cast("bigint")

    def combine_hashes(
        prefixes: Column, prefix_length: int, suffixes: Column, suffix_length: int
    ) -> Column:
        return F.zip_with(
            prefixes,
            drop_first(suffixes, prefix_length),
            lambda prefix, suffix: F.shiftleft(prefix, suffix_length).bitwiseXOR(
                F.coalesce(suffix, zero)
            ),
        )

    if k == 1:
        return word_hashes
    if k % 2:
        return combine_hashes(
            _rolling_hashes(word_hashes, k - 1), k - 1, word_hashes, 1
        )
    return let(
        _rolling_hashes(word_hashes, k // 2),
        lambda half: combine_hashes(half, k // 2, half, k // 2),
    )


def _select_window_minima(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash. Keys end in the inverted position, so ties go rightmost."""
    keys = F.transform(
        hashes,
        lambda ngram_hash, pos: ngram_hash.bitwiseOR(POSITION_MASK).bitwiseXOR(pos),
    )
    min_keys = F.array_distinct(
        _complete(_sliding_minimum(keys, window), hashes, window)
    )
    positions = F.transform(
        min_keys, lambda key: F.bitwise_not(key).bitwiseAND(POSITION_MASK).cast("int")
    )
    return F.transform(
        positions,
        lambda pos: F.struct(pos.alias("position"), F.get(hashes, pos).alias("hash")),
    )


def _sliding_minimum(keys: Column, window: int) -> Column:
    """Compute each sliding window's minimum recursively from its two halves, which may overlap."""
    if window == 1:
        return keys
    return let(
        _sliding_minimum(keys, (window + 1) // 2),
        lambda half: F.zip_with(
            half, drop_first(half, window // 2), lambda a, b: F.least(a, b)
        ),
    )


def _complete(windows: Column, elements: Column, window_size: int) -> Column:
    """Drop trailing partial windows, always keeping the first window."""
    return F.slice(windows, 1, F.greatest(F.size(elements) - window_size + 1, F.lit(1)))
