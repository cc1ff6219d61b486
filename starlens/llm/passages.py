"""Detect duplicate passages: word spans that also occur anywhere in a document with a smaller id.

Every window of ``width`` words is compared. To keep the shuffle small, windows are partitioned by
anchor, the minimum hash of their shorter word n-grams (a minimizer: Roberts et al., 2004). Identical
windows share an anchor, as do most adjacent windows, which are therefore shuffled as one row with
an eight-byte hash each. Shorter hashes would risk collisions: boilerplate shared by many documents
maps many distinct windows to one anchor, and only their hashes distinguish them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.arrays import (
    to_binary_array,
    find_sorted,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    run_offsets,
)
from starlens.llm.exchange import find_hot_keys
from starlens.llm.texts import slice_batches, span_hashes, split_words, word_hashes
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import Materializer

RUN_SCHEMA = (
    "route bigint, doc_id bigint, unit bigint, first int, windows int, checks binary"
)


class Windows(NamedTuple):
    """Parallel arrays of each window's source text index, first word position, hash and anchor."""

    owners: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray


def find_duplicate_windows(
    docs: DataFrame, width: int, materializer: Materializer, within: str | None = None
) -> DataFrame:
    """Find windows that also occur in an earlier document, given ``unit``, ``doc_id`` and ``text``.

    Returns ``unit`` with disjoint ``[first, stop)`` ranges of the word positions where duplicate
    windows start. Ids must not be null. If ``within`` names a column of 64-bit keys, only rows
    with the same key are compared, and the key is used as the anchor for all their windows.

    Duplicates within an input slice are resolved map-side, so a passage present in every document
    is shuffled once per slice. Windows with a hot anchor are partitioned by their own hash.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def extract_windows(batch: pa.RecordBatch) -> Windows:
        windows = _hash_windows(batch["text"], width)
        if within is None:
            return windows
        keys = batch[within].to_numpy()[windows.owners]
        return windows._replace(hashes=windows.hashes ^ keys, anchors=keys)

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = extract_windows(batch)
            run_starts = run_offsets(windows.owners, windows.anchors)[:-1]
            yield pa.record_batch(
                {"key": windows.anchors[run_starts], "witness": run_starts}
            )

    hot_keys = find_hot_keys(docs, emit_anchors, num_partitions, materializer)

    def emit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_anchors = hot_keys.load().keys
        for batch in slice_batches(batches):
            yield _build_runs(batch, extract_windows(batch), hot_anchors)

    runs = docs.mapInArrow(emit_runs, RUN_SCHEMA).repartition(num_partitions, "route")
    sorted_runs = runs.sortWithinPartitions("route", "doc_id")
    return sorted_runs.mapInArrow(
        _find_duplicate_ranges, "unit bigint, first bigint, stop bigint"
    )


def _hash_windows(texts: pa.Array, width: int) -> Windows:
    words = split_words(texts)
    hashes = word_hashes(words)
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    anchor_width = width // 3 + 1
    ngram_starts = np.arange(len(hashes) - anchor_width + 1)
    min_hashes = span_hashes(hashes, ngram_starts, ngram_starts + anchor_width)
    covered = 1
    while step := min(covered, width - anchor_width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_hashes = span_hashes(hashes, starts, starts + width)
    anchors = mix64(min_hashes[starts])
    return Windows(
        sizes_to_parent_indices(counts),
        ranges(0, counts),
        window_hashes.view(np.int64),
        anchors.view(np.int64),
    )


def _occurs_in_earlier_doc(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that also occur with a smaller document id."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    ids = doc_ids[order]
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets)
    )
    return is_duplicate


def _build_runs(
    batch: pa.RecordBatch, windows: Windows, hot_anchors: np.ndarray
) -> pa.RecordBatch:
    """Build one row per run of windows sharing a shuffle key, omitting known duplicates' hashes."""
    doc_ids, units = (
        batch[name].to_numpy()[windows.owners] for name in ("doc_id", "unit")
    )
    is_duplicate = _occurs_in_earlier_doc(windows.hashes, doc_ids)
    is_hot = find_sorted(hot_anchors, windows.anchors) >= 0
    shuffle_keys = np.where(
        is_duplicate, units, np.where(is_hot, windows.hashes, windows.anchors)
    )
    offsets = run_offsets(windows.owners, shuffle_keys)
    run_starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = windows.hashes[~is_duplicate]
    return pa.record_batch(
        {
            "route": shuffle_keys[run_starts],
            "doc_id": doc_ids[run_starts],
            "unit": units[run_starts],
            "first": windows.firsts[run_starts].astype(np.int32),
            "windows": sizes.astype(np.int32),
            "checks": to_binary_array(
                hashes, sizes_to_offsets(sizes * ~is_duplicate[run_starts])
            ),
        }
    )


def _find_duplicate_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate window ranges from rows sorted by ``route`` and ``doc_id``.

    Because rows are sorted, only first occurrences under the last key carry over between batches.
    """
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        shuffle_key, doc_id, unit, first, size = (
            column.to_numpy() for column in batch.columns[:5]
        )
        hashes, offsets = from_binary_array(batch["checks"], np.int64)
        counts = np.diff(offsets)
        row_index = sizes_to_parent_indices(counts)
        positions = ranges(first, counts)
        seen = np.hstack(
            [carryover, [hashes, doc_id[row_index], shuffle_key[row_index]]]
        )
        is_duplicate = _occurs_in_earlier_doc(seen[0], seen[1])
        dup_indices = np.flatnonzero(is_duplicate[carryover.shape[1] :])
        carryover = seen[:, ~is_duplicate & (seen[2] == shuffle_key[-1])]
        run_bounds = run_offsets(
            row_index[dup_indices], dup_indices - np.arange(len(dup_indices))
        )
        run_starts = dup_indices[run_bounds[:-1]]
        is_known_duplicate = counts == 0
        starts = np.append(positions[run_starts], first[is_known_duplicate])
        stops = starts + np.append(np.diff(run_bounds), size[is_known_duplicate])
        units = np.append(unit[row_index[run_starts]], unit[is_known_duplicate])
        yield pa.record_batch({"unit": units, "first": starts, "stop": stops})
