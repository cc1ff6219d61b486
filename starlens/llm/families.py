"""Group sets by shared signatures into families, so that every similar pair is in one family.

No candidate pairs are generated. Sets that share a signature each get an edge to one of them, the
hub, and a family is a connected component of the resulting graph.

Each set drops its ``spare`` most frequent parts, and uses every signature whose frequency is at
most that of its most frequent remaining part. Given two similar sets, take the one with the lower
frequency limit: they share a signature in a part that it kept, and that signature is within both
limits. So no similar pair is missed, and boilerplate shared by many unrelated texts adds no edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.arrays import (
    find_sorted,
    sizes_to_parent_indices,
    ranges,
    run_offsets,
)
from starlens.llm.exchange import (
    PACKED_SCHEMA,
    HotKeys,
    find_hot_keys,
    pack_records,
    unpack_records,
)
from starlens.llm.signatures import SIGNATURE_DTYPE, SignatureScheme
from starlens.llm.stars import merge_stars
from starlens.llm.texts import Shingler, slice_batches
from starlens.llm.workers import PortableBroadcast
from starlens.operators.components import find_component_roots
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import Materializer

# Target signature records per shard. A task loads one shard at a time.
SHARD_RECORDS = 2**20
# Maximum number of heavily duplicated sets broadcast to every task.
MAX_COPIED_SETS = 2**16
SHARED_SIGNATURE_DTYPE = np.dtype(
    [*SIGNATURE_DTYPE.descr[1:], ("holders", "i8"), ("hub", "i8")]
)


def find_families(
    texts: DataFrame,
    sets: DataFrame,
    shingle: Shingler,
    scheme: SignatureScheme,
    store: Materializer,
) -> DataFrame:
    """Assign a ``family`` to each ``set_key`` whose text may be similar to another.

    ``texts`` has a ``unit`` and a ``text`` per row, and is not shuffled. ``sets`` has a row per
    ``set_key``, with its ``n_shingles``, its number of ``copies`` and a representative ``unit``.
    For a heavily duplicated set, only that unit emits signatures; other duplicate signatures are
    removed after the shuffle. Hot signatures are salted across all shards, since their hubs are
    known in advance.
    """
    sets = sets.selectExpr(
        "set_key", "unit", "n_shingles", "(copies - 1) * n_shingles AS surplus"
    )
    num_sets, num_shingles, num_duplicate_shingles = sets.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)", "coalesce(sum(surplus), 0)"
    ).first()
    num_shards = math.ceil(
        scheme.expected_signatures(num_sets, num_shingles) / SHARD_RECORDS
    )
    num_shards = max(num_shards, get_shuffle_partitions(texts.sparkSession))
    texts = texts.select("unit", "text")
    representatives = _select_hot_set_representatives(sets, num_duplicate_shingles)

    def compute_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        hot_set_keys, representative_units = representatives.load()
        for batch in slice_batches(batches):
            batch_sets = shingle(batch["text"])
            idx = find_sorted(hot_set_keys, batch_sets.keys())
            should_emit = idx < 0
            should_emit[idx >= 0] = (
                representative_units[idx[idx >= 0]]
                == batch["unit"].to_numpy()[idx >= 0]
            )
            batch_sets = batch_sets.take(np.flatnonzero(should_emit))
            yield scheme.sign(batch_sets.take(batch_sets.first_of_each()))

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in compute_signatures(batches):
            yield pa.record_batch(
                {"key": records["signature"], "witness": records["set_key"]}
            )

    hot_keys = find_hot_keys(texts, extract_keys, num_shards, store)

    def partition_by_signature(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_signatures = hot_keys.load().keys
        for records in compute_signatures(batches):
            is_hot = find_sorted(hot_signatures, records["signature"]) >= 0
            yield pack_records(
                records,
                records["signature"] ^ (is_hot * records["set_key"]),
                num_shards,
            )

    def partition_by_set(shard: pa.Table) -> pa.Table:
        shared = _find_shared_signatures(
            unpack_records(shard, SIGNATURE_DTYPE), hot_keys.load()
        )
        return pa.Table.from_batches(
            [pack_records(shared, shared["set_key"], num_shards)]
        )

    def build_edges(shard: pa.Table) -> pa.Table:
        return _build_star_edges(
            _drop_most_frequent_parts(unpack_records(shard, SHARED_SIGNATURE_DTYPE))
        )

    signatures = texts.mapInArrow(partition_by_signature, PACKED_SCHEMA)
    shared = signatures.groupBy("shard").applyInArrow(partition_by_set, PACKED_SCHEMA)
    star_edges = shared.groupBy("shard").applyInArrow(
        build_edges, "set_key bigint, root bigint"
    )
    return merge_stars(store(star_edges), store).withColumnRenamed(
        "component", "family"
    )


def _select_hot_set_representatives(
    sets: DataFrame, num_duplicate_shingles: int
) -> PortableBroadcast:
    """Broadcast the sorted keys and units of sets above a fixed share of all duplicate shingles."""
    hot_sets = sets.filter(
        f"surplus > {num_duplicate_shingles // MAX_COPIED_SETS}"
    ).select("set_key", "unit")
    columns = hot_sets.toArrow().sort_by("set_key").columns
    return PortableBroadcast(
        sets.sparkSession, [column.to_numpy() for column in columns]
    )


def _find_shared_signatures(records: np.ndarray, hot_keys: HotKeys) -> np.ndarray:
    """Return the records whose signature occurs in multiple sets, with its frequency and hub."""
    records = records.take(np.argsort(records["signature"].copy()))
    offsets = run_offsets(records["signature"])
    starts, sizes = offsets[:-1], np.diff(offsets)
    hubs = np.minimum.reduceat(records["set_key"], starts)
    counts = np.where(np.maximum.reduceat(records["set_key"], starts) > hubs, sizes, 1)
    idx = find_sorted(hot_keys.keys, records["signature"][starts])
    counts[idx >= 0], hubs[idx >= 0] = (
        hot_keys.counts[idx[idx >= 0]],
        hot_keys.witnesses[idx[idx >= 0]],
    )
    is_shared = counts > 1
    records = records.take(ranges(starts[is_shared], sizes[is_shared]))
    shared = np.empty(len(records), SHARED_SIGNATURE_DTYPE)
    for name in SIGNATURE_DTYPE.names[1:]:
        shared[name] = records[name]
    shared["holders"], shared["hub"] = np.repeat(
        [counts[is_shared], hubs[is_shared]], sizes[is_shared], axis=1
    )
    return shared.take(
        np.unique(records["signature"] ^ records["set_key"], return_index=True)[1]
    )


def _drop_most_frequent_parts(shared: np.ndarray) -> np.ndarray:
    """Drop the signatures that exceed their set's frequency limit within each band.

    A part's frequency is that of its most frequent signature. Unshared parts are the least
    frequent and do not appear in the input.
    """
    shared = shared.take(
        np.lexsort((shared["part"], shared["band"], shared["set_key"]))
    )
    part_offsets = run_offsets(shared["set_key"], shared["band"], shared["part"])
    parts = shared.take(part_offsets[:-1])
    frequencies = np.maximum.reduceat(shared["holders"], part_offsets[:-1])
    band_offsets = run_offsets(parts["set_key"], parts["band"])
    band_indices = sizes_to_parent_indices(np.diff(band_offsets))
    frequencies_desc = frequencies[np.lexsort((-frequencies, band_indices))]
    cutoff_idx = band_offsets[:-1] + parts["spare"][band_offsets[:-1]]
    limits = np.where(
        cutoff_idx < band_offsets[1:], frequencies_desc.take(cutoff_idx, mode="clip"), 1
    )
    return shared[
        shared["holders"] <= np.repeat(limits[band_indices], np.diff(part_offsets))
    ]


def _build_star_edges(shared: np.ndarray) -> pa.Table:
    """Map each set and hub to the smallest key in its connected component within the shard."""
    nodes, endpoints = np.unique(
        np.stack([shared["set_key"], shared["hub"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
    return pa.table({"set_key": nodes, "root": roots})
