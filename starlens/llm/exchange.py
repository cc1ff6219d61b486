"""Shuffle billions of small records by packing many per row and detecting hot keys up front."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.arrays import to_binary_array, from_binary_array, run_offsets
from starlens.llm.workers import PortableBroadcast
from starlens.sources.folders import Materializer

PACKED_SCHEMA = "shard bigint, records binary"
SAMPLE_FRACTION = 0.01
MIN_HOT_SAMPLES = 20
HOT_SHARD_SHARE = 0.25
MAX_HOT_KEYS = 2**20


class HotKeys(NamedTuple):
    """Hot keys in ascending order, each with an estimated record count and one sampled value."""

    keys: np.ndarray
    counts: np.ndarray
    witnesses: np.ndarray


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition records by ``hashes`` and pack them into one binary row per shard."""
    shard_ids = hashes % num_shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    offsets = run_offsets(shard_ids[order])
    packed = to_binary_array(records.take(order), offsets)
    return pa.record_batch({"shard": shard_ids[order[offsets[:-1]]], "records": packed})


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows into a single array of records."""
    return np.concatenate(
        [from_binary_array(c, np.uint8)[0] for c in rows["records"].chunks]
    ).view(dtype)


def find_hot_keys(
    rows: DataFrame, extract_keys: Callable, num_shards: int, store: Materializer
) -> PortableBroadcast:
    """Sample the rows and broadcast the ``HotKeys`` that would each fill a quarter of a shard.

    ``extract_keys`` maps batches of rows to batches of ``key`` and ``witness``. A hot key must
    account for a minimum fraction of the sample, so there are at most ``MAX_HOT_KEYS``. Hot keys
    only affect how records are partitioned.
    """
    sample = rows.sample(SAMPLE_FRACTION, seed=0)
    sample = store(sample.mapInArrow(extract_keys, "key bigint, witness bigint"))
    min_count = max(
        MIN_HOT_SAMPLES,
        sample.count() / min(num_shards / HOT_SHARD_SHARE, MAX_HOT_KEYS),
    )
    key_counts = sample.groupBy("key").agg(
        F.count("*").alias("n"), F.min("witness").alias("witness")
    )
    estimate = (F.col("n") / SAMPLE_FRACTION).cast("bigint")
    hot_keys = (
        key_counts.filter(F.col("n") >= min_count)
        .select("key", estimate, "witness")
        .toArrow()
    )
    columns = (column.to_numpy() for column in hot_keys.sort_by("key").columns)
    return PortableBroadcast(rows.sparkSession, HotKeys(*columns))
