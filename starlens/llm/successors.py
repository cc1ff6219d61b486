"""Pair each row with the next row in id order, without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.joins import hot_keys
from starlens.session import get_shuffle_partitions
from starlens.sources.folders import materialize

BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 2**18
MIN_BLOCK_ROWS = 64
# An id with more rows than this is treated as a hot key.
MAX_ID_ROWS = 5000


def with_successor(docs: DataFrame, value: Column) -> DataFrame:
    """Return each row's ``doc_id``, its ``own`` value and the ``next`` value by ascending id.

    ``value`` is an expression over ``doc_id`` and ``text``, evaluated once per row after the only
    shuffle. The last document wraps around to the first, and ties on id are broken by a hash of
    the text. A row with a null id is never a successor, and its ``next`` is null.

    Rows are range-partitioned into blocks using a bounded sample. The first row of each block is
    replicated to the previous block (flagged ``guest``), so every successor is available locally.
    """
    doc_id = F.col("doc_id")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    keyed = _with_sort_keys(docs.select("doc_id", "text"))
    sort_key = F.col("place")
    block_starts = _sample_block_boundaries(
        keyed, min(BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS)
    )
    bounds = F.from_json(F.lit(str(block_starts)), "array<array<bigint>>")
    null_id_block = -1 - F.pmod(
        F.xxhash64("text", F.spark_partition_id()), F.lit(num_partitions)
    )
    source_block = F.when(doc_id.isNull(), null_id_block).otherwise(
        _binary_search_floor(bounds, len(block_starts), sort_key)
    )
    bucketed = keyed.withColumn("home", source_block)
    replica_flags = F.when(
        F.get(bounds, F.col("home").cast("int")) == sort_key, F.lit([False, True])
    )
    replicated = bucketed.withColumn(
        "guest", F.explode(replica_flags.otherwise(F.lit([False])))
    )
    target_block = F.expr(f"if(guest, pmod(home - 1, {len(block_starts)}), home)")
    partitioned = replicated.withColumn("block", target_block).repartition(
        num_partitions, "block"
    )
    window = Window.partitionBy("block").orderBy("guest", "place", F.xxhash64("text"))
    next_value = F.lead("own").over(window)
    paired = (
        partitioned.withColumn("own", value)
        .withColumn("next", next_value)
        .filter("NOT guest")
    )
    return paired.select(
        "doc_id", "own", F.when(doc_id.isNotNull(), F.col("next")).alias("next")
    )


def _with_sort_keys(rows: DataFrame) -> DataFrame:
    """Add the sort key ``place``. A block boundary can fall between any two distinct keys.

    The id is sufficient unless there are hot keys. In that case even identical rows get unique
    sort keys, which are materialized so that they stay stable across task retries.
    """
    doc_id = F.col("doc_id").cast("bigint")
    if hot_keys(rows.select("doc_id").dropna(), ["doc_id"], MAX_ID_ROWS) == {}:
        return rows.withColumn("place", F.array(doc_id))
    unique_key = F.array(doc_id, F.xxhash64("text"), F.monotonically_increasing_id())
    return materialize(rows.withColumn("place", unique_key))


def _sample_block_boundaries(rows: DataFrame, max_samples: int) -> list[list[int]]:
    """Return the minimum sort key and up to ``max_samples`` hash-sampled keys, sorted ascending."""
    sort_keys = rows.filter("doc_id IS NOT NULL").select("place")
    min_key, count = sort_keys.agg(F.min("place"), F.count("*")).first()
    sample = sort_keys.orderBy(F.xxhash64("place")).take(
        min(max_samples, count // MIN_BLOCK_ROWS)
    )
    block_starts = {tuple(min_key or [0]), *(tuple(row.place) for row in sample)}
    return sorted(map(list, block_starts))


def _binary_search_floor(bounds: Column, size: int, value: Column) -> Column:
    """Binary search the ascending ``bounds`` for the index of the last element <= ``value``."""
    steps = F.lit([2**bit for bit in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
