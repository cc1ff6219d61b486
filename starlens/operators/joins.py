"""Equi-joins that handle data skew by salting hot keys.

Hot keys are detected by sampling. Their rows are distributed across salt buckets, and the matching
rows on the other side are replicated to each bucket. Sampling only affects partitioning: every
row takes part in the join, whether or not its key was detected as hot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.functions.rows import tuple_hash
from starlens.functions.sql import exprs, literal_list, identifier_list, quoted
from starlens.operators.frames import (
    is_shuffled,
    is_broadcastable,
    materialize_for_size_estimate,
    text_columns,
    union_all,
)
from starlens.session import run_in_parallel, get_shuffle_partitions
from starlens.sources.folders import materialize

SAMPLE_FRACTION = 0.01
# Maximum number of hot keys inlined in the query plan. Larger sets are materialized and joined.
MAX_LITERAL_KEYS = 1000
# Target rows per salt bucket for many-to-one and many-to-many joins, respectively.
LOOKUP_PIECE_ROWS = 5000
MERGE_PIECE_ROWS = 500
# 64-bit words and keys per Bloom filter block, for a false positive rate of about 1%.
BLOOM_WORDS_PER_BLOCK = 8
BLOOM_KEYS_PER_BLOCK = 48
# Caps the filter at 32 MiB. Beyond that, more false positives reach the exact join.
MAX_FILTER_BLOCKS = 2**19

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int] | DataFrame


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``side``, which must have at most one row per key.

    ``how`` is inner, left, left_semi or left_anti. The lookup table is broadcast if its files are
    small. Otherwise both inputs are shuffled and the hot keys of ``rows`` are salted. Column order
    depends on the join strategy, so select columns by name.

    Sampling a shuffled input would recompute that shuffle and, in a chain of joins, all upstream
    ones. Skew in such inputs is left to adaptive query execution (AQE), if enabled.
    """
    if is_broadcastable(side):
        key_aliases = {key: f"_side_{key}" for key in on}
        equality_op = "<=>" if nulls_match else "="
        condition = " AND ".join(
            f"{quoted(a)} {equality_op} {quoted(b)}" for a, b in key_aliases.items()
        )
        side = F.broadcast(side.withColumnsRenamed(key_aliases))
        return rows.join(side, F.expr(condition), how).drop(*key_aliases.values())
    rows, side = _with_common_key_types(rows, side, on)
    if _is_skew_join_enabled(rows) and is_shuffled(rows):
        # AQE only splits a skewed join if neither shuffle is reused. An extra join key ensures that.
        rows, side = (df.withColumn("_piece", tuple_hash(on)) for df in (rows, side))
    elif (salt_counts := hot_keys(rows, on, LOOKUP_PIECE_ROWS)) != {}:
        rows, side = _add_salt(
            rows, on, salt_counts, "_piece"
        ), _replicate_across_salts(side, on, salt_counts, "_piece")
    else:
        return _sort_merge_join(rows, side, on, how, nulls_match)
    return _sort_merge_join(rows, side, [*on, "_piece"], how, nulls_match).drop(
        "_piece"
    )


def bloom_lookup_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run ``lookup_join`` with a Bloom prefilter, for cases where most ``rows`` have no match.

    The filter is built from the keys of ``side``, and only rows that pass it are shuffled for the
    exact join. Both inputs are read more than once, so they must be deterministic.
    """
    if is_broadcastable(side):
        return lookup_join(rows, side, on, how, nulls_match)
    rows, side = _with_common_key_types(rows, side, on)
    candidates, unmatched = _split_by_bloom_filter(rows, side, on)
    joined = lookup_join(candidates, side, on, how, nulls_match)
    return joined if how in ("inner", "left_semi") else union_all([joined, unmatched])


def anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``.

    To avoid shuffling rows that will be dropped, the exact join uses only the keys that pass a
    Bloom filter. Full rows are then fetched for the few false positives. ``left`` is read more
    than once, so it must be deterministic.
    """
    right_keys = materialize_for_size_estimate(right.select(*on).distinct())
    if is_broadcastable(right_keys):
        return lookup_join(left, right_keys, on, "left_anti", nulls_match)
    left, right_keys = _with_common_key_types(left, right_keys, on)
    candidates, unmatched = _split_by_bloom_filter(left, right_keys, on)
    false_positive_keys = _sort_merge_join(
        candidates.select(*on).distinct(), right_keys, on, "left_anti", nulls_match
    )
    false_positive_rows = bloom_lookup_join(
        candidates, materialize(false_positive_keys), on, "left_semi", nulls_match=True
    )
    return union_all([false_positive_rows, unmatched])


def merge_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe, many-to-many inner join.

    The join keys appear once, as the leading columns; other shared column names get ``suffixes``.
    A key that is hot on both sides is salted in two dimensions to spread its pairs across tasks.
    """
    spark = left.sparkSession
    left, right = _with_common_key_types(left, right, keys)
    shared_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in shared_columns}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in shared_columns}
    )
    left_salt_counts, right_salt_counts = run_in_parallel(
        spark,
        *(partial(hot_keys, side, keys, MERGE_PIECE_ROWS) for side in (left, right)),
    )
    if left_salt_counts == right_salt_counts == {}:
        return _sort_merge_join(left, right, keys, "inner", nulls_match=True)
    left = _replicate_across_salts(
        _add_salt(left, keys, left_salt_counts, "_row"),
        keys,
        right_salt_counts,
        "_column",
    )
    right = _replicate_across_salts(
        _add_salt(right, keys, right_salt_counts, "_column"),
        keys,
        left_salt_counts,
        "_row",
    )
    # Small inputs can fan out into many pairs, so AQE must not coalesce the partitions.
    salted_keys = [*keys, "_row", "_column"]
    partitions = get_shuffle_partitions(spark)
    pairs = _sort_merge_join(
        left, right, salted_keys, "inner", nulls_match=True, partitions=partitions
    )
    return pairs.drop("_row", "_column")


def hot_keys(df: DataFrame, keys: Sequence[str], piece_rows: int) -> HotKeys:
    """Return the hash and salt count of each key estimated to have over ``piece_rows`` rows."""
    samples_per_salt = piece_rows * SAMPLE_FRACTION
    max_salts = 8 * get_shuffle_partitions(df.sparkSession)
    sample_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(tuple_hash(keys).alias("_hot"))
        .count()
    )
    salt_count_sql = (
        f"int(least({max_salts}, ceil(count / {samples_per_salt}))) AS _pieces"
    )
    salt_counts = sample_counts.filter(f"count > {samples_per_salt}").selectExpr(
        "_hot", salt_count_sql
    )
    top_keys = salt_counts.orderBy(F.desc("_pieces")).take(MAX_LITERAL_KEYS + 1)
    return (
        dict(top_keys)
        if len(top_keys) <= MAX_LITERAL_KEYS
        else materialize(salt_counts)
    )


def _is_skew_join_enabled(df: DataFrame) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(df.sparkSession.conf.get(name) == "true" for name in settings)


def _with_common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type so that equal values hash the same on both sides."""
    mismatched_keys = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if not mismatched_keys:
        return left, right
    string_columns = {*text_columns(left), *text_columns(right)}
    common_types = dict(
        left.select(*mismatched_keys).union(right.select(*mismatched_keys)).dtypes
    )
    casts = {
        key: F.col(key).cast("string" if key in string_columns else common_types[key])
        for key in mismatched_keys
    }
    return left.withColumns(casts), right.withColumns(casts)


def _split_by_bloom_filter(
    rows: DataFrame, side: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``side``.

    Uses a split block Bloom filter: a key's hash selects a block and one bit in each of its words.
    """
    num_blocks = min(side.count() // BLOOM_KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    block_index = F.expr(f"((xxhash64(_bits) >>> 32) * {num_blocks}) >> 32")
    masks = {
        f"_word_{n}": f"(1L << int((_bits >> {6 * n}) & 63))"
        for n in range(BLOOM_WORDS_PER_BLOCK)
    }
    rows, side = (
        df.withColumn("_bits", tuple_hash(keys)).withColumn("_block", block_index)
        for df in (rows, side)
    )
    word_aggs = exprs(*(f"bit_or({mask}) AS {word}" for word, mask in masks.items()))
    bloom_filter = materialize(
        side.repartition("_block").groupBy("_block").agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"(nvl({word}, 0L) & {mask}) <> 0" for word, mask in masks.items()
    )
    joined = rows.join(F.broadcast(bloom_filter), "_block", "left")
    conditions = (all_bits_set, f"NOT ({all_bits_set})")
    return [
        joined.filter(condition).drop("_bits", "_block", *masks)
        for condition in conditions
    ]


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: HotKeys
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for each row's key."""
    key_hash = tuple_hash(keys)
    if isinstance(salt_counts, DataFrame):
        lookup = (
            F.broadcast(salt_counts)
            if is_broadcastable(salt_counts)
            else salt_counts.hint("merge")
        )
        joined = df.withColumn("_hot", key_hash).join(lookup, "_hot", "left")
        return joined.selectExpr(
            *map(quoted, df.columns), "coalesce(_pieces, 1) AS _pieces"
        )
    if not salt_counts:
        return df.withColumn("_pieces", F.lit(1))
    salt_count = F.element_at(
        F.expr(f"map({literal_list(chain(*salt_counts.items()))})"), key_hash
    )
    return df.withColumn(
        "_pieces", F.when(key_hash.isin(*salt_counts), salt_count).otherwise(1)
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], salt_counts: HotKeys, salt_column: str
) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    The salt is stable across task retries. It includes the partition ID so that even duplicate
    rows are spread across buckets.
    """
    hashed = _with_salt_count(
        df.withColumn(salt_column, F.xxhash64("*", F.spark_partition_id())),
        keys,
        salt_counts,
    )
    return hashed.withColumn(salt_column, F.pmod(salt_column, "_pieces")).drop(
        "_pieces"
    )


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], salt_counts: HotKeys, salt_column: str
) -> DataFrame:
    """Replicate each row to all of its key's salt buckets."""
    salts = F.expr("explode(sequence(0L, _pieces - 1))")
    return (
        _with_salt_count(df, keys, salt_counts)
        .withColumn(salt_column, salts)
        .drop("_pieces")
    )


def _sort_merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    partitions: int | None = None,
) -> DataFrame:
    """Perform a sort-merge join, which spills to disk instead of holding one side in memory.

    For null-safe joins, the keys are packed into a struct. Sorting by their hash first avoids
    nearly all comparisons of the keys themselves.
    """
    if nulls_match and any(left.schema[key].nullable for key in keys):
        # Structs that differ even in nullability would be cast, causing a second shuffle.
        keys_sql = identifier_list(keys)
        key_schema = StructType([left.schema[key] for key in keys]).toNullable()
        packed_keys = {
            "_hash": F.expr(f"xxhash64({keys_sql})"),
            "_key": F.expr(f"struct({keys_sql})").cast(key_schema),
        }
        left, right = (df.withColumns(packed_keys).drop(*keys) for df in (left, right))
        joined = _sort_merge_join(
            left, right, list(packed_keys), how, False, partitions
        )
        return joined.select("_key.*", "*").drop(*packed_keys)
    if partitions:
        left, right = (df.repartition(partitions, *keys) for df in (left, right))
    return left.join(right.hint("merge"), list(keys), how)
