"""Approximate aggregations using mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starlens.functions.rows import tuple_hash
from starlens.functions.sql import (
    array_of,
    explode_rows,
    exprs,
    literal,
    literal_list,
    quoted,
)
from starlens.operators.joins import hot_keys
from starlens.operators.matching import union_sides

# Number of tasks that merge the per-partition sketches before the final single-task merge.
MERGE_TASKS = 256
# A KLL sketch of size k has a standard rank error of about 1/k.
KLL_STANDARD_ERRORS = 8
MAX_KLL_SIZE = 65535
# 2**16 HyperLogLog registers give a standard error of 0.4%.
HLL_BITS = 16
JOIN_SKETCH_WIDTH = 2**15
# Accept a join size estimate if this many standard errors fit within the tolerance.
JOIN_STANDARD_ERRORS = 5.5
# Keys with more rows than this get a dedicated counter, so they add no collision noise.
HEAVY_HITTER_THRESHOLD = 2000


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact count ``n`` and approximate ``quantiles`` per group and ``column_name``.

    Uses a KLL sketch. Each quantile is an observed value with a normalised rank error of at most
    ``rank_error``. The ``quantiles`` array is null if there are no non-null values.
    """
    sketch_size = math.ceil(KLL_STANDARD_ERRORS / rank_error)
    if sketch_size > MAX_KLL_SIZE:
        raise ValueError(
            f"no sketch can keep a rank error of {rank_error}; use exact quantiles"
        )
    value_columns = {
        f"x_{i}": F.expr(f"double({quoted(name)})") for i, name in enumerate(columns)
    }
    grouped = df.withColumns(value_columns).groupBy(*by or [_merge_task_id()])
    sketches_df = grouped.agg(
        *(F.expr(f"count({x}) AS n_{x}") for x in value_columns),
        *(
            F.expr(f"kll_sketch_agg_double({x}, {sketch_size}) AS {x}")
            for x in value_columns
        ),
    )
    if not by:
        sketches_df = sketches_df.selectExpr(
            *(f"coalesce(sum(n_{x}), 0) AS n_{x}" for x in value_columns),
            *(
                f"kll_merge_agg_double({x}, {sketch_size}) AS {x}"
                for x in value_columns
            ),
        )
    ranks_sql = f"array({literal_list(map(float, probabilities))})"
    row_exprs = (
        {
            "column_name": literal(name),
            "n": f"n_{x}",
            "quantiles": f"if(n_{x} > 0, kll_sketch_get_quantile_double({x}, {ranks_sql}), NULL)",
        }
        for name, x in zip(columns, value_columns)
    )
    return sketches_df.select(*by, explode_rows(row_exprs))


def sketch_distinct(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each named column set, treating null as a value."""
    # Hash in a separate projection to use codegen; sketch arguments are interpreted.
    hashes = {
        f"x_{i}": tuple_hash(columns) for i, columns in enumerate(column_sets.values())
    }
    agg_exprs = exprs(
        "count(*) AS n", *(f"hll_sketch_agg({x}, {HLL_BITS}) AS {x}" for x in hashes)
    )
    sketches_df = df.withColumns(hashes).groupBy(_merge_task_id()).agg(*agg_exprs)
    row_exprs = (
        {
            "item": literal(name),
            "estimate": f"hll_sketch_estimate(hll_union_agg({x}))",
            "total_rows": "coalesce(sum(n), 0)",
        }
        for name, x in zip(column_sets, hashes)
    )
    return sketches_df.select(explode_rows(row_exprs))


def estimate_join_sizes(
    left_df: DataFrame,
    right_df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    tolerance: float = 0.1,
) -> list[int]:
    """Estimate the row count of a null-safe join on each set of keys, without running the join.

    Each row adds +1 or -1 to a counter, with both sign and counter determined by its key hash. The
    inner product of the two sides' counters is an unbiased estimate (Cormode and Garofalakis, 2005),
    and the counters also provide its standard error. Joins too small to estimate within the
    relative ``tolerance`` are recounted with one counter per key.
    """
    keys_df = _hash_join_keys(left_df, right_df, key_sets)
    is_heavy_hitter = tuple_hash(["key"]).isin(
        list(hot_keys(keys_df, ["key"], HEAVY_HITTER_THRESHOLD))
    )
    estimates = _estimate_inner_products(keys_df, is_heavy_hitter)
    slots_to_recount = [
        slot
        for slot, estimate in estimates.items()
        if JOIN_STANDARD_ERRORS * estimate.standard_error > tolerance * estimate.pairs
    ]
    if slots_to_recount:
        estimates |= _estimate_inner_products(
            keys_df.filter(F.col("slot").isin(slots_to_recount)), F.lit(True)
        )
    return [
        round(estimates[slot].pairs) if slot in estimates else 0
        for slot in range(len(key_sets))
    ]


def _merge_task_id() -> Column:
    return F.expr(f"spark_partition_id() % {MERGE_TASKS} AS _task")


def _hash_join_keys(
    left_df: DataFrame, right_df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one hashed ``key`` per row and key set, hashing each column only once."""
    columns = list(dict.fromkeys(name for keys in key_sets for name in keys))
    column_hashes = [
        f"xxhash64({seed}, {quoted(name)}) AS {quoted(name)}"
        for seed, name in enumerate(columns)
    ]
    combined_df = union_sides(
        left_df.select(*columns), right_df.select(*columns)
    ).selectExpr("is_left", *column_hashes)
    key_hashes = array_of(
        f"xxhash64({' ^ '.join(map(quoted, keys))})" for keys in key_sets
    )
    return combined_df.selectExpr("is_left", f"posexplode({key_hashes}) AS (slot, key)")


def _estimate_inner_products(
    keys_df: DataFrame, has_dedicated_counter: Column
) -> dict[int, Row]:
    """Return the estimated ``pairs`` and ``standard_error`` per non-empty slot (key set index)."""
    sign = "if(key < 0, -1D, 1D)"
    counters_df = (
        keys_df.withColumn("shared", ~has_dedicated_counter)
        .groupBy(
            "slot", "shared", F.expr(f"if(shared, pmod(key, {JOIN_SKETCH_WIDTH}), key)")
        )
        .agg(
            *exprs(
                f"sum(if(is_left, {sign}, 0)) AS a", f"sum(if(is_left, 0, {sign})) AS b"
            )
        )
    )
    sum_aa, sum_bb, sum_ab = (
        f"sum(if(shared, {product}, 0))" for product in ("a * a", "b * b", "a * b")
    )
    estimates_df = counters_df.groupBy("slot").agg(
        F.expr("sum(a * b) AS pairs"),
        F.expr(
            f"sqrt(({sum_aa} * {sum_bb} + {sum_ab} * {sum_ab}) / {JOIN_SKETCH_WIDTH}) AS standard_error"
        ),
    )
    return {row.slot: row for row in estimates_df.collect()}
