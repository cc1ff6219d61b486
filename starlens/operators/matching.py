"""Exact and near matching for rows without a shared ID. All comparisons are null-safe.

Two rows differ in at most one column if and only if they are equal with that column excluded.
Each row therefore gets one leave-one-out block key per column, and near matches are found by an
equi-join on that key instead of comparing all pairs. A block key is a 128-bit fingerprint, so only
two longs are shuffled instead of all the values. With 10**13 blocks, the probability of any
collision is below 10**-12.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import array_of, exprs, quoted
from starlens.operators.components import MAX_TASK_EDGES, connected_components
from starlens.operators.frames import materialize_for_size_estimate, spread
from starlens.operators.joins import lookup_join, merge_on_keys
from starlens.operators.melting import slot_to_column_name
from starlens.sources.folders import materialize

BLOCK_KEY_COLUMNS = ("block_0", "block_1")


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, flagging each row's source with ``is_left``."""
    flagged_left = left.selectExpr("*", "true AS is_left")
    return flagged_left.unionByName(right.selectExpr("*", "false AS is_left"))


def count_rows_by_side(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per key, which determine the join cardinality."""
    counts = exprs(
        "count_if(is_left) AS left_rows", "count_if(NOT is_left) AS right_rows"
    )
    return df.groupBy(*keys).agg(*counts, *aggregates)


def with_exact_block_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a block key shared by rows that are equal in all ``columns``."""
    return df.selectExpr(
        "*",
        *(
            f"{' ^ '.join(_column_hash_exprs(columns, seed))} AS {name}"
            for seed, name in enumerate(BLOCK_KEY_COLUMNS)
        ),
    )


def explode_near_block_keys(
    df: DataFrame, exact_columns: Sequence[str], fuzzy_columns: Sequence[str]
) -> DataFrame:
    """Emit a row per fuzzy column, with its index as ``slot`` and a block key that excludes it."""
    first_hashes, second_hashes = (
        array_of(_column_hash_exprs(fuzzy_columns, seed)) for seed in range(2)
    )
    keyed = with_exact_block_keys(df, [*fuzzy_columns, *exact_columns]).selectExpr(
        "*", f"{second_hashes} AS _second"
    )
    leave_one_out_keys = {
        "block_0": F.expr("block_0 ^ _first"),
        "block_1": F.expr("block_1 ^ _second[slot]"),
    }
    exploded = keyed.selectExpr("*", f"posexplode({first_hashes}) AS (slot, _first)")
    return exploded.withColumns(leave_one_out_keys).drop("_first", "_second")


def find_near_match_pairs(
    left: DataFrame,
    right: DataFrame,
    exact_columns: Sequence[str],
    fuzzy_columns: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Return row pairs that match on ``exact_columns`` and differ in exactly one of ``fuzzy_columns``.

    The result has both IDs, ``exact_columns``, the differing ``attribute``, and its two values as strings.
    """
    cases = " ".join(
        f"WHEN {slot} THEN string({quoted(name)})"
        for slot, name in enumerate(fuzzy_columns)
    )
    value = F.expr(f"CASE slot {cases} END AS value")
    left, right = (
        explode_near_block_keys(spread(df, id_column), exact_columns, fuzzy_columns)
        for df in (left, right)
    )
    pairs = merge_on_keys(
        left.select(*BLOCK_KEY_COLUMNS, id_column, value, "slot", *exact_columns),
        right.select(*BLOCK_KEY_COLUMNS, id_column, value),
        BLOCK_KEY_COLUMNS,
    )
    return pairs.filter("NOT value_x <=> value_y").select(
        f"{id_column}_x",
        f"{id_column}_y",
        *exact_columns,
        slot_to_column_name(fuzzy_columns).alias("attribute"),
        "value_x",
        "value_y",
    )


def cluster_near_matches(
    df: DataFrame,
    exact_columns: Sequence[str],
    fuzzy_columns: Sequence[str],
    id_column: str,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Cluster rows transitively connected by near matches, adding ``group_id`` and ``group_size``.

    ``group_id`` is the cluster's minimum ID. Duplicate rows share one graph node, and the nodes in
    a block connect to a single hub, so the edge count is linear in the block size.
    """
    columns = [*fuzzy_columns, *exact_columns]
    nodes = df.groupBy(*columns).agg(
        F.min(id_column).alias("group_id"), F.expr("count(*) AS group_size")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    blocks = explode_near_block_keys(nodes, exact_columns, fuzzy_columns).select(
        *BLOCK_KEY_COLUMNS, F.xxhash64(F.lit(0), *exact_columns).alias("region"), "node"
    )
    hubs = blocks.groupBy(*BLOCK_KEY_COLUMNS).agg(
        *exprs("min(node) AS hub", "count(*) AS nodes")
    )
    hubs = materialize(hubs.filter("nodes > 1").drop("nodes"))
    edges = lookup_join(blocks, hubs, BLOCK_KEY_COLUMNS, "inner").filter("node <> hub")
    labels = connected_components(
        edges.selectExpr("region", "hub AS a", "node AS b"), max_task_edges
    )

    nodes = with_exact_block_keys(nodes, columns).select(
        "node", *BLOCK_KEY_COLUMNS, "group_id", "group_size"
    )
    clusters = materialize_for_size_estimate(
        _apply_component_labels(nodes, materialize(labels)).filter("group_size > 1")
    )
    singleton_defaults = {
        "group_id": F.nvl("group_id", id_column),
        "group_size": F.expr("nvl(group_size, 1)"),
    }
    return (
        lookup_join(with_exact_block_keys(df, columns), clusters, BLOCK_KEY_COLUMNS)
        .withColumns(singleton_defaults)
        .drop(*BLOCK_KEY_COLUMNS)
    )


def _apply_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labeled node the minimum ID and total size of its connected component."""
    components = (
        lookup_join(nodes, labels, ["node"], "inner")
        .groupBy("component")
        .agg(*exprs("min(group_id) AS first_id", "sum(group_size) AS size"))
    )
    return lookup_join(
        lookup_join(nodes, labels, ["node"]),
        materialize_for_size_estimate(components),
        ["component"],
    ).selectExpr(
        *BLOCK_KEY_COLUMNS,
        "nvl(first_id, group_id) AS group_id",
        "nvl(size, group_size) AS group_size",
    )


def _column_hash_exprs(columns: Sequence[str], seed: int) -> list[str]:
    """Build per-column hash expressions. The fingerprint is their XOR, so any one can be removed."""
    return [
        f"xxhash64({seed}, {slot}, {quoted(name)})" for slot, name in enumerate(columns)
    ]
