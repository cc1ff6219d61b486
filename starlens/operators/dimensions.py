"""Build dimension tables and look up their surrogate keys.

Member matching is case-insensitive, but sensitive to whitespace and accents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import identifier_list, quoted
from starlens.operators.frames import fold_case, gather_if_small
from starlens.operators.joins import anti_join, lookup_join

KEY_BUCKETS = 1024


def build_dimension(df: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Assign a positive surrogate ``key`` to each distinct ``attributes`` tuple, including nulls.

    Members are hashed into buckets with interleaved key sequences, which avoids a single-partition
    window. Keys are unique but not consecutive, and are deterministic for a given set of members.
    """
    names = identifier_list(attributes)
    bucket = f"pmod(xxhash64({names}), {KEY_BUCKETS})"
    row_index = (
        f"bigint(row_number() OVER (PARTITION BY {bucket} ORDER BY {names})) - 1"
    )
    members = df.select(*attributes).distinct()
    return members.selectExpr(
        f"({row_index}) * {KEY_BUCKETS} + {bucket} + 1 AS {quoted(key)}", "*"
    )


def find_new_members(
    dim_df: DataFrame, df: DataFrame, attributes: Sequence[str], key: str
) -> DataFrame:
    """Return lowercased tuples in ``df`` missing from the dimension, keyed above its max key."""
    incoming_df = fold_case(df.select(*attributes), attributes).distinct()
    existing_df = fold_case(gather_if_small(dim_df), attributes)
    new_df = anti_join(incoming_df, existing_df, attributes, nulls_match=True)
    max_key = existing_df.agg(F.greatest(F.max(key), F.lit(0))).scalar()
    return build_dimension(new_df, attributes, key).withColumn(
        key, F.col(key) + max_key
    )


def lookup_key(
    df: DataFrame, dim_df: DataFrame, join_exprs: Mapping[str, Column], key: str
) -> DataFrame:
    """Add the ``key`` of the dimension member whose attributes match ``join_exprs``.

    If several members match, the lowest key is used, so the row count is preserved. Rows with no
    match or a null join value get a null key.
    """
    aliases = {attribute: f"_probe_{attribute}" for attribute in join_exprs}
    join_keys = list(aliases.values())
    probe_df = fold_case(
        df.withColumns({aliases[name]: join_exprs[name] for name in join_exprs}),
        join_keys,
    )
    min_keys = _lowest_keys(dim_df, list(join_exprs), key, key).withColumnsRenamed(
        aliases
    )
    return lookup_join(probe_df, min_keys, join_keys).drop(*join_keys)


def map_to_surviving_keys(
    dim_df: DataFrame, attributes: Sequence[str], key: str, alias: str
) -> DataFrame:
    """Map each duplicate member's ``key`` to the surviving (lowest) key, in column ``alias``."""
    min_keys = _lowest_keys(dim_df, attributes, key, alias)
    joined_df = lookup_join(
        fold_case(dim_df, attributes), min_keys, attributes, "inner", nulls_match=True
    )
    return joined_df.filter(f"{quoted(alias)} < {quoted(key)}").select(key, alias)


def _lowest_keys(
    dim_df: DataFrame, attributes: Sequence[str], key: str, alias: str
) -> DataFrame:
    grouped = fold_case(gather_if_small(dim_df), attributes).groupBy(*attributes)
    return grouped.agg(F.expr(f"min({quoted(key)}) AS {quoted(alias)}"))
