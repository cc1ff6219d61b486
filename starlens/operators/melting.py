"""Unpivot (melt) DataFrames to process many columns in a single pass.

Each melted row identifies its source column by index, in ``slot``, which is much faster to group
by than the column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import literal_list, identifier_list
from starlens.operators.frames import create_literal_df


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``slot`` and ``value``, retaining ``id_columns``."""
    return df.select(
        *id_columns,
        F.expr(f"posexplode(array({identifier_list(columns)})) AS (slot, value)"),
    )


def slot_to_column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps a melted row's ``slot`` to its source column name."""
    return F.expr(f"array({literal_list(columns)})[slot]")


def join_column_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join ``stats``, which has one row per ``slot`` and is always small enough to broadcast."""
    return df.join(F.broadcast(stats), "slot", "left")


def reindex_by_columns(
    stats: DataFrame,
    columns: Sequence[str],
    name_column: str = "column_name",
    position: str | None = None,
) -> DataFrame:
    """Replace ``slot`` with the column name, adding a null row for each column missing from ``stats``.

    If given, ``position`` names an extra leading column holding the 1-based ordinal position.
    """
    names_df = create_literal_df(
        stats.sparkSession, enumerate(columns), f"slot int, {name_column} string"
    )
    if position:
        names_df = names_df.selectExpr(f"slot + 1 AS {position}", "*")
    return join_column_stats(names_df, stats).drop("slot")
