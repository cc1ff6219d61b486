"""Row numbers and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import identifier_list, quoted

# A window partition holds at most 2**12 rows, or 2**18 block totals from the level below.
ROW_BLOCK_BITS = 12
LEVEL_BITS = 18


def with_running_total(
    df: DataFrame,
    value_column: str,
    order_by: str,
    by: Sequence[str] = (),
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_column``, and the group ``total``.

    ``order_by`` must be unique within a group. ``blocks`` lists columns, from coarsest to finest,
    that are non-decreasing in ``order_by``. Rows are summed within their finest block, and block
    totals are summed recursively, so each window partition holds only one block. When ``blocks``
    is given, both the block and ``by`` columns must be non-null.
    """
    partition_columns = [*by, *blocks]
    sum_sql = f"sum({quoted(value_column)})"
    partition_clause = (
        f"PARTITION BY {identifier_list(partition_columns)}"
        if partition_columns
        else ""
    )
    window_prefix = f"{partition_clause} ORDER BY {quoted(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    running_total = F.expr(f"{sum_sql} OVER ({window_prefix} CURRENT ROW)")
    if not blocks:
        total = F.expr(f"{sum_sql} OVER ({window_prefix} UNBOUNDED FOLLOWING)")
        return df.withColumns({"running": running_total, "total": total})
    block_totals = df.groupBy(*partition_columns).agg(
        F.expr(f"{sum_sql} AS _block_weight")
    )
    offsets = with_running_total(
        block_totals, "_block_weight", blocks[-1], by, blocks[:-1]
    ).select(*partition_columns, "total", F.expr("running - _block_weight AS _offset"))
    joined = df.withColumn("running", running_total).join(
        offsets, partition_columns, "left"
    )
    return joined.withColumn("running", F.expr("running + _offset")).drop("_offset")


def with_adjacent_value(
    df: DataFrame,
    value_column: str,
    output_column: str,
    order_by: str,
    by: Sequence[str],
    blocks: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add the per-group lag of ``value_column`` as ``output_column``, or the lead if ``following``.

    ``order_by``, ``by`` and ``blocks`` work as in ``with_running_total``. A row at the boundary of
    its finest block takes the nearest value from the adjacent block, which is found recursively.
    """
    partition_columns = [*by, *blocks]
    direction = "DESC" if following else "ASC"
    window = f"OVER (PARTITION BY {identifier_list(partition_columns)} ORDER BY {quoted(order_by)} {direction})"
    lagged = df.withColumn(
        output_column, F.expr(f"lag({quoted(value_column)}) {window}")
    )
    if not blocks:
        return lagged
    boundary_value = (F.min_by if following else F.max_by)(
        value_column, order_by
    ).alias("_edge")
    boundaries = df.groupBy(*partition_columns).agg(boundary_value)
    adjacent_blocks = with_adjacent_value(
        boundaries, "_edge", "_beyond", blocks[-1], by, blocks[:-1], following
    )
    adjacent_blocks = adjacent_blocks.select(
        *partition_columns, F.col("_beyond").alias("_outer")
    )
    lagged = lagged.withColumn("_place", F.expr(f"row_number() {window}")).join(
        adjacent_blocks, partition_columns
    )
    adjacent_value = F.expr(f"if(_place = 1, _outer, {quoted(output_column)})")
    return lagged.withColumn(output_column, adjacent_value).drop("_place", "_outer")


def assign_ids(
    df: DataFrame,
    order_by: str,
    output_column: str,
    start: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive IDs from ``start``, ordered by the unique integer column ``order_by``.

    With ``by``, numbering restarts for each group. Blocks are ranges of the unique column, so
    their size is bounded regardless of its distribution, and the IDs do not depend on how the
    input is partitioned.
    """
    min_value, max_value = df.agg(F.min(order_by), F.max(order_by)).first()
    span_bits = 0 if min_value is None else (max_value - min_value).bit_length()
    shifts = reversed(range(ROW_BLOCK_BITS, span_bits, LEVEL_BITS))
    blocks = {
        f"_block_{bits}": F.expr(f"bigint({quoted(order_by)}) >> {bits}")
        for bits in shifts
    }
    weighted = df.withColumns({"_one": F.lit(1), **blocks})
    numbered = with_running_total(weighted, "_one", order_by, by, list(blocks))
    return numbered.withColumn(output_column, F.expr(f"running + {start - 1}")).drop(
        "_one", "running", "total", *blocks
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    n: int = 1,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank, sorted by the SQL ordering ``order_by``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a large
    group costs no more to shuffle than a small one.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {identifier_list(by)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_column, rank).filter(f"{quoted(rank_column)} <= {n}")
