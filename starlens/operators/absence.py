"""Multi-column NOT IN with SQL null semantics, without an all-pairs comparison.

Spark plans this as a broadcast nested loop join. This module instead hash-partitions rows into
cells of bounded size, so that any two rows that could match share a cell, and each task searches
its cells one column at a time. The number of null patterns in a group does not affect the shuffle.

A small group is a single cell. A large group is deduplicated and then repeatedly split on the
column that partitions it best. Only rows with a null in that column are replicated to every part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.functions.sql import array_of, quoted
from starlens.operators.frames import union_all
from starlens.operators.joins import SAMPLE_FRACTION, lookup_join
from starlens.operators.matching import (
    BLOCK_KEY_COLUMNS,
    union_sides,
    with_exact_block_keys,
)
from starlens.sources.folders import materialize

# Searching a cell explores at most 2**MAX_COLUMNS branches.
MAX_COLUMNS = 16
# Target number of rows per task, and the number of parts an oversized cell is split into.
CELL_ROWS = 2**16
CELL_PARTS = 4


def not_in_subquery(
    df: DataFrame, columns: Sequence[str], subquery: DataFrame
) -> DataFrame:
    """Return the rows for which SQL's ``(columns) NOT IN (subquery)`` is true.

    Unlike an anti join, this keeps a row only if it is known to differ from every row of the
    subquery: a row containing a null is dropped if its remaining columns could match.
    """
    keys = [f"_key_{n}" for n in range(len(columns))]
    left_df = df.select(
        *(F.col(name).alias(key) for name, key in zip(columns, keys)), F.struct("*")
    )
    right_df = subquery.select("*", F.lit(None))
    combined = union_sides(*(side.toDF(*keys, "_row") for side in (left_df, right_df)))
    unmatched_keys = with_not_in_flag(combined.drop("_row"), keys).where(
        "is_left AND absent"
    )
    unmatched_keys = materialize(unmatched_keys.select(*keys).distinct())
    unmatched_rows = lookup_join(
        combined.where("is_left"), unmatched_keys, keys, "left_semi", nulls_match=True
    )
    return unmatched_rows.select("_row.*")


def with_not_in_flag(
    combined: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Flag whether each row of ``union_sides`` output is ``absent`` from its group's other side.

    The flag is true if the row differs from every row there in a column where both are non-null,
    false if one matches on all columns with no nulls, and null otherwise. Each task holds its rows
    in memory, so drop large columns first.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be compared")
    rows = combined.withColumn("_cell", F.expr(_group_hash(by, 0)))
    oversized = _find_oversized_cells(rows)
    if oversized.isEmpty():
        return _evaluate_not_in_per_cell(rows, columns, by)
    small_groups, large_groups = (
        lookup_join(rows, oversized, ["_cell"], how)
        for how in ("left_anti", "left_semi")
    )
    distinct_rows = materialize(
        large_groups.select("_cell", *by, *columns, "is_left").distinct()
    )
    matches = _evaluate_not_in_per_cell(
        _split_oversized_cells(distinct_rows, columns), columns, by
    ).where("absent IS NOT TRUE")
    matches = with_exact_block_keys(matches, [*columns, *by]).groupBy(
        *BLOCK_KEY_COLUMNS
    )
    matches = materialize(matches.agg(F.expr("bool_or(absent IS FALSE) AS _certain")))
    absent = F.expr("CASE WHEN _certain IS NULL THEN true WHEN _certain THEN false END")
    large_groups = lookup_join(
        with_exact_block_keys(large_groups, [*columns, *by]), matches, BLOCK_KEY_COLUMNS
    ).withColumn("absent", absent)
    return union_all(
        [
            _evaluate_not_in_per_cell(small_groups, columns, by),
            large_groups.drop(*BLOCK_KEY_COLUMNS, "_cell", "_certain"),
        ]
    )


def _group_hash(by: Sequence[str], seed: int) -> str:
    hash_args = [f"{name} IS NULL, {name}" for name in map(quoted, by)]
    return f"xxhash64({', '.join([str(seed), *hash_args])})"


def _find_oversized_cells(rows: DataFrame) -> DataFrame:
    """Return each ``_cell`` too large for one task. Sampling affects partitioning, not results."""
    counts = rows.sample(SAMPLE_FRACTION, seed=0).groupBy("_cell").count()
    return materialize(
        counts.where(f"count > {CELL_ROWS * SAMPLE_FRACTION}").select("_cell")
    )


def _split_oversized_cells(
    distinct_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Split cells of distinct rows until none is oversized."""
    finished = []
    while True:
        distinct_rows = materialize(
            _split_cells(distinct_rows, columns, seed=len(finished))
        )
        oversized = _find_oversized_cells(distinct_rows)
        if oversized.isEmpty():
            return union_all([*finished, distinct_rows])
        finished.append(lookup_join(distinct_rows, oversized, ["_cell"], "left_anti"))
        distinct_rows = lookup_join(distinct_rows, oversized, ["_cell"], "left_semi")


def _split_cells(
    distinct_rows: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Split each cell using the strategy that minimizes its largest part.

    Besides splitting on a column, there are two strategies that guarantee progress: hash-partition
    either side's rows and replicate the other side's to every part.
    """
    names = list(map(quoted, columns))
    row_key = ", ".join(f"{name} IS NULL, {name}" for name in names)
    strategies = [(f"{name} IS NOT NULL", name) for name in names]
    strategies += [("is_left", row_key), ("NOT is_left", row_key)]
    part_ids = array_of(
        f"if({condition}, int(pmod(xxhash64({seed}, {key}), {CELL_PARTS})), NULL)"
        for condition, key in strategies
    )
    counts = distinct_rows.selectExpr("_cell", f"posexplode({part_ids}) AS (way, part)")
    counts = counts.groupBy("_cell", "way", "part").count()
    max_part_size = F.expr(
        "max(nvl2(part, count, 0)) + sum(nvl2(part, 0, count)) AS largest"
    )
    best_splits = counts.groupBy("_cell", "way").agg(max_part_size).groupBy("_cell")
    best_splits = materialize(
        best_splits.agg(F.expr("min(struct(largest, way)).way AS _way"))
    )
    assigned = lookup_join(distinct_rows, best_splits, ["_cell"]).withColumn(
        "_part", F.expr(f"{part_ids}[_way]")
    )
    target_parts = F.expr(
        f"explode(nvl2(_part, array(_part), sequence(0, {CELL_PARTS - 1})))"
    )
    assigned = assigned.withColumn("_part", target_parts).withColumn(
        "_cell", F.xxhash64("_cell", "_part")
    )
    return assigned.drop("_way", "_part")


def _evaluate_not_in_per_cell(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace ``_cell`` with a flag for whether the row is ``absent`` from that cell's other side.

    Two rows could match if, in every column, their values are equal or exactly one is null. The
    search therefore refines buckets of rows along those two branches per column. A bucket is pruned
    unless it contains rows from both sides and at least one row that is still unmatched.
    """
    hashes = [f"nvl2({name}, xxhash64({name}), NULL)" for name in map(quoted, columns)]
    hashes = {
        f"_value_{n}": F.expr(sql)
        for n, sql in enumerate([_group_hash(by, 1), *hashes])
    }
    hash_columns = list(hashes)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        num_rows = len(table)
        is_left = table["is_left"].to_numpy()
        encoded = (
            table[name].combine_chunks().dictionary_encode() for name in hash_columns
        )
        codes = np.stack(
            [column.indices.fill_null(-1).to_numpy() + 1 for column in encoded]
        )
        is_unmatched = np.ones(num_rows, bool)
        has_exact_match = np.zeros(num_rows, bool)
        stack = [(0, True, np.arange(num_rows), table["_cell"].to_numpy())]
        while stack:
            depth, is_exact, rows, buckets = stack.pop()
            buckets = pd.factorize(buckets)[0]
            required_masks = (is_left[rows], ~is_left[rows], is_unmatched[rows])
            is_active = np.all(
                [np.bincount(buckets, mask) for mask in required_masks], axis=0
            )[buckets]
            rows, buckets = rows[is_active], buckets[is_active]
            if depth == len(codes):
                is_unmatched[rows] = False
                has_exact_match[rows] |= is_exact
            elif len(rows):
                values = codes[depth, rows]
                null_match_key = (values == 0) ^ is_left[rows]
                stack.append((depth + 1, False, rows, buckets * 2 + null_match_key))
                # The equality branch is popped first, so null matches cannot mask exact matches.
                stack.append(
                    (depth + 1, is_exact, rows, buckets * (num_rows + 1) + values)
                )
        absent = pa.array(
            is_unmatched, mask=~(is_unmatched | has_exact_match & codes.all(axis=0))
        )
        result = table.drop_columns(["_cell", *hash_columns]).append_column(
            "absent", absent
        )
        yield from result.to_batches()

    partitioned = df.repartition(df.count() // CELL_ROWS + 1, "_cell").withColumns(
        hashes
    )
    return partitioned.mapInArrow(
        evaluate_partition,
        StructType([*df.drop("_cell").schema]).add("absent", "boolean"),
    )
