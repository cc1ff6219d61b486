"""Helpers for creating, combining, sizing and repartitioning DataFrames."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from starlens.sources.folders import materialize

# Parquet data is many times larger in memory, so this is well below Spark's broadcast threshold.
SMALL_TABLE_BYTES = 4 * 2**20
# Spark's minimum split size for a scan task, regardless of the per-row processing cost.
SCAN_TASK_BYTES = 4 * 2**20
REPARTITION_TASK_BYTES = 256 * 2**10
MAX_REPARTITION_TASK_BYTES = 4 * 2**20
# Typical Parquet row group size. Files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 2**20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame inlined in the plan, needing no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, recording each row's source name in a leading column named by ``label``."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def fold_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase the string columns among ``columns`` for case-insensitive comparison."""
    string_columns = text_columns(df)
    return df.withColumns(
        {name: F.lower(name) for name in columns if name in string_columns}
    )


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add global aggregates to every row, computed in a single scalar subquery."""
    totals = df.agg(
        F.struct(*(value.alias(name) for name, value in aggregates.items()))
    )
    return (
        df.withColumn("_totals", totals.scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, without triggering a job.

    Sources of unknown size are treated as very large.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a projection, filter or aggregate of stored tables is small enough to broadcast."""
    return stored_bytes(df) <= SMALL_TABLE_BYTES


def is_shuffled(df: DataFrame) -> bool:
    """Check if the physical plan contains a shuffle, without triggering a job."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"\bExchange ", plan))


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a result with large inputs, so ``is_broadcastable`` sees its size, not theirs."""
    return df if is_broadcastable(df) else materialize(df)


def gather_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition, so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input files yield too few splits to use the available cores.

    Intended for expensive per-row work, such as parsing or writing. Large inputs are returned
    unchanged. Shuffled rows are many times their on-disk size, so input bytes per task are capped.
    """
    input_bytes = stored_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // REPARTITION_TASK_BYTES,
    )
    if input_bytes // ROW_GROUP_BYTES >= num_tasks:
        return df
    num_splits = min(
        input_bytes // SCAN_TASK_BYTES + 1,
        input_bytes // ROW_GROUP_BYTES + len(df.inputFiles()),
    )
    if num_tasks <= 2 * num_splits:
        return df
    num_waves = math.ceil(input_bytes / (num_tasks * MAX_REPARTITION_TASK_BYTES))
    return df.repartition(num_tasks * num_waves, key)
