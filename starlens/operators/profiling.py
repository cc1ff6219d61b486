"""Column profiles, each computed in a single pass over the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.rows import is_complete
from starlens.functions.sql import array_of, explode_rows, exprs, literal, quoted
from starlens.functions.statistics import weighted_mean
from starlens.operators.distributions import (
    QUARTILES,
    column_frequencies,
    with_cumulative_counts,
    quantile,
)
from starlens.operators.frames import numeric_columns
from starlens.operators.melting import reindex_by_columns, join_column_stats


def schema_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-null and null counts, and the table shape."""
    non_null_counts = array_of(f"count({quoted(name)})" for name in df.columns)
    totals = df.selectExpr("count(*) AS total_rows", f"{non_null_counts} AS present")
    row_exprs = (
        {
            "position": literal(index + 1),
            "column_name": literal(name),
            "data_type": literal(dtype),
            "non_nulls": f"present[{index}]",
            "nulls": f"total_rows - present[{index}]",
            "total_rows": "total_rows",
            "total_columns": literal(len(df.columns)),
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return totals.select(explode_rows(row_exprs))


def null_counts(df: DataFrame) -> DataFrame:
    """Return the number of ``nulls`` for each ``column_name``."""
    return schema_info(df).select("column_name", "nulls")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``kind`` and exact non-null, null and distinct counts.

    ``total_rows`` and ``complete_rows`` (rows with no nulls) are table-level and repeat on every row.
    """
    # Unpivot with one value column per data type to avoid casting values to strings.
    value_columns = {
        dtype: f"value_{n}"
        for n, dtype in enumerate(sorted({dtype for _, dtype in df.dtypes}))
    }
    row_exprs = (
        {"slot": literal(slot)}
        | {
            column: f"CAST(NULL AS {value_type})"
            for value_type, column in value_columns.items()
        }
        | {value_columns[dtype]: quoted(name)}
        for slot, (name, dtype) in enumerate(df.dtypes)
    )
    is_not_null = " OR ".join(
        f"{column} IS NOT NULL" for column in value_columns.values()
    )
    counts = (
        df.withColumn("_complete", is_complete(df.columns))
        .select("_complete", explode_rows(row_exprs))
        .groupBy("slot", *value_columns.values())
        .agg(*exprs("count(*) AS n", "count_if(_complete) AS complete"))
        .groupBy("slot")
        .agg(
            *exprs(
                f"sum(if({is_not_null}, n, 0)) AS non_nulls",
                f"sum(if({is_not_null}, 0, n)) AS nulls",
                f"count_if({is_not_null}) AS distinct_values",
                "sum(n) AS total_rows",
                "sum(complete) AS complete_rows",
            )
        )
    )
    is_numeric = F.col("column_name").isin(numeric_columns(df))
    kind = F.when(is_numeric, "numeric").otherwise("categorical")
    profile = reindex_by_columns(counts, df.columns, position="position").fillna(0)
    return profile.select(
        "position", "column_name", kind.alias("kind"), *counts.columns[1:]
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per numeric column."""
    columns = columns or numeric_columns(df)
    frequencies = with_cumulative_counts(column_frequencies(df, columns), ["slot"])
    means = frequencies.groupBy("slot").agg(
        weighted_mean("value", "count").alias("mean")
    )
    sum_of_squares = "if(min(value) = max(value), 0, sum(count * pow(value - mean, 2)))"
    stats = (
        join_column_stats(frequencies, means)
        .groupBy("slot")
        .agg(
            *exprs("sum(count) AS n", "max(mean) AS mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(count) - 1)) AS deviation"),
            F.expr("double(min(value)) AS minimum"),
            *(quantile(p).cast("double").alias(name) for name, p in QUARTILES.items()),
            F.expr("double(max(value)) AS maximum"),
        )
    )
    return reindex_by_columns(stats, columns).fillna({"n": 0})
