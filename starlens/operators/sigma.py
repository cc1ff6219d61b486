"""Sigma clipping: values more than k population standard deviations from the mean are outliers.

Decimal and integer columns use exact arithmetic, so a value exactly on a bound is retained
regardless of partitioning.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import accumulate, compress

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, literal, quoted
from starlens.functions.types import exact_scale, require_low_cardinality
from starlens.operators.cleaning import delete_where

# Pickle by value so executors can run the clipping UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_RESULT_SCHEMA = "rounds int, kept bigint, removed bigint, mean double, lowest bigint, highest bigint"


@dataclass(frozen=True)
class SigmaBounds:
    """A column's mean, standard deviation and inclusive inlier bounds."""

    column: str
    mean: float | None = None
    deviation: float | None = None
    lowest: Decimal | float | None = None
    highest: Decimal | float | None = None

    def is_outlier(self) -> Column:
        """Return a predicate that is true for values outside the bounds and null for nulls."""
        quoted_column = quoted(self.column)
        return F.expr(
            f"{quoted_column} < {literal(self.lowest)} OR {quoted_column} > {literal(self.highest)}"
        )


@dataclass(frozen=True)
class TrimmedMeans:
    """A column's bounds, the total and retained row counts, and the means of the retained rows."""

    bounds: SigmaBounds
    rows: int
    kept: int
    means: Mapping[str, Decimal | None]


def compute_sigma_bounds(df: DataFrame, column: str, k: float = 3) -> SigmaBounds:
    """Compute k-sigma bounds in one pass. The bounds are constants, allowing predicate pushdown."""
    scale = exact_scale(df.schema[column].dataType)
    if scale is None:
        mean, stddev, min_value, max_value = df.agg(
            *(agg_func(column) for agg_func in (F.avg, F.stddev_pop, F.min, F.max))
        ).first()
        if min_value == max_value:
            return SigmaBounds(column, mean, stddev, min_value, max_value)
        mean = float(mean)
        return SigmaBounds(column, mean, stddev, mean - k * stddev, mean + k * stddev)
    quoted_column = quoted(column)
    count, total, sum_squares = df.selectExpr(
        f"count({quoted_column})",
        f"sum(CAST({quoted_column} AS DECIMAL(18, {scale})))",
        f"sum(CAST({quoted_column} AS DECIMAL(18, {scale})) * {quoted_column})",
    ).first()
    if not count:
        return SigmaBounds(column)
    total = int(Fraction(total) * 10**scale)
    sum_squares = int(Fraction(sum_squares) * 100**scale)
    return _compute_exact_bounds(column, scale, count, total, sum_squares, k)


def compute_trimmed_means(
    df: DataFrame, column: str, value_columns: Sequence[str], k: float = 3
) -> TrimmedMeans:
    """Compute a column's bounds and the means of ``value_columns`` over its inlier rows in one pass.

    Aggregates by ``column``, whose type limits the number of groups. ``value_columns`` must be
    integers or decimals, and their means are rounded half away from zero to each column's scale.
    """
    require_low_cardinality(df.schema[column].dataType, column)
    scales = {
        name: exact_scale(df.schema[name].dataType) for name in (column, *value_columns)
    }
    unscaled_sql = {
        name: f"bigint({quoted(name)} * {10 ** scales[name]})" for name in scales
    }
    aggregates = (
        f"{agg_func}({unscaled_sql[name]})"
        for name in value_columns
        for agg_func in ("count", "sum")
    )
    arrow_table = (
        df.groupBy(F.expr(unscaled_sql[column]))
        .agg(*exprs("count(*)", *aggregates))
        .toArrow()
    )
    values, counts, *aggregates = (array.to_pylist() for array in arrow_table.columns)

    histogram = [
        (value, count) for value, count in zip(values, counts) if value is not None
    ]
    power_sums = [
        sum(count * value**power for value, count in histogram) for power in range(3)
    ]
    lower, upper = _compute_inlier_range(*power_sums, k) if histogram else (0, 0)
    keep_mask = [value is None or lower <= value <= upper for value in values]
    retained_count, *aggregates = (
        sum(filter(None, compress(subtotals, keep_mask)))
        for subtotals in (counts, *aggregates)
    )
    means = {
        name: (
            (Decimal(total) / n).quantize(1, ROUND_HALF_UP).scaleb(-scales[name])
            if n
            else None
        )
        for name, n, total in zip(value_columns, aggregates[::2], aggregates[1::2])
    }
    bounds = (
        _compute_exact_bounds(column, scales[column], *power_sums, k)
        if histogram
        else SigmaBounds(column)
    )
    return TrimmedMeans(bounds, sum(counts), retained_count, means)


def remove_sigma_outliers(df: DataFrame, column: str, k: float = 3) -> DataFrame:
    """Remove outliers with one iteration of sigma clipping. Rows with a null value are retained."""
    return delete_where(df, compute_sigma_bounds(df, column, k).is_outlier())


def clip_until_stable(
    df: DataFrame, by: Sequence[str], column: str, k: float = 3
) -> DataFrame:
    """Sigma-clip each group until convergence and summarise the retained values.

    Returns ``rounds`` (iterations that removed at least one value), ``kept``, ``removed``, and the
    ``mean``, ``lowest`` and ``highest`` of the retained values. Rows are first aggregated into one
    histogram per group, with a size limited by the column's type, so the table is scanned once
    regardless of the number of iterations.
    """
    data_type = df.schema[column].dataType
    require_low_cardinality(data_type, column)
    if k < 1:
        raise ValueError("k must be at least 1, or the rule could remove every value")
    scale_factor = 10 ** exact_scale(data_type)

    @F.pandas_udf(CLIP_RESULT_SCHEMA)
    def clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_histogram(v.tolist(), c.tolist(), k) for v, c in zip(values, counts)]
        )

    counts_df = df.where(F.isnotnull(column)).groupBy(*by, column).count()
    histograms_df = counts_df.groupBy(*by).agg(
        F.expr(
            f"sort_array(collect_list(struct(int({quoted(column)} * {scale_factor}) AS x, count))) AS h"
        )
    )
    return histograms_df.select(*by, clip_udf("h.x", "h.count").alias("c")).select(
        *by,
        *exprs("c.rounds", "c.kept", "c.removed", f"c.mean / {scale_factor} AS mean"),
        F.expr(
            f"CAST(c.lowest / {scale_factor} AS {data_type.simpleString()}) AS lowest"
        ),
        F.expr(
            f"CAST(c.highest / {scale_factor} AS {data_type.simpleString()}) AS highest"
        ),
    )


def _compute_exact_bounds(
    column: str, scale: int, count: int, total: int, sum_squares: int, k: float
) -> SigmaBounds:
    """Compute bounds from the count, sum and sum of squares of a column's unscaled integer values."""
    denominator = count * 10**scale
    lower, upper = (
        Decimal(bound).scaleb(-scale)
        for bound in _compute_inlier_range(count, total, sum_squares, k)
    )
    stddev = math.sqrt(count * sum_squares - total**2) / denominator
    return SigmaBounds(column, total / denominator, stddev, lower, upper)


def _compute_inlier_range(
    count: int, total: int, sum_squares: int, k: float
) -> tuple[int, int]:
    """Return the smallest and largest integers within k standard deviations of the mean."""
    scaled_radius = math.isqrt(int(Fraction(k) ** 2 * (count * sum_squares - total**2)))
    return -((scaled_radius - total) // count), (total + scaled_radius) // count


def _clip_histogram(
    values: list[int], counts: list[int], k: float
) -> tuple[int, int, int, float, int, int]:
    """Sigma-clip a sorted histogram until convergence. The retained bins are always contiguous."""
    prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    start, stop, iterations = 0, len(values), 0
    while True:
        retained_count, total, sum_squares = (
            sums[stop] - sums[start] for sums in prefix_sums
        )
        lower, upper = _compute_inlier_range(retained_count, total, sum_squares, k)
        if lower <= values[start] and values[stop - 1] <= upper:
            return (
                iterations,
                retained_count,
                prefix_sums[0][-1] - retained_count,
                total / retained_count,
                values[start],
                values[stop - 1],
            )
        start, stop = bisect_left(values, lower, start), bisect_right(
            values, upper, 0, stop
        )
        iterations += 1
