"""Aggregations for charts. Each result is small enough to pass to a plotting library.

Several charts are computed from value counts. Pass them the same materialized ``frequencies``
table to aggregate the input only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.numbers import rounded_percent
from starlens.functions.sql import explode_rows, exprs, literal, quoted
from starlens.functions.statistics import mean
from starlens.functions.types import is_floating
from starlens.operators.categories import value_shares
from starlens.operators.correlation import TIE_DIGITS, correlations
from starlens.operators.distributions import (
    QUARTILES,
    column_frequencies,
    with_cumulative_counts,
    quantile,
    value_frequencies,
)
from starlens.operators.frames import with_global_aggregates, gather_if_small
from starlens.operators.melting import join_column_stats, melt, slot_to_column_name
from starlens.sources.folders import materialize

WHISKER_IQRS = "1.5"
# Beyond this many bandwidths, a Gaussian kernel underflows to zero.
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-12


def histogram_edges(
    df: DataFrame, column: str, edges: Sequence[int | float]
) -> DataFrame:
    """Return the ``count`` of each ``bin`` defined by ``edges``, including empty bins.

    Bins are left-closed, and the last is closed on both sides. Out-of-range values are ignored.
    """
    value, bins = quoted(column), []
    for index, (lower, upper) in enumerate(pairwise(map(literal, edges)), 1):
        upper_op = "<=" if index == len(edges) - 1 else "<"
        count = f"count_if({value} >= {lower} AND {value} {upper_op} {upper})"
        bins.append(
            {
                "bin": str(index),
                "lower_edge": lower,
                "upper_edge": upper,
                "count": count,
            }
        )
    return df.select(explode_rows(bins))


def histogram_density(
    df: DataFrame, column: str, bins: int = 100, frequencies: DataFrame | None = None
) -> DataFrame:
    """Return ``count`` and ``density`` for equal-width bins spanning the column's range.

    For a constant column, the range is padded by 0.5 on each side. Decimals and integers are
    binned using exact arithmetic.
    """
    padding = "if(min(value) = max(value), 0.5, 0)"
    frequencies = with_global_aggregates(
        _get_frequencies(df, column, frequencies),
        {
            "lo": F.expr(f"min(value) - {padding}"),
            "hi": F.expr(f"max(value) + {padding}"),
        },
    )
    div_op = "/" if is_floating(df.schema[column].dataType) else "DIV"
    bin_sql = f"int(least(floor((value - lo) * {bins} {div_op} (hi - lo)) + 1, {bins})) AS bin"
    # Collect the non-empty bins into one map, then look up every bin's count in it.
    bin_counts = (
        frequencies.groupBy("lo", "hi", F.expr(bin_sql))
        .agg(F.expr("sum(count) AS count"))
        .groupBy(*exprs("double(lo) AS lo", "double(hi - lo) AS span"))
        .agg(
            *exprs(
                "map_from_entries(collect_list((bin, count))) AS counts",
                "sum(count) AS n",
            )
        )
    )
    count = "coalesce(try_element_at(counts, bin), 0)"
    return bin_counts.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin"
    ).selectExpr(
        "bin",
        f"lo + (bin - 1) * span / {bins} AS lower_edge",
        f"lo + bin * span / {bins} AS upper_edge",
        f"{count} AS count",
        f"{count} / (n * span / {bins}) AS density",
    )


def kernel_density(
    df: DataFrame, column: str, points: int = 200, frequencies: DataFrame | None = None
) -> DataFrame:
    """Estimate ``density`` at evenly spaced ``x`` using a Gaussian KDE with Scott's bandwidth.

    The grid extends three bandwidths past the minimum and maximum. The result is empty unless the
    variance is finite and positive. Each distinct value contributes its kernel, weighted by its
    count, to the grid points within the cutoff.
    """
    frequencies = _get_frequencies(df, column, frequencies).selectExpr(
        "double(value) AS value", "count"
    )
    with_mean = with_global_aggregates(
        frequencies, {"mean": F.expr("sum(value * count) / sum(count)")}
    )
    n, min_value, max_value, sum_squares = with_mean.selectExpr(
        "sum(count)", "min(value)", "max(value)", "sum(count * pow(value - mean, 2))"
    ).first()
    grid = df.sparkSession.range(0, points, 1, 1).selectExpr("int(id) AS step")
    if min_value == max_value or not math.isfinite(sum_squares):
        return grid.selectExpr("step AS point", "0D AS x", "0D AS density").filter(
            "false"
        )
    bandwidth = math.sqrt(sum_squares / (n - 1)) * n**-0.2
    spacing = (max_value - min_value + 6 * bandwidth) / (points - 1)

    # ``step`` is the zero-based grid index. Explode each value over the steps within the cutoff.
    start, dx, h = map(literal, (min_value - 3 * bandwidth, spacing, bandwidth))
    x = f"({start} + step * {dx})"
    nearest = f"int((value - {start}) / {dx})"
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / spacing) + 1
    steps = f"sequence(greatest({nearest} - {radius}, 0), least({nearest} + {radius}, {points - 1}))"
    kernels = frequencies.selectExpr("*", f"explode({steps}) AS step").selectExpr(
        "step", f"count * exp(-pow(({x} - value) / {h}, 2) / 2) AS mass"
    )
    density = f"sum(mass) / {literal(n * bandwidth * math.sqrt(2 * math.pi))}"
    return (
        kernels.union(grid.selectExpr("step", "0D"))
        .groupBy("step")
        .agg(
            F.expr(
                f"if({density} < {literal(NEGLIGIBLE_DENSITY)}, 0, {density}) AS density"
            )
        )
        .selectExpr("step + 1 AS point", f"{x} AS x", "density")
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], frequencies: DataFrame | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and the number of ``outliers`` for a box plot of each column.

    A whisker extends to the furthest value within 1.5 interquartile ranges of the box, and never
    lies inside the box.
    """
    frequencies = _get_cumulative_frequencies(df, columns, frequencies)
    is_inlier = "value BETWEEN lower_fence AND upper_fence"
    stats = (
        join_column_stats(frequencies, _compute_fences(frequencies))
        .groupBy("slot")
        .agg(
            F.expr(
                f"double(least(min(if({is_inlier}, value, NULL)), min(q1))) AS lower_whisker"
            ),
            *(F.expr(f"double(min({name})) AS {name}") for name in QUARTILES),
            F.expr(
                f"double(greatest(max(if({is_inlier}, value, NULL)), min(q3))) AS upper_whisker"
            ),
            F.expr(f"sum(if({is_inlier}, 0, count)) AS outliers"),
        )
    )
    return stats.select(slot_to_column_name(columns).alias("column_name"), "*").drop(
        "slot"
    )


def box_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Return each ``value`` outside its column's whiskers, with its ``side`` (low or high)."""
    fences = _compute_fences(_get_cumulative_frequencies(df, columns, frequencies))
    bounds = {row.slot: (row.lower_fence, row.upper_fence) for row in fences.collect()}
    cells = []
    for slot, name in enumerate(columns):
        value, (lower, upper) = quoted(name), map(
            literal, bounds.get(slot, (None, None))
        )
        side = f"CASE WHEN {value} < {lower} THEN 'low' WHEN {value} > {upper} THEN 'high' END"
        cells.append(
            {"column_name": literal(name), "value": f"double({value})", "side": side}
        )
    outliers_df = df.filter(
        " OR ".join(f"{cell['side']} IS NOT NULL" for cell in cells)
    )
    return outliers_df.select(*keep, explode_rows(cells)).filter("side IS NOT NULL")


def scatter_points(df: DataFrame, x_columns: Sequence[str], y: str) -> DataFrame:
    """Return the row ``count`` at each distinct point of ``y`` against each ``x_column``."""
    points = melt(df, x_columns, [y]).groupBy("slot", "value", y).count()
    return points.select(
        slot_to_column_name(x_columns).alias("x_column"),
        F.expr("value AS x"),
        y,
        "count",
    )


def pie_slices(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of each ``label``, per group and ``column_name``.

    ``position`` orders the slices of each pie by descending count. Nulls are excluded.
    """
    slices = value_shares(
        melt(df, columns, by).filter("value IS NOT NULL"), "value", [*by, "slot"]
    )
    partition_keys = ", ".join([*map(quoted, by), "slot"])
    return slices.select(
        *by,
        slot_to_column_name(columns).alias("column_name"),
        *exprs("value AS label", "count", "100 * count / total AS percent"),
        rounded_percent("count", "total").alias("percent_rounded"),
        F.expr(
            f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY count DESC, value) AS position"
        ),
    )


def heatmap_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix, with ``r_rounded`` to two decimals for cell annotations."""
    rounded = f"CAST(round(r, {TIE_DIGITS}) AS DECIMAL(3, 2)) AS r_rounded"
    return correlations(df, columns).selectExpr("*", rounded)


def bar_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the ``position``, row ``count`` and ``mean`` of ``y`` per value of a numeric ``x``."""
    bars = df.groupBy(F.expr(f"{quoted(x)} AS value")).agg(
        *exprs("1 AS bars", "count(*) AS count"), mean(y).alias("mean")
    )
    return with_cumulative_counts(bars, weight="bars").selectExpr(
        f"value AS {quoted(x)}", "int(running) AS position", "count", "mean"
    )


def _get_frequencies(
    df: DataFrame, column: str, frequencies: DataFrame | None
) -> DataFrame:
    if frequencies is None:
        frequencies = materialize(
            value_frequencies(df.filter(F.isnotnull(column)), column)
        )
    value = F.col("value").cast(df.schema[column].dataType)
    return gather_if_small(frequencies).withColumn("value", value)


def _get_cumulative_frequencies(
    df: DataFrame, columns: Sequence[str], frequencies: DataFrame | None
) -> DataFrame:
    if frequencies is None:
        return with_cumulative_counts(column_frequencies(df, columns), ["slot"])
    return with_cumulative_counts(gather_if_small(frequencies), ["slot"])


def _compute_fences(frequencies: DataFrame) -> DataFrame:
    quartiles = frequencies.groupBy("slot").agg(
        *(quantile(p).alias(q) for q, p in QUARTILES.items())
    )
    return quartiles.selectExpr(
        "*",
        f"q1 - {WHISKER_IQRS} * (q3 - q1) AS lower_fence",
        f"q3 + {WHISKER_IQRS} * (q3 - q1) AS upper_fence",
    )
