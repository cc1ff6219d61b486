"""Counts, proportions and measures of association for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.labels import normalize_label
from starlens.functions.rows import true_condition_names
from starlens.functions.sql import explode_rows, exprs, literal, identifier_list, quoted
from starlens.functions.statistics import mean
from starlens.functions.types import exact_scale, require_low_cardinality
from starlens.operators.correlation import TIE_DIGITS
from starlens.operators.frames import gather_if_small, create_literal_df
from starlens.operators.joins import lookup_join
from starlens.operators.melting import (
    reindex_by_columns,
    join_column_stats,
    melt,
    slot_to_column_name,
)
from starlens.sources.folders import materialize

# A mean square contingency below this is rounding error and is treated as exact independence.
INDEPENDENCE_TOLERANCE = 1e-14


def value_shares(df: DataFrame, column: str, group_columns: Sequence[str]) -> DataFrame:
    """Return each value's ``count`` in its group, the group ``total``, and their ratio, ``share``."""
    counts = df.groupBy(*group_columns, column).count()
    total = f"sum(count) OVER (PARTITION BY {identifier_list(group_columns)})"
    return counts.selectExpr("*", f"{total} AS total").selectExpr(
        "*", "count / total AS share"
    )


def group_means(df: DataFrame, factors: Sequence[str], measure: str) -> DataFrame:
    """Return the row ``count`` and the ``mean`` of a measure for each ``factor`` and ``label``."""
    melted = melt(
        df.withColumn(measure, df[measure].cast("double")), factors, [measure]
    )
    means = melted.groupBy("slot", "value").agg(
        F.expr("count(*) AS count"), mean(measure).alias("mean")
    )
    return means.withColumn("slot", slot_to_column_name(factors)).toDF(
        "factor", "label", "count", "mean"
    )


def crosstabs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several contingency tables in one pass, with a ``count`` per observed cell.

    ``slot`` is the column pair's index, and ``a`` and ``b`` are the cell's two values as strings.
    """
    string_columns = {name: df[name].cast("string") for pair in pairs for name in pair}
    cells = (
        {"slot": literal(n), "a": quoted(a), "b": quoted(b)}
        for n, (a, b) in enumerate(pairs)
    )
    return (
        df.withColumns(string_columns)
        .select(*by, explode_rows(cells))
        .groupBy(*by, "slot", "a", "b")
        .count()
    )


def measure_cube(df: DataFrame, dimensions: Sequence[str], measure: str) -> DataFrame:
    """Return the row ``count`` and a measure's ``mean``, ``min`` and ``max`` per dimension subset.

    ``grouped_by`` identifies the grouping set. Rows are pre-aggregated at the finest grain, so the
    cube replicates only those aggregates for each grouping set rather than the input rows.
    """
    value = quoted(measure)
    preaggregated = df.groupBy(*dimensions).agg(
        *exprs(
            "count(*) AS count",
            f"count({value}) AS n",
            f"sum(double({value})) AS total",
        ),
        *exprs(f"min({value}) AS min", f"max({value}) AS max"),
    )
    grouped_by = true_condition_names(
        {name: f"grouping({quoted(name)}) = 0" for name in dimensions}
    )
    return preaggregated.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"),
        *exprs("sum(count) AS count", "try_divide(sum(total), sum(n)) AS mean"),
        *exprs("min(min) AS min", "max(max) AS max"),
    )


def effect_sizes(df: DataFrame, factors: Sequence[str], measure: str) -> DataFrame:
    """Rank factors by the proportion of a measure's variance that they explain (eta squared).

    Levels are trimmed and case-insensitive. Each factor uses the rows where it and the measure are
    non-null. The measure must be a decimal of at most five digits so that its sums are exact.
    """
    data_type = df.schema[measure].dataType
    require_low_cardinality(data_type, measure)
    integer_measure = F.expr(
        f"bigint({quoted(measure)} * {10 ** exact_scale(data_type)})"
    )
    # A square takes up to 34 bits. Sum its high and low halves separately to avoid overflow.
    raw_label_stats = (
        melt(
            df.filter(F.isnotnull(measure)).withColumn("_x", integer_measure),
            factors,
            ["_x"],
        )
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(
            *exprs("count(*) AS n", "CAST(sum(_x) AS DECIMAL(19)) AS total"),
            F.expr(
                f"sum(_x * _x >> 17) * {2**17}BD + sum(_x * _x % {2**17}) AS squares"
            ),
        )
    )
    # Normalize labels after aggregating to avoid lowercasing every input value.
    sums = exprs("sum(n) AS n", "sum(total) AS total", "sum(squares) AS squares")
    level_stats = raw_label_stats.groupBy("slot", normalize_label("value")).agg(*sums)
    # One-way ANOVA sums of squares. Decimal arithmetic avoids catastrophic cancellation.
    correction = "sum(total) * sum(total) / sum(n)"
    ss_between = f"greatest(sum(total * total / n) - {correction}, 0)"
    ss_total = f"sum(squares) - {correction}"
    factor_stats = level_stats.groupBy("slot").agg(
        *exprs("sum(n) AS n", "count(*) AS levels"),
        F.expr(
            f"try_divide(double({ss_between}), double({ss_total})) AS explained_share"
        ),
    )
    order = f"round(explained_share, {TIE_DIGITS}) DESC NULLS LAST, factor"
    ranked = reindex_by_columns(factor_stats, factors, "factor").fillna(
        0, ["n", "levels"]
    )
    return ranked.selectExpr("*", f"row_number() OVER (ORDER BY {order}) AS position")


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for every column pair, excluding nulls pairwise.

    Chi-square is n * (sum(count^2 / (row total * column total)) - 1). Empty cells contribute
    nothing, so only observed cells are computed.
    """
    pairs = list(combinations(sorted(columns), 2))
    cells = gather_if_small(materialize(_pair_counts(df, sorted(columns))))
    with_marginals = cells
    for side in "ab":
        marginals = cells.groupBy("slot", side).agg(
            F.expr(f"double(sum(count)) AS total_{side}")
        )
        with_marginals = lookup_join(with_marginals, marginals, ["slot", side], "inner")
    # Cell proportions sum to one within each level, so their overall sum is the number of levels.
    pair_stats = with_marginals.groupBy("slot").agg(
        F.expr("sum(count) AS n"),
        *(
            F.expr(f"bigint(round(sum(count / total_{side}))) AS levels_{side}")
            for side in "ab"
        ),
        F.expr("sum(count / total_a * count / total_b) - 1 AS contingency"),
    )
    pair_names = create_literal_df(
        df.sparkSession,
        [(slot, *pair) for slot, pair in enumerate(pairs)],
        "slot int, column_a string, column_b string",
    )
    min_dof = "(least(levels_a, levels_b) - 1)"
    contingency = f"if(contingency < {literal(INDEPENDENCE_TOLERANCE)}, 0, contingency)"
    return (
        join_column_stats(pair_names, pair_stats)
        .fillna(0, ["n", "levels_a", "levels_b"])
        .selectExpr(
            "* EXCEPT (slot, contingency)",
            f"if({min_dof} > 0, n * {contingency}, NULL) AS chi_square",
            f"if({min_dof} > 0, sqrt({contingency} / {min_dof}), NULL) AS cramers_v",
        )
    )


def _pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null value pairs for each column pair, aggregating duplicate rows before exploding."""
    pairs = enumerate(combinations(range(len(columns)), 2))
    pair_indices = explode_rows(
        {"slot": str(slot), "i": str(i), "j": str(j)} for slot, (i, j) in pairs
    )
    row_counts = (
        df.groupBy(*columns)
        .count()
        .selectExpr("count", f"array({identifier_list(columns)}) AS row")
    )
    cells = row_counts.select("*", pair_indices).selectExpr(
        "slot", "row[i] AS a", "row[j] AS b", "count"
    )
    observed = cells.filter("a IS NOT NULL AND b IS NOT NULL")
    return observed.groupBy("slot", "a", "b").agg(F.expr("sum(count) AS count"))
