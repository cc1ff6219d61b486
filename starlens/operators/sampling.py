"""Stratified sampling and raking (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.functions.sql import exprs, literal, literal_list, quoted
from starlens.operators.frames import gather_if_small, create_literal_df
from starlens.operators.joins import lookup_join
from starlens.operators.numbering import top_n_per_group
from starlens.sources.folders import materialize, get_shared_root, stored_briefly

# Inline factors in the query plan if the margins after the first have at most this many combinations.
MAX_INLINE_COMBINATIONS = 5000


def stratified_sample(
    df: DataFrame, by: Sequence[str], id_column: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group and add their sampling ``weight``.

    Selects the rows with the lowest seeded hash of ``id_column``, which must be unique, so the
    sample is independent of input order and partitioning.
    """
    order_by = f"xxhash64({seed}, {quoted(id_column)}), {quoted(id_column)}"
    sampled_df = top_n_per_group(df, by, order_by, sample_size, "_draw").drop("_draw")
    group_key = F.struct(*by).alias("_group")
    weights_df = df.groupBy(*by).agg(
        F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    weights_df = weights_df.select(group_key, "weight").hint("merge")
    return sampled_df.select("*", group_key).join(weights_df, "_group").drop("_group")


def rake(
    df: DataFrame,
    is_sampled: Column,
    margins: Sequence[str],
    num_iterations: int,
    max_inline: int = MAX_INLINE_COMBINATIONS,
) -> DataFrame:
    """Return the sampled rows with a ``weight`` calibrated to the marginal totals of ``df``.

    Uses iterative proportional fitting. Each iteration processes the margins in order and scales
    each level's weights to its population count. Null is treated as a level, levels with no sampled
    rows are ignored, and the weights sum to the total row count.

    Iterations run on aggregated cells (combinations of levels) rather than rows. Put the margin with
    the highest cardinality first: if the others have few combinations, an iteration is a single pass.
    """
    if num_iterations < 1:
        raise ValueError("raking takes at least one sweep")
    count_exprs = F.expr("count(*) AS _rows"), F.count_if(is_sampled).alias("_chosen")
    cells_df = gather_if_small(materialize(df.groupBy(*margins).agg(*count_exprs)))
    sum_exprs = exprs("sum(_rows) AS _rows", "sum(_chosen) AS _chosen")
    combinations_df = cells_df.groupBy(*margins[1:]).agg(*sum_exprs)
    combinations = combinations_df.take(max_inline + 1) if len(margins) > 1 else []
    sampled_df = df.filter(is_sampled)
    if not 0 < len(combinations) <= max_inline:
        if sampled_df.isEmpty():
            return sampled_df.withColumn("weight", F.lit(1.0))
        return lookup_join(
            sampled_df,
            _rake_by_joins(cells_df, margins, num_iterations),
            margins,
            nulls_match=True,
        )
    return _rake_inline(sampled_df, cells_df, margins, combinations, num_iterations)


def _rake_inline(
    sampled_df: DataFrame,
    cells_df: DataFrame,
    margins: Sequence[str],
    combinations: list[Row],
    num_iterations: int,
) -> DataFrame:
    """Weight each row by its first-margin factor times the inlined factor for its other margins."""
    first_margin, *other_margins = margins
    index_df = create_literal_df(
        sampled_df.sparkSession,
        [
            (*combination[: len(other_margins)], i)
            for i, combination in enumerate(combinations)
        ],
        StructType([cells_df.schema[name] for name in other_margins]).add(
            "_slot", "integer"
        ),
    )
    levels_df = (
        lookup_join(cells_df, index_df, other_margins, nulls_match=True)
        .groupBy(first_margin)
        .agg(*exprs("sum(_rows) AS target", "collect_list((_slot, _chosen)) AS cells"))
        .filter("exists(cells, cell -> cell._chosen > 0)")
    )
    levels_df = gather_if_small(materialize(levels_df))
    row_counts = np.array(
        [combination["_rows"] for combination in combinations], dtype=float
    )
    encoded_margins = [
        _encode_levels([combination[name] for combination in combinations])
        for name in other_margins
    ]

    factors = np.ones(len(combinations))
    for _ in range(num_iterations):
        # Fit the first margin in Spark. The others only need the total weight per combination.
        fitted_df = _fit_first_margin(levels_df, factors)
        weight_sums = _sum_weights_per_combination(fitted_df, len(combinations))
        previous_factors = factors
        for level_codes in encoded_margins:
            factors = factors * _compute_adjustment_factors(
                level_codes, weight_sums * factors, row_counts
            )
        if _has_converged(previous_factors, factors):
            break

    sampled_df = lookup_join(
        sampled_df,
        fitted_df.select(first_margin, "_factor"),
        [first_margin],
        nulls_match=True,
    )
    weight = F.expr(f"_factor * array({literal_list(factors)})[_slot]")
    weighted_df = lookup_join(
        sampled_df, index_df, other_margins, nulls_match=True
    ).withColumn("weight", weight)
    return weighted_df.drop("_factor", "_slot")


def _fit_first_margin(levels_df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add the ``_factor`` that scales each level to its target, given the combination factors."""
    weight_sql = f"cell._chosen * array({literal_list(factors)})[cell._slot]"
    total_weight_sql = f"aggregate(cells, 0D, (total, cell) -> total + {weight_sql})"
    return levels_df.selectExpr("*", f"target / {total_weight_sql} AS _factor")


def _sum_weights_per_combination(
    fitted_df: DataFrame, num_combinations: int
) -> np.ndarray:
    """Sum the sample weights per combination, excluding the combination's own factor."""
    cells_df = fitted_df.selectExpr("_factor", "inline(cells)")
    totals = dict(
        cells_df.groupBy("_slot").agg(F.expr("sum(_factor * _chosen)")).collect()
    )
    return np.array([totals.get(i, 0.0) for i in range(num_combinations)])


def _has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    """Check whether the factors are unchanged up to scale, making further iterations redundant."""
    return np.allclose(
        previous * current.sum(), current * previous.sum(), rtol=1e-13, atol=0
    )


def _encode_levels(values: list) -> np.ndarray:
    codes = {value: code for code, value in enumerate(dict.fromkeys(values))}
    return np.array([codes[value] for value in values])


def _compute_adjustment_factors(
    level_codes: np.ndarray, weights: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Return the ratio of target to current weight for each combination's level."""
    current_totals = np.bincount(level_codes, weights)
    targets = np.where(current_totals > 0, np.bincount(level_codes, row_counts), 0)
    scaled_targets = targets * row_counts.sum() / max(targets.sum(), 1)
    return (scaled_targets / np.where(current_totals > 0, current_totals, 1))[
        level_codes
    ]


def _rake_by_joins(
    cells_df: DataFrame, margins: Sequence[str], num_iterations: int
) -> DataFrame:
    """Compute cell weights at any cardinality, with one aggregation and join per margin and iteration."""
    cells_df = cells_df.withColumn("weight", F.lit(1.0))
    adjustment = F.expr(
        "coalesce(try_divide(sum(_rows), sum(_chosen * weight)), 0) AS _factor"
    )
    root = get_shared_root(cells_df.sparkSession)
    with ExitStack() as stack:
        for margin in [*margins] * num_iterations:
            factors_df = cells_df.groupBy(margin).agg(adjustment)
            scaled_df = lookup_join(cells_df, factors_df, [margin], nulls_match=True)
            scaled_df = scaled_df.withColumn("weight", F.expr("weight * _factor")).drop(
                "_factor"
            )
            # Release each intermediate result as soon as the next one is written.
            with stack.pop_all():
                cells_df = stack.enter_context(stored_briefly(scaled_df, root))
        (scale,) = cells_df.agg(adjustment).first()
        return materialize(
            cells_df.select(*margins, F.expr(f"weight * {literal(scale)} AS weight"))
        )
