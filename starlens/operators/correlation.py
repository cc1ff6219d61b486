"""Correlation and least-squares regression for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median_low

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import array_of, literal, literal_list, quoted
from starlens.functions.statistics import pearson
from starlens.operators.cleaning import drop_incomplete
from starlens.operators.frames import create_literal_df

ORIGIN_SAMPLE_ROWS = 101
# Values equal to this many decimal places differ only by rounding error and count as ties.
TIE_DIGITS = 12
# Predictors whose correlation matrix has a smaller eigenvalue are linearly dependent.
SINGULAR_EIGENVALUE = 1e-11
COEFFICIENT_SCHEMA = (
    "term string, coefficient double, std_error double, r_squared double, n bigint"
)


def comoments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n``, ``means`` and the centred cross-product matrix ``products``.

    Rows with missing values are excluded. Plain sums are several times faster than one running
    covariance per pair. Each column is first shifted by a sample median, which preserves precision
    and makes the sums of a constant column exactly zero.
    """
    complete_df = drop_incomplete(df, columns).selectExpr(
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns))
    )
    sample = complete_df.take(ORIGIN_SAMPLE_ROWS)
    slots = range(len(columns))
    origins = [
        literal(median_low(row[i] for row in sample) if sample else 0.0) for i in slots
    ]
    sums = array_of(f"sum(x{i})" for i in slots)
    # Symmetric entries use identical expressions, so Spark computes each sum once.
    raw_products = array_of(
        array_of(f"sum(x{min(i, j)} * x{max(i, j)})" for j in slots) for i in slots
    )
    shifted_df = complete_df.selectExpr(
        *(f"x{i} - {origins[i]} AS x{i}" for i in slots)
    )
    return shifted_df.selectExpr(
        "count(*) AS n", f"{sums} AS sums", f"{raw_products} AS raw"
    ).selectExpr(
        "n",
        f"zip_with(sums, {array_of(origins)}, (s, origin) -> origin + s / n) AS means",
        "transform(raw, (r, i) -> transform(r, (p, j) -> p - sums[i] * sums[j] / n)) AS products",
    )


def correlations(
    df: DataFrame, columns: Sequence[str], pairwise: bool = False
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of column names ``x`` and ``y``.

    ``r`` is null if either column is constant. Missing values are handled by listwise deletion,
    or by the more expensive pairwise deletion if ``pairwise`` is set.
    """
    if pairwise:
        matrix = F.array(
            *(F.array(*(pearson(*sorted((x, y))) for y in columns)) for x in columns)
        )
        stats = df.agg(matrix.alias("matrix"))
        r = "matrix[i][j]"
    else:
        ratio = "products[i][j] / sqrt(products[i][i] * products[j][j])"
        has_variance = "products[i][i] > 0 AND products[j][j] > 0"
        stats = comoments(df, columns)
        r = f"if({has_variance}, greatest(-1, least(1, {ratio})), NULL)"
    names = f"posexplode(array({literal_list(columns)}))"
    pairs = stats.selectExpr("*", f"{names} AS (i, x)").selectExpr(
        "*", f"{names} AS (j, y)"
    )
    return pairs.selectExpr("x", "y", f"{r} AS r")


def rank_by_correlation(
    df: DataFrame, columns: Sequence[str], target: str, pairwise: bool = False
) -> DataFrame:
    """Return each ``factor`` with its ``r`` and ``position``, ranked by descending signed r."""
    matrix = correlations(df, list(dict.fromkeys([*columns, target])), pairwise)
    factors = matrix.filter(f"y = {literal(target)} AND x IN ({literal_list(columns)})")
    order_by = f"round(r, {TIE_DIGITS}) DESC NULLS LAST, x"
    return factors.selectExpr(
        "x AS factor",
        "r",
        f"row_number() OVER (PARTITION BY y ORDER BY {order_by}) AS position",
    )


def least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept, returning one row per ``term``.

    Co-moments are computed in one pass; only the normal equations, one per predictor, are solved
    on the driver. Estimates are null if there are too few rows or the solution is not unique.
    """
    n, means, products = comoments(df, [*predictors, target]).first()
    terms = [*predictors, "intercept"]
    estimates = n > len(terms) and _solve_normal_equations(
        n, np.array(means), np.array(products)
    )
    rows = zip(terms, estimates or [(None, None, None)] * len(terms))
    return create_literal_df(
        df.sparkSession, [(term, *row, n) for term, row in rows], COEFFICIENT_SCHEMA
    )


def _solve_normal_equations(
    n: int, means: np.ndarray, products: np.ndarray
) -> list[tuple] | None:
    """Return (coefficient, standard error, R-squared) per term. The target is the last variable."""
    xx = products[:-1, :-1]
    xy = products[:-1, -1]
    yy = products[-1, -1]
    x_means = means[:-1]
    if np.diag(xx).min() <= 0:
        return None
    scale = np.sqrt(np.outer(np.diag(xx), np.diag(xx)))
    if np.linalg.eigvalsh(xx / scale)[0] < SINGULAR_EIGENVALUE:
        return None
    inverse = np.linalg.inv(xx / scale) / scale
    slopes = inverse @ xy
    residual_ss = max(yy - slopes @ xy, 0.0)
    variances = np.append(np.diag(inverse), 1 / n + x_means @ inverse @ x_means)
    std_errors = np.sqrt(variances * residual_ss / (n - len(means)))
    r_squared = 1 - residual_ss / yy if yy > 0 else None
    coefficients = np.append(slopes, means[-1] - slopes @ x_means)
    return [
        (coef, std_error, r_squared)
        for coef, std_error in zip(coefficients, std_errors)
    ]
