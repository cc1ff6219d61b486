"""Statistical aggregates whose built-in versions lose precision or fail on edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.sql import quoted


def mean(column: str) -> Column:
    """Compute the mean as a double. ``avg`` of a decimal keeps only four extra decimal places."""
    return F.expr(f"avg(double({quoted(column)}))")


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the mean of a frequency table's non-null values, or null if there are none."""
    count, total, _ = _power_sums(value, weight)
    return F.expr(f"double({total}) / {count}")


def weighted_variance(value: str, weight: str) -> Column:
    """Compute the population variance of a frequency table of decimals, using exact sums."""
    count, total, sum_squares = _power_sums(value, weight)
    return F.expr(
        f"double({count} * {sum_squares} - {total} * {total}) / {count} / {count}"
    )


def pearson(x: str, y: str) -> Column:
    """Compute Pearson's r over pairwise-complete rows; return null unless both columns vary.

    The built-in ``corr`` raises an error for a constant column in ANSI mode.
    """
    args = _regression_arguments(x, y)
    r = f"regr_sxy({args}) / sqrt(regr_sxx({args}) * regr_syy({args}))"
    return F.expr(
        f"if({_is_non_constant(x, y)} AND {_is_non_constant(y, x)}, greatest(-1, least(1, {r})), NULL)"
    )


def trend_line(x: str, y: str) -> Column:
    """Fit y on x by least squares and return a struct of ``n``, ``slope`` and ``intercept``.

    Uses only pairwise-complete rows. Slope and intercept are null unless x varies among them.
    """
    args = _regression_arguments(x, y)
    slope = f"if({_is_non_constant(x, y)}, regr_sxy({args}) / regr_sxx({args}), NULL)"
    return F.expr(f"""struct(
            regr_count({args}) AS n,
            {slope} AS slope,
            regr_avgy({args}) - {slope} * regr_avgx({args}) AS intercept
        )""")


def _power_sums(value: str, weight: str) -> tuple[str, str, str]:
    value, weight = quoted(value), quoted(weight)
    return (
        f"nullif(sum(if({value} IS NULL, 0, {weight})), 0)",
        f"sum({value} * {weight})",
        f"sum({value} * {value} * {weight})",
    )


def _regression_arguments(x: str, y: str) -> str:
    return f"double({quoted(y)}), double({quoted(x)})"


def _is_non_constant(column: str, other_column: str) -> str:
    """Compare min and max, because a constant column's computed variance may not be exactly 0."""
    paired = f"if({quoted(other_column)} IS NULL, NULL, double({quoted(column)}))"
    return f"min({paired}) < max({paired})"
