"""Row-wise numeric expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.sql import literal, quoted


@dataclass(frozen=True)
class Bins:
    """Labeled bins defined by ascending edges.

    Bins are right-inclusive, and the first also includes its lower edge. Nulls and out-of-range
    values get the ``outside`` label.
    """

    edges: tuple[int | float, ...]
    labels: tuple[str, ...]
    outside: str

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or sorted(set(self.edges)) != list(
            self.edges
        ):
            raise ValueError(
                "bands need ascending edges, one more than there are labels"
            )


def band(column: str, bins: Bins) -> Column:
    """Return the label of the bin that contains the column's value."""
    lower = literal(bins.edges[0])
    cases = " ".join(
        f"WHEN {quoted(column)} BETWEEN {lower} AND {literal(upper)} THEN {literal(label)}"
        for upper, label in zip(bins.edges[1:], bins.labels)
    )
    return F.expr(f"CASE {cases} ELSE {literal(bins.outside)} END")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null ``columns`` as a double, or null if all are null.

    Decimals are summed exactly before the cast, so rows with equal sums get equal means.
    """
    total = " + ".join(f"coalesce({quoted(name)}, 0)" for name in columns)
    non_null_count = " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns)
    return F.expr(f"try_divide(double({total}), {non_null_count})")


def rounded_percent(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded exactly (half up) to one decimal."""
    count, total = quoted(count), quoted(total)
    return F.expr(
        f"CAST(((2000 * {count} + {total}) DIV (2 * {total})) * 0.1 AS DECIMAL(4, 1))"
    )


def zero_if_tiny(column: str, tolerance: float = 1e-9) -> Column:
    """Replace floating-point noise (absolute value below ``tolerance``) with 0."""
    return F.expr(
        f"if(abs({quoted(column)}) < {literal(tolerance)}, 0, {quoted(column)})"
    )
