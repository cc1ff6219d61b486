"""Row-wise expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.sql import literal, quoted


def is_complete(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``na.drop``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def true_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the names of the true SQL conditions, comma-separated in order; empty if none."""
    names = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(names)})")


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true."""
    return F.expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions))


def tuple_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns that is sensitive to null positions.

    Spark's hash functions skip nulls, so (a, null) and (null, a) would otherwise collide.
    """
    parts = (f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({', '.join(parts)})")
