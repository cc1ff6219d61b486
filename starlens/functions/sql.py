"""Helpers for building expressions as SQL strings.

An expression that repeats across many columns is passed to Spark as a single string. Building it
from ``Column`` operators takes several JVM calls per operator, which adds up to seconds
for a wide table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | Decimal | None


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def array_of(items: Iterable[str]) -> str:
    """Combine SQL expressions into an array expression."""
    return f"array({', '.join(items)})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that have no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that emits one row per mapping of column name to SQL expression."""
    row_fields = (
        ", ".join(f"{row[name]} AS {quoted(name)}" for name in row) for row in rows
    )
    return F.inline(F.expr(array_of(f"struct({fields})" for fields in row_fields)))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    The optimizer inlines a regular column's expression into every downstream filter on it, but
    cannot inline a generator. A generator also starts a new method in the generated code, which
    keeps a wide projection under the JVM's method size limit for JIT compilation.
    """
    return F.explode(F.array(value))
