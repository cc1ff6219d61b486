"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark would otherwise re-evaluate the expression for every element that a lambda processes.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_first(array: Column, count: int) -> Column:
    """Drop the first ``count`` elements of an array."""
    return F.slice(array, count + 1, F.size(array))


def indices_where(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(array, lambda element, i: F.when(predicate(element), i))
    )
