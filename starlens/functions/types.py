"""Precision and cardinality checks for Spark data types."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    ShortType,
)

# The sum of squares of a wider decimal could overflow Spark's 38 digits, or lose decimal places.
MAX_EXACT_PRECISION = 10
MAX_EXACT_SCALE = 6


def is_floating(dtype: DataType) -> bool:
    """Check whether a type is a binary floating-point type."""
    return isinstance(dtype, (DoubleType, FloatType))


def exact_scale(dtype: DataType) -> int | None:
    """Return a type's scale if its sums and squares can be computed exactly, otherwise None."""
    if isinstance(dtype, DecimalType):
        within_limits = (
            dtype.precision <= MAX_EXACT_PRECISION and dtype.scale <= MAX_EXACT_SCALE
        )
        return dtype.scale if within_limits else None
    return 0 if isinstance(dtype, (ByteType, ShortType, IntegerType)) else None


def is_low_cardinality(dtype: DataType) -> bool:
    """Check whether a type has at most 200,000 distinct values, few enough to fit in one task."""
    if isinstance(dtype, DecimalType):
        return dtype.precision <= 5
    return isinstance(dtype, (ByteType, ShortType))


def require_low_cardinality(dtype: DataType, description: str) -> None:
    """Raise ``ValueError`` unless the column's type guarantees low cardinality."""
    if not is_low_cardinality(dtype):
        raise ValueError(
            f"cast {description} to a decimal of at most five digits first"
        )
