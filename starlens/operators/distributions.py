"""Frequency tables and the exact order statistics derived from them.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This
module instead counts rows per value and uses the cumulative counts to find the value at a given
position.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, literal, quoted
from starlens.functions.statistics import weighted_mean
from starlens.functions.types import is_low_cardinality, require_low_cardinality
from starlens.operators.frames import is_broadcastable, materialize_for_size_estimate
from starlens.operators.joins import lookup_join
from starlens.operators.melting import melt, slot_to_column_name
from starlens.operators.numbering import with_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values within about 0.1% of each other share a bucket; nulls sort first.
MAGNITUDE_BUCKET_SQL = (
    "coalesce(signum(value) * floor(1024 * log1p(abs(double(value)))), double('-inf'))"
)


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each ``value`` of a column per group, including nulls."""
    return df.groupBy(*by, F.expr(f"{quoted(column)} AS value")).count()


def column_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` of several numeric columns, by ``slot``."""
    return (
        melt(df, columns).filter("value IS NOT NULL").groupBy("slot", "value").count()
    )


def with_cumulative_counts(
    frequencies: DataFrame, by: Sequence[str] = (), weight: str = "count"
) -> DataFrame:
    """Add ``running`` and ``total`` counts to a frequency table, in ascending order of ``value``.

    Uses one window partition per group if the value type has low cardinality or the table is
    small. Otherwise, each group is split into buckets of similar values.
    """
    if is_low_cardinality(frequencies.schema["value"].dataType):
        return with_running_total(frequencies, weight, "value", by)
    frequencies = materialize_for_size_estimate(frequencies)
    if is_broadcastable(frequencies):
        return with_running_total(frequencies, weight, "value", by)
    # The struct is non-null even when its fields are null, so every bucket joins to its offset.
    bucket_keys = {
        "_group": F.struct(F.lit(0), *by),
        "_block": F.expr(MAGNITUDE_BUCKET_SQL),
    }
    bucketed_df = frequencies.withColumns(bucket_keys)
    return with_running_total(
        bucketed_df, weight, "value", ["_group"], ["_block"]
    ).drop(*bucket_keys)


def quantile(p: float) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the linearly interpolated value at p(n-1)."""
    position = f"{literal(Decimal(str(p)))} * (total - 1)"
    lower = _value_at_position_sql(f"floor({position})")
    upper = _value_at_position_sql(f"ceil({position})")
    return F.expr(f"{lower} + max({position} % 1) * ({upper} * 1.0 - {lower})")


def lower_median() -> Column:
    """Aggregate ``with_cumulative_counts`` output to the middle value (the lower if n is even)."""
    return F.expr(_value_at_position_sql("(total - 1) DIV 2"))


def compute_group_median(
    frequencies: DataFrame, by: Sequence[str], alias: str
) -> DataFrame:
    """Compute each group's lower median from non-null value counts at the same or a finer grain."""
    counts = frequencies.groupBy(*by, "value").agg(F.expr("sum(count) AS count"))
    return (
        with_cumulative_counts(counts, by).groupBy(*by).agg(lower_median().alias(alias))
    )


def with_ranks(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add ``overall_rank``, ``group_rank`` and ``percentile``, dropping rows with a null value.

    Ranks are descending, and ties share a rank and leave a gap. The percentile is the percentage
    of values less than or equal to the row's. All three are computed per distinct value and joined
    back, so neither the table nor a group is ever sorted in a single task.
    """
    non_null_df = df.filter(F.isnotnull(column))
    value = f"value AS {quoted(column)}"
    rank = "total - running + 1"
    group_ranks = with_cumulative_counts(value_frequencies(non_null_df, column, by), by)
    group_ranks = group_ranks.select(*by, *exprs(value, f"{rank} AS group_rank"))
    overall_ranks = with_cumulative_counts(
        value_frequencies(non_null_df, column)
    ).selectExpr(
        value, f"{rank} AS overall_rank", "100 * running / total AS percentile"
    )
    ranked_df = lookup_join(non_null_df, group_ranks, [*by, column], nulls_match=True)
    if is_low_cardinality(df.schema[column].dataType):
        return ranked_df.join(F.broadcast(overall_ranks), column, "left")
    return lookup_join(ranked_df, overall_ranks, [column])


def compute_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's distribution between two tables: counts, means and ``max_gap``.

    ``max_gap`` is the two-sample Kolmogorov-Smirnov statistic, the maximum distance between the
    two empirical CDFs. The columns must be decimals with a precision of at most five.
    """
    combined_df = melt(old_df, columns).selectExpr("*", "1L AS old", "0L AS new")
    combined_df = combined_df.union(
        melt(new_df, columns).selectExpr("*", "0L", "1L")
    ).filter("value IS NOT NULL")
    require_low_cardinality(combined_df.schema["value"].dataType, "each column")
    placeholder_df = old_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L", "0L"
    )
    counts = combined_df.union(placeholder_df).groupBy("slot", "value")
    counts = counts.agg(*exprs("sum(old) AS old", "sum(new) AS new"))
    old_cdf, new_cdf = (
        f"try_divide(sum({side}) OVER (PARTITION BY slot ORDER BY value),"
        f" sum({side}) OVER (PARTITION BY slot))"
        for side in ("old", "new")
    )
    drift = (
        counts.selectExpr("*", f"abs({old_cdf} - {new_cdf}) AS gap")
        .groupBy("slot")
        .agg(
            *exprs("sum(old) AS old_count", "sum(new) AS new_count"),
            weighted_mean("value", "old").alias("old_mean"),
            weighted_mean("value", "new").alias("new_mean"),
            F.expr("max(gap) AS max_gap"),
        )
    )
    return drift.select(slot_to_column_name(columns).alias("column_name"), "*").drop(
        "slot"
    )


def _value_at_position_sql(position: str) -> str:
    """Return SQL for the first value whose running count exceeds the zero-based ``position``."""
    return f"min(if(running > {position}, value, NULL))"
