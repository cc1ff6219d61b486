"""Data cleaning transformations. Each returns a new DataFrame without modifying its input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from starlens.functions.labels import encode_ordinal, normalize_label, repaired
from starlens.functions.rows import is_complete
from starlens.functions.sql import Scalar, quoted
from starlens.functions.types import exact_scale, is_floating
from starlens.operators.frames import with_global_aggregates, fold_case


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Set columns where the condition is true, preserving their types, like SQL UPDATE."""
    values = {
        name: value.cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    if condition is not None:
        values = {
            name: F.when(condition, new).otherwise(df[name])
            for name, new in values.items()
        }
    return df.withColumns(values)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is null, like SQL DELETE."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def insert_select(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Append rows by column name, cast to the target types. Missing columns are set to null."""
    types = dict(target_df.dtypes)
    casts = (
        f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
        for name in source_df.columns
    )
    return target_df.unionByName(source_df.selectExpr(*casts), allowMissingColumns=True)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a value, so it propagates to a mean or maximum."""
    float_columns = [field.name for field in df.schema if is_floating(field.dataType)]
    cleaned = (
        F.expr(f"if(isnan({name}), NULL, {name})")
        for name in map(quoted, float_columns)
    )
    return df.withColumns(dict(zip(float_columns, cleaned)))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(columns or df.columns))


def fill_constant(df: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls in the given columns with constants."""
    return update_where(
        df, {name: F.coalesce(name, F.lit(values[name])) for name in values}
    )


def fill_mean(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Impute nulls with the column mean, rounded half away from zero to the column's type.

    All means are computed in one pass. An all-null column stays null. For pre-aggregated input,
    ``weight`` names the column holding the number of records each row represents.
    """
    types = {name: df.schema[name].dataType for name in columns}
    means = {
        f"_mean_{name}": _rounded_mean(name, dtype, weight)
        for name, dtype in types.items()
    }
    imputed = {name: F.coalesce(name, f"_mean_{name}") for name in columns}
    return with_global_aggregates(df, means).withColumns(imputed).drop(*means)


def replace_values(df: DataFrame, column: str, typos: Mapping[str, str]) -> DataFrame:
    """Correct values matching a lowercase key of ``typos``, ignoring case but without trimming."""
    return df.withColumn(column, repaired(column, typos))


def normalize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase and trim the given string columns."""
    return df.withColumns({name: normalize_label(name) for name in columns})


def trim_or_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given string columns and replace nulls with the empty string."""
    return df.withColumns(
        {name: F.expr(f"coalesce(trim({quoted(name)}), '')") for name in columns}
    )


def encode_ordinals(df: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Ordinal-encode the columns in ``codes``. Unmapped labels become null."""
    return df.withColumns(
        {name: encode_ordinal(name, mapping) for name, mapping in codes.items()}
    )


def encode_ordinal_mean(
    df: DataFrame, codes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Apply ``encode_ordinals``, imputing unmapped labels with the mean code of the other rows."""
    return fill_mean(encode_ordinals(df, codes), list(codes))


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], id_column: str, ignore_case: bool = False
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest id and its original values.

    Null keys compare equal. An added ``copies`` column holds each group's row count. Duplicates
    are partially aggregated before the shuffle, so heavily duplicated keys do not cause skew.
    """
    copies = F.expr("count(*) AS copies")
    if not ignore_case and {*keys, id_column} == set(df.columns):
        deduped_df = df.groupBy(*keys).agg(F.min(id_column).alias(id_column), copies)
        return deduped_df.select(*df.columns, "copies")
    packed_df = df.withColumn("_row", F.struct("*"))
    grouped = (fold_case(packed_df, keys) if ignore_case else packed_df).groupBy(*keys)
    return grouped.agg(F.min_by("_row", id_column).alias("_row"), copies).select(
        "_row.*", "copies"
    )


def _rounded_mean(column: str, dtype: DataType, weight: str | None) -> Column:
    """Return an aggregate expression for the mean, rounded to the column's type.

    ``avg`` rounds the quotient to a few decimal places first, which can cause a double rounding
    error. Truncating to one extra decimal place before rounding avoids this.
    """
    value = quoted(column)
    sql_type = dtype.simpleString()
    scale = exact_scale(dtype)
    weighting = f" * {quoted(weight)}" if weight else ""
    count = f"nullif(sum(int({value} IS NOT NULL){weighting}), 0)"
    if scale is None:
        mean = (
            f"sum(double({value}){weighting}) / {count}" if weight else f"avg({value})"
        )
        mean = f"round({mean})" if isinstance(dtype, IntegralType) else mean
        return F.expr(f"CAST({mean} AS {sql_type})")
    scaled_sum = (
        f"sum(CAST({value} AS DECIMAL(38, {scale})){weighting}) * {10 ** (scale + 1)}"
    )
    truncated_mean = f"({scaled_sum} DIV {count}) * 1E-{scale + 1}BD"
    return F.expr(f"CAST(round({truncated_mean}, {scale}) AS {sql_type})")
