"""Transformations from staging rows to the star schema's dimension and fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.labels import map_label
from starlens.operators.cleaning import encode_ordinals, fill_mean, trim_or_empty
from starlens.operators.dimensions import build_dimension, lookup_key
from starlens.operators.frames import fold_case, gather_if_small, union_with_source
from starlens.operators.joins import lookup_join
from starlens.rules import ORDINAL_CODES, STANDARDISED_LABELS
from starlens.schema import (
    DIM_STUDENT,
    DIMENSIONS,
    FACT_COLUMNS,
    LOOKUP_ATTRIBUTES,
    MEASURES,
    MEMBER_TYPES,
    PROFILE_TYPES,
    REQUIRED_DIMENSIONS,
    TEXT,
    Dimension,
)
from starlens.sources.folders import materialize
from starlens.sources.store import TableStore

DimensionFrames = Mapping[Dimension, DataFrame]
# Column name -> lowercase label -> ordinal code, for income and distance.
OrdinalCodes = Mapping[str, Mapping[str, int]]

PROFILE_LABELS = tuple(name for name, dtype in PROFILE_TYPES.items() if dtype == TEXT)
WIDE_COLUMNS = ("student_id", *MEASURES, *LOOKUP_ATTRIBUTES, *PROFILE_TYPES)


def extract_dimension_values(
    cleaned: DataFrame, codes: OrdinalCodes = ORDINAL_CODES
) -> DimensionFrames:
    """Extract every dimension's attribute values from cleaned staging rows in a single pass.

    Unmapped income and distance values are imputed with the mean code here, but not in the facts.
    """
    encoded = encode_ordinals(fold_case(cleaned, ["learning_disabilities"]), codes)
    grouped = encoded.groupingSets(
        [dim.attributes for dim in DIMENSIONS], *MEMBER_TYPES
    )
    grouping_flags = (
        F.expr(f"grouping({dim.attributes[0]}) = 0 AS {dim.name}") for dim in DIMENSIONS
    )
    counts = gather_if_small(
        materialize(grouped.agg(F.expr("count(*) AS students"), *grouping_flags))
    )
    members = {dimension: counts.filter(dimension.name) for dimension in DIMENSIONS}
    members[DIM_STUDENT] = fill_mean(
        members[DIM_STUDENT], list(codes), weight="students"
    )
    return {
        dimension: df.select(*dimension.attributes) for dimension, df in members.items()
    }


def build_dimensions(
    cleaned: DataFrame, codes: OrdinalCodes = ORDINAL_CODES
) -> DimensionFrames:
    """Build the six dimension tables from cleaned staging rows."""
    values = extract_dimension_values(cleaned, codes)
    return {
        dim: build_dimension(df, dim.attributes, dim.key) for dim, df in values.items()
    }


def write_dimensions(dimensions: DimensionFrames, store: TableStore) -> DimensionFrames:
    """Overwrite the dimension tables and return DataFrames read back from the store."""
    written = store.write_all(
        {dimension.name: df for dimension, df in dimensions.items()}
    )
    return {dimension: written[dimension.name] for dimension in dimensions}


def with_dimension_keys(
    students: DataFrame,
    dimensions: DimensionFrames,
    codes: OrdinalCodes = ORDINAL_CODES,
) -> DataFrame:
    """Add each dimension's surrogate key to the staging rows, or null if no member matches."""
    for dimension, members in dimensions.items():
        join_keys = {
            attribute: _lookup_key_expr(attribute, codes)
            for attribute in dimension.attributes
        }
        students = lookup_key(students, members, join_keys, dimension.key)
    return students


def build_facts(
    students: DataFrame,
    dimensions: DimensionFrames,
    codes: OrdinalCodes = ORDINAL_CODES,
) -> DataFrame:
    """Build one fact per student with a non-null ID, with a foreign key to each given dimension."""
    facts = (
        with_dimension_keys(
            students.filter("student_id IS NOT NULL"), dimensions, codes
        )
        .transform(fold_case, PROFILE_LABELS)
        .transform(trim_or_empty, PROFILE_LABELS)
        .transform(encode_ordinals, codes)
    )
    return facts.select(*(name for name in FACT_COLUMNS if name in facts.columns))


def with_member_attributes(
    facts: DataFrame, dimensions: DimensionFrames, how: str = "inner"
) -> DataFrame:
    """Join facts to the five required dimensions. An ``inner`` join drops unmatched facts."""
    for dimension in REQUIRED_DIMENSIONS:
        facts = lookup_join(facts, dimensions[dimension], [dimension.key], how)
    return facts


def union_dimensions(dimensions: DimensionFrames, *leading_columns: str) -> DataFrame:
    """Union the dimensions and select ``dimension``, ``leading_columns`` and the attributes.

    Each dimension's surrogate key is renamed to ``member_id``.
    """
    unioned = union_with_source(
        {
            dim.name: df.withColumnRenamed(dim.key, "member_id")
            for dim, df in dimensions.items()
        },
        "dimension",
    )
    attributes = [name for name in MEMBER_TYPES if name in unioned.columns]
    return unioned.select("dimension", *leading_columns, *attributes)


def _lookup_key_expr(attribute: str, codes: OrdinalCodes) -> Column:
    """Build the join key for a dimension attribute, trimming only columns that cleaning trims."""
    if attribute in codes:
        return map_label(F.lower(attribute), codes[attribute])
    return F.trim(attribute) if attribute in STANDARDISED_LABELS else F.col(attribute)
