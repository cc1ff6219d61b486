"""Maintain the warehouse incrementally, without a full rebuild.

Each job writes new versions of the tables it changes. Set ``output_dir`` to ``data_dir`` to
replace the existing tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.rows import count_true, is_complete
from starlens.operators.cleaning import (
    dedupe_keep_first,
    drop_incomplete,
    insert_select,
)
from starlens.operators.dimensions import (
    lookup_key,
    find_new_members,
    map_to_surviving_keys,
)
from starlens.operators.frames import (
    gather_if_small,
    create_literal_df,
    materialize_for_size_estimate,
    spread,
)
from starlens.operators.joins import lookup_join, bloom_lookup_join
from starlens.operators.matching import union_sides, count_rows_by_side
from starlens.operators.quality import count_table_rows
from starlens.plans.staging import clean_staging
from starlens.plans.star import (
    WIDE_COLUMNS,
    DimensionFrames,
    build_facts,
    extract_dimension_values,
    union_dimensions,
    with_dimension_keys,
    with_member_attributes,
    write_dimensions,
)
from starlens.schema import (
    DIM_MOTIVATION,
    DIM_STUDENT,
    DIMENSION_KEYS,
    FACT_COLUMNS,
    REQUIRED_DIMENSIONS,
    REQUIRED_FACT_COLUMNS,
)
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_dimensions, scan_staging, scan_table

log = logging.getLogger(__name__)


def merge_facts(
    existing_facts: DataFrame,
    students: DataFrame,
    dimensions: DimensionFrames,
    store: TableStore,
) -> DataFrame:
    """Upsert facts for the given students, setting ``origin`` to inserted, updated or kept.

    A new fact replaces all existing facts for its student. A fact missing a required value is
    written to ``held_back_facts`` instead and replaces nothing. Matching students are found using
    only their ids, and few rows other than theirs are shuffled.
    """
    candidates = build_facts(students, dimensions)
    has_required_values = is_complete(REQUIRED_FACT_COLUMNS)
    new_facts, _ = store.write_split(
        candidates, has_required_values, "new_facts", "held_back_facts"
    )
    facts = union_sides(existing_facts, new_facts)
    matched_ids = count_rows_by_side(facts, ["student_id"]).filter(
        "left_rows > 0 AND right_rows > 0"
    )
    replaced_ids = materialize_for_size_estimate(
        matched_ids.selectExpr("student_id", "true AS replaced")
    )
    merged_df = bloom_lookup_join(facts, replaced_ids, ["student_id"]).filter(
        "NOT is_left OR replaced IS NULL"
    )
    origin_expr = "if(is_left, 'kept', if(replaced, 'updated', 'inserted')) AS origin"
    return merged_df.selectExpr(*FACT_COLUMNS, origin_expr)


def extend_dimensions(
    existing_dims: DimensionFrames, cleaned_df: DataFrame, store: TableStore
) -> DimensionFrames:
    """Add new members from the cleaned students to the dimensions and write the result."""
    extended_dims = {
        dim: insert_select(
            existing_dims[dim],
            find_new_members(existing_dims[dim], values, dim.attributes, dim.key),
        )
        for dim, values in extract_dimension_values(cleaned_df).items()
    }
    return write_dimensions(extended_dims, store)


def dedupe_members(dimensions: DimensionFrames) -> DimensionFrames:
    """Deduplicate dimension members case-insensitively, keeping the lowest key of each."""
    deduped_dims = {
        dim: dedupe_keep_first(
            gather_if_small(df), dim.attributes, dim.key, ignore_case=True
        )
        for dim, df in dimensions.items()
    }
    return {dimension: df.drop("copies") for dimension, df in deduped_dims.items()}


def rekey_facts(facts: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Remap foreign keys to those ``dedupe_members`` keeps, counting changes in ``changed_ids``."""
    for dim, members in dimensions.items():
        key_mapping = map_to_surviving_keys(
            members, dim.attributes, dim.key, f"new_{dim.key}"
        )
        facts = lookup_join(facts, key_mapping, [dim.key])
    changed_count = count_true(
        f"new_{key} IS NOT NULL" for key in DIMENSION_KEYS
    ).alias("changed_ids")
    rekeyed_df = facts.withColumns(
        {key: F.coalesce(f"new_{key}", key) for key in DIMENSION_KEYS}
    )
    return rekeyed_df.select(*FACT_COLUMNS, changed_count)


def backfill_profiles(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Backfill null or orphaned profile keys, setting ``status`` to kept, filled or unmatched."""
    key = DIM_STUDENT.key
    facts = lookup_join(
        facts, members.selectExpr(key, f"{key} AS valid_key"), [key]
    ).drop(key)
    facts = lookup_key(
        facts, members, {name: F.col(name) for name in DIM_STUDENT.attributes}, key
    )
    status_expr = f"""CASE WHEN valid_key IS NOT NULL THEN 'kept'
        WHEN {key} IS NOT NULL THEN 'filled' ELSE 'unmatched' END"""
    backfilled_df = facts.withColumns(
        {"status": F.expr(status_expr), key: F.coalesce("valid_key", key)}
    )
    return backfilled_df.select(*FACT_COLUMNS, "status")


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged student's keys in the six stored dimensions; unmatched keys are null."""
    keyed_df = with_dimension_keys(
        scan_staging(spark, data_dir), scan_dimensions(spark, data_dir)
    )
    return keyed_df.select("student_id", *DIMENSION_KEYS)


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts built from cleaned staging data and the five required stored dimensions.

    Nothing is purged, so a null key indicates a member that ``dimensions_extend`` has yet to add.
    """
    cleaned_df = clean_staging(scan_staging(spark, data_dir))
    return build_facts(
        cleaned_df, scan_dimensions(spark, data_dir, REQUIRED_DIMENSIONS)
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert this term's students into ``fact_exam``, marking rows as inserted, updated or kept.

    The status column, ``origin``, is returned but not stored.
    """
    store = TableStore(spark, output_dir)
    existing_facts = scan_table(spark, data_dir, "fact_exam")
    staging_df = spread(scan_staging(spark, data_dir), "student_id")
    merged_df = merge_facts(
        existing_facts, staging_df, scan_dimensions(spark, data_dir), store
    )
    return store.write_marked("fact_exam", merged_df, "origin")


def dimensions_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add this term's new members to the six dimensions, preserving all existing keys.

    Returns all members; ``stored_id`` is null for new ones.
    """
    cleaned_df = clean_staging(scan_staging(spark, data_dir))
    existing_dims = scan_dimensions(spark, data_dir)
    extended_dims = extend_dimensions(
        existing_dims, cleaned_df, TableStore(spark, output_dir)
    )
    members = union_dimensions(extended_dims, "member_id")
    existing_keys = union_dimensions(
        {dim: df.select(dim.key) for dim, df in existing_dims.items()}, "member_id"
    )
    existing_keys = existing_keys.selectExpr("*", "member_id AS stored_id")
    joined_df = lookup_join(members, existing_keys, ["dimension", "member_id"])
    return joined_df.select(
        *existing_keys.columns, *members.drop(*existing_keys.columns).columns
    )


def dimensions_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the student and motivation dimensions, keeping each member's lowest key.

    Run ``fact_rekey_duplicates`` first, or facts that reference removed members will be orphaned.
    """
    existing_dims = scan_dimensions(spark, data_dir, [DIM_STUDENT, DIM_MOTIVATION])
    deduped_dims = write_dimensions(
        dedupe_members(existing_dims), TableStore(spark, output_dir)
    )
    return union_dimensions(deduped_dims, "member_id")


def fact_rekey_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap facts to the lowest key of each duplicate member and count changed keys per fact."""
    facts = rekey_facts(
        scan_table(spark, data_dir, "fact_exam"), scan_dimensions(spark, data_dir)
    )
    return TableStore(spark, output_dir).write_marked("fact_exam", facts, "changed_ids")


def fact_profile_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill null or orphaned student profile keys in ``fact_exam``.

    ``status`` shows whether the key was kept, filled from the fact's own attributes, or unmatched.
    """
    members = scan_table(spark, data_dir, DIM_STUDENT.name)
    backfilled_df = backfill_profiles(scan_table(spark, data_dir, "fact_exam"), members)
    TableStore(spark, output_dir).write(
        "fact_exam", backfilled_df.select(*FACT_COLUMNS)
    )
    return backfilled_df


def fact_purge_incomplete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete facts missing a required value and write the row counts to ``purge_summary``."""
    store = TableStore(spark, output_dir)
    existing_facts = scan_table(spark, data_dir, "fact_exam")
    complete_facts = store.write(
        "fact_exam", drop_incomplete(existing_facts, REQUIRED_FACT_COLUMNS)
    )
    row_counts = dict(
        count_table_rows({"stored": existing_facts, "kept": complete_facts}).collect()
    )
    deleted_count = row_counts["stored"] - row_counts["kept"]
    log.info("purged %d of %d facts", deleted_count, row_counts["stored"])
    summary = create_literal_df(
        spark, [(deleted_count, row_counts["kept"])], "deleted bigint, kept bigint"
    )
    store.write("purge_summary", summary)
    return complete_facts


def fact_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table, for tools that cannot join.

    The plain Parquet directory ``exam_results`` always contains only the latest export.
    """
    dimensions = scan_dimensions(spark, data_dir, REQUIRED_DIMENSIONS)
    wide_df = with_member_attributes(
        scan_table(spark, data_dir, "fact_exam"), dimensions
    )
    return TableStore(spark, output_dir).export(
        "exam_results", wide_df.select(*WIDE_COLUMNS)
    )
