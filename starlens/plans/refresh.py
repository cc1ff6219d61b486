"""End-to-end refresh and repair jobs that maintain the warehouse without a full rebuild.

Both jobs are idempotent and overwrite tables in an order that preserves referential integrity
between facts and dimensions, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.cleaning import drop_incomplete
from starlens.operators.frames import spread
from starlens.operators.joins import lookup_join
from starlens.operators.quality import count_table_rows
from starlens.plans.maintenance import (
    backfill_profiles,
    dedupe_members,
    extend_dimensions,
    merge_facts,
    rekey_facts,
)
from starlens.plans.reports import publish_reports
from starlens.plans.staging import apply_changes, clean_staging_with_stats
from starlens.plans.star import (
    WIDE_COLUMNS,
    DimensionFrames,
    with_member_attributes,
    write_dimensions,
)
from starlens.plans.validation import validate_star
from starlens.schema import (
    DIM_STUDENT,
    FACT_COLUMNS,
    REQUIRED_FACT_COLUMNS,
    STAGING_COLUMNS,
)
from starlens.session import run_in_parallel
from starlens.sources.folders import materialize, materialize_all
from starlens.sources.store import Database, TableStore
from starlens.sources.tables import scan_dimensions, scan_staging, scan_table

CHECK_KEY_COLUMNS = ["check_name", "table_name"]


def refresh_warehouse(
    staging: DataFrame,
    changes: DataFrame,
    facts: DataFrame,
    dimensions: DimensionFrames,
    store: TableStore,
) -> tuple[DataFrame, DimensionFrames]:
    """Apply changes, clean staging, extend dimensions, merge facts, validate, purge and report.

    Returns the facts, with an ``origin`` column, and the dimensions. ``refresh_summary`` records
    the number of students removed as outliers and the number of incomplete facts purged.
    """
    updated_staging = materialize(
        apply_changes(staging, changes).select(*STAGING_COLUMNS)
    )
    stats, cleaned = clean_staging_with_stats(updated_staging)
    cleaned = store.write("clean_staging", spread(cleaned, "student_id"))
    dimensions = extend_dimensions(dimensions, cleaned, store)
    merged = materialize(merge_facts(facts, cleaned, dimensions, store))
    validate_star(merged.drop("origin"), dimensions, store)
    complete_facts = drop_incomplete(merged, REQUIRED_FACT_COLUMNS)
    facts = store.write_marked("fact_exam", complete_facts, "origin")
    summary = count_table_rows({"merged": merged, "kept": facts}).selectExpr(
        f"{stats.rows - stats.kept}L AS outliers",
        "max(row_count) - min(row_count) AS purged",
        "min(row_count) AS facts",
    )
    run_in_parallel(
        store.spark,
        lambda: store.write("refresh_summary", summary),
        lambda: publish_reports(facts, dimensions, store),
    )
    return facts, dimensions


def repair_warehouse(
    facts: DataFrame, dimensions: DimensionFrames, store: TableStore
) -> tuple[DataFrame, DimensionFrames]:
    """Re-key facts, deduplicate dimensions, backfill profiles and purge incomplete facts."""
    deduped = dict(
        zip(dimensions, materialize_all(*dedupe_members(dimensions).values()))
    )
    rekeyed = rekey_facts(facts, dimensions).select(*FACT_COLUMNS)
    backfilled = backfill_profiles(rekeyed, deduped[DIM_STUDENT]).select(*FACT_COLUMNS)
    facts = store.write("fact_exam", drop_incomplete(backfilled, REQUIRED_FACT_COLUMNS))
    return facts, write_dimensions(deduped, store)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the term's incremental refresh and return the facts with their dimension attributes.

    Students who were deleted, removed as outliers or excluded from the merge do not overwrite
    existing facts. Unmatched keys yield null attributes, and an unmatched profile key sets
    ``has_profile`` to false.
    """
    facts, dimensions = refresh_warehouse(
        scan_staging(spark, data_dir),
        scan_table(spark, data_dir, "student_changes"),
        scan_table(spark, data_dir, "fact_exam"),
        scan_dimensions(spark, data_dir),
        Database(spark, database, output_dir),
    )
    profiles = dimensions[DIM_STUDENT].selectExpr(DIM_STUDENT.key, "true AS is_member")
    wide_facts = lookup_join(
        with_member_attributes(facts, dimensions, "left"), profiles, [DIM_STUDENT.key]
    )
    return wide_facts.selectExpr(
        *WIDE_COLUMNS, "is_member IS NOT NULL AS has_profile", "origin"
    )


def warehouse_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Repair the warehouse and return each validation check's row count before and after.

    Duplicate facts, invalid values and orphan keys outside the profile dimension are left for
    manual review; the ``check_`` tables list the remaining violations.
    """
    facts = scan_table(spark, data_dir, "fact_exam")
    dimensions = scan_dimensions(spark, data_dir)
    store = Database(spark, database, output_dir)
    before, after = run_in_parallel(
        spark,
        lambda: validate_star(
            facts, dimensions, TableStore(spark, f"{store.path}/before_repair")
        ),
        lambda: validate_star(*repair_warehouse(facts, dimensions, store), store),
    )
    before = before.selectExpr(*CHECK_KEY_COLUMNS, "row_count AS count_before")
    return lookup_join(after, before, CHECK_KEY_COLUMNS).selectExpr(
        *CHECK_KEY_COLUMNS, "count_before", "row_count AS count_after", "passed"
    )
