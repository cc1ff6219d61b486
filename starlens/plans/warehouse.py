"""Full rebuilds of the star schema from staging or from the source files.

Each table is replaced atomically, and the same input always produces the same rows and keys, so
an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.rows import is_complete
from starlens.operators.frames import spread, union_with_source
from starlens.plans.imports import parse_student_lines
from starlens.plans.reports import publish_reports
from starlens.plans.staging import clean_staging, clean_staging_with_stats
from starlens.plans.star import (
    WIDE_COLUMNS,
    OrdinalCodes,
    DimensionFrames,
    build_dimensions,
    build_facts,
    union_dimensions,
    with_member_attributes,
    write_dimensions,
)
from starlens.plans.validation import find_duplicate_members, validate_star
from starlens.rules import ORDINAL_CODES, EXTENDED_DISTANCE_CODES, EXTENDED_INCOME_CODES
from starlens.schema import REQUIRED_FACT_COLUMNS
from starlens.session import run_in_parallel
from starlens.sources.folders import write_routed
from starlens.sources.store import Database, TableStore
from starlens.sources.tables import scan_staging, scan_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The tables of a completed load, read back from the store."""

    dimensions: DimensionFrames
    facts: DataFrame
    checks: DataFrame
    load_summary: DataFrame


def build_warehouse(
    staging: DataFrame, store: TableStore, codes: OrdinalCodes = ORDINAL_CODES
) -> Warehouse:
    """Clean staging, load the dimensions and facts, validate them, and purge incomplete facts.

    Complete and incomplete facts are written to separate partitions in one pass and validated
    together. The purge then only has to publish those partitions as ``fact_exam`` and
    ``purged_facts``. ``load_summary`` records how many students were dropped at each step.
    """
    stats, cleaned_df = clean_staging_with_stats(staging)
    cleaned_df = store.write("clean_staging", spread(cleaned_df, "student_id"))
    dimensions = write_dimensions(build_dimensions(cleaned_df, codes), store)
    route = F.when(is_complete(REQUIRED_FACT_COLUMNS), "fact_exam").otherwise(
        "purged_facts"
    )
    with write_routed(
        build_facts(cleaned_df, dimensions, codes), route, store.path
    ) as staged:
        counts_df = staged.rows("purged_facts").selectExpr(
            f"{stats.rows}L AS staged",
            f"{stats.rows - stats.kept}L AS outliers",
            "count(*) AS purged",
            f"{stats.kept}L - count(*) AS loaded",
        )
        checks_df, summary_df = run_in_parallel(
            store.spark,
            lambda: validate_star(staged.rows(), dimensions, store, codes),
            lambda: store.write("load_summary", counts_df),
        )
        store.publish("purged_facts", staged)
        facts_df = store.publish("fact_exam", staged)
    if log.isEnabledFor(logging.INFO):
        log.info("loaded %s: %s", store.path, summary_df.first().asDict())
    return Warehouse(dimensions, facts_df, checks_df, summary_df)


def resolve_ordinal_codes(
    income: Mapping[str, int] | None, distance: Mapping[str, int] | None
) -> OrdinalCodes:
    """Return the code mappings with lowercase labels, using the default for any omitted mapping."""
    defaults_and_overrides = zip(ORDINAL_CODES.items(), (income, distance))
    return {
        name: {label.lower(): code for label, code in (override or default).items()}
        for (name, default), override in defaults_and_overrides
    }


def load_and_report(
    lines_df: DataFrame, store: TableStore, codes: OrdinalCodes = ORDINAL_CODES
) -> DataFrame:
    """Build a warehouse from raw student file lines and return its standard reports."""
    students_df, rejected_df = parse_student_lines(lines_df)
    warehouse, _ = run_in_parallel(
        store.spark,
        lambda: build_warehouse(students_df, store, codes),
        lambda: store.write("rejected_student_lines", rejected_df),
    )
    return publish_reports(warehouse.facts, warehouse.dimensions, store)


def warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    income_codes: Mapping[str, int] | None = None,
    distance_codes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the warehouse job end to end, from the source student files to the 13 reports."""
    lines_df = scan_table(spark, data_dir, "import_lines")
    codes = resolve_ordinal_codes(income_codes, distance_codes)
    return load_and_report(lines_df, Database(spark, database, output_dir), codes)


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    income_codes: Mapping[str, int] | None = None,
    distance_codes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rebuild the star schema from staging and return its facts with their dimension attributes.

    ``has_profile`` indicates whether the fact has a member in the optional student dimension.
    """
    store = Database(spark, database, output_dir)
    codes = resolve_ordinal_codes(income_codes, distance_codes)
    warehouse = build_warehouse(scan_staging(spark, data_dir), store, codes)
    wide_df = with_member_attributes(warehouse.facts, warehouse.dimensions)
    return wide_df.selectExpr(
        *WIDE_COLUMNS, "student_dim_id IS NOT NULL AS has_profile"
    )


def dimensions_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    income_codes: Mapping[str, int] | None = None,
    distance_codes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the six dimension tables from cleaned staging and return all their members."""
    cleaned_df = clean_staging(scan_staging(spark, data_dir))
    dimensions = build_dimensions(
        cleaned_df, resolve_ordinal_codes(income_codes, distance_codes)
    )
    dimensions = write_dimensions(dimensions, Database(spark, database, output_dir))
    duplicate_count = find_duplicate_members(dimensions).count()
    if duplicate_count:
        raise RuntimeError(
            f"{duplicate_count} members of the new dimensions occur more than once"
        )
    return union_dimensions(dimensions, "member_id")


def warehouse_code_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    income_codes: Mapping[str, int] = EXTENDED_INCOME_CODES,
    distance_codes: Mapping[str, int] = EXTENDED_DISTANCE_CODES,
) -> DataFrame:
    """Build the warehouse with custom and default income and distance codes, and compare reports.

    ``value`` uses the given codes and ``default_value`` uses the defaults. The default warehouse
    is built in the ``default_codes`` folder. ``code_impact`` contains both load summaries.
    """
    staging_df = scan_staging(spark, data_dir)
    db = Database(spark, database, output_dir)

    def build_and_report(
        store: TableStore, codes: OrdinalCodes
    ) -> tuple[DataFrame, DataFrame]:
        warehouse = build_warehouse(staging_df, store, codes)
        return warehouse.load_summary, publish_reports(
            warehouse.facts, warehouse.dimensions, store
        )

    results = run_in_parallel(
        spark,
        lambda: build_and_report(
            db, resolve_ordinal_codes(income_codes, distance_codes)
        ),
        lambda: build_and_report(
            TableStore(spark, f"{db.path}/default_codes"), ORDINAL_CODES
        ),
    )
    summaries_df, reports_df = (
        union_with_source({"given": custom_df, "default": default_df}, "codes")
        for custom_df, default_df in zip(*results)
    )
    db.write("code_impact", summaries_df)
    return reports_df.groupBy("report", "group_1", "group_2").agg(
        F.expr("max(if(codes = 'given', value, NULL)) AS value"),
        F.expr("max(if(codes = 'default', value, NULL)) AS default_value"),
    )
