"""Data quality checks for the star schema, and reconciliation against staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.rows import true_condition_names
from starlens.functions.sql import exprs
from starlens.operators.dimensions import map_to_surviving_keys
from starlens.operators.distributions import compute_distribution_drift
from starlens.operators.frames import (
    create_literal_df,
    materialize_for_size_estimate,
    union_all,
    union_with_source,
)
from starlens.operators.joins import lookup_join
from starlens.operators.melting import melt, slot_to_column_name
from starlens.operators.quality import (
    find_domain_violations,
    find_duplicate_keys,
    build_negative_value_rules,
    orphan_keys,
    count_table_rows,
    build_disallowed_value_rules,
)
from starlens.plans.star import OrdinalCodes, DimensionFrames, union_dimensions
from starlens.rules import ALLOWED_VALUES, NON_NEGATIVE_COLUMNS, ORDINAL_CODES
from starlens.schema import MEASURES, MEMBER_TYPES, REQUIRED_FACT_COLUMNS
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_dimensions, scan_staging, scan_table


def find_duplicate_members(dimensions: DimensionFrames) -> DataFrame:
    """Return each dimension's duplicate members, with the occurrence count in ``copies``."""
    duplicates = {
        dim.name: find_duplicate_keys(df, dim.attributes)
        for dim, df in dimensions.items()
    }
    return union_with_source(duplicates, "dimension").select(
        "dimension", *MEMBER_TYPES, "copies"
    )


def find_orphaned_facts(facts: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Return one row per fact and dimension where the foreign key is null or unmatched."""
    dimension_keys = {
        dimension.name: df.select(dimension.key) for dimension, df in dimensions.items()
    }
    return orphan_keys(facts, dimension_keys, ["student_id"])


def find_invalid_facts(
    facts: DataFrame, codes: OrdinalCodes = ORDINAL_CODES
) -> DataFrame:
    """Return facts with negative or disallowed values, along with the failing columns."""
    allowed_values = ALLOWED_VALUES | {
        name: tuple(mapping.values()) for name, mapping in codes.items()
    }
    rules = build_negative_value_rules(
        NON_NEGATIVE_COLUMNS
    ) | build_disallowed_value_rules(allowed_values)
    return find_domain_violations(facts.select(*REQUIRED_FACT_COLUMNS), rules)


def validate_star(
    facts: DataFrame,
    dimensions: DimensionFrames,
    store: TableStore,
    codes: OrdinalCodes = ORDINAL_CODES,
) -> DataFrame:
    """Run all checks, write each one's violations to ``check_<name>`` and return a summary.

    The summary is written to ``check_summary`` with one row per check and table. Failed checks are
    recorded rather than raised, so they never prevent other checks from running.
    """
    violations = store.write_all(
        {
            "check_duplicate_members": lambda: find_duplicate_members(dimensions),
            "check_orphan_keys": lambda: find_orphaned_facts(facts, dimensions),
            "check_invalid_values": lambda: find_invalid_facts(facts, codes),
        }
    )
    tables = {dimension.name: members for dimension, members in dimensions.items()}
    tables_by_check = {
        "duplicate_members": tables,
        "orphan_keys": tables,
        "invalid_values": ["fact_exam"],
    }
    zero_counts = create_literal_df(
        store.spark,
        [
            (check, table, 0)
            for check, names in tables_by_check.items()
            for table in names
        ],
        "check_name string, table_name string, row_count bigint",
    )
    count_exprs = ("dimension AS table_name", "1L AS row_count")
    counts_by_check = {
        "duplicate_members": violations["check_duplicate_members"].selectExpr(
            *count_exprs
        ),
        "orphan_keys": violations["check_orphan_keys"].selectExpr(*count_exprs),
        "invalid_values": count_table_rows(
            {"fact_exam": violations["check_invalid_values"]}
        ),
        "table_rows": count_table_rows({**tables, "fact_exam": facts}),
    }
    summary = (
        union_all([zero_counts, union_with_source(counts_by_check, "check_name")])
        .groupBy("check_name", "table_name")
        .agg(F.expr("sum(row_count) AS row_count"))
        .selectExpr(
            "*", "if(check_name = 'table_rows', row_count > 0, row_count = 0) AS passed"
        )
    )
    return store.write("check_summary", summary)


def warehouse_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the warehouse for duplicate members, orphan keys, invalid values and empty tables."""
    facts = scan_table(spark, data_dir, "fact_exam")
    return validate_star(
        facts, scan_dimensions(spark, data_dir), TableStore(spark, output_dir)
    )


def dimension_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate members in the stored dimensions, compared case-insensitively."""
    return find_duplicate_members(scan_dimensions(spark, data_dir))


def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per dimension member and map each duplicate member to its surviving key.

    This is the dry run for ``dimensions_dedupe``: facts that reference a duplicate member must be
    re-keyed before that member is removed.
    """
    dimensions = scan_dimensions(spark, data_dir)
    members = {
        dim: lookup_join(
            df, map_to_surviving_keys(df, dim.attributes, dim.key, "repeats"), [dim.key]
        )
        for dim, df in dimensions.items()
    }
    members = union_dimensions(members, "member_id", "repeats").drop(*MEMBER_TYPES)
    foreign_keys = melt(
        scan_table(spark, data_dir, "fact_exam"), [dim.key for dim in dimensions]
    )
    usage = foreign_keys.groupBy("slot", "value").count()
    usage = usage.withColumn(
        "slot", slot_to_column_name([dim.name for dim in dimensions])
    )
    usage = materialize_for_size_estimate(usage.toDF("dimension", "member_id", "facts"))
    return lookup_join(members, usage, ["dimension", "member_id"]).fillna({"facts": 0})


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts with a null or unmatched foreign key, per dimension."""
    facts = scan_table(spark, data_dir, "fact_exam")
    return find_orphaned_facts(facts, scan_dimensions(spark, data_dir))


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts with negative or disallowed values, and the rules they violate."""
    return find_invalid_facts(scan_table(spark, data_dir, "fact_exam"))


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table before a merge, listing any measures that differ.

    Each student is classified as ``staging_only``, ``fact_only``, ``unchanged`` or ``changed``. A
    measure matches if it is null in all of the student's rows or has the same value in all of them.
    Aggregating over the union of both tables avoids a join, and partial aggregation reduces skewed
    student IDs before the shuffle.
    """
    facts = scan_table(spark, data_dir, "fact_exam").filter("student_id IS NOT NULL")
    unioned = facts.selectExpr("student_id", *MEASURES, "true AS is_fact").union(
        scan_staging(spark, data_dir).selectExpr("student_id", *MEASURES, "false")
    )
    mismatch_conditions = {
        m: f"min({m}) < max({m}) OR count({m}) NOT IN (0, count(*))" for m in MEASURES
    }
    students = unioned.groupBy("student_id").agg(
        *exprs(
            "count_if(is_fact) AS fact_rows", "count_if(is_fact) < count(*) AS staged"
        ),
        true_condition_names(mismatch_conditions).alias("differences"),
    )
    return students.selectExpr(
        "student_id",
        "fact_rows",
        """CASE WHEN fact_rows = 0 THEN 'staging_only' WHEN NOT staged THEN 'fact_only'
            WHEN differences = '' THEN 'unchanged' ELSE 'changed' END AS status""",
        "if(staged AND differences <> '', differences, NULL) AS differing",
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between stored facts and this term's staging."""
    facts = scan_table(spark, data_dir, "fact_exam")
    staging = scan_staging(spark, data_dir)
    return compute_distribution_drift(facts, staging, MEASURES).withColumnRenamed(
        "column_name", "measure"
    )
