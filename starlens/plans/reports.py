"""Standard reports built on the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, literal, quoted
from starlens.functions.statistics import weighted_variance
from starlens.operators.categories import measure_cube
from starlens.operators.distributions import (
    with_cumulative_counts,
    compute_group_median,
    value_frequencies,
)
from starlens.operators.frames import fold_case, gather_if_small, union_all
from starlens.operators.joins import lookup_join
from starlens.operators.melting import melt, slot_to_column_name
from starlens.plans.star import DimensionFrames
from starlens.rules import INCOME_CODES
from starlens.schema import DIM_RESOURCES, DIM_SCHOOL, DIM_TEACHER
from starlens.sources.folders import materialize_all
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_dimensions, scan_table

DISTRIBUTION_MEASURES = (
    "hours_studied",
    "sleep_hours",
    "attendance",
    "previous_scores",
)
CUBE_ATTRIBUTES = (
    "gender",
    "family_income",
    "school_type",
    "teacher_quality",
    "parental_involvement",
)


def build_standard_reports(
    facts: DataFrame, dimensions: DimensionFrames
) -> dict[str, DataFrame]:
    """Build the 13 reports, keyed by name. Each has any grouping columns followed by one metric.

    All reports are rolled up from three small pre-aggregations of the fact table.
    """
    group_totals = facts.groupBy(
        "gender", "family_income", "school_id", "resource_id"
    ).agg(
        *exprs(
            "count(*) AS count",
            "count(exam_score) AS n",
            "sum(double(exam_score)) AS total",
        )
    )
    score_counts = value_frequencies(
        facts.filter("exam_score IS NOT NULL"), "exam_score", ["school_id"]
    )
    value_counts = melt(facts, DISTRIBUTION_MEASURES).groupBy("slot", "value").count()
    group_totals, score_counts, value_counts = map(
        gather_if_small, materialize_all(group_totals, score_counts, value_counts)
    )
    group_totals = fold_case(group_totals, ["gender"])
    schools = fold_case(dimensions[DIM_SCHOOL], ["school_type"])
    resources = fold_case(dimensions[DIM_RESOURCES], ["parental_involvement"])
    by_school = lookup_join(group_totals, schools, ["school_id"], "inner")
    by_resources = lookup_join(group_totals, resources, ["resource_id"], "inner")

    mean_score, student_count = exprs(
        "sum(total) / sum(n) AS mean_score", "sum(count) AS students"
    )
    return {
        "mean": group_totals.agg(mean_score),
        "variance": score_counts.agg(
            weighted_variance("value", "count").alias("score_variance")
        ),
        "mean_high_income": group_totals.filter(
            f"family_income = {INCOME_CODES['high']}"
        ).agg(mean_score),
        "mean_by_gender": group_totals.groupBy("gender").agg(mean_score),
        "mean_by_income": group_totals.groupBy("family_income").agg(mean_score),
        "mean_by_school_type": by_school.groupBy("school_type").agg(mean_score),
        "median_by_school_type": _median_by_school_type(score_counts, schools),
        "count_gender_school_type": by_school.groupBy("gender", "school_type").agg(
            student_count
        ),
        "count_gender_involvement": by_resources.groupBy(
            "gender", "parental_involvement"
        )
        .agg(student_count)
        .orderBy("gender", "parental_involvement"),
        **{
            f"count_{name}": _compute_distribution(value_counts, name)
            for name in DISTRIBUTION_MEASURES
        },
    }


def publish_reports(
    facts: DataFrame, dimensions: DimensionFrames, store: TableStore
) -> DataFrame:
    """Write each report as ``report_<name>`` and return their union in long format."""
    reports = build_standard_reports(facts, dimensions)
    written = store.write_all(
        {f"report_{name}": report for name, report in reports.items()}
    )
    return _to_long_format({name: written[f"report_{name}"] for name in reports})


def warehouse_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 13 standard reports from the warehouse and write each to its own table."""
    facts = scan_table(spark, data_dir, "fact_exam")
    dimensions = scan_dimensions(spark, data_dir, [DIM_SCHOOL, DIM_RESOURCES])
    return publish_reports(facts, dimensions, TableStore(spark, output_dir))


def measure_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, sort position and cumulative share for each value of four measures."""
    melted = melt(scan_table(spark, data_dir, "fact_exam"), DISTRIBUTION_MEASURES)
    return with_cumulative_counts(
        melted.groupBy("slot", "value").count(), ["slot"]
    ).select(
        slot_to_column_name(DISTRIBUTION_MEASURES).alias("measure"),
        *exprs("value", "count AS students"),
        F.expr("row_number() OVER (PARTITION BY slot ORDER BY value) AS position"),
        F.expr("running / total AS running_share"),
    )


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of exam score statistics over five attributes, including all subtotals."""
    facts = scan_table(spark, data_dir, "fact_exam")
    dimensions = scan_dimensions(
        spark, data_dir, [DIM_SCHOOL, DIM_TEACHER, DIM_RESOURCES]
    )
    for dimension, members in dimensions.items():
        facts = lookup_join(facts, members, [dimension.key])
    cube = measure_cube(
        fold_case(facts, CUBE_ATTRIBUTES), CUBE_ATTRIBUTES, "exam_score"
    )
    metric_exprs = (f"{metric} AS {metric}_score" for metric in ("mean", "min", "max"))
    return cube.selectExpr(
        "grouped_by", *CUBE_ATTRIBUTES, "count AS students", *metric_exprs
    )


def _median_by_school_type(score_counts: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the median score per school type; null if the type is null or has no students."""
    joined = lookup_join(score_counts, schools, ["school_id"], "inner")
    school_types = gather_if_small(schools).select("school_type").distinct()
    return lookup_join(
        school_types,
        compute_group_median(joined, ["school_type"], "median_score"),
        ["school_type"],
    )


def _compute_distribution(value_counts: DataFrame, measure: str) -> DataFrame:
    """Return a measure's sorted value counts in one partition, as there are under 200,000 rows."""
    counts = value_counts.filter(
        f"slot = {DISTRIBUTION_MEASURES.index(measure)}"
    ).coalesce(1)
    return (
        counts.select("value", "count")
        .sortWithinPartitions("value")
        .toDF(measure, "students")
    )


def _to_long_format(reports: Mapping[str, DataFrame]) -> DataFrame:
    def reshape_report(name: str, report: DataFrame) -> DataFrame:
        *group_columns, metric_column = map(quoted, report.columns)
        group_1, group_2 = (*group_columns, "NULL", "NULL")[:2]
        return report.selectExpr(
            f"{literal(name)} AS report",
            f"string({group_1}) AS group_1",
            f"string({group_2}) AS group_2",
            f"double({metric_column}) AS value",
        )

    return union_all(reshape_report(name, report) for name, report in reports.items())
