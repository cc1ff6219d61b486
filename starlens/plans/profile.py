"""Profiling jobs for the student table, and the shared dataset for exploratory analysis.

Exploratory analysis does not use the warehouse cleaning pipeline. It drops incomplete rows and
leaves outliers and labels unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.numbers import band, row_mean
from starlens.functions.rows import true_condition_names
from starlens.functions.sql import explode_rows, literal
from starlens.functions.statistics import mean
from starlens.operators.cleaning import drop_incomplete
from starlens.operators.profiling import (
    describe_numeric,
    null_counts,
    profile_columns,
    schema_info,
)
from starlens.rules import EXAM_BANDS, PREVIOUS_BANDS
from starlens.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_staging

SCORES = ("previous_scores", "exam_score")
# Columns included in the correlations and box plots.
VARIABLES = (*NUMERIC_ATTRIBUTES, "average_score")
PREVIEW_ROWS = 5
SUMMARY_AGGREGATES = {
    "rows": "count(*)",
    "mean_previous_score": "avg(double(previous_scores))",
    "mean_exam_score": "avg(double(exam_score))",
    "max_exam_score": "max(exam_score)",
    "min_exam_score": "min(exam_score)",
}


def complete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows with all 20 attributes non-null. Empty strings count as present."""
    return drop_incomplete(scan_staging(spark, data_dir), ATTRIBUTES)


def with_exact_average(complete_df: DataFrame) -> DataFrame:
    """Add ``average_score`` as a decimal to avoid rounding errors in comparisons."""
    return complete_df.selectExpr(
        "*", "(previous_scores + exam_score) * 0.5 AS average_score"
    )


def with_score_features(students: DataFrame) -> DataFrame:
    """Add the average of the previous and exam scores, and a band for each of the two scores."""
    return students.withColumns(
        {
            "average_score": row_mean(SCORES),
            "score_category": band("previous_scores", PREVIOUS_BANDS),
            "exam_score_category": band("exam_score", EXAM_BANDS),
        }
    )


def preview_features(students: DataFrame) -> DataFrame:
    """Return the derived columns for the first few students, for manual inspection."""
    preview_df = (
        students.select("student_id", *SCORES).orderBy("student_id").limit(PREVIEW_ROWS)
    )
    return with_score_features(preview_df)


def summary_metrics(students: DataFrame) -> DataFrame:
    """Return one row per summary metric, with ``item`` and ``value`` columns."""
    rows = (
        {"item": literal(metric), "value": f"double({expr})"}
        for metric, expr in SUMMARY_AGGREGATES.items()
    )
    return students.select(explode_rows(rows))


def exploration_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return complete student rows with the average score and both score bands.

    Also writes ``missing_before`` and ``missing_after`` (null counts per attribute before and after
    dropping incomplete rows) and ``preview`` (the derived columns for the first five students).
    """
    staging = scan_staging(spark, data_dir)
    complete_df = drop_incomplete(staging, ATTRIBUTES)
    TableStore(spark, output_dir).write_all(
        {
            "missing_before": null_counts(staging.select(*ATTRIBUTES)),
            "missing_after": null_counts(complete_df.select(*ATTRIBUTES)),
            "preview": preview_features(complete_df),
        }
    )
    return with_score_features(complete_df)


def exploration_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score and both score bands for the first five complete rows."""
    return preview_features(complete_students(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, mean scores, and min and max exam score over complete rows."""
    return summary_metrics(complete_students(spark, data_dir))


def staging_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table's shape, column types and null counts, without a shuffle."""
    return schema_info(scan_staging(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each attribute's type, missing count and distinct count."""
    return profile_columns(scan_staging(spark, data_dir).select(*ATTRIBUTES))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric attribute of the raw table, with exact quartiles."""
    return describe_numeric(scan_staging(spark, data_dir), NUMERIC_ATTRIBUTES)


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean exam score for each combination of null attributes.

    If these means differ from the mean for complete rows, dropping incomplete rows introduces bias.
    """
    bits = {name: 1 << position for position, name in enumerate(ATTRIBUTES)}
    null_mask = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in bits.items()
    )
    patterns = (
        scan_staging(spark, data_dir)
        .groupBy(F.expr(f"{null_mask} AS mask"))
        .agg(F.expr("count(*) AS students"), mean("exam_score").alias("mean_score"))
    )
    # 20 attributes give at most about a million patterns, so an unpartitioned window is safe.
    return patterns.select(
        true_condition_names(
            {name: f"mask & {bit} > 0" for name, bit in bits.items()}
        ).alias("pattern"),
        F.expr("bit_count(mask) AS missing_columns"),
        "students",
        F.expr("students / sum(students) OVER () AS share"),
        "mean_score",
    )
