"""School-level metrics and rankings.

The data can be heavily skewed by school, so these jobs avoid sorting or collecting all of a
school's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.numbers import band, row_mean, zero_if_tiny
from starlens.functions.sql import explode_rows, exprs, literal
from starlens.functions.statistics import (
    pearson,
    trend_line,
    weighted_mean,
    weighted_variance,
)
from starlens.operators.distributions import (
    with_cumulative_counts,
    lower_median,
    value_frequencies,
    with_ranks,
)
from starlens.operators.numbering import top_n_per_group
from starlens.operators.sigma import clip_until_stable, remove_sigma_outliers
from starlens.plans.profile import SCORES
from starlens.rules import EXAM_BANDS, OUTLIER_SIGMAS
from starlens.sources.tables import scan_staging

TOP_STUDENTS = 5
TREND_FACTORS = ("hours_studied", "sleep_hours", "previous_scores")


def school_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-school counts, score statistics and low/high band shares, excluding outliers."""
    students = remove_sigma_outliers(
        scan_staging(spark, data_dir), "exam_score", OUTLIER_SIGMAS
    )
    score_counts = value_frequencies(students, "exam_score", ["school"]).withColumns(
        {
            "scored": F.expr("if(value IS NULL, 0, count)"),
            "band": band("value", EXAM_BANDS),
        }
    )
    low, _, high = EXAM_BANDS.labels
    share_exprs = (
        f"try_divide(sum(if(band = {literal(label)}, scored, 0)), sum(scored)) AS {name}"
        for name, label in (("low_share", low), ("high_share", high))
    )
    return (
        with_cumulative_counts(score_counts, ["school"], "scored")
        .groupBy("school")
        .agg(
            *exprs("sum(count) AS students", "sum(scored) AS scored"),
            weighted_mean("value", "count").alias("mean_score"),
            weighted_variance("value", "count").alias("score_variance"),
            lower_median().alias("median_score"),
            *exprs(*share_exprs),
        )
    )


def student_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students with a non-null exam score, overall and within their school."""
    students = scan_staging(spark, data_dir).select(
        "student_id", "school", "exam_score"
    )
    return with_ranks(students, "exam_score", ["school"]).selectExpr(
        *students.columns, "overall_rank", "group_rank AS school_rank", "percentile"
    )


def top_students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five students per school by the average of their previous and exam scores."""
    scored_students = (
        scan_staging(spark, data_dir)
        .filter(
            "school IS NOT NULL AND (previous_scores IS NOT NULL OR exam_score IS NOT NULL)"
        )
        .withColumn("average_score", row_mean(SCORES))
    )
    top_students = top_n_per_group(
        scored_students, ["school"], "average_score DESC, student_id", TOP_STUDENTS
    )
    return top_students.select("school", "position", "student_id", "average_score")


def school_study_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-school trend lines and correlations of exam score against three factors."""
    by_school = scan_staging(spark, data_dir).groupBy("school")
    fits = by_school.agg(
        *(
            trend_line(name, "exam_score").alias(f"{name}_line")
            for name in TREND_FACTORS
        ),
        *(pearson(name, "exam_score").alias(f"{name}_r") for name in TREND_FACTORS),
    )
    factor_rows = (
        {"factor": literal(name), "line": f"{name}_line", "r": f"{name}_r"}
        for name in TREND_FACTORS
    )
    trends = fits.select("school", explode_rows(factor_rows)).select(
        "school", "factor", "line.*", "r"
    )
    return trends.withColumns(
        {name: zero_if_tiny(name) for name in ("slope", "intercept", "r")}
    )


def sigma_clip_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative sigma clipping within each school until no more rows are removed.

    An extreme score inflates the standard deviation, so a single pass can miss milder outliers.
    """
    staging = scan_staging(spark, data_dir)
    return clip_until_stable(
        staging, ["school"], "exam_score", OUTLIER_SIGMAS
    ).withColumnsRenamed(
        {"mean": "mean_score", "lowest": "min_score", "highest": "max_score"}
    )
