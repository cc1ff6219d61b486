"""Chart datasets for the exploratory report, computed from complete student records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.numbers import band
from starlens.functions.rows import is_complete
from starlens.operators.charts import (
    bar_series,
    box_outliers,
    box_stats,
    histogram_density,
    histogram_edges,
    kernel_density,
    pie_slices,
    scatter_points,
)
from starlens.operators.numbering import assign_ids
from starlens.operators.sampling import stratified_sample
from starlens.plans.profile import VARIABLES, complete_students, with_exact_average
from starlens.rules import EXAM_BANDS, PREVIOUS_BANDS, STUDY_HOUR_EDGES
from starlens.schema import ATTRIBUTES
from starlens.sources.tables import scan_staging

SCATTER_FACTORS = ("hours_studied", "sleep_hours")
SAMPLE_PER_SCHOOL = 20


def overall_pies(complete: DataFrame) -> DataFrame:
    """Compute pie chart slices for previous-score band, exam-score band and school type."""
    bands = {
        "previous_scores": band("previous_scores", PREVIOUS_BANDS),
        "exam_score": band("exam_score", EXAM_BANDS),
    }
    return pie_slices(complete.withColumns(bands), [*bands, "school_type"]).selectExpr(
        "column_name AS chart",
        "label",
        "count AS students",
        "percent_rounded AS percent",
        "position",
    )


def scores_in_order(
    students: DataFrame,
    id_column: str,
    score: str = "exam_score",
    required: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return each complete record's score and 0-based ``position`` among all records ordered by id."""
    flagged_df = students.select(
        id_column, score, is_complete(required).alias("_complete")
    )
    numbered_df = assign_ids(flagged_df, id_column, "position", start=0)
    return numbered_df.filter("_complete").select(id_column, "position", score)


def pie_chart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart counts and percentages for both score bands and school type."""
    return overall_pies(complete_students(spark, data_dir))


def study_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each bin of weekly study hours."""
    complete_df = complete_students(spark, data_dir)
    return _rename_count_to_students(
        histogram_edges(complete_df, "hours_studied", STUDY_HOUR_EDGES)
    )


def score_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of exam scores with 100 equal-width bins."""
    return _rename_count_to_students(
        histogram_density(complete_students(spark, data_dir), "exam_score")
    )


def score_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate to overlay on the score histogram."""
    return kernel_density(complete_students(spark, data_dir), "exam_score")


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric column."""
    return box_stats(with_exact_average(complete_students(spark, data_dir)), VARIABLES)


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the box plot whiskers, with their student ids."""
    students_df = with_exact_average(complete_students(spark, data_dir))
    return box_outliers(students_df, VARIABLES, ["student_id"])


def score_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students at each point in the scatter plots of score against study and sleep hours."""
    complete_df = complete_students(spark, data_dir)
    return _rename_count_to_students(
        scatter_points(complete_df, SCATTER_FACTORS, "exam_score")
    )


def scatter_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to 20 students per school for plotting, with sampling weights."""
    columns = ("student_id", "school", *SCATTER_FACTORS, "exam_score")
    students_df = complete_students(spark, data_dir).select(*columns)
    return stratified_sample(
        students_df, ["school"], "student_id", SAMPLE_PER_SCHOOL, seed
    )


def score_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam scores by position in load order, to help detect runs and drift."""
    return scores_in_order(scan_staging(spark, data_dir), "student_id")


def study_hours_by_tutoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean study hours by number of tutoring sessions, for a bar chart."""
    bars_df = bar_series(
        complete_students(spark, data_dir), "tutoring_sessions", "hours_studied"
    )
    return _rename_count_to_students(bars_df).withColumnRenamed("mean", "mean_hours")


def _rename_count_to_students(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("count", "students")
