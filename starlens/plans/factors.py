"""Measure how attributes are associated with the exam score and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.labels import normalize_label
from starlens.functions.numbers import band
from starlens.functions.rows import is_complete
from starlens.operators.categories import (
    associations,
    effect_sizes,
    group_means,
    value_shares,
)
from starlens.operators.charts import heatmap_cells
from starlens.operators.cleaning import normalize_text
from starlens.operators.correlation import correlations, rank_by_correlation
from starlens.operators.sampling import rake
from starlens.plans.profile import (
    SCORES,
    VARIABLES,
    complete_students,
    with_score_features,
)
from starlens.rules import EXAM_BANDS, PREVIOUS_BANDS
from starlens.schema import ATTRIBUTES, CATEGORICAL_ATTRIBUTES
from starlens.sources.tables import scan_staging

WEIGHTING_MARGINS = ("school", "family_income", "internet_access")
RAKING_ITERATIONS = 20


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix over complete rows, with rounded values for a heatmap."""
    return heatmap_cells(
        with_score_features(complete_students(spark, data_dir)), VARIABLES
    )


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate both scores and study hours using pairwise-complete observations.

    Compare with ``correlation_matrix`` to see whether dropping incomplete rows changes the results.
    """
    return correlations(
        scan_staging(spark, data_dir), [*SCORES, "hours_studied"], pairwise=True
    )


def score_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their signed correlation with the exam score.

    Includes the exam score itself and the average score, in which the exam score has a 50% weight.
    """
    students = with_score_features(complete_students(spark, data_dir))
    return rank_by_correlation(students, VARIABLES, "exam_score")


def factor_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean exam score per label of each categorical factor, over complete rows."""
    means = group_means(
        complete_students(spark, data_dir), CATEGORICAL_ATTRIBUTES, "exam_score"
    )
    return means.withColumnsRenamed({"count": "students", "mean": "mean_score"})


def factor_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical factors and the school by the share of score variance they explain."""
    return effect_sizes(
        scan_staging(spark, data_dir), [*CATEGORICAL_ATTRIBUTES, "school"], "exam_score"
    )


def label_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each pair of categorical factors."""
    return associations(
        normalize_text(scan_staging(spark, data_dir), CATEGORICAL_ATTRIBUTES),
        CATEGORICAL_ATTRIBUTES,
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and shares from previous band to exam band, per school type."""
    transitions = scan_staging(spark, data_dir).withColumns(
        {
            "school_type": normalize_label("school_type"),
            "previous_band": band("previous_scores", PREVIOUS_BANDS),
            "exam_band": band("exam_score", EXAM_BANDS),
        }
    )
    shares = value_shares(transitions, "exam_band", ["school_type", "previous_band"])
    return shares.withColumnRenamed("count", "students").drop("total")


def complete_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake complete rows to the population margins for school, income and internet access.

    Some groups have more missing values, so dropping incomplete rows would under-represent them.
    """
    students = normalize_text(scan_staging(spark, data_dir), WEIGHTING_MARGINS)
    weighted_df = rake(
        students, is_complete(ATTRIBUTES), WEIGHTING_MARGINS, RAKING_ITERATIONS
    )
    return weighted_df.select("student_id", "weight")
