"""Train and evaluate models on the staged students.

Every fifth student id is held out of training and used as the test set. Predictions are generated
for all students.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.labels import normalize_label, map_label
from starlens.functions.sql import literal, literal_list
from starlens.operators.correlation import least_squares
from starlens.operators.evaluation import compute_auc, permutation_importance
from starlens.operators.features import FeatureEncoder, target_encode
from starlens.operators.frames import create_literal_df, spread
from starlens.operators.linear import predict_class_probabilities, predict_regression
from starlens.operators.segments import k_means
from starlens.plans.profile import complete_students
from starlens.rules import INCOME_CODES, SCORE_EDGES
from starlens.schema import ATTRIBUTES, CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES
from starlens.sources.folders import materialize_for_training, one_file_per_task
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_staging

LOWEST_SCORE, LOW_BAND_TOP, _, HIGHEST_SCORE = SCORE_EDGES
HAS_VALID_SCORE = f"exam_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}"
IS_HOLDOUT = "student_id % 5 = 0"
IS_TRAIN = "role = 'train'"
IS_TEST = "role = 'test'"
FEATURE_COLUMNS = tuple(name for name in ATTRIBUTES if name != "exam_score")
INCOME_CLASSES = tuple(INCOME_CODES)
SEGMENT_FEATURES = (
    "hours_studied",
    "attendance",
    "sleep_hours",
    "previous_scores",
    "tutoring_sessions",
)
NUM_SEGMENTS = 4
RANDOM_FOREST_PARAMS = {
    "numTrees": 10,
    "maxDepth": 9,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.7",
    "seed": 0,
}


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric factor's effect on the exam score, controlling for the others."""
    labelled_df = complete_students(spark, data_dir).filter(HAS_VALID_SCORE)
    return least_squares(
        labelled_df,
        "exam_score",
        [n for n in FEATURE_COLUMNS if n in NUMERIC_ATTRIBUTES],
    )


def score_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every student's exam score from the other attributes, even where it is missing.

    Writes the test-set mean absolute error to ``score_prediction_report``, alongside a baseline
    that always predicts the training mean.
    """
    label = F.expr(f"if({HAS_VALID_SCORE}, exam_score, NULL)")
    students, train_df = _prepare_encoded_dataset(
        scan_staging(spark, data_dir), label, FEATURE_COLUMNS, "unscored"
    )
    clipped_prediction = F.expr(
        f"least(greatest(prediction, {LOWEST_SCORE}), {HIGHEST_SCORE})"
    )
    students = predict_regression(train_df, students).withColumn(
        "predicted_score", clipped_prediction
    )

    baseline = train_df.agg(F.avg("label")).scalar()
    report = _get_test_set_with_baseline(students, baseline).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_score - label)) AS mean_absolute_error",
        "avg(abs(baseline - label)) AS baseline_error",
    )
    TableStore(spark, output_dir).write("score_prediction_report", report)
    return students.select("student_id", "role", "predicted_score")


def low_score_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each student's probability of scoring in the low exam band, to target support.

    Writes the test-set area under the ROC curve to ``low_score_risk_report``.
    """
    label = F.expr(f"if({HAS_VALID_SCORE}, exam_score <= {LOW_BAND_TOP}, NULL)")
    students, train_df = _prepare_encoded_dataset(
        scan_staging(spark, data_dir), label, FEATURE_COLUMNS, "unscored"
    )
    predictions = predict_class_probabilities(train_df, students, 2).selectExpr(
        "student_id", "role", "label = 1 AS is_low", "chances[1] AS risk"
    )

    report = compute_auc(predictions.filter(IS_TEST), "risk", "is_low")
    TableStore(spark, output_dir).write("low_score_risk_report", report)
    return predictions


def learned_income_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute family income from the other attributes, so that students missing it can be loaded.

    The exam score is not used, because the warehouse reports scores by income.
    Writes the test-set accuracy to ``learned_income_report``, alongside a majority-class baseline.
    """
    label = map_label(
        normalize_label("family_income"),
        {name: i for i, name in enumerate(INCOME_CLASSES)},
    )
    feature_cols = [name for name in FEATURE_COLUMNS if name != "family_income"]
    students, train_df = _prepare_encoded_dataset(
        scan_staging(spark, data_dir), label, feature_cols, "unknown"
    )
    classes_expr = f"array({literal_list(INCOME_CLASSES)})"
    argmax_expr = "array_position(chances, array_max(chances)) - 1"
    predictions = predict_class_probabilities(
        train_df, students, len(INCOME_CLASSES)
    ).selectExpr(
        "student_id",
        "role",
        f"get({classes_expr}, int(label)) AS known_income",
        f"get({classes_expr}, int({argmax_expr})) AS predicted_income",
    )

    majority_class = F.expr(f"get({classes_expr}, mode(int(label), true))")
    baseline = train_df.agg(majority_class).scalar()
    report = _get_test_set_with_baseline(predictions, baseline).selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_income = known_income)) AS accuracy",
        "avg(int(baseline = known_income)) AS baseline_accuracy",
    )
    TableStore(spark, output_dir).write("learned_income_report", report)
    return predictions


def student_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster students into four segments by study habits and previous scores, using k-means.

    Writes each segment's size and centroid, in the original units, to ``segment_centres``.
    """
    segmentation = k_means(
        scan_staging(spark, data_dir), SEGMENT_FEATURES, NUM_SEGMENTS
    )
    TableStore(spark, output_dir).write("segment_centres", segmentation.centres)
    return segmentation.members.select("student_id", "segment", "distance")


def factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 features by permutation importance in a random forest predicting exam score.

    ``error_increase`` is the increase in test-set mean squared error when the feature is
    permuted, and ``importance`` is its share of all positive increases. Unlike correlation, this
    captures non-linear effects and interactions.
    """
    label = F.expr(f"if({HAS_VALID_SCORE}, exam_score, NULL)")
    students, encoder = _prepare_dataset(
        scan_staging(spark, data_dir), label, FEATURE_COLUMNS, "unscored"
    )
    if students.filter(IS_TRAIN).isEmpty():
        null_rows = [(name, None) for name in FEATURE_COLUMNS]
        error_increases = create_literal_df(
            spark, null_rows, "factor string, error_increase double"
        )
    else:
        labelled_df = encoder.tame(
            spread(students.filter("label IS NOT NULL"), "student_id")
        )
        labelled_df = materialize_for_training(
            target_encode(labelled_df, CATEGORICAL_ATTRIBUTES, IS_TRAIN, "student_id")
        )
        features = array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
        train_df = labelled_df.filter(IS_TRAIN).select("label", features)
        test_df = labelled_df.filter(IS_TEST)
        with one_file_per_task(spark):
            model = RandomForestRegressor(**RANDOM_FOREST_PARAMS).fit(train_df)
        error_increases = permutation_importance(
            test_df, FEATURE_COLUMNS, model, "student_id"
        )
    clipped_increase = "greatest(error_increase, 0)"
    return error_increases.selectExpr(
        "factor",
        f"try_divide({clipped_increase}, sum({clipped_increase}) OVER ()) AS importance",
        "error_increase",
        "row_number() OVER (ORDER BY error_increase DESC, factor) AS position",
    )


def _prepare_dataset(
    staging_df: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    unlabelled_role: str,
) -> tuple[DataFrame, FeatureEncoder]:
    """Return all students with their label and role, and an encoder fitted on the training set."""
    role_expr = f"""CASE WHEN label IS NULL THEN {literal(unlabelled_role)}
        WHEN {IS_HOLDOUT} THEN 'test' ELSE 'train' END AS role"""
    students = staging_df.select(
        "student_id", *feature_cols, label.cast("double").alias("label")
    )
    students = students.selectExpr("*", role_expr)
    encoder = FeatureEncoder.fit(
        students.filter(IS_TRAIN),
        [name for name in feature_cols if name not in CATEGORICAL_ATTRIBUTES],
        [name for name in feature_cols if name in CATEGORICAL_ATTRIBUTES],
    )
    return students, encoder


def _prepare_encoded_dataset(
    staging_df: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    unlabelled_role: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the full and training datasets, encoded once for reuse across linear model passes."""
    students, encoder = _prepare_dataset(
        staging_df, label, feature_cols, unlabelled_role
    )
    encoded_df = encoder.encode(spread(students, "student_id"))
    encoded_df = materialize_for_training(encoded_df.drop(*feature_cols))
    return encoded_df, encoded_df.filter(IS_TRAIN)


def _get_test_set_with_baseline(students: DataFrame, baseline: Column) -> DataFrame:
    return students.filter(IS_TEST).withColumn("baseline", baseline)
