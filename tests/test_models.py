"""Test models on held-out students and, where possible, against NumPy reference results."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from starlens.operators.evaluation import compute_auc
from starlens.operators.features import FeatureEncoder, target_encode
from starlens.operators.frames import spread
from starlens.operators.linear import predict_class_probabilities
from starlens.operators.segments import k_means
from starlens.plans import models
from starlens.sources import folders
from starlens.sources.store import TableStore
from tests.support import read_records, rows, write_tables


def join_students(result, data_dir) -> pd.DataFrame:
    students = pd.DataFrame(read_records(data_dir, "student_staging"))
    return result.toPandas().merge(students, on="student_id", validate="one_to_one")


def test_score_model_outperforms_mean_baseline(spark, medium_data, tmp_path):
    result = join_students(
        models.score_prediction(spark, medium_data, str(tmp_path)), medium_data
    )
    scores = result.exam_score.astype(float)
    is_test = result.role == "test"
    splits = np.where(result.student_id % 5 == 0, "test", "train")
    assert (result.role == np.where(scores.between(0, 101), splits, "unscored")).all()
    mae = (result.predicted_score - scores)[is_test].abs().mean()
    baseline_mae = (
        (scores[result.role == "train"].mean() - scores[is_test]).abs().mean()
    )
    assert mae < 0.65 * baseline_mae
    report = TableStore(spark, str(tmp_path)).read("score_prediction_report").first()
    assert tuple(report) == pytest.approx((is_test.sum(), mae, baseline_mae))


def test_risk_model_has_high_auc_and_is_calibrated(spark, medium_data, tmp_path):
    result = models.low_score_risk(spark, medium_data, str(tmp_path)).toPandas()
    train = result[result.role == "train"]
    test = result[result.role == "test"]
    is_low = test.is_low.astype(bool)
    auc = (test.risk[is_low].to_numpy()[:, None] > test.risk[~is_low].to_numpy()).mean()
    assert auc > 0.85
    assert train.risk.mean() == pytest.approx(train.is_low.mean(), abs=1e-4)
    assert (result.is_low.isna() == (result.role == "unscored")).all()
    report = TableStore(spark, str(tmp_path)).read("low_score_risk_report").first()
    assert report.auc == pytest.approx(auc, abs=1e-4)


def test_income_model_outperforms_majority_class_baseline(spark, medium_data, tmp_path):
    result = models.learned_income_fill(spark, medium_data, str(tmp_path)).toPandas()
    train = result[result.role == "train"]
    test = result[result.role == "test"]
    accuracy = (test.predicted_income == test.known_income).mean()
    baseline = (test.known_income == train.known_income.mode()[0]).mean()
    assert accuracy > baseline + 0.10
    report = TableStore(spark, str(tmp_path)).read("learned_income_report").first()
    assert tuple(report) == pytest.approx((len(test), accuracy, baseline))


@pytest.mark.parametrize(
    ("job", "secret"),
    [
        (models.score_prediction, {"exam_score": Decimal(1)}),
        (models.low_score_risk, {"exam_score": Decimal(1)}),
        (models.learned_income_fill, {"family_income": "High"}),
    ],
)
def test_edge_case_predictions_ignore_held_out_targets_casing_and_whitespace(
    spark, odd_data, tmp_path, job, secret
):
    def perturb_record(student):
        reformatted = {
            name: f" {value.upper()}"
            for name, value in student.items()
            if isinstance(value, str)
        }
        return (
            student | reformatted | (secret if student["student_id"] % 5 == 0 else {})
        )

    students = read_records(odd_data, "student_staging")
    perturbed_dir = write_tables(
        tmp_path, student_staging=map(perturb_record, students)
    )
    original_preds, perturbed_preds = (
        [row[-1] for row in rows(job(spark, data_dir))]
        for data_dir in (odd_data, perturbed_dir)
    )
    assert len(original_preds) == len(students)
    assert all(
        pred in models.INCOME_CLASSES or 0 <= pred <= 101 for pred in original_preds
    )
    assert original_preds == pytest.approx(perturbed_preds, abs=1e-9)


def test_models_predict_with_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, student_staging=[{"student_id": 1}])
    assert rows(models.score_prediction(spark, data_dir)) == [(1, "unscored", 0)]
    assert rows(models.low_score_risk(spark, data_dir)) == [(1, "unscored", None, 0.5)]
    assert models.factor_importance(spark, data_dir).count() == 19


def test_logistic_regression_recovers_true_odds_despite_biased_first_partition(spark):
    # The first partition holds only class 0. Overall the odds are 1:3 for 'a' and 1:1 for 'b'.
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS kind",
        "0 AS flat",
        "int(id >= if(id % 2 = 0, 30000, 20000)) AS label",
    )
    encoder = FeatureEncoder.fit(df, ["flat"], ["kind"])
    encoded = encoder.encode(df)
    log_odds_exprs = (
        f"ln(chances[{class_index}] / chances[0])" for class_index in (1, 2)
    )
    scores = rows(
        predict_class_probabilities(encoded, encoded, 3)
        .selectExpr(*log_odds_exprs)
        .distinct()
    )
    assert [log_odds for log_odds, _ in scores] == pytest.approx(
        [np.log(1 / 3), 0], abs=1e-3
    )
    assert all(log_odds < -8 for _, log_odds in scores)


@pytest.mark.parametrize(("levels", "size"), [(100, 8000), (2000, 16_000)])
def test_models_learn_each_level_of_high_cardinality_feature(
    spark, tmp_path, levels, size
):
    rng = np.random.default_rng(0)
    level_ids = rng.integers(0, levels, size)
    students = pd.DataFrame(
        {
            "student_id": range(size),
            "parental_education_level": [f"Level {n}" for n in level_ids],
            "exam_score": rng.integers(0, 101, levels)[level_ids],
            "family_income": rng.choice(models.INCOME_CLASSES, levels)[level_ids],
        }
    )
    data_dir = write_tables(tmp_path, student_staging=students.to_dict("records"))
    for job in (
        models.score_prediction,
        models.low_score_risk,
        models.learned_income_fill,
    ):
        job(spark, data_dir, data_dir)
    score_report, risk_report, income_report = (
        TableStore(spark, data_dir).read(f"{name}_report").first()
        for name in ("score_prediction", "low_score_risk", "learned_income")
    )
    assert score_report.mean_absolute_error < 0.25 * score_report.baseline_error
    assert risk_report.auc > 0.98 and income_report.accuracy > 0.95
    assert (
        models.factor_importance(spark, data_dir).orderBy("position").first().importance
        > 0.9
    )


def test_target_encoding_avoids_leakage_for_rare_categories(frame):
    df = frame(
        "id int, name string, label double", [(n, f"n{n}", n % 2) for n in range(50)]
    )
    assert {
        row.name for row in target_encode(df, ["name"], "id < 40", "id").collect()
    } == {0.5}


def test_feature_importance_works_on_small_dataset(spark, tmp_path):
    students = [
        {"student_id": n, "sleep_hours": n % 9, "exam_score": n % 9 * 9}
        for n in range(36)
    ]
    ranking = models.factor_importance(
        spark, write_tables(tmp_path, student_staging=students)
    )
    assert rows(ranking.where("importance > 0").select("factor")) == [("sleep_hours",)]


def test_auc_counts_ties_as_half(frame):
    scored = frame(
        "p double, y boolean", [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    )
    assert rows(compute_auc(scored, "p", "y")) == [(2, 2, 0.875)]


@pytest.mark.parametrize("data", ["sample_data", "medium_data", "odd_data"])
def test_segmentation_converges_to_compact_clusters(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    feature_cols = list(models.SEGMENT_FEATURES)
    result = join_students(
        models.student_segments(spark, data_dir, str(tmp_path)), data_dir
    )
    students = pd.DataFrame(read_records(data_dir, "student_staging"))
    assert len(result) == len(students.dropna(subset=feature_cols))
    features = result[feature_cols].astype(float)
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.segment).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert_allclose(
        result.distance, distances[result.index, result.segment - 1], atol=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.99
    assert (result.distance**2).sum() < 0.72 * standardized.size
    stored = TableStore(spark, str(tmp_path)).read("segment_centres").toPandas()
    assert list(stored["size"]) == list(result.groupby("segment").size())
    assert_allclose(
        stored[feature_cols], features.groupby(result.segment).mean(), atol=1e-4
    )


@pytest.mark.parametrize("different", [0, 1, 3, 4])
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(frame, different):
    points = frame(
        "x double, flat int", [(x, 7) for x in [0, 0.001, 0.002, 500][:different] * 5]
    )
    members = k_means(points, ["x", "flat"], 4).members.collect()
    assert {member.segment for member in members} == set(range(1, different + 1))
    assert all(member.distance < 1e-9 for member in members)


def test_feature_importance_detects_nonlinear_effect_and_interaction(spark, tmp_path):
    rng = np.random.default_rng(0)
    students = pd.DataFrame(
        {
            "student_id": range(4000),
            "sleep_hours": rng.integers(3, 12, 4000),
            "attendance": rng.integers(50, 100, 4000),
            "gender": rng.choice(["Male", "Female"], 4000),
            "internet_access": rng.choice(["Yes", "No"], 4000),
        }
    )
    interaction = (students.gender == "Male") == (students.internet_access == "Yes")
    students["exam_score"] = 70 - 2 * (students.sleep_hours - 7) ** 2 + 10 * interaction
    data_dir = write_tables(tmp_path, student_staging=students.to_dict("records"))
    ranking = models.factor_importance(spark, data_dir).orderBy("position").collect()
    assert [row.position for row in ranking] == list(range(1, 20))
    assert ranking[0].factor == "sleep_hours"
    assert {row.factor for row in ranking[1:3]} == {"gender", "internet_access"}
    assert sum(row.importance for row in ranking[:3]) == pytest.approx(1, abs=0.02)


@pytest.fixture
def assert_trains_in_small_tasks(spark, sample_data, monkeypatch):
    """Check that a job fits its model to all training rows, with at most 200 per partition."""
    original_fit, sizes = Estimator.fit, []

    def spy_fit(estimator, train):
        sizes.extend(
            size for _, size in train.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train)

    def check(job, is_labelled):
        job(spark, sample_data)
        students = read_records(sample_data, "student_staging")
        assert sum(sizes) == sum(
            is_labelled(s) for s in students if s["student_id"] % 5
        )
        assert max(sizes) <= 200 < sum(sizes)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    monkeypatch.setattr(folders, "TRAINING_TASK_ROWS", 200)
    return check


def is_scored(student) -> bool:
    return student["exam_score"] is not None and 0 <= student["exam_score"] <= 101


def test_random_forest_limits_training_partition_size(assert_trains_in_small_tasks):
    assert_trains_in_small_tasks(models.factor_importance, is_scored)


def test_income_model_limits_training_partition_size(assert_trains_in_small_tasks):
    def has_income(student) -> bool:
        return (student["family_income"] or "").strip(
            " "
        ).lower() in models.INCOME_CLASSES

    assert_trains_in_small_tasks(models.learned_income_fill, has_income)


def test_risk_model_limits_training_partition_size(assert_trains_in_small_tasks):
    assert_trains_in_small_tasks(models.low_score_risk, is_scored)


def test_score_model_limits_training_partition_size(assert_trains_in_small_tasks):
    assert_trains_in_small_tasks(models.score_prediction, is_scored)


def test_partition_size_stays_bounded_as_input_file_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    def get_max_partition_rows(size_mb: int) -> int:
        path = str(tmp_path / f"{size_mb}.parquet")
        num_rows = size_mb * 2**14
        values = np.random.default_rng(0).random((num_rows, 7))
        students = pd.DataFrame(values, columns=list("abcdefg")).assign(
            student_id=range(num_rows)
        )
        students.to_parquet(path, use_dictionary=False, compression=None)
        repartitioned = spread(spark.read.parquet(path), "student_id")
        return (
            repartitioned.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_rows(45) < 1.2 * get_max_partition_rows(15)
