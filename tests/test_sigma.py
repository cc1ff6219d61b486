import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.operators.sigma import clip_until_stable, remove_sigma_outliers
from starlens.plans.schools import sigma_clip_until_stable
from starlens.plans.staging import score_outliers
from tests.support import get_physical_plan, read_records, rows


def filter_within_three_sigma(scores):
    exact_scores = [Fraction(score) for score in scores]
    mean = statistics.mean(exact_scores)
    variance = statistics.pvariance(exact_scores)
    return [score for score in scores if (Fraction(score) - mean) ** 2 <= 9 * variance]


@pytest.mark.parametrize("kind", ["decimal(5,2)", "int", "double"])
def test_removes_only_outliers(frame, kind):
    filtered_df = remove_sigma_outliers(
        frame(f"x {kind}", [50] * 20 + [100, None]), "x"
    )
    assert rows(filtered_df) == [(None,)] + [(50,)] * 20


def test_sigma_bound_is_inclusive(frame):
    # With nine equal values, a different tenth is exactly three standard deviations from the mean.
    scores = frame("x decimal(5,2)", [Decimal("0.10")] * 9 + [Decimal("77.77")])
    assert remove_sigma_outliers(scores, "x").count() == 10


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.decimals("-999.99", "999.99", places=2), min_size=1, max_size=4),
    st.integers(0, 30),
)
def test_outlier_removal_matches_exact_arithmetic(
    frame, outlier_candidates, num_copies
):
    scores = outlier_candidates + [Decimal("61.25")] * num_copies
    filtered_df = remove_sigma_outliers(frame("x decimal(5,2)", scores), "x")
    assert [score for (score,) in rows(filtered_df)] == sorted(
        filter_within_three_sigma(scores)
    )


def test_iterative_clipping_removes_masked_outliers(frame):
    scores = frame(
        "school string, x decimal(5,2)", [(None, x) for x in [1] * 30 + [2, 20, 900]]
    )
    assert rows(clip_until_stable(scores, ["school"], "x")) == [
        (None, 3, 30, 3, 1.0, 1, 1)
    ]


def test_clipping_rejects_unbounded_column_type(frame):
    with pytest.raises(ValueError):
        clip_until_stable(frame("school string, x double", []), ["school"], "x")


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_per_school_clipping_matches_iterative_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores_by_school = defaultdict(list)
    for student in read_records(data_dir, "student_staging"):
        if student["exam_score"] is not None:
            scores_by_school[student["school"]].append(student["exam_score"])
    expected = {}
    for school, scores in scores_by_school.items():
        inliers, iterations = scores, 0
        while (remaining := filter_within_three_sigma(inliers)) != inliers:
            inliers, iterations = remaining, iterations + 1
        mean = pytest.approx(float(statistics.mean(inliers)))
        expected[school] = (
            iterations,
            len(inliers),
            len(scores) - len(inliers),
            mean,
            min(inliers),
            max(inliers),
        )
    assert {
        row[0]: row[1:] for row in sigma_clip_until_stable(spark, data_dir).collect()
    } == expected


def test_outlier_bounds_are_pushed_down_to_parquet_scan(spark, sample_data):
    assert "PushedFilters: [Or(LessThan(exam_score" in get_physical_plan(
        score_outliers(spark, sample_data)
    )
