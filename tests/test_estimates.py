"""Check that each estimate is within its stated error bound of the exact value."""

from collections import Counter, defaultdict

import pytest

from starlens.operators.sketches import estimate_join_sizes, sketch_quantiles
from starlens.plans import estimates
from starlens.schema import COURSES, MATCH_ATTRIBUTES, MEASURES, NUMERIC_ATTRIBUTES
from tests.support import read_records


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, n, values, p, rank_error):
    values = [float(value) for value in values if value is not None]
    assert n == len(values)
    if not values:
        assert estimate is None
        return
    estimate = float(estimate)
    assert estimate in values
    assert sum(value < estimate for value in values) <= (p + rank_error) * n + 1
    assert sum(value <= estimate for value in values) >= (p - rank_error) * n - 1


def test_percentiles(spark, data_dir):
    students = read_records(data_dir, "student_staging")
    actual = estimates.approx_numeric_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (name, percentile)
        for name in sorted(NUMERIC_ATTRIBUTES)
        for percentile in estimates.PERCENTILES
    ]
    for name, percentile, n, value in actual:
        assert_quantile(
            value, n, [student[name] for student in students], percentile / 100, 0.001
        )


def test_school_medians(spark, data_dir):
    values = defaultdict(list)
    for student in read_records(data_dir, "student_staging"):
        for measure in MEASURES:
            values[student["school"], measure].append(student[measure])
    actual = estimates.approx_school_medians(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(values, 1)
    for school, measure, n, median in actual:
        assert_quantile(median, n, values[school, measure], 0.5, 0.01)


def test_rank_error_bound_holds_when_many_sketches_are_merged(spark):
    probabilities = [0.01, 0.5, 0.99]
    actual = sketch_quantiles(
        spark.range(0, 3_000_000, 1, 40), ["id"], probabilities, 0.001
    ).first()
    assert [value / actual.n for value in actual.quantiles] == pytest.approx(
        probabilities, abs=0.001
    )


def test_distinct_counts(spark, data_dir):
    students = read_records(data_dir, "student_staging")
    actual = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert [row.item for row in actual] == list(estimates.DISTINCT_TUPLES)
    for item, estimate, total_rows in actual:
        exact = len(
            {tuple(map(row.get, estimates.DISTINCT_TUPLES[item])) for row in students}
        )
        assert estimate == pytest.approx(exact, rel=0.03, abs=2)
        assert total_rows == len(students)


def test_join_sizes(spark, data_dir):
    tables = [read_records(data_dir, course) for course in COURSES]
    actual = estimates.approx_merge_size(spark, data_dir).collect()
    assert [row[:2] for row in actual] == list(enumerate(MATCH_ATTRIBUTES, 1))
    for num_keys, _, estimate in actual:
        join_keys = MATCH_ATTRIBUTES[:num_keys]
        math_counts, language_counts = (
            Counter(tuple(map(row.get, join_keys)) for row in table) for table in tables
        )
        exact = sum(count * language_counts[key] for key, count in math_counts.items())
        assert estimate == pytest.approx(exact, rel=0.1, abs=20)


def test_join_too_small_for_sketch_falls_back_to_exact_count(spark):
    assert estimate_join_sizes(
        spark.range(100_000), spark.range(99_950, 200_000), [["id"]]
    ) == [50]
