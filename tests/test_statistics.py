"""Test profiling, correlations and chart data against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from starlens.operators import charts
from starlens.operators.categories import associations
from starlens.operators.correlation import (
    correlations,
    least_squares,
    rank_by_correlation,
)
from starlens.operators.distributions import compute_group_median, value_frequencies
from starlens.operators.profiling import describe_numeric
from starlens.plans.models import score_regression
from starlens.schema import ATTRIBUTES
from tests.support import read_records, rows


@pytest.fixture(scope="module")
def local():
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    pdf = pd.DataFrame(
        {"x": x, "far off": 1e7 + x + rng.normal(size=400), "a.b": rng.pareto(1, 400)}
    )
    return pdf.mask(rng.random(pdf.shape) < 0.1)


@pytest.fixture(scope="module")
def table(spark, local):
    return spark.createDataFrame(local).replace(float("nan"), None).repartition(3)


def test_describe_matches_pandas(table, local, either_size):
    actual = describe_numeric(table).toPandas().set_index("column_name")
    assert_allclose(actual.loc[local.columns], local.describe().T, rtol=1e-9)


def test_quartiles_interpolate_and_lower_median_does_not(frame):
    df = frame("g int, x int", [(0, x) for x in (1, 2, 3, 10)])
    quartiles = describe_numeric(df, ["x"]).select("q1", "median", "q3")
    assert rows(quartiles) == [(1.75, 2.5, 4.75)]
    assert rows(
        compute_group_median(value_frequencies(df, "x", ["g"]), ["g"], "m")
    ) == [(0, 2)]


@pytest.mark.parametrize("pairwise", [False, True])
def test_correlations_match_pandas(table, local, pairwise):
    actual = correlations(table, table.columns, pairwise).toPandas()
    expected = (local if pairwise else local.dropna()).corr()
    assert_allclose(
        actual.r, [expected[x][y] for x, y in zip(actual.x, actual.y)], rtol=1e-6
    )
    assert len(actual) == 9


def test_ranks_by_signed_correlation_then_name_with_constants_last(frame):
    df = frame(
        "y int, b double, a int, down int, flat int",
        [(n, n / 10, 3 * n, -n, 1) for n in range(7)],
    )
    ranked = rank_by_correlation(df, ["flat", "down", "b", "a"], "y").orderBy(
        "position"
    )
    assert [row.factor for row in ranked.collect()] == ["a", "b", "down", "flat"]


def test_regression_matches_numpy(spark, sample_data):
    students = pd.DataFrame(read_records(sample_data, "student_staging")).dropna(
        subset=ATTRIBUTES
    )
    students = students[students.exam_score.between(0, 101)].assign(intercept=1)
    actual = score_regression(spark, sample_data).toPandas()
    x = students[actual.term].to_numpy(float)
    y = students.exam_score.to_numpy(float)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual_ss / (len(y) - 7))
    assert_allclose(actual.coefficient, coefficients, rtol=1e-8)
    assert_allclose(actual.std_error, std_errors, rtol=1e-8)
    assert_allclose(actual.r_squared, 1 - residual_ss / (len(y) * y.var()), rtol=1e-8)
    assert list(actual.n) == [len(y)] * 7


@pytest.mark.parametrize(
    ("second", "size"), [("0.3 * id + 1", 50), ("0.1", 50), ("id % 2", 3), ("id", 0)]
)
def test_regression_without_unique_solution_returns_nulls(spark, second, size):
    points = spark.range(size).selectExpr("id AS a", f"{second} AS b", "id * id AS y")
    actual = least_squares(points, "y", ["a", "b"])
    assert rows(actual) == [
        (term, None, None, None, size) for term in ("a", "b", "intercept")
    ]


def test_histogram_includes_last_edge_and_keeps_empty_bins(frame):
    actual = charts.histogram_edges(
        frame("x int", [-1, 0, 5, 10, 11, None]), "x", [0, 2, 5, 10]
    )
    assert rows(actual) == [(1, 0, 2, 1), (2, 2, 5, 0), (3, 5, 10, 2)]


def test_density_histogram_matches_numpy(table, local):
    actual = charts.histogram_density(table, "x", 30).toPandas().sort_values("bin")
    densities, edges = np.histogram(local.x.dropna(), 30, density=True)
    assert_allclose(actual.density, densities)
    assert_allclose([*actual.lower_edge, actual.upper_edge.max()], edges)


def test_constant_column_has_histogram_but_no_kde(frame):
    constant_df = frame("x int", [3, 3])
    assert rows(charts.histogram_density(constant_df, "x", 2)) == [
        (1, 2.5, 3, 0, 0),
        (2, 3, 3.5, 2, 2),
    ]
    assert rows(charts.kernel_density(constant_df, "x")) == []


def test_kde_matches_exact_gaussian_kernel_sum(table, local):
    actual = charts.kernel_density(table, "x").toPandas().sort_values("point")
    x = local.x.dropna()
    bandwidth = x.std() * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * bandwidth, x.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((grid[:, None] - x.to_numpy()) / bandwidth) ** 2) / 2)
    assert_allclose(actual.x, grid)
    assert_allclose(
        actual.density, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    )
    assert np.trapezoid(actual.density, grid) == pytest.approx(1, abs=1e-3)


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(frame):
    df = frame("a int, b int", [(1, 1), (2, 2), (3, 3), (4, 4), (100, 7)])
    assert rows(charts.box_stats(df, "ab")) == [
        ("a", 1, 2, 3, 4, 4, 1),
        ("b", 1, 2, 3, 4, 7, 0),
    ]
    assert rows(charts.box_outliers(df, "ab")) == [("a", 100, "high")]


def test_cramers_v_is_zero_for_independent_and_one_for_identical_columns(spark):
    df = spark.range(210).selectExpr(
        "string(id % 3) a", "string(id % 7) b", "string(id % 3) c"
    )
    actual = associations(df, "abc").select("column_a", "column_b", "cramers_v")
    assert rows(actual) == [("a", "b", 0), ("a", "c", pytest.approx(1)), ("b", "c", 0)]
