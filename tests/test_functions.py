from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlens.functions.numbers import Bins, band, rounded_percent, row_mean
from starlens.functions.rows import true_condition_names, tuple_hash
from starlens.functions.sql import literal, quoted
from starlens.functions.statistics import pearson, trend_line, weighted_variance
from starlens.rules import PREVIOUS_BANDS


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    inputs = [
        "it's",
        "back\\slash",
        "a\nb",
        "",
        -3,
        2**63 - 1,
        0.1,
        1e-300,
        float("-inf"),
        None,
    ]
    inputs.append(Decimal("-0.50"))
    result_df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS {quoted('a`b.c')}" for v in inputs)
    )
    assert list(result_df.first()) == inputs
    assert set(result_df.columns) == {"a`b.c"}


def test_bands_include_upper_edge(frame):
    scores_df = frame("x double", [-1, 0, 50, 50.5, 75, 101, 102, None])
    in_range = ["low", "low", "medium", "medium", "high"]
    out_of_range = ["Out of Range"]
    assert (
        values(scores_df, band("x", PREVIOUS_BANDS))
        == out_of_range + in_range + 2 * out_of_range
    )


def test_bands_require_ascending_edges():
    with pytest.raises(ValueError):
        Bins((0, 5, 5), ("a", "b"), "other")


def test_row_mean_skips_missing_values(frame):
    scores_df = frame("a int, b int", [(60, 71), (60, None), (None, None)])
    assert values(scores_df, row_mean(["a", "b"])) == [65.5, 60, None]


def test_percentages_round_half_up_from_exact_ratio(frame):
    counts_df = frame(
        "part bigint, whole bigint", [(1, 16), (23, 2000), (1, 3), (7, 7)]
    )
    expected = [Decimal(text) for text in ("6.3", "1.2", "33.3", "100.0")]
    assert values(counts_df, rounded_percent("part", "whole")) == expected


def test_true_condition_names_ignores_null_conditions(frame):
    df = frame("a int, b int", [(-1, -1), (None, -1), (1, 1)])
    assert values(df, true_condition_names({"a": "a < 0", "b": "b < 0"})) == [
        "a,b",
        "b",
        "",
    ]


def test_tuple_hash_distinguishes_nulls_and_positions(frame):
    texts = [("x", None), (None, "x"), ("", "x"), ("x", ""), (None, None), ("", None)]
    assert len(
        set(values(frame("a string, b string", texts), tuple_hash("ab")))
    ) == len(texts)
    numbers = [(a, b) for a in (None, 0, 1) for b in (None, 0, 1)]
    assert len(set(values(frame("a int, b int", numbers), tuple_hash("ab")))) == len(
        numbers
    )


def test_pearson_uses_pairwise_complete_rows(frame):
    pairs_df = frame("x int, y int", [(1, 2), (2, None), (3, 5), (4, 4), (None, 9)])
    assert values(pairs_df, pearson("x", "y")) == [pytest.approx(11 / 14)]


def test_constant_column_has_null_correlation_across_partitions(spark):
    pairs_df = spark.range(0, 1001, 1, 7).selectExpr("0.1D AS x", "id AS y")
    r, trend = pairs_df.select(pearson("x", "y"), trend_line("x", "y")).first()
    assert (r, *trend) == (None, 1001, None, None)


def test_weighted_variance_is_exact_for_nearly_equal_decimals(frame):
    counts = [(Decimal("999.99"), 10**12), (Decimal("999.98"), 10**12), (None, 5)]
    variance = weighted_variance("x", "n")
    actual = values(frame("x decimal(5,2), n bigint", counts), F.round(variance, 15))
    assert actual == [0.000025]
