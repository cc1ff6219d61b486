from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlens.operators import cleaning
from starlens.operators.frames import (
    with_global_aggregates,
    numeric_columns,
    text_columns,
)
from starlens.plans.staging import clean_staging
from starlens.rules import INCOME_CODES
from starlens.sources.tables import scan_staging
from tests.support import get_physical_plan, rows, write_tables


def test_delete_keeps_rows_with_null_condition(frame):
    remaining_df = cleaning.delete_where(frame("x int", [1, 2, None]), F.expr("x > 1"))
    assert rows(remaining_df) == [(None,), (1,)]


def test_update_reads_original_values_and_preserves_types(frame):
    df = frame("a int, b string", [(1, "7"), (2, "8"), (None, "9")])
    updated_df = cleaning.update_where(
        df, {"a": F.col("b"), "b": F.col("a")}, F.expr("a = 1")
    )
    assert updated_df.dtypes == df.dtypes
    assert rows(updated_df) == [(None, "9"), (2, "8"), (7, "1")]


def test_insert_matches_by_name_and_casts(frame):
    df = frame("a int, b string, c double", [(1, "x", 0.5)])
    result_df = cleaning.insert_select(df, frame("b int, a string", [(7, "2")]))
    assert result_df.dtypes == df.dtypes
    assert rows(result_df) == [(1, "x", 0.5), (2, "7", None)]


@pytest.mark.parametrize(
    ("kind", "present", "mean"),
    [
        ("decimal(5,2)", [1, 2, 2], Decimal("1.67")),
        ("decimal(5,2)", [Decimal("-0.01"), Decimal("-0.02")], Decimal("-0.02")),
        ("int", [1, 2], 2),
        ("int", [-1, -2], -2),
        ("int", [2**31 - 1] * 3, 2**31 - 1),
        ("double", [1, 2], 1.5),
        ("int", [], None),
    ],
)
def test_mean_is_rounded_half_away_from_zero_to_column_type(frame, kind, present, mean):
    df = frame(f"gap boolean, x {kind}", [(False, x) for x in present] + [(True, None)])
    imputed_df = cleaning.fill_mean(df, ["x"])
    assert imputed_df.dtypes == df.dtypes
    assert rows(imputed_df.filter("gap")) == [(True, mean)]


def test_mean_just_below_midpoint_avoids_double_rounding(spark):
    value_expr = "CAST(CASE WHEN id < 20000 THEN 0.01 WHEN id <= 40000 THEN 0 END AS DECIMAL(5, 2)) AS x"
    imputed_df = cleaning.fill_mean(
        spark.range(40002).selectExpr("id", value_expr), ["x"]
    )
    assert rows(imputed_df.filter("id = 40001")) == [(40001, 0)]


def test_unmapped_labels_are_null_or_mean_imputed(frame):
    incomes_df = frame(
        "id int, income string", list(enumerate(["Low", " high ", "Medium", None]))
    )
    encoded_df = cleaning.encode_ordinals(incomes_df, {"income": INCOME_CODES})
    imputed_df = cleaning.encode_ordinal_mean(incomes_df, {"income": INCOME_CODES})
    assert [code for _, code in rows(encoded_df)] == [20000, 100000, None, None]
    assert [code for _, code in rows(imputed_df)] == [20000, 100000, 60000, 60000]


def test_dedupe_keeps_lowest_id_with_original_values(frame):
    members_df = frame(
        "id int, x string", [(3, "low"), (2, "LOW"), (4, None), (5, None), (6, "")]
    )
    case_sensitive_df = cleaning.dedupe_keep_first(members_df, ["x"], "id")
    case_insensitive_df = cleaning.dedupe_keep_first(
        members_df, ["x"], "id", ignore_case=True
    )
    assert rows(case_sensitive_df) == [
        (2, "LOW", 1),
        (3, "low", 1),
        (4, None, 2),
        (6, "", 1),
    ]
    assert rows(case_insensitive_df) == [(2, "LOW", 2), (4, None, 2), (6, "", 1)]


def test_nan_counts_as_missing(frame):
    df = frame("x double, y string", [(float("nan"), "a"), (1.0, "NaN")])
    assert rows(cleaning.drop_incomplete(cleaning.nan_as_null(df))) == [(1.0, "NaN")]


def test_columns_are_classified_by_type(frame):
    df = frame("a int, b string, c decimal(5,2), d boolean", [])
    assert (numeric_columns(df), text_columns(df)) == (["a", "c"], ["b"])


def test_global_aggregates_are_added_to_every_row_without_join(frame):
    df = with_global_aggregates(
        frame("x int", [1, 3]), {"low": F.min("x"), "high": F.max("x")}
    )
    assert rows(df) == [(1, 1, 3), (3, 1, 3)]
    assert "Join" not in get_physical_plan(df)


def test_clean_staging_applies_steps_in_order(spark, tmp_path):
    defaults = {"exam_score": 50, "attendance": 90, "hours_studied": 10}
    students = [
        {"gender": "FEMLAE"},
        defaults | {"gender": " Male "},
        defaults | {"gender": " Mlae"},
        defaults | {"exam_score": 100, "hours_studied": 900},
        *[defaults] * 18,
    ]
    staging = [student | {"student_id": key} for key, student in enumerate(students)]
    cleaned_df = clean_staging(
        scan_staging(spark, write_tables(tmp_path, student_staging=staging))
    )
    columns = ["student_id", "gender", "attendance", "hours_studied", "exam_score"]
    assert rows(cleaned_df.filter("student_id < 4").select(*columns)) == [
        (0, "female", 0, 10, None),
        (1, "male", 90, 10, 50),
        (2, "mlae", 90, 10, 50),
    ]
