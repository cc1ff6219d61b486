"""Small examples with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import datetime
from functools import partial

import pytest

from starlens.jobs import discover_jobs
from starlens.schema import CATEGORICAL_ATTRIBUTES, REQUIRED_DIMENSIONS, REQUIRED_KEYS
from tests.support import rows, write_tables

approx = partial(pytest.approx, abs=1e-12)


def table(columns: str, *records) -> list[dict]:
    """Build row dicts for the space-separated columns. Omitted columns are written as null."""
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_all_null_column_is_not_counted_as_imputed(run):
    students = table(
        "student_id hours_studied tutoring_sessions",
        (1, 1, 2),
        (2, 2, 3),
        (3, None, None),
    )
    result_df = run("mean_imputation", student_staging=students)
    assert rows(
        result_df.select("hours_studied", "tutoring_sessions", "sleep_hours", "filled")
    ) == [(1, 2, None, 0), (1.5, 3, None, 2), (2, 3, None, 0)]


def test_duplicate_file_requires_same_lines_in_same_order(run):
    valid = "1," * 19 + "1"
    too_few_fields = "1,1"
    non_numeric = "x," + "1," * 18 + "1"
    field_too_long = "1,1," + "y" * 51 + ",1" * 17
    files = {
        "z": [valid, too_few_fields, valid],
        "copy": [valid, too_few_fields, valid],
        "reordered": [too_few_fields, valid, valid],
        "faults": [non_numeric, field_too_long, ""],
        "bare": [],
        "bare too": [],
    }
    lines = [
        (name, *line) for name in files for line in enumerate([name, *files[name]], 1)
    ]
    lines = [(n, "students", *line) for n, line in enumerate(lines)]
    lines = table("line_id feed file_name line_no line_text", *lines)
    result_df = run("import_file_audit", import_lines=lines)
    assert rows(result_df) == [
        ("bare", 0, 0, 0, 0, 0, None),
        ("bare too", 0, 0, 0, 0, 0, None),
        ("copy", 3, 2, 1, 0, 0, "z"),
        ("faults", 3, 0, 1, 1, 1, None),
        ("reordered", 3, 2, 1, 0, 0, None),
        ("z", 3, 2, 1, 0, 0, None),
    ]


def test_dropped_student_gets_first_matching_reason(run):
    # With eleven equal scores, the twelfth is sqrt(11) standard deviations from the mean.
    valid_student = dict.fromkeys(CATEGORICAL_ATTRIBUTES, "") | {
        "exam_score": 50,
        "school": "A",
    }
    valid_student |= {"family_income": " LOW", "distance_from_home": "Far "}
    invalid_overrides = [
        {"exam_score": 99, "family_income": None, "school": None},
        {"exam_score": None, "teacher_quality": None, "school": None},
        {"school_type": None, "family_income": "Medium"},
        {"family_income": "\tlow", "distance_from_home": None},
        {"distance_from_home": "very far"},
    ]
    students = [
        valid_student | override | {"student_id": n}
        for n, override in enumerate(invalid_overrides + [{}] * 8)
    ]
    assert rows(run("load_loss_report", student_staging=students)) == [
        (None, "no_score", 1, 0.5),
        (None, "outlier", 1, 0.5),
        ("A", "loaded", 8, 8 / 11),
        ("A", "no_dimension", 1, 1 / 11),
        ("A", "unmapped_distance", 1, 1 / 11),
        ("A", "unmapped_income", 1, 1 / 11),
    ]


def test_reconciliation_marks_student_changed_if_any_fact_differs(run):
    columns = "student_id attendance exam_score"
    staging = table(columns, (1, 9, 50), (2, None, 50), (3, 9, 50), (4, 9, 50))
    facts = table(
        columns, *[(2, None, 50)] * 2, (3, 9, 51), (3, None, 50), (4, 9, 50), (5, 1, 1)
    )
    facts.append({"student_id": None})
    assert rows(
        run("staging_fact_reconciliation", student_staging=staging, fact_exam=facts)
    ) == [
        (1, 0, "staging_only", None),
        (2, 2, "unchanged", None),
        (3, 2, "changed", "attendance,exam_score"),
        (4, 1, "unchanged", None),
        (5, 1, "fact_only", None),
    ]


def test_drift_equals_kolmogorov_smirnov_statistic(run):
    facts = table(
        "exam_score attendance", (1, 7), (2, None), (2, None), (5, None), (None, None)
    )
    staging = table("student_id exam_score", (1, 2), (2, 6))
    assert rows(run("measure_drift", student_staging=staging, fact_exam=facts)) == [
        ("attendance", 1, 0, 7, None, None),
        ("exam_score", 4, 2, 2.5, 4, 0.5),
        ("hours_studied", 0, 0, None, None, None),
        ("previous_scores", 0, 0, None, None, None),
        ("sleep_hours", 0, 0, None, None, None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    facts = table(
        "gender school_id exam_score", ("Male", 1, 10), ("male", 9, 30), (None, 1, None)
    )
    schools = table("school_id school_type", (1, "Public "))
    cube_df = run("score_cube", fact_exam=facts, dim_school=schools)
    assert cube_df.count() == 8 * (1 + 2 + 2 + 3)
    subset_df = cube_df.filter("grouped_by IN ('', 'gender', 'gender,school_type')")
    assert rows(
        subset_df.drop("family_income", "teacher_quality", "parental_involvement")
    ) == [
        ("", None, None, 3, 20, 10, 30),
        ("gender", None, None, 1, None, None, None),
        ("gender", "male", None, 2, 20, 10, 30),
        ("gender,school_type", None, "public ", 1, None, None, None),
        ("gender,school_type", "male", None, 1, 30, 30, 30),
        ("gender,school_type", "male", "public ", 1, 10, 10, 10),
    ]


def test_effect_sizes_equal_eta_squared(run):
    # The total sum of squares is 20. Gender explains 16 and school explains 4.
    students = table(
        "student_id gender school_type school internet_access exam_score",
        (1, "a", "p", "x", "yes", 0),
        (2, " A", "p", "y", "yes", 2),
        (3, "b", "q", "x", "yes", 4),
        (4, "b", "q", "y", "yes", 6),
        (5, "c", "r", "z", "no", None),
    )
    result = (
        run("factor_effect_sizes", student_staging=students)
        .orderBy("position")
        .collect()
    )
    assert [tuple(row) for row in result[:5]] == [
        ("gender", 4, 2, approx(0.8), 1),
        ("school_type", 4, 2, approx(0.8), 2),
        ("school", 4, 2, approx(0.2), 3),
        ("internet_access", 4, 1, approx(0), 4),
        ("access_to_resources", 0, 0, None, 5),
    ]
    assert len(result) == 14


def test_tied_scores_share_a_rank_and_leave_a_gap(run):
    scores = (
        (1, "A", 90),
        (2, "A", 90),
        (3, "A", 70),
        (4, None, 80),
        (5, None, 10),
        (6, "A", None),
    )
    students = table("student_id school exam_score", *scores)
    result_df = run("student_score_ranks", student_staging=students)
    assert rows(result_df.drop("school", "exam_score")) == [
        (1, 1, 1, 100),
        (2, 1, 1, 100),
        (3, 4, 3, 40),
        (4, 3, 1, 60),
        (5, 5, 2, 20),
    ]


def test_scorecard_uses_lower_median_and_inclusive_band_bounds(run):
    scores = [("A", 50), ("A", 54), ("A", 75), ("A", 101), ("A", None), (None, None)]
    students = table(
        "student_id school exam_score", *((n, *row) for n, row in enumerate(scores))
    )
    assert rows(run("school_scorecard", student_staging=students)) == [
        (None, 1, 0, None, None, None, None, None),
        ("A", 5, 4, 70, (400 + 256 + 25 + 961) / 4, 54, 0.25, 0.25),
    ]


def test_profile_backfill_fills_only_missing_keys_with_lowest_match(run):
    columns = "student_dim_id gender family_income peer_influence learning_disabilities"
    columns += " distance_from_home"
    members = table(columns, (7, "male", 1, "", "no", 5), (3, "MALE", 1, "", "No", 5))
    members += table(columns, (9, "male", 1, None, "no", 5))
    facts = table(
        f"student_id {columns}",
        (1, 9, "other", 2, "x", "x", 0),
        (2, -1, "Male", 1, "", "no", 5),
        (3, None, "male", 1, None, "no", 5),
        (4, -1, "male ", 1, "", "no", 5),
    )
    result_df = run("fact_profile_backfill", fact_exam=facts, dim_student=members)
    assert rows(result_df.select("student_id", "student_dim_id", "status")) == [
        (1, 9, "kept"),
        (2, 3, "filled"),
        (3, None, "unmatched"),
        (4, None, "unmatched"),
    ]


def test_export_preserves_duplicates_and_drops_only_unmatched_keys(run):
    dimensions = {
        dimension.name: [{dimension.key: 1}] for dimension in REQUIRED_DIMENSIONS
    }
    dimensions["dim_school"] = table("school_id school_type", (1, " Public"))
    fact = dict.fromkeys(REQUIRED_KEYS, 1) | {"student_dim_id": -1, "gender": "MALE"}
    facts = [fact, fact, fact | {"school_id": 2}, fact | {"teacher_id": None}]
    result_df = run("fact_wide_export", fact_exam=facts, **dimensions)
    assert (
        rows(result_df.select("student_id", "school_type", "teacher_quality", "gender"))
        == [(None, " Public", None, "MALE")] * 2
    )


def test_near_matches_exclude_records_with_exact_match(run):
    columns = "row_id school sex age"
    math = table(columns, (1, "A", "F", 15), (2, "A", "M", 17), (3, None, "F", None))
    language = table(
        columns,
        (11, "A", "f", 15),
        (12, "A", "F", None),
        (13, "A", "M", 17),
        (14, "A", "M", 16),
        (15, None, "F", 18),
    )
    assert rows(
        run("course_near_matches", course_math=math, course_language=language)
    ) == [
        (1, 11, "A", "sex", "F", "f"),
        (1, 12, "A", "age", "15", None),
        (3, 15, None, "age", None, "18"),
    ]


def test_history_skips_noop_changes_and_closes_version_on_delete(run, either_size):
    day = partial(datetime, 2025, 10)
    changes = table(
        "change_id student_id change_type changed_at exam_score",
        (1, 1, "update", day(1), 10),
        (2, 1, "delete", day(2), None),
        *[(3, 1, "update", day(2), 20)] * 2,
        (4, 1, "delete", day(3), None),
        (5, 1, "delete", day(4), None),
        (6, 1, "insert", day(5), 20),
        (7, 2, "delete", day(1), None),
        (8, 2, "Delete", day(2), None),
    )
    staging = table("student_id exam_score", (1, 10))
    result_df = run("student_history", student_staging=staging, student_changes=changes)
    assert rows(result_df.select(*result_df.columns[:5], "exam_score")) == [
        (1, 1, None, day(2), None, 10),
        (1, 2, day(2), day(3), 3, 20),
        (1, 3, day(5), None, 6, 20),
        (2, 1, day(2), None, 8, None),
    ]
