"""Compare every job expressible in SQL against its reference query, run in DuckDB."""

import pytest

from starlens.expected import jobs_with_expected_sql
from starlens.jobs import discover_jobs
from tests.support import assert_same_rows, compute_expected_result, get_physical_plan

JOBS = discover_jobs()

# Jobs that must return rows even for empty input, or that compute input statistics first.
FIXED_SHAPE_JOBS = [
    "column_profile",
    "correlation_matrix",
    "course_files_merge",
    "csv_schema_inference",
    "exploration_by_header",
    "exploration_from_files",
    "factor_effect_sizes",
    "label_associations",
    "measure_drift",
    "numeric_describe",
    "score_outliers",
    "stream_running_profile",
    "study_hours_histogram",
    "warehouse_from_files",
    "warehouse_refresh",
    "warehouse_repair",
]
# Jobs that together cover every join type, with inputs that could exceed the broadcast threshold.
JOIN_JOBS = [
    "box_plot_stats",
    "course_certain_absences",
    "course_near_matches",
    "course_pairs",
    "fact_orphan_keys",
    "fact_rekey_duplicates",
    "fact_upsert",
    "import_file_audit",
    "label_associations",
    "staging_apply_changes",
    "stream_school_scores",
    "student_history",
    "student_score_ranks",
    "warehouse_reports",
]


def run_and_verify_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(result_df, compute_expected_result(name, data_dir))
    return result_df


@pytest.mark.parametrize("name", jobs_with_expected_sql())
def test_matches_sql_on_realistic_tables(spark, sample_data, name):
    plan = get_physical_plan(run_and_verify_job(spark, name, sample_data))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("name", jobs_with_expected_sql())
def test_matches_sql_on_edge_case_tables(spark, odd_data, name):
    run_and_verify_job(spark, name, odd_data)


@pytest.mark.parametrize("name", FIXED_SHAPE_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    run_and_verify_job(spark, name, empty_data)


@pytest.mark.parametrize("name", JOIN_JOBS)
def test_matches_sql_with_large_table_plans(spark, odd_data, as_if_large, name):
    run_and_verify_job(spark, name, odd_data)
