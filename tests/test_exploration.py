"""Tests for the tables that exploration jobs write in addition to their returned result."""

from starlens.plans.cohorts import cohort_extract
from starlens.plans.exploration import exploration_from_files, explore_students
from starlens.plans.own_files import exploration_by_header, explore_files
from starlens.plans.profile import exploration_dataset
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_staging
from tests.support import assert_same_rows, compute_expected_result, rows, write_tables

# Maps each report table to the standalone job that produces the same rows.
REPORT_TABLES = {
    "analysed_students": "exploration_dataset",
    "box_plot_outliers": "box_plot_outliers",
    "box_plots": "box_plot_stats",
    "cohort_crosstabs": "cohort_crosstabs",
    "cohort_shares": "cohort_shares",
    "correlations": "correlation_matrix",
    "pies": "pie_chart_slices",
    "raw_numeric_summary": "numeric_describe",
    "scatter_points": "score_scatter_points",
    "score_by_position": "score_by_position",
    "score_density_curve": "score_density_curve",
    "score_density_histogram": "score_density_histogram",
    "study_hours": "study_hours_histogram",
    "summary": "score_summary",
    "tutoring_bars": "study_hours_by_tutoring",
}


def test_report_writes_all_chart_tables(spark, odd_data):
    store = TableStore(spark)
    explore_students(scan_staging(spark, odd_data), "student_id", store)
    for table, job in REPORT_TABLES.items():
        expected = compute_expected_result(job, odd_data)
        assert_same_rows(store.read(table).toDF(*expected.column_names), expected)


def test_report_handles_double_overflow(spark, tmp_path):
    scores = ["header", "60", "70", "9" * 200, "9" * 400]
    lines = [
        {"line_id": n, "feed": "students", "line_no": n, "line_text": "1," * 19 + score}
        for n, score in enumerate(scores, 1)
    ]
    findings_df = exploration_from_files(
        spark, write_tables(tmp_path, import_lines=lines)
    )
    bands_df = findings_df.filter("section = 'exam_band'").select("item", "value")
    assert dict(bands_df.collect()) == {"Medium": 2, "Out of Range": 2}


def test_exploration_dataset_writes_null_counts_and_preview(spark, odd_data):
    store = TableStore(spark)
    exploration_dataset(spark, odd_data, store.path)
    expected_nulls = compute_expected_result("column_profile", odd_data).select(
        ["column_name", "nulls"]
    )
    assert_same_rows(store.read("missing_before"), expected_nulls)
    assert [row.nulls for row in store.read("missing_after").collect()] == [0] * 20
    assert_same_rows(
        store.read("preview"), compute_expected_result("exploration_preview", odd_data)
    )


def test_cohorts_are_written_to_separate_tables(spark, odd_data):
    store = TableStore(spark)
    cohort_extract(spark, odd_data, store.path)
    for table, gender in [("cohort_male", "Male"), ("cohort_female", "Female")]:
        assert {row.gender for row in store.read(table).collect()} == {gender}


def test_explore_files_resolves_columns_by_header(spark, tmp_path):
    files = {
        "a.csv": 'Mark,Group,"Hours, ""net""",mark\n10,x,1,0\n20,x,2,0\n?,y,3,0\n1,2\n"5,x,1,0\n',
        "b.csv": 'mark,"Hours, ""net""",Group,Mark\n0,3,y,30\nmark,"Hours, ""net""",Group,Mark\n',
        "c.csv": "Group,Mark\nz,99\n",
        "d.csv": "Mark,Mark\n1,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    store = TableStore(spark)
    hours_column = 'Hours, "net"'
    findings_df = explore_files(spark, str(tmp_path), "Mark", output_dir=store.path)
    assert rows(findings_df.filter("section <> 'correlation' OR item = 'Mark'")) == [
        ("correlation", hours_column, "Mark", 1),
        ("correlation", "Mark", "Mark", 1),
        ("correlation", "mark", "Mark", None),
        ("mean", hours_column, None, 2),
        ("mean", "Mark", None, 20),
        ("mean", "mark", None, 0),
        ("missing", "Group", None, 0),
        *(("missing", name, None, 1) for name in (hours_column, "Mark", "mark")),
        ("rows", None, None, 3),
        ("target_mean", "Group", "x", 15),
        ("target_mean", "Group", "y", 30),
    ]
    assert rows(
        store.read("skipped").selectExpr("right(file_name, 5)", "reason", "lines")
    ) == [
        ("a.csv", "bad_quotes", 1),
        ("a.csv", "field_count", 1),
        ("b.csv", "repeated_header", 1),
        ("d.csv", "bad_header", 2),
    ]
    assert (
        store.read("box_plots").count(),
        store.read("score_density_curve").count(),
    ) == (3, 200)


def test_headers_do_not_collide_with_internal_columns(spark, tmp_path):
    header = (
        "count,value,slot,position,line_id,route,mean,x,n,label,side,column_name,,1"
    )
    (tmp_path / "a.csv").write_text(f"{header}\n{'1,' * 13}a\n{'2,' * 13}b\n")
    means_df = explore_files(spark, str(tmp_path), "count").filter(
        "section = 'target_mean'"
    )
    assert rows(means_df.drop("section")) == [("1", "a", 1), ("1", "b", 2)]


def test_student_feed_output_includes_student_charts(spark, sample_data, tmp_path):
    exploration_by_header(spark, sample_data, str(tmp_path))
    tables_by_feed = {
        feed.name: {table.name for table in feed.iterdir()}
        for feed in tmp_path.iterdir()
    }
    assert "cohort_shares" in tables_by_feed["students"] - tables_by_feed["course_math"]
