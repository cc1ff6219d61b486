import pytest

from starlens.cli import build_parser, main
from starlens.jobs import discover_jobs
from starlens.schema import MATCH_ATTRIBUTES
from starlens.sources.store import TableStore
from tests.support import assert_same_rows, compute_expected_result, rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_job_prints_and_saves_result(spark, sample_data, tmp_path, capsys):
    main(
        [
            "study_hours_histogram",
            sample_data,
            "--output-dir",
            str(tmp_path),
            "--save-as",
            "bins",
        ]
    )
    assert "lower_edge" in capsys.readouterr().out
    saved_df = TableStore(spark, str(tmp_path)).read("bins")
    assert_same_rows(
        saved_df, compute_expected_result("study_hours_histogram", sample_data)
    )


def test_job_writes_tables_to_output_dir(spark, sample_data, tmp_path):
    main(["fact_purge_incomplete", sample_data, "--output-dir", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "fact_exam",
        "purge_summary",
    ]


def test_save_as_requires_output_dir():
    with pytest.raises(SystemExit):
        main(["score_summary", "anywhere", "--save-as", "summary"])


def test_two_course_files_are_merged(spark, tmp_path):
    header = ";".join(MATCH_ATTRIBUTES)
    join_key = ";".join("x" * 13)
    for name, grade in (("math.csv", 11), ("language.csv", 5)):
        (tmp_path / name).write_text(f"{header};Mark\n{join_key};{grade}\n")
    file_args = ["--math-file", "math.csv", "--language-file", "language.csv"]
    main(
        [
            "merge_two_files",
            str(tmp_path),
            *file_args,
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )
    merged_df = TableStore(spark, str(tmp_path / "out")).read("merged_courses")
    assert rows(merged_df.select("mark_x", "mark_y")) == [(11, 5)]


def test_ordinal_codes_are_parsed_from_command_line():
    argv = ["dimensions_build", ".", "--distance-codes", "near=1,very far=9"]
    assert build_parser().parse_args(argv).distance_codes == {"near": 1, "very far": 9}
