"""Tests for delimited file ingestion. All lines are synthetic; many are deliberately malformed."""

import csv
import io
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.plans.courses import merge_course_files
from starlens.plans.imports import csv_schema_inference, receive_files, staging_import
from starlens.schema import INT, MATCH_ATTRIBUTES, MEASURE, TEXT
from starlens.sources.delimited import (
    LineFormat,
    parse_lines,
    read_csv,
    read_delimited,
    read_lines,
    split_lines,
)
from starlens.sources.store import TableStore
from tests.support import assert_same_rows, compute_expected_result, rows

FIELD = st.text('a,|;" \\é', max_size=5)
LINE_FORMAT = LineFormat(
    ",", {"x": MEASURE, "n": INT, "t": TEXT}, ("NA",), max_lengths={"t": 4}
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=20), st.sampled_from(",|\t"))
def test_split_lines_round_trips_standard_csv_quoting(frame, records, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    lines_df = frame("line_text string", buffer.getvalue().splitlines())
    split_df = split_lines(lines_df, separator, dict.fromkeys("abc", ())).where(
        "well_shaped"
    )
    assert rows(split_df.select(*"abc")) == sorted(records)


def test_split_lines_preserves_large_quoted_field(frame):
    lines_df = frame("line_text string", ['"' + 'a""' * 200_000 + '",b'])
    split_df = split_lines(lines_df, ",", dict.fromkeys("ab", ()))
    assert rows(split_df.select(*"ab")) == [('a"' * 200_000, "b")]


def test_valid_lines_are_cast_and_rounded(frame):
    cases = {
        '1.005, -2.5 ,"a,""b"': (Decimal("1.01"), -3, 'a,"b'),
        '"NA",,': (None, None, ""),
        "+999.994,2147483647.4, NA": (Decimal("999.99"), 2**31 - 1, " NA"),
        f"{'0' * 60}1.{'4' * 60},-0,🙂🙂🙂🙂": (Decimal("1.44"), 0, "🙂🙂🙂🙂"),
    }
    parsed_df = parse_lines(frame("line_text string", list(cases)), LINE_FORMAT)
    assert [tuple(row) for row in parsed_df.collect()] == [
        (None, *row, None) for row in cases.values()
    ]


def test_rejected_lines_report_first_reason_and_keep_raw_text(frame):
    cases = {
        "bad_shape": [
            "",
            "1,1",
            "1,1,a,",
            '1,1,"a',
            '1,1,a"',
            '1,1,"a"b',
            '1,1, "a"',
            "x,1,long!,",
        ],
        "bad_number": [
            "999.995,1,a",
            "1,2147483648,a",
            "1e1,1,a",
            ".5,1,a",
            " ,1,a",
            "x,1,long!",
        ],
        "too_long": ["1,1,long!"],
    }
    expected = {line: reason for reason, lines in cases.items() for line in lines}
    parsed_df = parse_lines(frame("line_text string", list(expected)), LINE_FORMAT)
    assert dict(parsed_df.select("line_text", "rejection").collect()) == expected


def test_csv_type_inference_ignores_null_tokens(spark, tmp_path):
    text = f"a,b,c d,e,f\n1,1.5,None,,{2**70}\nNA,2,none,NULL,1\n 3 ,#N/A,7,nan,\n"
    (tmp_path / "in.csv").write_text(text)
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "double",
    ]
    assert rows(df) == [
        (None, 2, "none", None, 1),
        (1, 1.5, None, None, 2**70),
        (3, None, "7", None, None),
    ]


def test_semicolon_files_preserve_empty_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n;t\n1;"a;""b"""\n;\nNA;NA\n')
    assert rows(read_delimited(spark, str(tmp_path))) == [
        (None, None),
        (None, ""),
        (1, 'a;"b"'),
    ]


@pytest.mark.parametrize(
    ("read", "separator"), [(read_csv, ","), (read_delimited, ";")]
)
def test_reads_multiline_quoted_fields(spark, tmp_path, read, separator):
    text = 'a;b;c\n1;x;"x\n7;y;y"\n2;"in the ""\n\nmiddle";z\n3;z;z\n'
    (tmp_path / "in.csv").write_text(text.replace(";", separator))
    assert rows(read(spark, str(tmp_path))) == [
        (1, "x", f"x\n7{separator}y{separator}y"),
        (2, 'in the "\n\nmiddle', "z"),
        (3, "z", "z"),
    ]


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a;b\n1;"x\n2;y\n')
    with pytest.raises(ValueError, match="never closed"):
        read_delimited(spark, str(tmp_path))


def test_course_files_merge_by_header_names(spark, tmp_path):
    header = ";".join(name.title() for name in MATCH_ATTRIBUTES)
    matched_key = ";".join(["x"] * 12 + ["NA"])
    unmatched_key = ";".join(["y"] * 13)
    (tmp_path / "math.csv").write_text(
        f"{header};G1\n{matched_key};11\n{unmatched_key};12\n"
    )
    (tmp_path / "language.csv").write_text(
        f"G1;health;{header}\n5;3;{matched_key}\n6;4;{matched_key}\n7;1;z{unmatched_key}\n"
    )
    merged_df = merge_course_files(
        spark, str(tmp_path / "math.csv"), str(tmp_path / "language.csv")
    )
    assert rows(merged_df.select("g1_x", "g1_y", "health")) == [(11, 5, 3), (11, 6, 4)]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for mtime, name in enumerate(["b", "a"]):
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(1, 501)))
        os.utime(tmp_path / name, (mtime, mtime))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbered_lines = [(n, f"{name}{n}") for name in "ba" for n in range(1, 501)]
    expected = [(line_id, *line) for line_id, line in enumerate(numbered_lines, 1)]
    assert rows(lines_df.select("line_id", "line_no", "line_text")) == expected


def test_ingested_lines_are_staged_or_quarantined(spark, tmp_path):
    input_file = tmp_path / "inbox" / "students" / "North Hill+1" / "term 1.csv"
    input_file.parent.mkdir(parents=True)
    input_file.write_bytes(
        b"header\r\n" + b"1," * 19 + b"70\r\n\r\n" + b"2," * 19 + b"80"
    )
    data_dir = str(tmp_path / "tables")
    receive_files(spark, str(tmp_path / "inbox"), data_dir)
    staging_df = staging_import(spark, data_dir, data_dir).select(
        "student_id", "school", "exam_score"
    )
    rejected_df = TableStore(spark, data_dir).read("rejected_student_lines")
    assert rows(staging_df) == [(1, "North Hill+1", 70), (2, "North Hill+1", 80)]
    assert rows(rejected_df) == [
        (3, "students", "students/North Hill+1/term 1.csv", 3, "bad_shape", "")
    ]


def test_quarantine_contains_every_rejected_line(spark, odd_data, tmp_path):
    staging_import(spark, odd_data, str(tmp_path))
    rejected_df = (
        TableStore(spark, str(tmp_path)).read("rejected_student_lines").drop("feed")
    )
    assert_same_rows(
        rejected_df,
        compute_expected_result("import_rejections", odd_data).drop_columns("school"),
    )


def test_schema_inference_output_matches_reported_types_and_counts(
    spark, sample_data, tmp_path
):
    report = csv_schema_inference(spark, sample_data, str(tmp_path)).collect()
    typed_df = (
        TableStore(spark, str(tmp_path)).read("inferred_students").drop("line_id")
    )
    spark_types = {"integer": "bigint", "decimal": "double", "text": "string"}
    assert dict(typed_df.dtypes) == {
        row.column_name: spark_types[row.kind] for row in report
    }
    assert typed_df.toPandas().count().to_dict() == {
        row.column_name: row.present for row in report
    }
