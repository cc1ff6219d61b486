"""Record linkage for students enrolled in both courses, whose enrolment forms share no id.

Two forms match if all 13 match attributes are equal under null-safe comparison. This join key is
not guaranteed to be unique, so the number of matching pairs is not the number of students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.numbers import zero_if_tiny
from starlens.functions.sql import exprs
from starlens.functions.statistics import pearson
from starlens.operators.absence import with_not_in_flag
from starlens.operators.frames import union_all
from starlens.operators.joins import lookup_join, merge_on_keys
from starlens.operators.linkage import link_records
from starlens.operators.matching import (
    union_sides,
    cluster_near_matches,
    find_near_match_pairs,
    count_rows_by_side,
)
from starlens.operators.quality import count_table_rows
from starlens.plans.imports import load_course_forms
from starlens.schema import COURSES, FORM_TYPES, MATCH_ATTRIBUTES
from starlens.sources.delimited import read_delimited
from starlens.sources.folders import materialize
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_table

MATH, LANGUAGE = COURSES
# Match attributes that may differ between forms from the same student.
ANSWER_COLUMNS = tuple(name for name in MATCH_ATTRIBUTES if name != "school")
RESULT_COLUMNS = tuple(name for name in FORM_TYPES if name not in MATCH_ATTRIBUTES)
# Added to the language course's row ids to give a single sort key across both courses.
LANGUAGE_ID_OFFSET = 2**64


def merge_course_files(
    spark: SparkSession, math_path: str, language_path: str
) -> DataFrame:
    """Join two semicolon-delimited course files on the match attributes, allowing any extra columns."""
    course_dfs = (
        read_delimited(spark, path, ";") for path in (math_path, language_path)
    )
    math_df, language_df = (
        df.toDF(*(name.lower() for name in df.columns)) for df in course_dfs
    )
    return merge_on_keys(math_df, language_df, MATCH_ATTRIBUTES)


def merge_two_files(
    spark: SparkSession,
    data_dir: str,
    math_file: str,
    language_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Join two semicolon-delimited course files in ``data_dir`` and write ``merged_courses``."""
    merged_df = merge_course_files(
        spark, f"{data_dir}/{math_file}", f"{data_dir}/{language_file}"
    )
    return TableStore(spark, output_dir).write("merged_courses", merged_df)


def course_files_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the course pipeline: load both feeds, write ``merged_courses`` and return row counts."""
    store = TableStore(spark, output_dir)
    forms_by_course, rejected_df = load_course_forms(
        scan_table(spark, data_dir, "import_lines"), store
    )
    math_df = forms_by_course[MATH]
    language_df = forms_by_course[LANGUAGE]
    merged_df = store.write(
        "merged_courses", merge_on_keys(math_df, language_df, MATCH_ATTRIBUTES)
    )
    tables = {
        "math_rows": math_df,
        "language_rows": language_df,
        "rejected_lines": rejected_df,
        "pairs": merged_df,
    }
    return count_table_rows(tables).selectExpr(
        *(f"sum(if(table_name = '{name}', row_count, 0)) AS {name}" for name in tables)
    )


def course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching form pairs, with suffix ``_x`` for mathematics and ``_y`` for language."""
    result_columns = (
        name + suffix for suffix in ("_x", "_y") for name in RESULT_COLUMNS
    )
    pairs_df = merge_on_keys(*_scan_courses(spark, data_dir), MATCH_ATTRIBUTES)
    return pairs_df.select("row_id_x", "row_id_y", *MATCH_ATTRIBUTES, *result_columns)


def course_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching pairs, matched forms and one-to-one matches per school.

    All metrics are derived from each course's row count per join key, without generating the pairs.
    """
    counts_df = count_rows_by_side(
        union_sides(*_scan_courses(spark, data_dir)), MATCH_ATTRIBUTES
    )
    return counts_df.groupBy("school").agg(
        *exprs(
            "sum(left_rows) AS math_rows",
            "sum(right_rows) AS language_rows",
            "sum(left_rows * right_rows) AS pairs",
            "sum(if(right_rows > 0, left_rows, 0)) AS matched_math",
            "sum(if(left_rows > 0, right_rows, 0)) AS matched_language",
            "count_if(left_rows = 1 AND right_rows = 1) AS one_to_one",
        )
    )


def course_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms with no match in the other course."""
    return _find_unmatched_forms(spark, data_dir).selectExpr(
        f"{_course_name_sql('is_left')} AS course", "row_id", *MATCH_ATTRIBUTES, "grade"
    )


def course_certain_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each form is ``absent`` from the other course, using three-valued logic.

    A null answer is treated as unknown, so it neither excludes nor confirms a match. Forms with a
    null school or all-null answers are excluded as match candidates and get a null flag.
    """
    forms_df = union_sides(*_scan_courses(spark, data_dir)).drop(*RESULT_COLUMNS)
    has_any_answer = " OR ".join(f"{name} IS NOT NULL" for name in ANSWER_COLUMNS)
    is_candidate = f"school IS NOT NULL AND ({has_any_answer})"
    flagged_df = with_not_in_flag(
        forms_df.filter(is_candidate), ANSWER_COLUMNS, ["school"]
    )
    return union_all([flagged_df, forms_df.filter(f"NOT ({is_candidate})")]).selectExpr(
        f"{_course_name_sql('is_left')} AS course", "row_id", "school", "absent"
    )


def course_grade_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mathematics and language grades per school for students with a one-to-one match."""
    grade_exprs = exprs(
        "max(if(is_left, grade, NULL)) AS math",
        "max(if(is_left, NULL, grade)) AS language",
    )
    matched_df = count_rows_by_side(
        union_sides(*_scan_courses(spark, data_dir)), MATCH_ATTRIBUTES, *grade_exprs
    ).filter(
        "left_rows = 1 AND right_rows = 1 AND math IS NOT NULL AND language IS NOT NULL"
    )
    school_stats_df = matched_df.groupBy("school").agg(
        *exprs("count(*) AS pupils", "count_if(math > language) AS better_in_math"),
        *exprs("avg(math) AS mean_math", "avg(language) AS mean_language"),
        pearson("math", "language").alias("r"),
    )
    return school_stats_df.withColumn("r", zero_if_tiny("r"))


def course_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched forms within a school that differ in exactly one answer, and report that answer."""
    unmatched_df = materialize(
        _find_unmatched_forms(spark, data_dir).drop(*RESULT_COLUMNS)
    )
    math_df = unmatched_df.filter("is_left")
    language_df = unmatched_df.filter("NOT is_left")
    return find_near_match_pairs(
        math_df, language_df, ["school"], ANSWER_COLUMNS, "row_id"
    )


def course_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster forms that may belong to the same student into connected components.

    Forms within a school are connected if they differ in at most one answer. Each group is
    identified by its first form, ordered by course (mathematics first) and then by row id.
    """
    forms_df = union_sides(*_scan_courses(spark, data_dir)).selectExpr(
        "*", f"row_id + if(is_left, 0, {LANGUAGE_ID_OFFSET}) AS form"
    )
    first_is_math = f"group_id < {LANGUAGE_ID_OFFSET // 2}"
    return cluster_near_matches(
        forms_df, ["school"], ANSWER_COLUMNS, "form"
    ).selectExpr(
        f"{_course_name_sql('is_left')} AS course",
        "row_id",
        f"{_course_name_sql(first_is_math)} AS group_course",
        f"bigint(group_id - if({first_is_math}, 0, {LANGUAGE_ID_OFFSET})) AS group_row_id",
        "group_size",
    )


def course_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_probability: float = 0.0,
) -> DataFrame:
    """Link forms one-to-one across the two courses, with a match probability for each link.

    ``differing`` names the single answer, if any, on which the forms disagree. The learned agreement
    weight for each answer is written to ``match_weights``. By default, every form with an available
    candidate is linked; raise ``min_probability`` to keep only higher-confidence links.
    """
    math_df, language_df = _scan_courses(spark, data_dir)
    linkage = link_records(
        math_df, language_df, "school", ANSWER_COLUMNS, "row_id", min_probability
    )
    TableStore(spark, output_dir).write("match_weights", linkage.weights)
    return linkage.links


def _scan_courses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [scan_table(spark, data_dir, course) for course in COURSES]


def _course_name_sql(is_math: str) -> str:
    return f"if({is_math}, '{MATH}', '{LANGUAGE}')"


def _find_unmatched_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    forms_df = union_sides(*_scan_courses(spark, data_dir))
    matched_keys_df = count_rows_by_side(forms_df, MATCH_ATTRIBUTES).filter(
        "left_rows > 0 AND right_rows > 0"
    )
    return lookup_join(
        forms_df,
        matched_keys_df.select(*MATCH_ATTRIBUTES),
        MATCH_ATTRIBUTES,
        "left_anti",
        nulls_match=True,
    )
