"""Ingest the text files that schools deliver and audit the outcome of every line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.fields import INTEGER_PATTERN
from starlens.functions.sql import exprs, literal, literal_list
from starlens.operators.frames import spread, union_with_source
from starlens.operators.joins import anti_join, lookup_join
from starlens.operators.numbering import assign_ids
from starlens.rules import MAX_LABEL_LENGTHS
from starlens.schema import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    COURSES,
    FORM_TYPES,
    STAGING_COLUMNS,
)
from starlens.sources.delimited import (
    MISSING_TOKENS,
    REJECTION_REASONS,
    LineFormat,
    cast_to_inferred_types,
    infer_column_types,
    parse_lines,
    read_lines,
    split_lines,
)
from starlens.sources.folders import exists, materialize, stored_briefly
from starlens.sources.store import Database, TableStore
from starlens.sources.tables import scan_table, resolve_table_location

STUDENT_FEED = "students"
STUDENT_LINE = LineFormat(
    ",",
    ATTRIBUTE_TYPES,
    missing=("", "NA", "N/A", "NULL"),
    max_lengths=MAX_LABEL_LENGTHS,
)
COURSE_LINE = LineFormat(";", FORM_TYPES, missing=("NA",), number=INTEGER_PATTERN)
# Prefix of a student file's header row.
STUDENT_HEADER = "Hours_Studied"
QUARANTINE_COLUMNS = (
    "line_id",
    "feed",
    "file_name",
    "line_no",
    "rejection",
    "line_text",
)


def data_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Return the lines of the given feeds, excluding each file's header."""
    return lines.filter(f"feed IN ({literal_list(feeds)}) AND line_no <> 1")


def parse_student_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted students, with ids from 1 in arrival order, and the rejected lines.

    The lines are parsed once. A line is rejected if it is malformed, has an unparseable or
    out-of-range number, or has a label that exceeds its maximum length.
    """
    student_lines = spread(data_lines(lines, STUDENT_FEED).drop("sent_at"), "line_id")
    parsed_df = materialize(parse_lines(student_lines, STUDENT_LINE))
    students = assign_ids(
        parsed_df.filter("rejection IS NULL"), "line_id", "student_id"
    )
    rejected_df = parsed_df.filter("rejection IS NOT NULL")
    return students.select("line_id", *STAGING_COLUMNS), rejected_df.select(
        *QUARANTINE_COLUMNS
    )


def student_fields(lines: DataFrame) -> DataFrame:
    """Split student lines into ``line_id`` and 20 untyped fields, for reading without a schema.

    Repeated headers and malformed lines are skipped. All common missing-value tokens become null.
    """
    student_lines = data_lines(lines, STUDENT_FEED).select("line_id", "line_text")
    student_lines = student_lines.filter(
        f"NOT startswith(line_text, {literal(STUDENT_HEADER)})"
    )
    null_tokens = dict.fromkeys(ATTRIBUTES, MISSING_TOKENS)
    fields = split_lines(spread(student_lines, "line_id"), ",", null_tokens)
    return fields.filter("well_shaped").drop("line_text", "well_shaped")


def load_course_forms(
    lines: DataFrame, store: TableStore
) -> tuple[Mapping[str, DataFrame], DataFrame]:
    """Write both course tables and ``rejected_course_lines`` in a single pass over the lines.

    Returns the forms by course, and the rejected lines. A form's ``row_id`` is its ``line_id``.
    """
    course_lines = spread(
        data_lines(lines, *COURSES).drop("school", "sent_at"), "line_id"
    )
    with stored_briefly(
        parse_lines(course_lines, COURSE_LINE), store.path
    ) as parsed_df:
        accepted_df = parsed_df.filter("rejection IS NULL").withColumnRenamed(
            "line_id", "row_id"
        )
        tables = {
            course: accepted_df.filter(F.col("feed") == course).select(
                "row_id", *FORM_TYPES
            )
            for course in COURSES
        }
        rejected_df = parsed_df.filter("rejection IS NOT NULL").select(
            *QUARANTINE_COLUMNS
        )
        tables = store.write_all(tables | {"rejected_course_lines": rejected_df})
    return {course: tables[course] for course in COURSES}, tables[
        "rejected_course_lines"
    ]


def receive_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the text files ``<data_dir>/<feed>/<school>/<file>`` to the ``import_lines`` table.

    The feeds are students, course_math and course_language. This is the first step for files on
    disk; the batch and streaming load jobs read from its output directory.
    Returns the appended lines. Lines already ingested are skipped by file name and line number, so
    the job is idempotent and can be rerun on the same directory, even after an interruption.
    """
    path_parts = "split(url_decode(replace(file, '+', '%2B')), '/')"
    lines = read_lines(spark, data_dir).selectExpr(
        "*", f"slice({path_parts}, -3, 3) AS place"
    )
    new_lines = lines.selectExpr(
        "line_id",
        "place[0] AS feed",
        "place[1] AS school",
        "array_join(place, '/') AS file_name",
        "line_no",
        "CAST(modified AS TIMESTAMP_NTZ) AS sent_at",
        "line_text",
    )
    store = TableStore(spark, output_dir)
    max_line_id = 0
    if exists(spark, resolve_table_location(spark, store.path, "import_lines")):
        existing_lines = scan_table(spark, store.path, "import_lines")
        max_line_id = existing_lines.agg(F.max("line_id")).first()[0] or 0
        new_lines = anti_join(
            new_lines, existing_lines, ["file_name", "line_no"]
        ).select(*new_lines.columns)
    store.append(
        "import_lines", new_lines.withColumn("line_id", F.col("line_id") + max_line_id)
    )
    return scan_table(spark, store.path, "import_lines").filter(
        F.col("line_id") > max_line_id
    )


def staging_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the student files into a typed staging table and quarantine invalid lines.

    Drops and recreates ``student_staging`` and ``rejected_student_lines``, and returns the former.
    """
    students, rejected_df = parse_student_lines(
        scan_table(spark, data_dir, "import_lines")
    )
    tables = {"student_staging": students, "rejected_student_lines": rejected_df}
    return Database(spark, database, output_dir).write_all(tables)["student_staging"]


def import_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the student lines that an import would reject, so that schools can correct them."""
    lines = spread(
        data_lines(scan_table(spark, data_dir, "import_lines"), STUDENT_FEED), "line_id"
    )
    parsed_df = parse_lines(lines, STUDENT_LINE)
    return (
        parsed_df.filter("rejection IS NOT NULL")
        .select("school", *QUARANTINE_COLUMNS)
        .drop("feed")
    )


def course_files_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the semicolon-separated course files into one typed table per course."""
    lines = scan_table(spark, data_dir, "import_lines")
    forms, _ = load_course_forms(lines, TableStore(spark, output_dir))
    return union_with_source(forms, "feed").selectExpr(
        "row_id AS line_id", "feed", *FORM_TYPES
    )


def csv_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of the student files.

    Returns each column's inferred type and its counts of present, missing and non-numeric values;
    one non-numeric value makes a column text. The typed rows are written to ``inferred_students``.
    """
    store = TableStore(spark, output_dir)
    fields = student_fields(scan_table(spark, data_dir, "import_lines"))
    inferred_types = store.write(
        "inferred_kinds", infer_column_types(fields.drop("line_id"))
    )
    store.write("inferred_students", cast_to_inferred_types(fields, inferred_types))
    return inferred_types.drop("data_type")


def import_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per student file, and flag duplicates of earlier files.

    Files are compared by a 128-bit XOR checksum of their data lines and line positions. The
    checksum can be aggregated in any order, so even a huge file is never collected in one task.
    """
    lines = scan_table(spark, data_dir, "import_lines").filter(
        f"feed = {literal(STUDENT_FEED)}"
    )
    lines = lines.selectExpr(
        "line_id", "file_name", "line_no <> 1 AS is_data", "line_text"
    )
    numbered_lines = assign_ids(lines, "line_id", "place", by=["file_name", "is_data"])
    hash_exprs = (
        f"if(is_data, xxhash64({n}, place, line_text), 0) AS hash_{n}" for n in range(2)
    )
    file_stats = (
        parse_lines(numbered_lines.selectExpr("*", *hash_exprs), STUDENT_LINE)
        .groupBy("file_name")
        .agg(
            *exprs(
                "count_if(is_data) AS data_lines",
                "count_if(is_data AND rejection IS NULL) AS accepted",
                *(
                    f"count_if(is_data AND rejection = '{reason}') AS {reason}"
                    for reason in REJECTION_REASONS
                ),
                "struct(bit_xor(hash_0), bit_xor(hash_1)) AS content",
                "min(line_id) AS first_line",
            )
        )
    )
    file_stats = materialize(file_stats)
    original_files = (
        file_stats.filter("data_lines > 0")
        .groupBy("content", "data_lines")
        .agg(*exprs("min_by(file_name, first_line) AS original", "count(*) AS copies"))
        .filter("copies > 1")
    )
    return lookup_join(
        file_stats, original_files, ["content", "data_lines"]
    ).selectExpr(
        "file_name",
        "data_lines",
        "accepted",
        *REJECTION_REASONS,
        "nullif(original, file_name) AS copy_of",
    )
