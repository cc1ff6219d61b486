"""Build the exploratory report for arbitrary delimited files, using headers as column names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.labels import map_label
from starlens.functions.numbers import zero_if_tiny
from starlens.functions.rows import is_complete
from starlens.functions.sql import explode_rows, literal
from starlens.operators.categories import group_means
from starlens.operators.frames import numeric_columns, text_columns, union_with_source
from starlens.plans.exploration import (
    get_general_table_builders,
    get_student_table_builders,
)
from starlens.plans.imports import STUDENT_FEED
from starlens.plans.profile import SCORES, with_score_features
from starlens.schema import COURSES
from starlens.session import run_in_parallel
from starlens.sources.delimited import (
    MISSING_TOKENS,
    cast_to_inferred_types,
    infer_column_types,
    read_lines,
)
from starlens.sources.headers import read_by_header
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_table

NULL_TOKENS = (*MISSING_TOKENS, "?")
# Maps each feed to its separator and target column.
FEEDS = {STUDENT_FEED: (",", "Exam_Score"), **dict.fromkeys(COURSES, (";", "grade"))}


def explore_lines(
    lines: DataFrame, separator: str, target: str, store: TableStore
) -> DataFrame:
    """Write the report tables for the given delimited lines and return the findings.

    A column is inferred as numeric if all its values are numbers. Rows are split into
    ``complete_rows`` and ``incomplete_rows``; ``column_names`` maps each column to its original
    header, and ``skipped`` reports unreadable input. Student-specific charts are added if the
    files have the required columns.

    The findings have one ``value`` per ``section``, ``column_name`` and ``item``: null counts over
    all rows, plus the row count, means, correlations and target means over complete rows.
    """
    read_result = read_by_header(lines, separator, NULL_TOKENS)
    df = read_result.rows
    if read_result.names:
        df = cast_to_inferred_types(df, infer_column_types(df.drop("line_id")))
    complete_df, incomplete_df = store.write_split(
        df,
        is_complete(df.columns),
        if_true="complete_rows",
        otherwise="incomplete_rows",
    )
    raw_df = complete_df.union(incomplete_df)
    columns = list(read_result.names)
    numeric_cols = numeric_columns(df.drop("line_id"))
    categorical_cols = text_columns(df)
    target_col = next(
        (column for column in numeric_cols if read_result.names[column] == target), None
    )

    tables = {"skipped": read_result.skipped}
    if columns:
        header_rows = [
            {"column_name": literal(c), "header": literal(h)}
            for c, h in read_result.names.items()
        ]
        tables["column_names"] = store.spark.range(1).select(explode_rows(header_rows))
        tables |= get_general_table_builders(
            raw_df, complete_df, "line_id", columns, numeric_cols, target_col
        )
        tables |= get_student_table_builders(complete_df)
    if numeric_cols:
        mean_rows = (
            {"column_name": literal(name), "mean": f"avg(`{name}`)"}
            for name in numeric_cols
        )
        tables["means"] = complete_df.select(explode_rows(mean_rows))
    if categorical_cols:
        with_target_df = complete_df.withColumn(
            "_target", F.col(target_col) if target_col else F.lit(None).cast("double")
        )
        tables["target_means"] = group_means(
            with_target_df, categorical_cols, "_target"
        )
    if set(SCORES) <= set(numeric_cols):
        tables["analysed_students"] = with_score_features(complete_df)
    return _build_findings(store.write_all(tables), complete_df, read_result.names)


def explore_files(
    spark: SparkSession,
    data_dir: str,
    target: str,
    separator: str = ",",
    output_dir: str | None = None,
) -> DataFrame:
    """Explore a directory of delimited files against a target column, inferring the schema."""
    lines = read_lines(spark, data_dir).withColumnRenamed("file", "file_name")
    return explore_lines(lines, separator, target, TableStore(spark, output_dir))


def exploration_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explore each imported feed using its headers, writing to a directory named after the feed."""
    lines = scan_table(spark, data_dir, "import_lines")
    base_dir = TableStore(spark, output_dir).path

    def explore_feed(feed: str) -> DataFrame:
        store = TableStore(spark, f"{base_dir}/{feed}")
        return explore_lines(lines.filter(F.col("feed") == feed), *FEEDS[feed], store)

    findings = run_in_parallel(spark, *(partial(explore_feed, feed) for feed in FEEDS))
    return union_with_source(dict(zip(FEEDS, findings)), "feed")


def _build_findings(
    tables: Mapping[str, DataFrame], complete_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    def build_section(table: str, column: str, item: Column, value: str) -> DataFrame:
        section_df = tables[table].select(
            map_label(column, headers), item, F.col(value).cast("double")
        )
        return section_df.toDF("column_name", "item", "value")

    null_item = F.lit(None).cast("string")
    section_specs = {
        "missing": ("raw_columns", "column_name", null_item, "nulls"),
        "mean": ("means", "column_name", null_item, "mean"),
        "correlation": ("correlations", "x", map_label("y", headers), "r"),
        "target_mean": ("target_means", "factor", F.col("label"), "mean"),
    }
    sections = {
        name: build_section(*spec)
        for name, spec in section_specs.items()
        if spec[0] in tables
    }
    sections["rows"] = complete_df.selectExpr(
        "string(NULL) AS column_name",
        "string(NULL) AS item",
        "double(count(*)) AS value",
    )
    return union_with_source(sections, "section").withColumn(
        "value", zero_if_tiny("value")
    )
