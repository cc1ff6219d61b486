"""Read delimited files with schema inference, or parse individual lines with a declared format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from starlens.functions.fields import (
    NUMBER_PATTERN,
    ends_inside_quotes,
    get_field,
    parse_number,
    split_fields,
)
from starlens.functions.sql import evaluate_once, exprs, literal, literal_list, quoted
from starlens.operators.frames import materialize_for_size_estimate
from starlens.operators.joins import lookup_join
from starlens.operators.melting import reindex_by_columns, melt
from starlens.operators.numbering import with_running_total
from starlens.sources.folders import materialize

# Tokens that spreadsheet and DataFrame tools commonly write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Reasons for rejecting a line, in the order they are checked.
REJECTION_REASONS = ("bad_shape", "bad_number", "too_long")
# Value categories for type inference. "huge" is an integer that overflows 64 bits.
VALUE_FORMS = ("missing", "whole", "huge", "fraction", "text")


@dataclass(frozen=True)
class LineFormat:
    """The schema and validation rules for a delimited line.

    Fields equal to a token in ``missing`` are parsed as null, as are empty numeric fields.
    All other numeric fields must match the ``number`` pattern and fit the column's type.
    """

    separator: str
    columns: Mapping[str, DataType]
    missing: Sequence[str]
    number: str = NUMBER_PATTERN
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def split_lines(
    lines_df: DataFrame,
    separator: str,
    missing: Mapping[str, Sequence[str]],
    text_col: str = "line_text",
) -> DataFrame:
    """Split lines into string columns. ``missing`` maps each column name to its null tokens.

    Also adds ``well_shaped``, which is true if the line is properly quoted and has the expected
    number of fields.
    """
    split_df = lines_df.withColumn(
        "_fields", evaluate_once(split_fields(text_col, separator))
    )
    columns = {
        name: get_field("_fields", i, missing[name]) for i, name in enumerate(missing)
    }
    is_well_formed = evaluate_once(F.expr(f"array_size(_fields) <=> {len(missing)}"))
    return (
        split_df.withColumns(columns)
        .withColumn("well_shaped", is_well_formed)
        .drop("_fields")
    )


def parse_lines(
    lines_df: DataFrame, line_format: LineFormat, text_col: str = "line_text"
) -> DataFrame:
    """Parse lines into typed columns and add a ``rejection`` reason, which is null if valid.

    The raw text is retained only for rejected lines.
    """
    numeric_types = {
        name: t for name, t in line_format.columns.items() if isinstance(t, NumericType)
    }
    null_tokens = dict.fromkeys(line_format.columns, line_format.missing)
    null_tokens |= dict.fromkeys(numeric_types, (*line_format.missing, ""))
    raw_names = {name: f"_raw_{name}" for name in numeric_types}
    split_df = split_lines(lines_df, line_format.separator, null_tokens, text_col)
    typed_df = split_df.withColumnsRenamed(raw_names).withColumns(
        {
            name: parse_number(raw_names[name], t, line_format.number)
            for name, t in numeric_types.items()
        }
    )
    checks = (
        ["NOT well_shaped"],
        [
            f"{quoted(name)} IS NULL AND {quoted(raw_names[name])} IS NOT NULL"
            for name in numeric_types
        ],
        [
            f"length({quoted(name)}) > {limit}"
            for name, limit in line_format.max_lengths.items()
        ],
    )
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN {literal(reason)}"
        for reason, conditions in zip(REJECTION_REASONS, checks)
        if conditions
    )
    parsed_df = typed_df.withColumn(
        "rejection", evaluate_once(F.expr(f"CASE {when_clauses} END"))
    )
    parsed_df = parsed_df.withColumn(
        text_col, F.expr(f"if(rejection IS NULL, NULL, {quoted(text_col)})")
    )
    return parsed_df.select(*lines_df.columns, *line_format.columns, "rejection")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Scan all rows and return one row per string column, with its inferred ``kind`` and counts.

    The kind is integer if all values are integers, decimal if all are numeric or the column is
    empty, and text otherwise. ``data_type`` is a Spark type that can hold the values.
    """
    # Checking the first character identifies most non-numeric values without running the regex.
    classified_df = melt(df, df.columns).selectExpr(
        "slot",
        f"""CASE WHEN value IS NULL OR value = '' THEN 'missing'
            WHEN ascii(value) > ascii('9') OR value NOT RLIKE {literal(NUMBER_PATTERN)} THEN 'text'
            WHEN contains(value, '.') THEN 'fraction'
            WHEN try_cast(value AS BIGINT) IS NULL THEN 'huge'
            ELSE 'whole' END AS form""",
    )
    counts_df = classified_df.groupBy("slot").agg(
        *exprs(*(f"count_if(form = '{form}') AS {form}" for form in VALUE_FORMS))
    )
    column_stats_df = reindex_by_columns(
        counts_df, df.columns, position="position"
    ).fillna(0)
    return column_stats_df.selectExpr(
        "position",
        "column_name",
        "if(text > 0, 'text', if(fraction = 0 AND whole + huge > 0, 'integer', 'decimal')) AS kind",
        "whole + huge + fraction + text AS present",
        "missing",
        "text AS non_numbers",
        """if(text > 0, 'string', if(fraction + huge = 0 AND whole > 0, 'bigint', 'double'))
            AS data_type""",
    )


def cast_to_inferred_types(df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Cast string columns to the types returned by ``infer_column_types``."""
    return df.withColumns(
        {
            row.column_name: F.expr(
                f"{row.data_type}(nullif({quoted(row.column_name)}, ''))"
            )
            for row in types_df.collect()
            if row.kind != "text"
        }
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    missing: Sequence[str] = ("NA",),
) -> DataFrame:
    """Read delimited files that have a header, inferring each column's type from all its values.

    Spark's schema inference supports only one null token and infers a numeric column containing
    any other as a string. Empty numeric fields are always null. A row with too few or too many
    fields raises an error; use ``parse_lines`` to quarantine such rows instead.

    Quoted fields may contain line breaks. Multiline mode makes files unsplittable (one task per
    file), so it is enabled only when needed. An unclosed quote raises an error.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if _has_quoted_line_breaks(spark, path, separator):
        options |= {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
    raw_df = spark.read.csv(path, sep=separator, **options)
    null_tokens = literal_list(missing) or "NULL"
    names = map(quoted, raw_df.columns)
    nullify_exprs = (
        f"if({name} IN ({null_tokens}), NULL, {name}) AS {name}" for name in names
    )
    untyped_df = raw_df.fillna("").selectExpr(*nullify_exprs)
    return cast_to_inferred_types(untyped_df, infer_column_types(untyped_df))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, treating all ``MISSING_TOKENS`` as null."""
    return read_delimited(spark, path, ",", MISSING_TOKENS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number each ``line_text`` under a path, with its ``file`` and ``modified`` time.

    ``line_no`` counts from 1 within a file, and ``line_id`` across all files, oldest first. Large
    files are still read in multiple splits. Lines are numbered within their split, so the running
    totals only process the split sizes, whose count scales with the scan's tasks and files.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_modification_time AS modified",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    lines_df = materialize(lines_df)
    split_keys = ["modified", "file", "split"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        *exprs("min(serial) AS first", "count(*) AS size")
    )
    offsets_df = with_running_total(splits_df, "size", "split", ["file"]).select(
        *split_keys,
        "first",
        "size",
        F.expr("running - size AS before"),
        F.struct(*split_keys).alias("place"),
    )
    return lookup_join(
        lines_df,
        materialize_for_size_estimate(with_running_total(offsets_df, "size", "place")),
        split_keys,
    ).selectExpr(
        "running - size + serial - first + 1 AS line_id",
        "file",
        "modified",
        "int(before + serial - first + 1) AS line_no",
        "line_text",
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str, separator: str) -> bool:
    """Return whether any quoted field spans lines. Raise if its file has unbalanced quotes."""
    lines_df = spark.read.text(path).filter(F.col("value").contains('"'))
    files_df = lines_df.groupBy("_metadata.file_path").agg(
        F.bool_or(ends_inside_quotes("value", separator)).alias("spans"),
        F.expr("""sum(length(value) - length(replace(value, '"'))) % 2 AS unpaired"""),
    )
    (multiline_file,) = (
        files_df.filter("spans").agg(F.max(F.struct("unpaired", "file_path"))).first()
    )
    if multiline_file and multiline_file.unpaired:
        raise ValueError(f"{multiline_file.file_path} has a quote that is never closed")
    return multiline_file is not None
