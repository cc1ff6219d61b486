"""Parse lines of delimited files, using each file's header to determine its columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.fields import get_field, split_fields
from starlens.functions.sql import array_of, evaluate_once, exprs, literal
from starlens.operators.frames import spread
from starlens.operators.joins import lookup_join
from starlens.sources.folders import materialize

# Files with more distinct columns than this in total are not treated as a single table.
MAX_COLUMNS = 2000
# Internal column names used by this module and the operators. Input columns must not use them.
RESERVED_COLUMNS = (
    "line_id",
    "file_name",
    "fault",
    "route",
    "slot",
    "position",
    "running",
    "total",
)


@dataclass(frozen=True)
class HeaderParseResult:
    """Untyped ``rows`` with their ``line_id``; ``names`` maps each column to its original header.

    ``skipped`` holds the number of skipped ``lines`` per ``file_name`` and ``reason``.
    """

    rows: DataFrame
    names: Mapping[str, str]
    skipped: DataFrame


def read_by_header(
    lines_df: DataFrame, separator: str, null_tokens: Sequence[str]
) -> HeaderParseResult:
    """Parse lines that have a ``file_name``, ``line_no`` and ``line_id`` using their file's header.

    Column order may vary between files, and columns missing from a file are null. Header names are
    matched exactly, then normalised to lowercase identifiers. A file is skipped unless it has
    exactly one properly quoted header with distinct names. A line is skipped if it has malformed
    quotes, repeats the header or has the wrong number of fields.
    """
    first_lines = lines_df.filter("line_no = 1").groupBy("file_name")
    first_lines = first_lines.agg(
        *exprs("count(*) AS n", "min(line_text) AS line_text")
    )
    headers_df = first_lines.filter("n = 1").withColumn(
        "header", split_fields("line_text", separator)
    )
    headers_df = materialize(
        headers_df.filter("header = array_distinct(header)").drop("n", "line_text")
    )
    positions_df = (
        headers_df.select(F.posexplode("header"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    header_names = [
        row.col for row in positions_df.orderBy("pos", "col").take(MAX_COLUMNS + 1)
    ]
    if len(header_names) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")

    indices = array_of(
        f"int(array_position(header, {literal(name)})) - 1" for name in header_names
    )
    layouts_df = headers_df.selectExpr("*", f"{indices} AS indices")
    data_df = lines_df.filter("line_no <> 1").select(
        "line_id", "file_name", "line_text"
    )
    data_df = lookup_join(spread(data_df, "line_id"), layouts_df, ["file_name"])
    skip_reason = F.expr(
        """CASE WHEN header IS NULL THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quotes'
            WHEN fields = header THEN 'repeated_header'
            WHEN size(fields) <> size(header) THEN 'field_count' END AS fault"""
    )
    columns = normalize_column_names(header_names, RESERVED_COLUMNS)
    field_exprs = (
        get_field("fields", f"indices[{i}]", null_tokens).alias(c)
        for i, c in enumerate(columns)
    )
    split_df = data_df.withColumn(
        "fields", evaluate_once(split_fields("line_text", separator))
    )
    split_df = materialize(
        split_df.select("line_id", "file_name", skip_reason, *field_exprs)
    )

    invalid_headers_df = lookup_join(
        lines_df.filter("line_no = 1"), headers_df, ["file_name"], "left_anti"
    )
    skipped_df = split_df.filter("fault IS NOT NULL").selectExpr(
        "file_name", "fault AS reason"
    )
    skipped_df = skipped_df.union(
        invalid_headers_df.selectExpr("file_name", "'bad_header'")
    )
    return HeaderParseResult(
        split_df.filter("fault IS NULL").select("line_id", *columns),
        {
            column: name.replace('""', '"')
            for column, name in zip(columns, header_names)
        },
        skipped_df.groupBy("file_name", "reason").agg(F.expr("count(*) AS lines")),
    )


def normalize_column_names(
    names: Iterable[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Convert names to unique ASCII snake_case identifiers that do not clash with ``reserved``."""
    used_names = list(reserved)
    for name in names:
        identifier = re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
        if not identifier[:1].isalpha():
            identifier = f"column_{identifier}"
        while identifier in used_names:
            identifier += "_"
        used_names.append(identifier)
    return used_names[len(reserved) :]
