"""Expressions that split a delimited line into fields and cast them to their types."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from starlens.functions.sql import literal, literal_list, quoted

# ASCII digits with an optional sign, decimal fraction and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
# ASCII digits with an optional sign, and nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields(line: str, separator: str) -> Column:
    """Split a line into fields and strip enclosing quotes; return null if quoting is malformed.

    A field either has no double quotes, or is quoted with inner quotes escaped by doubling, which
    ``get_field`` unescapes. Spark's CSV parser handles other input leniently, so it cannot
    identify the lines to quarantine.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError("the separator must be one character, and not a double quote")
    line = quoted(line)
    delimiter = re.escape(separator)
    unquoted = f'[^"{delimiter}]*+'
    field = f'(?:"{QUOTED_CONTENT_PATTERN}"|{unquoted})'
    well_formed = rf"\A{field}(?:{delimiter}{field})*+\z"
    content = rf'("?+)((?<="){QUOTED_CONTENT_PATTERN}|{unquoted})\1{delimiter}'
    return F.expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, {literal(delimiter)}, -1)
            WHEN {line} RLIKE {literal(well_formed)}
                THEN regexp_extract_all({line} || {literal(separator)}, {literal(content)}, 2)
        END""")


def ends_inside_quotes(line: str, separator: str) -> Column:
    """Check whether a line's last field has an unclosed quote."""
    delimiter = re.escape(separator)
    closed = f'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^{delimiter}]*+{delimiter}'
    unclosed = rf'\A(?:{closed})*+"{QUOTED_CONTENT_PATTERN}\z'
    return F.col(line).contains('"') & F.col(line).rlike(unclosed)


def get_field(fields: str, index: int | str, null_values: Sequence[str]) -> Column:
    """Return one unescaped field from ``split_fields``, or null if it is in ``null_values``.

    The index may be a SQL expression.
    """
    field = f"get({quoted(fields)}, {index})"
    text = f"""replace({field}, '""', '"')"""
    return F.expr(
        f"if({field} IN ({literal_list(null_values)}), NULL, {text})"
        if null_values
        else text
    )


def parse_number(text: str, dtype: DataType, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse a number, rounding half away from zero; return null if invalid or out of range."""
    text = quoted(text)
    rounded = (
        f"try_cast({text} AS DECIMAL(20, 0))"
        if isinstance(dtype, IntegralType)
        else text
    )
    return F.expr(
        f"if({text} RLIKE {literal(pattern)}, try_cast({rounded} AS {dtype.simpleString()}), NULL)"
    )
