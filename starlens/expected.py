"""Reference SQL that defines each job's expected output independently of the Spark code.

The queries run on DuckDB, over views named after the input tables, and live in the ``sql``
directory next to each job. Tests compare job output against them. A ``${name}`` placeholder expands
to another file's query; files with a leading underscore are only used as such fragments.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def jobs_with_expected_sql() -> list[str]:
    """Return the names of the jobs that have reference SQL."""
    return [name for name in SQL_FILES if not name.startswith("_")]


def expected_sql(name: str) -> str:
    """Return a job's reference SQL with its placeholders expanded into subqueries."""
    template = SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])}\n)", template
    )
