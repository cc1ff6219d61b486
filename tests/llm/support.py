"""Synthetic corpora and reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb

from tests.support import assert_same_rows, get_physical_plan

DOCS = "doc_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "unit row family block set_key count length piece cut label size key rank a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with synthetic tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents that cover edge cases.

    Includes nulls, blanks, extreme and duplicate IDs, duplicate rows, Unicode and very long texts.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r "),
        (4, "one"),
        (5, "ONE"),
        (6, generate_text(6, 70)),
        (6, generate_text(6, 70)),
        (7, generate_text(7, 30)),
        (7, generate_text(8, 30)),
        (None, generate_text(9, 70)),
        (None, None),
        (-(2**63), "Größe ÉTÉ naïve 😀 漢字かな क्षत्रिय ▁ \x00 İ"),
        (2**63 - 1, generate_text(10, 30_000)),
        (11, "x" * 100_000),
        (12, "again " * 3000),
        (13, "12345 !!! ..."),
    ]


def with_conflicting_columns(df):
    """Add a string column for each conflicting name not already in the DataFrame."""
    return df.selectExpr(
        "*",
        *(f"'own' AS `{n}`" for n in CONFLICTING_COLUMN_NAMES if n not in df.columns),
    )


def tokenize(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def shingles_of(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``width`` words; a shorter non-empty text is one shingle."""
    words = tokenize(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def are_similar(one: set, other: set, percent: int) -> bool:
    """Return whether two sets overlap and have a Jaccard similarity of at least ``percent``."""
    overlap = len(one & other)
    return overlap > 0 and 100 * overlap >= percent * (len(one) + len(other) - overlap)


def brute_force_components_and_degrees(
    items: Sequence, is_linked: Callable
) -> tuple[list[set[int]], list[int]]:
    """Return each item's connected component (as indices) and degree by comparing all pairs."""
    components = [{i} for i in range(len(items))]
    degrees = [0] * len(items)
    for a, b in combinations(range(len(items)), 2):
        if is_linked(items[a], items[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if b not in components[a]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    return components, degrees


def sort_records(records) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(records, key=lambda record: [(v is not None, v) for v in record])


def assert_matches_sql(result_df, sql: str, data_dir: str, table: str) -> None:
    """Assert that the result's leading columns match the output of running ``sql`` in DuckDB."""
    connection = duckdb.connect()
    path = Path(data_dir, f"{table}.parquet")
    connection.read_parquet(
        str(path / "*.parquet" if path.is_dir() else path)
    ).create_view(table)
    expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result_df.select(*expected.column_names), expected)


def assert_no_python_workers(df) -> None:
    """Assert that no operator in the physical plan requires a Python worker."""
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
