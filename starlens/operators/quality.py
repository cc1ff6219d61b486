"""Data quality checks. Each returns the violating rows, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.rows import true_condition_names
from starlens.functions.sql import Scalar, explode_rows, literal, literal_list, quoted
from starlens.operators.frames import fold_case, gather_if_small, union_all
from starlens.operators.joins import lookup_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowercased key tuples that occur more than once, with their count in ``copies``."""
    groups = fold_case(gather_if_small(df), keys).groupBy(*keys)
    return groups.agg(F.expr("count(*) AS copies")).filter("copies > 1")


def orphan_keys(
    fact: DataFrame,
    dimension_keys: Mapping[str, DataFrame],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return a row per fact and ``dimension`` whose foreign key (``key_value``) is null or unmatched.

    ``dimension_keys`` maps each dimension to its unique keys, in a single column named after the
    fact table's foreign key. All dimensions are checked in one pass over the fact table.
    """
    checks = []
    for index, (dimension, keys_df) in enumerate(dimension_keys.items()):
        (key,) = keys_df.columns
        fact = lookup_join(
            fact, keys_df.selectExpr("*", f"true AS _found_{index}"), [key]
        )
        is_orphan = f"_found_{index} IS NULL"
        checks.append(
            {
                "dimension": literal(dimension),
                "key_value": quoted(key),
                "_is": is_orphan,
            }
        )
    violations = fact.filter(" OR ".join(check["_is"] for check in checks))
    orphans = violations.select(*keep_columns, explode_rows(checks)).filter("_is")
    return orphans.select("dimension", *keep_columns, "key_value")


def build_negative_value_rules(columns: Iterable[str]) -> dict[str, str]:
    """Build a SQL condition per column that matches negative values."""
    return {name: f"{quoted(name)} < 0" for name in columns}


def build_disallowed_value_rules(
    allowed_values: Mapping[str, Sequence[Scalar]],
) -> dict[str, str]:
    """Build a SQL condition per column that matches anything outside its (lowercase) allowed values."""
    rules = {}
    for name, values in allowed_values.items():
        column_sql = (
            f"lower({quoted(name)})" if isinstance(values[0], str) else quoted(name)
        )
        rules[name] = f"{column_sql} NOT IN ({literal_list(values)})"
    return rules


def find_domain_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows matching any rule's condition, listing the violated rules in ``broken_rules``.

    A condition that evaluates to null does not count as a violation.
    """
    violations = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return violations.withColumn("broken_rules", true_condition_names(rules))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, including empty tables."""
    return union_all(
        gather_if_small(df).selectExpr(
            f"{literal(name)} AS table_name", "count(*) AS row_count"
        )
        for name, df in tables.items()
    )
