"""Approximate statistics with known error bounds, for profiling a table before an exact job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.sql import explode_rows
from starlens.operators.frames import create_literal_df
from starlens.operators.sketches import (
    estimate_join_sizes,
    sketch_distinct,
    sketch_quantiles,
)
from starlens.schema import (
    ATTRIBUTES,
    COURSES,
    DIM_STUDENT,
    MATCH_ATTRIBUTES,
    MEASURE,
    MEASURES,
    NUMERIC_ATTRIBUTES,
)
from starlens.sources.tables import scan_staging, scan_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DISTINCT_TUPLES = {
    "schools": ("school",),
    "profiles": DIM_STUDENT.attributes,
    "school_profiles": ("school", *DIM_STUDENT.attributes),
    "submissions": ("school", *ATTRIBUTES),
}


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each numeric attribute, with at most 0.1% rank error."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles_df = sketch_quantiles(
        scan_staging(spark, data_dir), NUMERIC_ATTRIBUTES, probabilities, 0.001
    )
    row_exprs = (
        {"percent": str(p), "value": f"quantiles[{i}]"}
        for i, p in enumerate(PERCENTILES)
    )
    return quantiles_df.select("*", explode_rows(row_exprs)).select(
        "column_name", "percent", "n", "value"
    )


def approx_school_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the five measures per school, with at most 1% rank error."""
    medians_df = sketch_quantiles(
        scan_staging(spark, data_dir), MEASURES, [0.5], 0.01, ["school"]
    )
    median_sql = f"CAST(quantiles[0] AS {MEASURE.simpleString()}) AS median"
    return medians_df.selectExpr("school", "column_name AS measure", "n", median_sql)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of schools, profiles and submissions in staging, to within 3%."""
    return sketch_distinct(scan_staging(spark, data_dir), DISTINCT_TUPLES)


def approx_merge_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the course join size for each prefix of the 13 match attributes, to within 10%."""
    key_sets = [MATCH_ATTRIBUTES[: i + 1] for i in range(len(MATCH_ATTRIBUTES))]
    math_df, language_df = (scan_table(spark, data_dir, course) for course in COURSES)
    join_sizes = estimate_join_sizes(math_df, language_df, key_sets, tolerance=0.1)
    return create_literal_df(
        spark,
        [(len(keys), keys[-1], size) for keys, size in zip(key_sets, join_sizes)],
        "key_count int, last_attribute string, estimated_pairs bigint",
    )
