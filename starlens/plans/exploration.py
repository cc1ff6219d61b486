"""Build the full exploratory report from the imported student files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from starlens.functions.fields import parse_number
from starlens.functions.rows import is_complete
from starlens.operators.categories import group_means
from starlens.operators.charts import (
    bar_series,
    box_outliers,
    box_stats,
    heatmap_cells,
    histogram_density,
    histogram_edges,
    kernel_density,
    scatter_points,
)
from starlens.operators.cleaning import nan_as_null
from starlens.operators.distributions import column_frequencies
from starlens.operators.frames import numeric_columns, text_columns, union_with_source
from starlens.operators.profiling import describe_numeric, null_counts, schema_info
from starlens.plans.charts import SCATTER_FACTORS, overall_pies, scores_in_order
from starlens.plans.cohorts import crosstabs_by_cohort, shares_by_cohort
from starlens.plans.imports import student_fields
from starlens.plans.profile import (
    SCORES,
    VARIABLES,
    summary_metrics,
    with_score_features,
)
from starlens.rules import COHORT_CROSSTABS, COHORT_SHARES, STUDY_HOUR_EDGES
from starlens.schema import ATTRIBUTES, CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES
from starlens.sources.folders import materialize
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_table

# Maps each mean-score section of the findings to the attribute it groups by.
MEAN_SECTIONS = {
    "mean_by_gender": "gender",
    "mean_by_income": "family_income",
    "mean_by_activities": "extracurricular_activities",
}

# Maps a report table's name to the function that builds it.
TableBuilders = dict[str, Callable[[], DataFrame]]


def get_general_table_builders(
    raw_df: DataFrame,
    complete_df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    numeric_cols: Sequence[str],
    target: str | None,
) -> TableBuilders:
    """Return builders that profile raw ``columns`` and chart ``numeric_cols`` of complete rows."""
    builders = {
        "raw_columns": partial(schema_info, raw_df.select(*columns)),
        "missing_after": partial(null_counts, complete_df.select(*columns)),
    }
    if numeric_cols:
        frequencies = materialize(column_frequencies(complete_df, numeric_cols))
        raw_numeric_cols = [name for name in numeric_cols if name in columns]
        builders |= {
            "box_plots": partial(box_stats, complete_df, numeric_cols, frequencies),
            "box_plot_outliers": partial(
                box_outliers, complete_df, numeric_cols, [id_column], frequencies
            ),
            "raw_numeric_summary": partial(describe_numeric, raw_df, raw_numeric_cols),
            "correlations": partial(heatmap_cells, complete_df, numeric_cols),
        }
    if target:
        frequencies = frequencies.filter(f"slot = {numeric_cols.index(target)}").drop(
            "slot"
        )
        target_kwargs = {
            "df": complete_df,
            "column": target,
            "frequencies": frequencies,
        }
        builders |= {
            "score_density_curve": partial(kernel_density, **target_kwargs),
            "score_density_histogram": partial(histogram_density, **target_kwargs),
            "score_by_position": partial(
                scores_in_order, raw_df, id_column, target, columns
            ),
        }
    return builders


def get_student_table_builders(complete_df: DataFrame) -> TableBuilders:
    """Return builders for the student-specific charts whose required columns are available."""
    numeric_cols = set(numeric_columns(complete_df)) & set(NUMERIC_ATTRIBUTES)
    available_cols = numeric_cols | (
        set(text_columns(complete_df)) & set(CATEGORICAL_ATTRIBUTES)
    )
    bar_cols = ("tutoring_sessions", "hours_studied")
    group_cols = [*MEAN_SECTIONS.values()]
    charts = {
        "cohort_crosstabs": (
            ["gender", *chain(*COHORT_CROSSTABS)],
            crosstabs_by_cohort,
        ),
        "cohort_shares": (
            ["gender", *chain(*COHORT_SHARES.values())],
            shares_by_cohort,
        ),
        "pies": ([*SCORES, "school_type"], overall_pies),
        "summary": (SCORES, summary_metrics),
        "tutoring_bars": (bar_cols, lambda df: bar_series(df, *bar_cols)),
        "mean_scores": (
            [*group_cols, "exam_score"],
            lambda df: group_means(df, group_cols, "exam_score"),
        ),
        "scatter_points": (
            [*SCATTER_FACTORS, "exam_score"],
            lambda df: scatter_points(df, SCATTER_FACTORS, "exam_score"),
        ),
        "study_hours": (
            ["hours_studied"],
            lambda df: histogram_edges(df, "hours_studied", STUDY_HOUR_EDGES),
        ),
    }
    return {
        name: partial(build_chart, complete_df)
        for name, (required_cols, build_chart) in charts.items()
        if available_cols.issuperset(required_cols)
    }


def explore_students(
    students: DataFrame, id_column: str, store: TableStore
) -> DataFrame:
    """Write the report tables for the given students and return the findings.

    ``students`` must have a unique integer id and the 20 attributes. The findings have one
    ``value`` per ``section`` and ``item``. The input is read once and split into
    ``analysed_students`` and ``incomplete_students``; each downstream table reads only the columns
    it needs.
    """
    complete_df, incomplete_df = store.write_split(
        with_score_features(nan_as_null(students)),
        is_complete(ATTRIBUTES),
        if_true="analysed_students",
        otherwise="incomplete_students",
    )
    raw_df = complete_df.union(incomplete_df)
    general_builders = get_general_table_builders(
        raw_df, complete_df, id_column, ATTRIBUTES, VARIABLES, "exam_score"
    )
    tables = store.write_all(general_builders | get_student_table_builders(complete_df))
    if not tables["missing_after"].filter("nulls > 0").isEmpty():
        raise RuntimeError("the analysed students still have missing values")
    return _build_findings(tables)


def exploration_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory job on the student files: profile, findings and chart data.

    Unparseable numeric fields are treated as missing. Numeric values are not rounded.
    """
    fields = student_fields(scan_table(spark, data_dir, "import_lines"))
    numeric_exprs = {
        name: parse_number(name, DoubleType()) for name in NUMERIC_ATTRIBUTES
    }
    return explore_students(
        fields.withColumns(numeric_exprs), "line_id", TableStore(spark, output_dir)
    )


def _build_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_items(table: str, condition: str, item: str, value: str) -> DataFrame:
        return (
            tables[table]
            .filter(condition)
            .selectExpr(f"{item} AS item", f"double({value}) AS value")
        )

    score_filter = "column_name = 'exam_score'"
    sections = {
        "raw": select_items("raw_columns", score_filter, "'rows'", "total_rows").union(
            select_items(
                "raw_numeric_summary", score_filter, "'max_exam_score'", "maximum"
            )
        ),
        "missing": select_items("raw_columns", "true", "column_name", "nulls"),
        "summary": tables["summary"],
        **{
            section: select_items(
                "mean_scores", f"factor = '{attribute}'", "label", "mean"
            )
            for section, attribute in MEAN_SECTIONS.items()
        },
        "school_type": select_items(
            "pies", "chart = 'school_type'", "label", "students"
        ),
        "correlation": select_items("correlations", "y = 'exam_score'", "x", "r"),
        "exam_band": select_items("pies", "chart = 'exam_score'", "label", "students"),
    }
    return union_with_source(sections, "section")
