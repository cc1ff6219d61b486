"""Male and female cohort extracts and chart datasets for the exploratory report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.sql import exprs, literal, literal_list
from starlens.operators.categories import crosstabs
from starlens.operators.charts import pie_slices
from starlens.operators.frames import spread, union_all
from starlens.operators.melting import slot_to_column_name
from starlens.plans.profile import complete_students
from starlens.rules import COHORT_CROSSTABS, COHORT_SHARES, COHORTS
from starlens.sources.folders import write_routed
from starlens.sources.store import TableStore


def filter_cohort_students(complete: DataFrame) -> DataFrame:
    """Filter to students whose gender exactly matches a cohort name."""
    return complete.filter(f"gender IN ({literal_list(COHORTS)})")


def shares_by_cohort(complete: DataFrame) -> DataFrame:
    """Compute label counts and percentages within each cohort for its configured attributes."""
    attributes = sorted({name for names in COHORT_SHARES.values() for name in names})
    report_filter = " OR ".join(
        f"gender = {literal(cohort)} AND column_name IN ({literal_list(names)})"
        for cohort, names in COHORT_SHARES.items()
    )
    slices_df = pie_slices(
        filter_cohort_students(complete), attributes, ["gender"]
    ).filter(report_filter)
    return slices_df.selectExpr(
        "gender AS cohort",
        "column_name AS attribute",
        "label",
        "count AS students",
        "percent",
        "percent_rounded",
    )


def crosstabs_by_cohort(complete: DataFrame) -> DataFrame:
    """Compute the observed cells of all cohort contingency tables in one pass."""
    x_columns, hue_columns = zip(*COHORT_CROSSTABS)
    return crosstabs(
        filter_cohort_students(complete), COHORT_CROSSTABS, ["gender"]
    ).select(
        F.expr("gender AS cohort"),
        slot_to_column_name(x_columns).alias("x_column"),
        slot_to_column_name(hue_columns).alias("hue_column"),
        *exprs("a AS x_value", "b AS hue_value", "count AS students"),
    )


def cohort_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete records to ``cohort_male`` and ``cohort_female``, and return their union."""
    store = TableStore(spark, output_dir)
    students_df = spread(
        filter_cohort_students(complete_students(spark, data_dir)), "student_id"
    )
    with write_routed(
        students_df, F.expr("'cohort_' || lower(gender)"), store.path
    ) as routed_output:
        return union_all(
            store.publish(f"cohort_{cohort.lower()}", routed_output)
            for cohort in COHORTS
        )


def cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's percentage breakdown by income, internet access and teacher quality."""
    return shares_by_cohort(complete_students(spark, data_dir))


def cohort_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for each cohort's eight grouped bar charts."""
    return crosstabs_by_cohort(complete_students(spark, data_dir))
