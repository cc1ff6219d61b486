"""Cleaning, change data capture (CDC) and audit jobs for the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.labels import encode_ordinal, normalize_label, repaired
from starlens.functions.rows import count_true, is_complete
from starlens.functions.sql import explode_rows, exprs, literal
from starlens.functions.statistics import mean
from starlens.operators.categories import value_shares
from starlens.operators.cleaning import (
    dedupe_keep_first,
    delete_where,
    encode_ordinal_mean,
    fill_constant,
    fill_mean,
    normalize_text,
    replace_values,
)
from starlens.operators.frames import spread, union_all
from starlens.operators.history import build_scd2_history
from starlens.operators.joins import anti_join
from starlens.operators.melting import melt, slot_to_column_name
from starlens.operators.numbering import top_n_per_group
from starlens.operators.sigma import (
    SigmaBounds,
    TrimmedMeans,
    compute_sigma_bounds,
    compute_trimmed_means,
)
from starlens.rules import (
    DISTANCE_CODES,
    GENDER_TYPOS,
    INCOME_CODES,
    MEAN_IMPUTED_COLUMNS,
    ORDINAL_CODES,
    OUTLIER_SIGMAS,
    STANDARDISED_LABELS,
)
from starlens.schema import (
    ATTRIBUTES,
    CATEGORICAL_ATTRIBUTES,
    LOOKUP_ATTRIBUTES,
    STAGING_COLUMNS,
)
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_staging, scan_table

IS_DELETE = "change_type = 'delete'"
NEWEST_FIRST = "changed_at DESC NULLS LAST, change_id DESC"


def clean_staging(staging: DataFrame) -> DataFrame:
    """Return only the cleaned rows from ``clean_staging_with_stats``."""
    return clean_staging_with_stats(staging)[1]


def clean_staging_with_stats(staging: DataFrame) -> tuple[TrimmedMeans, DataFrame]:
    """Run the warehouse cleaning pipeline and return the statistics used and the cleaned rows.

    Order matters. Null attendance is filled with 0 rather than the mean, means are computed after
    removing outliers, and typos are corrected before trimming, so a typo with surrounding
    whitespace is left for validation to report.
    """
    imputed_columns = [name for name in MEAN_IMPUTED_COLUMNS if name != "attendance"]
    stats = compute_trimmed_means(
        staging, "exam_score", imputed_columns, OUTLIER_SIGMAS
    )
    return stats, (
        staging.transform(delete_where, stats.bounds.is_outlier())
        .transform(fill_constant, {"attendance": 0, **stats.means})
        .transform(replace_values, "gender", GENDER_TYPOS)
        .transform(normalize_text, STANDARDISED_LABELS)
    )


def compute_score_bounds(staging: DataFrame) -> SigmaBounds:
    """Compute the exam score bounds used to filter outliers during cleaning."""
    return compute_sigma_bounds(staging, "exam_score", OUTLIER_SIGMAS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each student's latest change by event time, breaking ties by highest ``change_id``."""
    return top_n_per_group(changes, ["student_id"], NEWEST_FIRST).drop("position")


def get_upserted_students(latest_df: DataFrame) -> DataFrame:
    """Convert the upserts from ``latest_changes`` to staging rows with ``last_change_id``."""
    upserts = latest_df.filter(f"NOT {IS_DELETE}")
    return upserts.selectExpr(*STAGING_COLUMNS, "change_id AS last_change_id")


def apply_changes(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to staging. Changes are full row images, so only the latest applies."""
    unchanged = anti_join(staging, changes, ["student_id"])
    return union_all([get_upserted_students(latest_changes(changes)), unchanged])


def staging_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls, remove score outliers, standardise labels and write ``clean_staging``."""
    cleaned = clean_staging(scan_staging(spark, data_dir))
    return TableStore(spark, output_dir).write(
        "clean_staging", spread(cleaned, "student_id")
    )


def staging_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to ``student_staging``.

    The operation is idempotent.
    """
    changes = scan_table(spark, data_dir, "student_changes")
    merged = apply_changes(scan_staging(spark, data_dir), changes)
    return TableStore(spark, output_dir).write("student_staging", merged)


def student_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table ``student_history`` for point-in-time reporting.

    A version is valid from ``valid_from`` (inclusive, null for the initial staging row) to
    ``valid_to`` (exclusive, null for the current version). A delete closes a version without
    opening another. No-op changes are ignored, and timestamp ties keep the highest ``change_id``.
    """
    state = F.struct(*ATTRIBUTES, "school")
    changes = scan_table(spark, data_dir, "student_changes")
    changes = top_n_per_group(
        changes, ["student_id", "changed_at"], "change_id DESC"
    ).select(
        *exprs("student_id", "changed_at AS valid_from", "change_id"),
        F.when(~F.expr(IS_DELETE), state).alias("state"),
    )
    snapshot = scan_staging(spark, data_dir).select("student_id", state.alias("state"))
    history = build_scd2_history(
        union_all([changes, snapshot]), "student_id", "valid_from"
    ).select("student_id", "version", "valid_from", "valid_to", "change_id", "state.*")
    return TableStore(spark, output_dir).write("student_history", history)


def resubmitted_students_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical submissions, keeping the first with the group size in ``copies``."""
    return dedupe_keep_first(
        scan_staging(spark, data_dir), [*ATTRIBUTES, "school"], "student_id"
    )


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam score outliers that cleaning would remove, with bounds and z-scores."""
    staging = scan_staging(spark, data_dir)
    bounds = compute_score_bounds(staging)
    mean_sql, stddev_sql = (
        f"double({literal(x)})" for x in (bounds.mean, bounds.deviation)
    )
    return staging.filter(bounds.is_outlier()).selectExpr(
        "student_id",
        "school",
        "exam_score",
        f"{mean_sql} - {OUTLIER_SIGMAS} * {stddev_sql} AS lower_bound",
        f"{mean_sql} + {OUTLIER_SIGMAS} * {stddev_sql} AS upper_bound",
        f"(exam_score - {mean_sql}) / {stddev_sql} AS z_score",
    )


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with column means, keeping all rows and counting imputations per row."""
    columns = ("student_id", *MEAN_IMPUTED_COLUMNS, "exam_score")
    null_flags = {f"lacked_{name}": F.isnull(name) for name in MEAN_IMPUTED_COLUMNS}
    imputed = fill_mean(
        scan_staging(spark, data_dir).withColumns(null_flags), MEAN_IMPUTED_COLUMNS
    )
    imputed_count = count_true(
        f"lacked_{name} AND {name} IS NOT NULL" for name in MEAN_IMPUTED_COLUMNS
    )
    return imputed.select(*columns, imputed_count.alias("filled"))


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode income and distance both strictly (as in facts) and mean-imputed (as in profiles)."""
    strict_encodings = {
        "income_code": encode_ordinal("family_income", INCOME_CODES),
        "distance_code": encode_ordinal("distance_from_home", DISTANCE_CODES),
    }
    encoded = encode_ordinal_mean(
        scan_staging(spark, data_dir).withColumns(strict_encodings), ORDINAL_CODES
    )
    return encoded.selectExpr(
        "student_id",
        "income_code",
        "family_income AS income_filled",
        "distance_code",
        "distance_from_home AS distance_filled",
    )


def label_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label with its standardised value and its student and school counts."""
    label_counts = (
        melt(scan_staging(spark, data_dir), STANDARDISED_LABELS, ["school"])
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(*exprs("count(*) AS students", "count(DISTINCT school) AS schools"))
    )
    column_name = slot_to_column_name(STANDARDISED_LABELS)
    repaired_gender = F.when(column_name == "gender", repaired("value", GENDER_TYPOS))
    return label_counts.select(
        column_name.alias("column_name"),
        F.expr("value AS raw_value"),
        normalize_label(F.coalesce(repaired_gender, "value")).alias("clean_value"),
        "students",
        "schools",
    ).selectExpr("*", "clean_value <> raw_value AS changed")


def load_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per school by expected fact load outcome: loaded, or the rejection reason."""
    staging = scan_staging(spark, data_dir)
    outcome = (
        F.when(compute_score_bounds(staging).is_outlier(), "outlier")
        .when(F.isnull("exam_score"), "no_score")
        .when(
            ~is_complete(
                name for name in LOOKUP_ATTRIBUTES if name in CATEGORICAL_ATTRIBUTES
            ),
            "no_dimension",
        )
        .when(
            F.isnull(encode_ordinal("family_income", INCOME_CODES)), "unmapped_income"
        )
        .when(
            F.isnull(encode_ordinal("distance_from_home", DISTANCE_CODES)),
            "unmapped_distance",
        )
        .otherwise("loaded")
    )
    shares = value_shares(staging.withColumn("outcome", outcome), "outcome", ["school"])
    return shares.selectExpr("school", "outcome", "count AS students", "share")


def cleaning_paths_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score by gender between the exploration and warehouse cleaning pipelines.

    Results differ because exploration drops incomplete rows and keeps raw labels, while the
    warehouse drops outliers and repairs labels.
    """
    staging = scan_staging(spark, data_dir)
    flagged = staging.withColumns(
        {
            "complete": is_complete(ATTRIBUTES),
            "outlier": compute_score_bounds(staging).is_outlier(),
            "repaired": normalize_label(repaired("gender", GENDER_TYPOS)),
        }
    )
    cleaning_paths = [
        {"path": "'exploration'", "gender": "gender", "kept": "complete"},
        {"path": "'warehouse'", "gender": "repaired", "kept": "outlier IS NOT TRUE"},
    ]
    grouped = (
        flagged.select("exam_score", explode_rows(cleaning_paths))
        .filter("kept")
        .groupBy("path", "gender")
    )
    return grouped.agg(
        F.expr("count(*) AS students"), mean("exam_score").alias("mean_score")
    )
