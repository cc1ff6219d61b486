"""Streaming jobs over the change log, whose events can be late, out of order or duplicated.

Changes must be processed however late they arrive, so none of these jobs uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.labels import normalize_label
from starlens.functions.rows import is_complete
from starlens.functions.sql import exprs
from starlens.operators.quality import build_negative_value_rules
from starlens.plans.staging import IS_DELETE, get_upserted_students, latest_changes
from starlens.rules import ALLOWED_VALUES
from starlens.schema import ATTRIBUTES, MEASURES, TABLE_SCHEMAS
from starlens.streaming.batches import BatchTable, StreamingJob, commit_state
from starlens.streaming.revisions import to_retract_stream

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
DAILY_COUNT_COLUMNS = (
    "changes",
    "deletes",
    "late",
    "incomplete",
    "negative",
    "unlisted_gender",
)
SCHOOL_TOTALS_SCHEMA = (
    "school string, students bigint, scored bigint, hundredths bigint"
)


class StudentUpsert(StreamingJob):
    """Upserts each student's ``latest`` change, keeping tombstones to supersede stale changes."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema = TABLE_SCHEMAS["student_changes"]
        self.latest = BatchTable(
            spark, f"{self.folder}/students", schema, latest_changes
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.add(batch_id, latest_changes(batch_df))

    def result(self) -> DataFrame:
        return get_upserted_students(self.latest.read())


class SchoolScores(StreamingJob):
    """Maintains per-school ``totals`` from a stream of staged students and their changes.

    Each student's school and score are held in Spark's keyed state. A newer change retracts the
    previous row from its school's totals and adds the new row. Scores are summed as integer
    hundredths so that retractions introduce no rounding error.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.totals = BatchTable(
            spark, f"{self.folder}/schools", SCHOOL_TOTALS_SCHEMA, _sum_by_key
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Build a retract stream. Staged rows have no timestamp, so any change supersedes them."""
        epoch_micros = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', changed_at)"
        )
        revisions_df = source_df.selectExpr(
            "student_id",
            f"coalesce({epoch_micros}, {-(2**63)}L) AS changed_at",
            "coalesce(change_id, 0) AS change_id",
            "school",
            f"int(({IS_DELETE}) IS NOT TRUE) AS students",
            "int(exam_score IS NOT NULL) AS scored",
            "coalesce(int(exam_score * 100), 0) AS hundredths",
        )
        return to_retract_stream(
            revisions_df, "student_id", ["changed_at", "change_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            commit_state(batch_df)
        else:
            signed_exprs = (
                f"sign * {name} AS {name}"
                for name in ("students", "scored", "hundredths")
            )
            deltas_df = batch_df.filter("students = 1").selectExpr(
                "school", *signed_exprs
            )
            self.totals.add(batch_id, _sum_by_key(deltas_df))

    def result(self) -> DataFrame:
        totals_df = self.totals.read().filter("students > 0")
        return totals_df.selectExpr(
            "school",
            "students",
            "scored",
            "try_divide(hundredths, 100 * scored) AS mean_score",
        )


class DailyQuality(StreamingJob):
    """Maintains ``daily`` counts of deduplicated changes and their data quality violations."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            ["day date", *(f"{name} bigint" for name in DAILY_COUNT_COLUMNS)]
        )
        self.daily = BatchTable(
            spark, f"{self.folder}/daily", schema, _sum_by_key, fold_every=1
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate each batch's changes and flag those not seen in an earlier batch.

        ``dropDuplicates`` would shuffle every duplicate of a change to one task, whereas an
        aggregation reduces them map-side. A change is new if its first batch is also its last.
        """
        is_delete = F.expr(IS_DELETE)
        violations = {
            "incomplete": ~is_complete(ATTRIBUTES),
            "negative": F.expr(
                " OR ".join(build_negative_value_rules(MEASURES).values())
            ),
            "unlisted_gender": ~normalize_label("gender").isin(
                *ALLOWED_VALUES["gender"]
            ),
        }
        changes_df = source_df.select(
            *exprs("change_id", "date(changed_at) AS day", "true AS changes"),
            is_delete.alias("deletes"),
            F.expr(f"received_at - changed_at > {LATENESS_THRESHOLD} AS late"),
            *(
                (~is_delete & condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        grouped = changes_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            *changes_df.columns
        )
        return grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.daily.has(batch_id):
            commit_state(batch_df)
        else:
            count_exprs = exprs(
                *(f"count_if({name}) AS {name}" for name in DAILY_COUNT_COLUMNS)
            )
            self.daily.add(
                batch_id, batch_df.filter("is_new").groupBy("day").agg(*count_exprs)
            )

    def result(self) -> DataFrame:
        return self.daily.read()


def stream_student_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change stream into a table holding each changed student's current row."""
    job = StudentUpsert(spark, output_dir)
    return job.catch_up(job.follow(data_dir, "student_changes"))


def stream_school_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each school's student count and mean score from the change stream.

    The job is pinned to its initial staging version, even if the log is later applied to staging.
    """
    job = SchoolScores(spark, output_dir)
    staging_df = job.as_first_seen(data_dir, "student_staging")
    changes_df = job.follow(data_dir, "student_changes")
    return job.catch_up(changes_df.unionByName(staging_df, allowMissingColumns=True))


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count changes per day, including how many are deletes, late, incomplete or invalid."""
    job = DailyQuality(spark, output_dir)
    return job.catch_up(job.follow(data_dir, "student_changes"))


def _sum_by_key(rows: DataFrame) -> DataFrame:
    key, *value_columns = rows.columns
    return rows.groupBy(key).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in value_columns))
    )
