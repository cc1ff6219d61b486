"""Running summary statistics for the numeric columns of the student stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.sql import exprs
from starlens.functions.statistics import pearson
from starlens.operators.frames import create_literal_df
from starlens.operators.melting import reindex_by_columns, melt
from starlens.schema import NUMERIC_ATTRIBUTES
from starlens.streaming.batches import (
    INITIAL_BATCH_ID,
    BatchTable,
    StreamingJob,
    commit_state,
)

PROFILE_SCHEMA = """column_name string, n bigint, nulls bigint, mean double, deviation double,
    minimum double, maximum double, r double"""


class RunningProfile(StreamingJob):
    """Maintains each numeric attribute's ``profile``, keeping a few moments per column in state."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.profile = BatchTable(spark, f"{self.folder}/profile", PROFILE_SCHEMA)

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        initial_rows = [(name, 0, 0) for name in NUMERIC_ATTRIBUTES]
        self.profile.replace(
            INITIAL_BATCH_ID,
            create_literal_df(self.spark, initial_rows, PROFILE_SCHEMA),
        )
        return super().start(source_df, every)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        numeric_df = source_df.selectExpr(
            *(f"double({name}) AS {name}" for name in NUMERIC_ATTRIBUTES)
        )
        grouped = melt(numeric_df, NUMERIC_ATTRIBUTES, ["exam_score"]).groupBy("slot")
        return grouped.agg(
            *exprs(
                "count(value) AS n",
                "count_if(value IS NULL) AS nulls",
                "avg(value) AS mean",
                # Rounding error from merging batches can give a constant column a nonzero stddev.
                "stddev_samp(value) * int(min(value) < max(value)) AS deviation",
                "min(value) AS minimum",
                "max(value) AS maximum",
            ),
            pearson("value", "exam_score").alias("r"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.profile.has(batch_id):
            commit_state(batch_df)
        else:
            stats_df = reindex_by_columns(batch_df, NUMERIC_ATTRIBUTES).fillna(
                0, ["n", "nulls"]
            )
            self.profile.replace(batch_id, stats_df)

    def result(self) -> DataFrame:
        return self.profile.read()


def stream_running_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each numeric attribute's summary statistics and correlation with the exam score."""
    job = RunningProfile(spark, output_dir)
    return job.catch_up(job.follow(data_dir, "student_staging"))
