"""Streaming jobs that load raw lines into staging and staged students into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.rows import is_complete, true_condition_names
from starlens.operators.numbering import assign_ids
from starlens.plans.imports import STUDENT_FEED, STUDENT_LINE, data_lines
from starlens.plans.star import DimensionFrames, with_dimension_keys
from starlens.schema import (
    ATTRIBUTE_TYPES,
    ID,
    INT,
    MEASURE,
    MEASURES,
    REQUIRED_DIMENSIONS,
    REQUIRED_KEYS,
    STAGING_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    build_schema,
)
from starlens.sources.delimited import parse_lines
from starlens.sources.tables import scan_dimensions
from starlens.streaming.batches import BatchTable, StreamingJob, append_routed_batch

IMPORTED_SCHEMA = build_schema(
    line_id=ID, student_id=ID, **ATTRIBUTE_TYPES, school=TEXT
)
REJECTED_SCHEMA = build_schema(
    line_id=ID, file_name=TEXT, line_no=INT, rejection=TEXT, line_text=TEXT
)
KEYED_FACT_SCHEMA = build_schema(
    student_id=ID,
    **dict.fromkeys(MEASURES, MEASURE),
    **dict.fromkeys(REQUIRED_KEYS, ID),
)
UNMATCHED_STUDENT_SCHEMA = build_schema(
    student_id=ID, unmatched=TEXT, student=TABLE_SCHEMAS["student_staging"]
)


class StagingImport(StreamingJob):
    """Appends accepted student lines to ``staging``, and rejected ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.staging = BatchTable(spark, f"{self.folder}/staging", IMPORTED_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantine", REJECTED_SCHEMA
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return data_lines(source_df, STUDENT_FEED).drop("feed", "sent_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Assigning IDs before parsing saves a pass, but leaves a gap for each rejected line.
        numbered_df = assign_ids(
            batch_df, "line_id", "student_id", self._highest_id(batch_id) + 1
        )
        route = F.expr("if(rejection IS NULL, 'staging', 'quarantine')")
        tables = {"staging": self.staging, "quarantine": self.quarantine}
        append_routed_batch(
            tables, batch_id, parse_lines(numbered_df, STUDENT_LINE), route, self.folder
        )

    def result(self) -> DataFrame:
        return self.staging.read()

    def _highest_id(self, before_batch_id: int) -> int:
        """Return the maximum student ID staged before the given batch, or 0 if there is none.

        IDs increase monotonically, so the maximum is in the latest non-empty batch.
        """
        for part in reversed(
            [part for part in self.staging.parts if part.batch_id < before_batch_id]
        ):
            (max_id,) = self.staging.rows_of([part]).agg(F.max("student_id")).first()
            if max_id is not None:
                return max_id
        return 0


class FactAppend(StreamingJob):
    """Appends students that match every dimension to ``facts``.

    Other records go to ``quarantine`` in full, along with their ``unmatched`` dimensions, so they
    can be reloaded once the missing dimension members are added.
    """

    def __init__(
        self,
        spark: SparkSession,
        dimensions: DimensionFrames,
        folder: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.dimensions = dimensions
        self.facts = BatchTable(spark, f"{self.folder}/facts", KEYED_FACT_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantine", UNMATCHED_STUDENT_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_matched = is_complete(REQUIRED_KEYS)
        unmatched_dims = true_condition_names(
            {dim.name: f"{dim.key} IS NULL" for dim in self.dimensions}
        )
        keyed_df = with_dimension_keys(batch_df, self.dimensions).select(
            *KEYED_FACT_SCHEMA.names,
            F.when(~is_matched, unmatched_dims).alias("unmatched"),
            F.when(~is_matched, F.struct(*STAGING_COLUMNS)).alias("student"),
        )
        route = F.when(F.isnull("unmatched"), "facts").otherwise("quarantine")
        tables = {"facts": self.facts, "quarantine": self.quarantine}
        append_routed_batch(tables, batch_id, keyed_df, route, self.folder)

    def result(self) -> DataFrame:
        return self.facts.read()


def stream_staging_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load student files into staging as they arrive, processing each line exactly once."""
    job = StagingImport(spark, output_dir)
    return job.catch_up(job.follow(data_dir, "import_lines"))


def stream_fact_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming students to the fact table, quarantining failed dimension lookups."""
    job = FactAppend(
        spark, scan_dimensions(spark, data_dir, REQUIRED_DIMENSIONS), output_dir
    )
    return job.catch_up(job.follow(data_dir, "student_staging"))
