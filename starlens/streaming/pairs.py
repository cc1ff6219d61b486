"""Stream-stream join of the two courses' enrolment forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.matching import (
    BLOCK_KEY_COLUMNS,
    union_sides,
    with_exact_block_keys,
)
from starlens.schema import COURSES, ID, INT, MATCH_ATTRIBUTES, TEXT, build_schema
from starlens.sources.folders import get_or_create_marker
from starlens.streaming.batches import BatchTable, StreamingJob, commit_state

PAIR_SCHEMA = build_schema(
    row_id_x=ID, row_id_y=ID, school=TEXT, grade_x=INT, grade_y=INT
)
# A grid of size N spreads each join key over N * N tasks and stores each form N times.
SALT_GRID_SIZE = 4


class CoursePairs(StreamingJob):
    """Appends each pair of matching forms to ``pairs`` in the batch where its second form arrives.

    Uses a stream-stream join without state expiry, so a batch touches only its own keys. Each join
    key is salted over a grid: a mathematics form is replicated across one row and a language form
    across one column, so each pair joins in exactly one cell. The ``grid`` size is persisted on
    the first run and reused for that directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        grid_size: int = SALT_GRID_SIZE,
    ) -> None:
        super().__init__(spark, folder)
        self.grid = int(
            get_or_create_marker(spark, f"{self.folder}/grid", str(grid_size))
        )
        self.pairs = BatchTable(spark, f"{self.folder}/pairs", PAIR_SCHEMA)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        forms_df = with_exact_block_keys(source_df, MATCH_ATTRIBUTES)
        row_salt = f"pmod(hash(row_id), {self.grid})"
        all_salts = f"explode(sequence(0, {self.grid - 1}))"
        math_df = forms_df.filter("is_left").selectExpr(
            "*", f"{row_salt} AS x", f"{all_salts} AS y"
        )
        language_df = forms_df.filter("NOT is_left").selectExpr(
            "*", f"{all_salts} AS x", f"{row_salt} AS y"
        )
        join_keys = [*BLOCK_KEY_COLUMNS, "x", "y"]
        math_df = math_df.selectExpr(
            *join_keys, "row_id AS row_id_x", "grade AS grade_x", "school"
        )
        language_df = language_df.selectExpr(
            *join_keys, "row_id AS row_id_y", "grade AS grade_y"
        )
        return math_df.join(language_df, join_keys).select(*PAIR_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.pairs.has(batch_id):
            commit_state(batch_df)
        else:
            self.pairs.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_course_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the forms of both courses as they arrive, regardless of arrival order or delay."""
    job = CoursePairs(spark, output_dir)
    return job.catch_up(
        union_sides(*(job.follow(data_dir, course) for course in COURSES))
    )
