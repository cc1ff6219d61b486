"""Streaming tests that use shuffled micro-batches and inject failures mid-batch."""

import random
from datetime import datetime

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from starlens.jobs import discover_jobs
from starlens.operators.matching import union_sides
from starlens.plans.imports import receive_files
from starlens.plans.staging import staging_apply_changes
from starlens.schema import COURSES, DIMENSIONS, NUMERIC_ATTRIBUTES, TABLE_SCHEMAS
from starlens.sources.tables import stream_table
from starlens.streaming.batches import BatchTable
from starlens.streaming.changes import (
    DailyQuality,
    SchoolScores,
    StudentUpsert,
    stream_school_scores,
)
from starlens.streaming.loading import FactAppend, StagingImport, stream_staging_import
from starlens.streaming.moments import RunningProfile, stream_running_profile
from starlens.streaming.pairs import CoursePairs
from tests.support import (
    assert_same_rows,
    compute_expected_result,
    read_records,
    rows,
    write_table,
)

NUM_BATCHES = 3


@pytest.fixture
def run_in_instalments(spark, odd_data, tmp_path, monkeypatch):
    """Run a job after each input batch and return the first and final results.

    The second batch fails after all its tables are written, so Spark replays it. The third fails
    just before its second table is written, if it has one.
    """

    def fail_after_batch(patch, stream_cls):
        def apply(self, batch, batch_id, original_apply=stream_cls.apply):
            original_apply(self, batch, batch_id)
            raise InterruptedError

        patch.setattr(stream_cls, "apply", apply)

    def fail_between_writes(patch, _):
        allowed_writes = [True]
        original_store = BatchTable.store

        def store(self, batch_id, *args):
            if not self.has(batch_id) and not (allowed_writes and allowed_writes.pop()):
                raise InterruptedError
            original_store(self, batch_id, *args)

        patch.setattr(BatchTable, "store", store)

    def run(job_name, stream_cls, *streamed_tables):
        job = discover_jobs()[job_name]
        data_dir = tmp_path / "in"
        output_dir = str(tmp_path / "out")
        for table in {
            "student_staging",
            *(dimension.name for dimension in DIMENSIONS),
        } - {*streamed_tables}:
            write_table(
                data_dir / f"{table}.parquet", table, read_records(odd_data, table)
            )
        results = []
        for batch_id, inject_failure in enumerate(
            [None, fail_after_batch, fail_between_writes]
        ):
            for table in streamed_tables:
                records = read_records(odd_data, table)
                random.Random(0).shuffle(records)
                path = data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
                write_table(path, table, records[batch_id::NUM_BATCHES])
            if inject_failure:
                with monkeypatch.context() as patch:
                    inject_failure(patch, stream_cls)
                    try:
                        job(spark, str(data_dir), output_dir)
                    except StreamingQueryException as error:
                        assert "InterruptedError" in str(error)
            results.append(job(spark, str(data_dir), output_dir).toArrow())
        return results[0], results[-1]

    return run


@pytest.mark.parametrize(
    ("name", "stream", "tables"),
    [
        ("stream_student_upsert", StudentUpsert, ["student_changes"]),
        ("stream_school_scores", SchoolScores, ["student_changes"]),
        ("stream_daily_quality", DailyQuality, ["student_changes"]),
        ("stream_running_profile", RunningProfile, ["student_staging"]),
        ("stream_course_pairs", CoursePairs, ["course_math", "course_language"]),
    ],
)
def test_result_is_independent_of_order_batching_and_failures(
    run_in_instalments, odd_data, name, stream, tables
):
    _, final = run_in_instalments(name, stream, *tables)
    assert_same_rows(final, compute_expected_result(name, odd_data))


def test_each_line_is_imported_or_rejected_exactly_once(
    spark, run_in_instalments, odd_data, tmp_path
):
    first, final = run_in_instalments(
        "stream_staging_import", StagingImport, "import_lines"
    )
    expected = compute_expected_result("staging_import", odd_data)
    assert_same_rows(
        final.drop_columns("student_id"), expected.drop_columns("student_id")
    )
    assert len(pc.unique(final["student_id"])) == final.num_rows
    assert pc.min(final["student_id"]).as_py() > 0
    assert_same_rows(final.filter(pc.is_in(final["line_id"], first["line_id"])), first)
    rejected_df = StagingImport(spark, str(tmp_path / "out")).quarantine.read()
    assert_same_rows(
        rejected_df,
        compute_expected_result("import_rejections", odd_data).drop_columns("school"),
    )


def test_each_student_is_loaded_or_quarantined(
    spark, run_in_instalments, odd_data, tmp_path
):
    _, final = run_in_instalments("stream_fact_append", FactAppend, "student_staging")
    assert_same_rows(final, compute_expected_result("stream_fact_append", odd_data))
    quarantined_df = FactAppend(spark, {}, str(tmp_path / "out")).quarantine.read()
    loaded_ids = set(final["student_id"].to_pylist())
    not_loaded = [
        s
        for s in read_records(odd_data, "student_staging")
        if s["student_id"] not in loaded_ids
    ]
    assert rows(quarantined_df.select("student.*")) == sorted(
        tuple(s.values()) for s in not_loaded
    )
    assert quarantined_df.filter("unmatched NOT LIKE 'dim_%'").isEmpty()


def test_running_stream_picks_up_new_files(spark, odd_data, tmp_path):
    changes = read_records(odd_data, "student_changes")
    source_dir = tmp_path / "student_changes.parquet"
    source_dir.mkdir()
    job = StudentUpsert(spark)
    query = job.start(
        stream_table(spark, str(tmp_path), "student_changes"), every="1 second"
    )
    try:
        for file_index in range(2):
            write_table(
                tmp_path / "arriving.parquet", "student_changes", changes[file_index::2]
            )
            (tmp_path / "arriving.parquet").rename(source_dir / f"{file_index}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), compute_expected_result("stream_student_upsert", odd_data)
    )


def test_compaction_preserves_rows_and_bounds_directory_count(spark, frame, tmp_path):
    def sum_values(df):
        return df.selectExpr("sum(n) AS n")

    table = BatchTable(spark, str(tmp_path), "n bigint", sum_values, fold_every=2)
    for batch_id in [0, 1, 1, 2, 2, 3, 4, 5, 6, 6, 7]:
        table.add(batch_id, frame("n bigint", [10**batch_id]))
        assert rows(table.read()) == [(int("1" * (batch_id + 1)),)]
        assert len(list(tmp_path.iterdir())) <= 4


def test_each_inbox_file_is_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    (inbox / "students" / "A").mkdir(parents=True)
    for score in (70, 80):
        (inbox / "students" / "A" / f"{score}.csv").write_text(
            f"header\n{'1,' * 19}{score}\n"
        )
        assert receive_files(spark, str(inbox), data_dir).count() == 2
        staging_df = stream_staging_import(spark, data_dir, output_dir)
    assert rows(staging_df.select("student_id", "exam_score")) == [(1, 70), (2, 80)]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="import_lines"):
        stream_staging_import(spark, str(tmp_path))


def test_profile_has_one_row_per_attribute_for_empty_input(spark, tmp_path):
    (tmp_path / "student_staging.parquet").mkdir()
    expected = [(name, 0, 0, *[None] * 5) for name in sorted(NUMERIC_ATTRIBUTES)]
    assert rows(stream_running_profile(spark, str(tmp_path))) == expected


def test_streams_detect_overwritten_staging_table(spark, tmp_path):
    data_dir, scores_dir, profile_dir = (
        f"{tmp_path}/{n}" for n in ("in", "scores", "profile")
    )
    students = [{"student_id": n, "school": "A", "exam_score": 10 * n} for n in (1, 2)]
    write_table(
        tmp_path / "in" / "student_staging.parquet", "student_staging", students
    )
    (changes_dir := tmp_path / "in" / "student_changes.parquet").mkdir()
    assert rows(stream_school_scores(spark, data_dir, scores_dir)) == [("A", 2, 2, 15)]
    stream_running_profile(spark, data_dir, profile_dir)

    update = {
        "change_id": 1,
        "change_type": "update",
        "changed_at": datetime(2025, 9, 1),
    }
    write_table(
        changes_dir / "1.parquet",
        "student_changes",
        [students[1] | update | {"school": "B"}],
    )
    staging_apply_changes(spark, data_dir, data_dir)
    resumed_df, fresh_df = (
        stream_school_scores(spark, data_dir, out) for out in (scores_dir, None)
    )
    assert rows(resumed_df) == rows(fresh_df) == [("A", 1, 1, 10), ("B", 1, 1, 20)]
    with pytest.raises(ValueError, match="was replaced"):
        stream_running_profile(spark, data_dir, profile_dir)


def test_batch_reads_no_history_and_updates_only_its_own_state(
    spark, tmp_path, monkeypatch
):
    def create_source_stream(table: str, **constant_fields):
        for batch_id in range(6):
            ids = range(1024 * batch_id, 1024 * batch_id + 50)
            records = [
                dict.fromkeys(["row_id", "age", "student_id"], n) | constant_fields
                for n in ids
            ]
            write_table(tmp_path / table / f"{batch_id}.parquet", table, records)
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / table))

    monkeypatch.delattr(BatchTable, "rows_of")
    sources = {
        CoursePairs(spark): union_sides(*map(create_source_stream, COURSES)),
        SchoolScores(spark): create_source_stream(
            "student_changes", change_id=1, change_type="insert"
        ),
    }
    for job, source_df in sources.items():
        query = job.start(source_df)
        query.awaitTermination()
        batch_metrics = [
            (p.numInputRows, p.stateOperators[0].numRowsUpdated)
            for p in query.recentProgress
        ]
        assert batch_metrics == batch_metrics[:1] * 6
