"""Tests for warehouse job outputs and idempotency."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlens.operators import frames
from starlens.operators.dimensions import build_dimension, lookup_key, find_new_members
from starlens.plans import maintenance, refresh, warehouse
from starlens.plans.imports import course_files_read
from starlens.plans.reports import warehouse_reports
from starlens.plans.staging import apply_changes, staging_apply_changes
from starlens.plans.validation import fact_orphan_keys, warehouse_validate
from starlens.schema import (
    COURSES,
    DIMENSIONS,
    FACT_COLUMNS,
    MEMBER_TYPES,
    TABLE_SCHEMAS,
)
from starlens.sources.store import TableStore
from starlens.sources.tables import scan_dimensions, scan_staging, scan_table
from tests.support import (
    assert_same_rows,
    compute_expected_result,
    read_records,
    rows,
    stages_run,
)

STAR_TABLES = [
    "clean_staging",
    "fact_exam",
    *(dimension.name for dimension in DIMENSIONS),
]
MEMBER_COLUMNS = ["dimension", *MEMBER_TYPES]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    labels_df = spark.range(9000).selectExpr("nullif(id % 3000, 7) AS label")
    first, second = (
        rows(build_dimension(labels_df.repartition(n), ["label"], "key"))
        for n in (1, 5)
    )
    assert first == second
    assert len({key for key, _ in first if key > 0}) == len(first) == 3000


def test_lookup_returns_lowest_key_and_never_matches_null(frame, either_size):
    members_df = frame(
        "key bigint, label string", [(2, "a"), (1, "A"), (3, None), (4, "b ")]
    )
    result_df = lookup_key(
        frame("x string", ["a", "b", None]), members_df, {"label": F.col("x")}, "key"
    )
    assert rows(result_df) == [(None, None), ("a", 1), ("b", None)]


def test_new_members_of_empty_dimension_get_positive_keys(frame):
    existing_df = frame("key bigint, label string", [])
    added = rows(
        find_new_members(
            existing_df, frame("label string", ["a", "A", None]), ["label"], "key"
        )
    )
    assert {label for key, label in added if key > 0} == {"a", None}
    assert len(added) == 2


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_built_dimensions_contain_each_member_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    members_df = warehouse.dimensions_build(spark, data_dir)
    assert_same_rows(
        members_df.drop("member_id"), compute_expected_result("_members", data_dir)
    )
    keys = rows(members_df.select("dimension", "member_id"))
    assert len(keys) == len({key for key in keys if key[1] > 0})


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_extend_adds_only_new_members_and_is_idempotent(spark, request, tmp_path, data):
    def normalize_member(member):
        values = (member[name] for name in MEMBER_COLUMNS)
        return tuple(
            value.lower() if isinstance(value, str) else value for value in values
        )

    data_dir = request.getfixturevalue(data)
    store = TableStore(spark, str(tmp_path))
    existing = compute_expected_result("_stored_members", data_dir)
    extended_df = maintenance.dimensions_extend(spark, data_dir, store.path)
    assert_same_rows(
        extended_df.filter("stored_id = member_id").drop("stored_id"), existing
    )

    added = extended_df.filter("NOT stored_id <=> member_id").collect()
    expected = {
        normalize_member(member)
        for member in compute_expected_result("_members", data_dir).to_pylist()
    }
    assert {normalize_member(member) for member in added} == expected - set(
        map(normalize_member, existing.to_pylist())
    )
    assert (
        len(added)
        == len(set(map(normalize_member, added)))
        == len({row[:2] for row in added})
    )
    max_member_ids = {
        row["dimension"]: row["member_id"]
        for row in existing.sort_by("member_id").to_pylist()
    }
    assert all(member.member_id > max_member_ids[member.dimension] for member in added)

    store.write(
        "student_staging", spark.read.parquet(f"{data_dir}/student_staging.parquet")
    )
    assert (
        maintenance.dimensions_extend(spark, store.path)
        .filter("stored_id IS NULL")
        .isEmpty()
    )


def test_rebuild_is_idempotent_after_interruption(
    spark, sample_data, tmp_path, monkeypatch
):
    def rebuild():
        warehouse.warehouse_rebuild(spark, sample_data, str(tmp_path), "exams")

    def read_tables():
        return {name: rows(spark.table(f"exams.{name}")) for name in STAR_TABLES}

    def interrupt(*_):
        raise KeyboardInterrupt

    rebuild()
    tables_before = read_tables()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "validate_star", interrupt)
        rebuild()
    assert read_tables() == tables_before
    rebuild()
    assert read_tables() == tables_before

    staged_count = len(read_records(sample_data, "student_staging"))
    cleaned_count, loaded_count = (
        compute_expected_result(job, sample_data).num_rows
        for job in ("staging_clean", "warehouse_rebuild")
    )
    assert tuple(spark.table("exams.fact_exam").columns) == FACT_COLUMNS
    assert rows(spark.table("exams.load_summary")) == [
        (
            staged_count,
            staged_count - cleaned_count,
            cleaned_count - loaded_count,
            loaded_count,
        )
    ]
    checks = {
        row[:2]: row.row_count for row in spark.table("exams.check_summary").collect()
    }
    assert checks["table_rows", "fact_exam"] == cleaned_count
    assert not any(
        checks["duplicate_members", dimension.name] for dimension in DIMENSIONS
    )


def test_validation_writes_failing_rows_for_each_check(spark, odd_data, tmp_path):
    store = TableStore(spark, str(tmp_path))
    warehouse_validate(spark, odd_data, store.path)
    assert_same_rows(
        store.read("check_duplicate_members"),
        compute_expected_result("dimension_duplicates", odd_data),
    )
    assert_same_rows(
        store.read("check_orphan_keys"),
        compute_expected_result("fact_orphan_keys", odd_data),
    )
    assert_same_rows(
        store.read("check_invalid_values"),
        compute_expected_result("fact_rule_violations", odd_data),
    )


def test_reports_are_written_as_tables_and_sorted_where_required(
    spark, odd_data, tmp_path
):
    warehouse_reports(spark, odd_data, str(tmp_path))
    assert len(list(tmp_path.glob("report_*"))) == 13
    for name in ("count_gender_involvement", "count_attendance"):
        report_df = TableStore(spark, str(tmp_path)).read(f"report_{name}")
        assert [tuple(row) for row in report_df.collect()] == rows(report_df)
        assert report_df.first()[0] is None


def test_upsert_is_idempotent_except_for_origin(spark, odd_copy):
    first_df = maintenance.fact_upsert(spark, odd_copy, odd_copy)
    second_df = maintenance.fact_upsert(spark, odd_copy, odd_copy)
    assert rows(first_df.drop("origin")) == rows(second_df.drop("origin"))
    assert second_df.filter("origin = 'inserted'").isEmpty()
    quarantined_df = TableStore(spark, odd_copy).read("held_back_facts")
    upserted_df = first_df.filter("origin <> 'kept'")
    assert quarantined_df.count() + upserted_df.count() == len(
        read_records(odd_copy, "student_staging")
    )


def test_apply_changes_is_idempotent(spark, odd_copy):
    first = rows(staging_apply_changes(spark, odd_copy, odd_copy))
    assert rows(staging_apply_changes(spark, odd_copy, odd_copy)) == first


def test_purge_is_idempotent(spark, odd_copy):
    store = TableStore(spark, odd_copy)
    initial_count = len(read_records(odd_copy, "fact_exam"))
    remaining_count = maintenance.fact_purge_incomplete(
        spark, odd_copy, odd_copy
    ).count()
    assert rows(store.read("purge_summary")) == [
        (initial_count - remaining_count, remaining_count)
    ]
    maintenance.fact_purge_incomplete(spark, odd_copy, odd_copy)
    assert rows(store.read("purge_summary")) == [(0, remaining_count)]


def test_deduplicating_after_rekeying_leaves_no_new_orphans(spark, odd_copy):
    orphans = rows(fact_orphan_keys(spark, odd_copy))
    maintenance.fact_rekey_duplicates(spark, odd_copy, odd_copy)
    assert (
        maintenance.fact_rekey_duplicates(spark, odd_copy)
        .filter("changed_ids > 0")
        .isEmpty()
    )
    maintenance.dimensions_dedupe(spark, odd_copy, odd_copy)
    assert rows(fact_orphan_keys(spark, odd_copy)) == orphans


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (maintenance.fact_upsert, ["fact_exam"]),
        (maintenance.fact_rekey_duplicates, ["fact_exam"]),
        (course_files_read, COURSES),
    ],
)
def test_stored_tables_match_declared_schemas(spark, odd_data, job, tables):
    store = TableStore(spark)
    job(spark, odd_data, store.path)
    assert all(store.read(name).schema == TABLE_SCHEMAS[name] for name in tables)


def test_external_reader_sees_only_latest_export(spark, odd_data, tmp_path):
    for _ in range(2):
        maintenance.fact_wide_export(spark, odd_data, str(tmp_path))
    for export_dir in (tmp_path, tmp_path / "exam_results"):
        assert_same_rows(
            pq.read_table(export_dir),
            compute_expected_result("fact_wide_export", odd_data),
        )


def test_refresh_rerun_after_interruption_creates_no_duplicates(
    spark, odd_copy, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def read_members():
        return [rows(store.read(dimension.name)) for dimension in DIMENSIONS]

    expected = compute_expected_result("warehouse_refresh", odd_copy)
    store = TableStore(spark, odd_copy)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "publish_reports", interrupt)
        refresh.warehouse_refresh(spark, odd_copy, odd_copy)
    members_before = read_members()
    summary = store.read("refresh_summary").first()
    rerun_df = refresh.warehouse_refresh(spark, odd_copy, odd_copy)
    assert_same_rows(rerun_df.drop("origin"), expected.drop_columns("origin"))
    assert (
        read_members() == members_before
        and tuple(store.read("fact_exam").columns) == FACT_COLUMNS
    )
    assert summary.facts == expected.num_rows and summary.purged > 0
    assert store.read("refresh_summary").first().purged == 0


def test_repair_is_safe_to_interrupt_and_idempotent(spark, odd_copy, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    expected = compute_expected_result("warehouse_repair", odd_copy)
    orphans_before_df = fact_orphan_keys(spark, odd_copy)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "write_dimensions", interrupt)
        refresh.warehouse_repair(spark, odd_copy, odd_copy)
    orphans_after_df = fact_orphan_keys(spark, odd_copy).filter("key_value IS NOT NULL")
    assert orphans_after_df.exceptAll(orphans_before_df).isEmpty()
    first_df, second_df = (
        refresh.warehouse_repair(spark, odd_copy, odd_copy) for _ in range(2)
    )
    assert_same_rows(
        first_df.drop("count_before"), expected.drop_columns("count_before")
    )
    assert second_df.filter("count_before <> count_after").isEmpty()


def test_custom_codes_apply_to_encoding_lookup_and_validation(spark, sample_data):
    store = TableStore(spark)
    codes = {"Low": 1, "Moderate": 2, "Medium": 3, "High": 4}
    warehouse.warehouse_code_impact(spark, sample_data, store.path, income_codes=codes)
    facts_df, profiles_df, invalid_df = map(
        store.read, ("fact_exam", "dim_student", "check_invalid_values")
    )
    joined_df = facts_df.join(profiles_df, ["student_dim_id", "family_income"])
    assert rows(joined_df.select("family_income").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert invalid_df.filter("broken_rules RLIKE 'income|distance'").isEmpty()
    purged_counts = dict(rows(store.read("code_impact").select("codes", "purged")))
    assert purged_counts["given"] < purged_counts["default"]


def test_large_merge_avoids_shuffling_unaffected_facts(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    existing_df = scan_table(spark, sample_data, "fact_exam")
    students_df = scan_staging(spark, sample_data)
    dimensions = scan_dimensions(spark, sample_data)
    store = TableStore(spark, str(tmp_path))
    merged_df = maintenance.merge_facts(existing_df, students_df, dimensions, store)
    with stages_run(spark) as stages:
        result = merged_df.toArrow()
    assert_same_rows(result, compute_expected_result("fact_upsert", sample_data))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < result.num_rows / 2


def test_large_change_log_avoids_shuffling_unchanged_students(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_TABLE_BYTES", -1)
    changes_df = scan_table(spark, sample_data, "student_changes")
    with stages_run(spark) as stages:
        result = apply_changes(scan_staging(spark, sample_data), changes_df).toArrow()
    assert_same_rows(
        result, compute_expected_result("staging_apply_changes", sample_data)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < result.num_rows / 4
