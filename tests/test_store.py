from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starlens.session import run_in_parallel
from starlens.sources.folders import materialize, get_shared_root
from starlens.sources.store import Database, TableStore
from tests.support import rows


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )


def test_table_can_be_overwritten_with_rows_read_from_it(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first_version = store.write("t", spark.range(3))
    store.write("t", first_version.filter("id > 0"))
    assert rows(store.read("t")) == [(1,), (2,)]
    assert first_version.count() == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(1))
    with pytest.raises(Exception, match="stop"):
        store.write("t", make_failing_df(spark))
    assert rows(store.read("t")) == [(0,)]
    assert store.write("t", spark.range(2)).count() == store.read("t").count() == 2


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(1))
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "t" / "version-00000002-stopped"))
    assert store.read("t").count() == 1


def test_write_split_creates_both_tables_even_if_one_is_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_split(spark.range(4), F.expr("nullif(id > 9, false)"), "high", "rest")
    assert (store.read("high").count(), store.read("rest").count()) == (0, 4)
    assert store.read("high").columns == store.read("rest").columns == ["id"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["high", "rest"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("t")


def test_database_table_is_recreated_with_new_schema(spark, tmp_path):
    Database(spark, "recreated", str(tmp_path)).write("t", spark.range(3))
    assert spark.table("recreated.t").count() == 3
    Database(spark, "recreated", str(tmp_path)).write(
        "t", spark.range(1).selectExpr("'a' AS label")
    )
    assert rows(spark.sql("SELECT label FROM recreated.t")) == [("a",)]


def test_existing_managed_table_is_not_overwritten(spark, tmp_path):
    database = Database(spark, "occupied", str(tmp_path))
    spark.range(3).write.saveAsTable("occupied.t")
    with pytest.raises(ValueError, match="not an external table"):
        database.write("t", spark.range(1))
    assert spark.table("occupied.t").count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(root) for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_actions_all_finish_and_inherit_job_group(spark):
    context, job_groups = spark.sparkContext, []
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda: 1 / 0,
            lambda: job_groups.append(context.getLocalProperty("spark.jobGroup.id")),
        )
    context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
