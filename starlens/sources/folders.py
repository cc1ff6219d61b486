"""Utilities for Parquet folders on shared storage.

Data is never overwritten. Each write goes to a new folder, which is considered committed only
once it contains Spark's ``_SUCCESS`` marker, so an interrupted job has no visible effect.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from starlens.functions.sql import literal
from starlens.session import run_in_parallel, with_setting

SUCCESS_MARKER = "_SUCCESS"
ROUTE_COLUMN = "route"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"
SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# MLlib holds a task's rows in memory, at a few hundred bytes per row regardless of file size.
TRAINING_TASK_ROWS = 2**18

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names no such folder is given a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a folder name that is unique across attempts and applications."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root without creating the folder."""
    return f"{get_shared_root(spark)}/{generate_unique_name(f'starlens-{purpose}')}"


def write_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet so that it can be reused and survives executor loss.

    The data is written to a new folder under the shared root and deleted when the application
    exits. Unlike a checkpoint, the result has a known size and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    stored_df = write_folder(df, path)
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return stored_df


def materialize_for_training(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in files small enough to train a model with ``one_file_per_task``."""
    with with_setting(
        df.sparkSession, MAX_RECORDS_PER_FILE_KEY, str(TRAINING_TASK_ROWS)
    ):
        return materialize(df)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit each task to reading at most one file within the ``with`` block.

    Spark otherwise packs files into tasks by size, which can mean millions of compressed rows.
    """
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return with_setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise several DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that readers, writers and the catalog resolve identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def get_or_create_marker(spark: SparkSession, path: str, value: str) -> str:
    """Return the contents of the marker file at ``path``, creating it with ``value`` if absent."""
    fs, marker_path = _get_fs_and_path(spark, path)
    if not fs.exists(marker_path):
        temp_path = generate_unique_name(path)
        with closing(fs.create(_get_fs_and_path(spark, temp_path)[1])) as stream:
            stream.writeUTF(value)
        rename(spark, temp_path, path)
    with closing(fs.open(marker_path)) as stream:
        return stream.readUTF()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(glob_path) or ()
    return [statuses[index].getPath().toString() for index in range(len(statuses))]


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names of the committed folders in ``parent`` that match a glob pattern."""
    markers = glob_paths(spark, f"{parent}/{pattern}/{SUCCESS_MARKER}")
    return sorted(marker.split("/")[-2] for marker in markers)


@dataclass(frozen=True)
class ScratchFolder:
    """A uniquely named temporary folder that this run owns and can safely delete."""

    spark: SparkSession
    parent: str
    prefix: str

    @cached_property
    def path(self) -> str:
        """The folder's unique path, generated on first access."""
        return f"{self.parent}/{generate_unique_name(self.prefix)}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class StagedPartitions:
    """Staged output, partitioned by route, that has not yet been published to a table."""

    path: str
    written: DataFrame

    def rows(self, route: str | None = None) -> DataFrame:
        """Return the rows of one route, or all rows. Readable only until the files are moved."""
        df = (
            self.written.filter(f"{ROUTE_COLUMN} = {literal(route)}")
            if route
            else self.written
        )
        return df.drop(ROUTE_COLUMN)

    def move(self, route: str, path: str) -> DataFrame:
        """Move one route's partition to the new folder ``path``, commit it and return its rows."""
        spark = self.written.sparkSession
        partition_path = f"{self.path}/{ROUTE_COLUMN}={route}"
        if not exists(spark, partition_path):
            # An empty partition has no files, but an empty table needs one to store its schema.
            return write_folder(self.rows(route), path)
        rename(spark, partition_path, path)
        return self._finish(path)

    def merge(self, path: str) -> DataFrame:
        """Move the files of all routes into one new, unpartitioned folder and commit it.

        The ``route`` column is not stored; the returned DataFrame derives it from the file names.
        """
        spark = self.written.sparkSession
        files = glob_paths(spark, f"{self.path}/{ROUTE_COLUMN}=*/part-*")
        for file in files:
            route, file_name = file.rpartition(f"/{ROUTE_COLUMN}=")[2].split("/")
            rename(spark, file, f"{path}/{route}-{file_name}")
        merged_df = self._finish(path) if files else write_folder(self.rows(), path)
        return merged_df.selectExpr(
            "*", f"split_part(_metadata.file_name, '-part-', 1) AS {ROUTE_COLUMN}"
        )

    def _finish(self, path: str) -> DataFrame:
        spark = self.written.sparkSession
        fs, marker_path = _get_fs_and_path(spark, f"{path}/{SUCCESS_MARKER}")
        fs.createNewFile(marker_path)
        return spark.read.schema(self.rows().schema).parquet(path)


@contextmanager
def stored_briefly(df: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialise a DataFrame until the ``with`` block exits. Intended for long-running jobs."""
    folder = ScratchFolder(df.sparkSession, parent, "scratch")
    try:
        yield write_folder(df, folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that limits disk usage across the steps of a long job.

    Each step's shuffle files are deleted as soon as its output is written. All materialised data
    is deleted when the ``with`` block exits.
    """
    folder = ScratchFolder(spark, get_shared_root(spark), "starlens-scratch")
    parent = folder.path
    try:
        with with_setting(spark, SHUFFLE_FILE_CLEANUP_KEY, "true"):
            yield lambda df: write_folder(
                df, f"{parent}/{generate_unique_name('step')}"
            )
    finally:
        folder.remove()


@contextmanager
def write_routed(
    df: DataFrame, route: Column, parent: str
) -> Iterator[StagedPartitions]:
    """Stage rows for several target tables in a single write, partitioned by ``route``.

    Any files that have not been moved when the ``with`` block exits are deleted.
    """
    folder = ScratchFolder(df.sparkSession, parent, "routed")
    try:
        staged_df = write_folder(
            df.withColumn(ROUTE_COLUMN, route), folder.path, [ROUTE_COLUMN]
        )
        yield StagedPartitions(folder.path, staged_df)
    finally:
        folder.remove()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
