"""Batch and streaming readers that apply the input tables' declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starlens.schema import DIMENSIONS, TABLE_SCHEMAS, Dimension
from starlens.sources.folders import qualify_path, exists
from starlens.sources.store import TableStore

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a table's data in ``data_dir``.

    Prefer the latest version written by a job, so one job's output directory can be the next
    job's input. Fall back to the file or directory ``<name>.parquet``.
    """
    version_path = TableStore(spark, data_dir).location(name)
    return version_path or qualify_path(spark, f"{data_dir}/{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_table_location(spark, data_dir, name)
    )


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student staging table, which is typed but not cleaned."""
    return scan_table(spark, data_dir, "student_staging")


def scan_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Iterable[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Read the dimension tables, keyed by dimension."""
    return {
        dimension: scan_table(spark, data_dir, dimension.name)
        for dimension in dimensions
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving rows of a table in ``data_dir``."""
    return stream_location(spark, resolve_table_location(spark, data_dir, name), name)


def stream_location(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Stream a file or directory using the schema of table ``name``. The path must exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"there is no table {name} at {location}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # Include files regardless of age. The braces make the path a glob, which unlike a plain
    # path can match a single file as well as a directory.
    parent, _, basename = location.rpartition("/")
    return reader.option("maxFileAge", "36500d").parquet(f"{parent}/{{{basename}}}")
