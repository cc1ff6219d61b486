"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.sources.tables import resolve_table_location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(resolve_table_location(spark, data_dir, name))
